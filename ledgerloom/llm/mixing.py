"""Mix sources to target sizes by dependent rounding.

Every source gets a target size. Dividing it by the source's size gives the
expected number of copies of each of its documents, a fraction that must
become a whole number. Rounding documents one by one at random would miss the
target by chance; pivotal rounding does not: two documents with fractional
copies meet, one hands mass to the other (which one is random, in proportion,
so expected copies are kept), and mass is measured in words, so the total of
words stays as it is. One of the two is then whole, the other goes on.

The meetings form a reduction tree: documents are dealt into small blocks, each
block leaves one undecided document, and these meet in the next level. A source
of any size thus takes log(n) levels of small groups, all by built-in functions,
and ends within one document of its target.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.words import count_words, free_name, read
from ledgerloom.operators.keys import assign_dense_keys
from ledgerloom.session import ensure_checkpoint_dir

BLOCK = 64  # documents that meet in one block, on average


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, cap: float) -> DataFrame:
    """Target size of every source: (source, source_size, n, target).

    ``sizes`` has one row (source, source_size, n) per source. Sources in code
    point order, null last, take ``weights`` in turn and split ``share`` times
    the total by weight; none gets more than ``cap`` times its own size, and
    what it leaves is split among the others by weight.
    """
    ranked = assign_dense_keys(sizes.withColumn("_last", F.col("source").isNull()),
                               ["_last", "source"], "_rank")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.col("_rank") - 1) % len(weights) + 1).cast("int"))
    ranked = ranked.withColumns({"_w": weight, "_cap": F.col("source_size") * float(cap)})
    level, capped = 0.0, -1
    while True:  # raise the common level until no further source reaches its cap
        full = F.col("_cap") <= F.col("_w") * level
        row = ranked.agg(F.sum("source_size").alias("total"), F.count_if(full).alias("capped"),
                         F.sum(F.when(full, F.col("_cap")).otherwise(0.0)).alias("held"),
                         F.sum(F.when(~full, F.col("_w")).otherwise(0.0)).alias("free")).first()
        if row["capped"] == capped or not row["free"]:
            break
        capped = row["capped"]
        level = (share * row["total"] - row["held"]) / row["free"]
    target = F.least("_cap", F.col("_w") * level)
    return ranked.select("source", "source_size", "n", target.alias("target"))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    return F.transform(F.array(value), body)[0]


def _meet(acc: Column, b: Column) -> Column:
    """One meeting of the block's undecided document with the next one, ``b``."""
    a = acc["open"]
    ratio = b["mass"] / a["mass"]

    def settle(m: Column) -> Column:
        # a may rise by ``up`` or fall by ``down`` until a or b is whole
        rises = m["dice"] * (m["up"] + m["down"]) < m["down"]
        step = F.when(rises, m["up"]).otherwise(-m["down"])
        a_whole = F.when(rises, 1 - a["p"] <= b["p"] * ratio).otherwise(a["p"] <= (1 - b["p"]) * ratio)
        new_a = a.withField("p", F.when(a_whole, rises.cast("double"))
                            .otherwise(F.least(F.lit(1.0), F.greatest(F.lit(0.0), a["p"] + step))))
        new_b = b.withField("p", F.when(~a_whole, (~rises).cast("double"))
                            .otherwise(F.least(F.lit(1.0), F.greatest(F.lit(0.0), b["p"] - step / ratio))))
        return F.struct(F.when(a_whole, new_b).otherwise(new_a).alias("open"),
                        F.array_append(acc["done"], F.when(a_whole, new_a).otherwise(new_b)).alias("done"))

    move = F.struct(F.least(1 - a["p"], b["p"] * ratio).alias("up"),
                    F.least(a["p"], (1 - b["p"]) * ratio).alias("down"),
                    (F.pmod(F.xxhash64(a["key"], b["key"]), F.lit(1 << 52)) / float(1 << 52)).alias("dice"))
    return _let(move, settle)


def round_copies(items: DataFrame, largest: int) -> DataFrame:
    """Round ``p`` of every item to 0 or 1, keeping each source's sum of p * mass.

    ``items``: source, key (unique), mass > 0, p in [0, 1], n (items of the
    source); ``largest``: the largest n. The last open item of a source goes to
    the nearer end.
    """
    ensure_checkpoint_dir(items.sparkSession)
    decided, level = [], 0
    while largest > 1:
        blocks = F.ceil(F.col("n") / BLOCK)
        dealt = items.withColumn("block", F.pmod(F.xxhash64("key", F.lit(level)), blocks))
        item = F.struct("key", "mass", "p")
        met = dealt.groupBy("source", "block").agg(F.sort_array(F.collect_list(item)).alias("all"),
                                                   F.max(blocks).alias("n"))
        start = F.struct(F.col("all")[0].alias("open"), F.slice("all", 1, 0).alias("done"))
        met = met.select("source", "n", F.aggregate(
            F.slice("all", 2, F.greatest(F.size("all") - 1, F.lit(0))), start, _meet).alias("r"))
        met = met.checkpoint()
        decided.append(met.select("source", F.explode("r.done").alias("i")).select("source", "i.*"))
        items = met.select("source", "n", "r.open.*")
        largest, level = -(-largest // BLOCK), level + 1
    result = items.select("source", "key", "mass", F.round("p").alias("p"))
    for part in decided:
        result = result.unionByName(part)
    return result


def mix_sources(docs: DataFrame, size: Column, weights: Sequence[float] = (5, 2, 1),
                share: float = 1.5, cap: float = 2.0, key: str = "doc_id",
                source: str = "source") -> DataFrame:
    """How many copies of each document the mix takes: one row per distinct
    (key, source, size) with ``rows`` (how often it occurs), ``source_size``,
    ``target`` and ``copies``.

    Repeated rows are decided together. Documents of size 0 take no part in the
    rounding and get the whole part of their expected copies. A null source is
    a source of its own. The result depends on the rows only, not on their
    order or partitions.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sized = (docs.select(F.col(key).alias("id"), F.col(source).alias("source"), size.cast("long").alias("size"))
                 .groupBy("id", "source", "size").agg(F.count(F.lit(1)).alias("rows")).checkpoint())
    totals = sized.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"),
                                         F.count(F.lit(1)).alias("n"))
    targets = source_targets(totals, weights, share, cap).checkpoint()
    largest = targets.agg(F.coalesce(F.max("n"), F.lit(0))).first()[0]
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    t = targets.withColumns({"whole": F.floor(rate), "p": rate - F.floor(rate)}).withColumnRenamed("source", "s")
    every = (sized.join(t, F.col("source").eqNullSafe(F.col("s"))).drop("s")
                  .withColumn("key", F.struct("id", "size")))
    open_items = every.where((F.col("size") > 0) & (F.col("p") > 0)).select(
        "source", "key", (F.col("size") * F.col("rows")).cast("double").alias("mass"), "p", "n")
    rounded = round_copies(open_items, largest).select(
        F.col("source").alias("s"), F.col("key").alias("k"), F.col("p").cast("int").alias("more"))
    out = every.join(rounded, F.col("source").eqNullSafe(F.col("s")) & F.col("key").eqNullSafe(F.col("k")), "left")
    copies = (F.col("whole") + F.coalesce("more", F.lit(0))).cast("int")
    return out.select(F.col("id").alias(key), F.col("source").alias(source), "size", "rows",
                      "source_size", "target", copies.alias("copies"))


def take_mix(docs: DataFrame, text: str = "text", key: str = "doc_id", source: str = "source",
             **shares) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as the mix takes it, sized by words."""
    size, a, b, c, n = free_name(docs, "size", "key", "source", "taken", "copies")
    copies = mix_sources(docs, count_words(F.col(text)), key=key, source=source, **shares)
    copies = copies.where("copies > 0").select(F.col(key).alias(a), F.col(source).alias(b),
                                               F.col("size").alias(c), F.col("copies").alias(n))
    sized = docs.withColumn(size, count_words(F.col(text)))
    match = (F.col(key).eqNullSafe(F.col(a)) & F.col(source).eqNullSafe(F.col(b)) & (F.col(size) == F.col(c)))
    taken = sized.join(copies, match).withColumn(n, F.explode(F.sequence(F.lit(1), F.col(n))))
    return taken.select(docs.columns)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources takes of every document, repeats counted."""
    mix = mix_sources(read(spark, tables_dir, "documents"), count_words(F.col("text")))
    each = mix.withColumn("_row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("rows"))))
    return each.select("doc_id", "size", "source_size", "target",
                       (F.col("copies") * F.col("size")).alias("taken"))

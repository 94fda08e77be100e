"""Quality rules for documents, with a likelihood-ratio verdict.

Fixed rules reject very short and very repetitive texts. Every other document
is scored by how much likelier its words and word pairs are in a trusted
corpus than in the raw corpus. Both corpora are multinomials over a fixed
number of hash buckets, so the model has the same size for any input. The
score is the mean log-likelihood ratio per word or pair, hence comparable
between short and long texts, and a document is kept when it reaches the
threshold.

Everything runs as built-in functions on whole texts within the row: documents
are never shuffled, only one count per bucket and task is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.words import free_name, read, words

#: Punctuation that markup leftovers and spam are full of.
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20


def _word_hashes(text: Column) -> Column:
    return F.transform(words(text), lambda w: F.xxhash64(w))


def _pair_hashes(hashes: Column) -> Column:
    """Hash of every pair of neighbouring words, from the words' hashes."""
    pairs = F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + 1)))
    return F.slice(pairs, 1, F.greatest(F.size(hashes) - 1, F.lit(0)))


def ngram_weights(docs: DataFrame, trusted: Column, buckets: int, text: str = "text") -> DataFrame:
    """One row holding ``weights``: per bucket log(p_trusted / p_raw), add-one smoothed.

    ``trusted`` marks the rows of the trusted corpus; the raw corpus is all rows.
    """
    grams = (docs.select(trusted.alias("t"), _word_hashes(F.col(text)).alias("h"))
                 .select("t", F.explode(F.concat("h", _pair_hashes(F.col("h")))).alias("p")))
    counts = (grams.groupBy(F.pmod("p", F.lit(buckets)).cast("int").alias("bucket"), "t")
                   .agg(F.count(F.lit(1)).alias("n")))
    # every bucket takes part, also one without any n-gram
    every = docs.sparkSession.range(buckets).select(
        F.col("id").cast("int").alias("bucket"), F.lit(False).alias("t"), F.lit(0).cast("long").alias("n"))
    counts = (counts.unionByName(every).groupBy("bucket")
                    .agg(F.sum("n").alias("raw"), F.sum(F.when(F.col("t"), F.col("n")).otherwise(0)).alias("good")))
    table = counts.agg(F.sort_array(F.collect_list(F.struct("bucket", "raw", "good"))).alias("c"),
                       F.sum("raw").alias("r"), F.sum("good").alias("g"))
    shift = F.log((F.col("r") + buckets) / (F.col("g") + buckets))
    return table.select(F.transform("c", lambda c: F.log((c["good"] + 1) / (c["raw"] + 1)) + shift)
                         .alias("weights"))


def _with_repeated_words(df: DataFrame, hashes: str, pairs: str, out: str) -> DataFrame:
    """Add ``out``: words inside windows of five that occur at least twice in the text.

    A window is known by 64 bits mixed from two pairs and the last word. Equal
    windows become neighbours after sorting, so long texts take n log n steps.
    """
    win, order, at = free_name(df, "win", "order", "at")
    h, p, w, o = F.col(hashes), F.col(pairs), F.col(win), F.col(order)
    mixed = F.transform(p, lambda x, i: x.bitwiseXOR(F.shiftleft(F.get(p, i + 2), 1))
                        .bitwiseXOR(F.shiftleft(F.get(h, i + 4), 3)))
    df = df.withColumn(win, F.slice(mixed, 1, F.greatest(F.size(h) - (WINDOW - 1), F.lit(0))))
    df = df.withColumn(order, F.when(
        F.size(F.array_distinct(w)) < F.size(w),
        F.sort_array(F.transform(w, lambda x, i: F.struct(x.alias("w"), i.alias("i"))))))

    def same(neighbour: Column, s: Column) -> Column:
        return F.coalesce(neighbour["w"] == s["w"], F.lit(False))

    df = df.withColumn(at, F.sort_array(F.transform(
        F.filter(F.transform(o, lambda s, i: F.struct(
            s["i"].alias("i"), (same(F.get(o, i - 1), s) | same(F.get(o, i + 1), s)).alias("twice"))),
            lambda s: s["twice"]),
        lambda s: s["i"])))
    # each repeated window covers five words, less those the one before it covers already
    covered = F.aggregate(
        F.col(at), F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("long").alias("n")),
        lambda acc, i: F.struct(i.alias("last"),
                                (acc["n"] + F.least(F.lit(WINDOW), i - acc["last"])).alias("n")),
        lambda acc: acc["n"])
    return df.withColumn(out, F.coalesce(covered, F.lit(0).cast("long"))).drop(win, order, at)


def apply_quality_rules(docs: DataFrame, weights: DataFrame, threshold: float, buckets: int,
                        text: str = "text") -> DataFrame:
    """Add the counts and verdicts to every row of ``docs``, whatever its other columns.

    Added: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``llr`` (null without words) and
    ``kept``; columns of these names are replaced. A null text counts as empty
    and fails. Repeated rows get equal results. ``weights`` comes from
    ``ngram_weights`` with the same ``buckets``.
    """
    body, parts, lines, hashes, pairs, model = free_name(
        docs, "body", "parts", "lines", "hashes", "pairs", "model")
    t, h, p, m = F.col(body), F.col(hashes), F.col(pairs), F.col(model)
    df = docs.withColumn(body, F.coalesce(F.col(text), F.lit("")))
    df = df.withColumns({
        parts: words(t),
        lines: F.filter(F.split(t, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
        "n_symbols": (F.length(t) - F.length(F.regexp_replace(t, SYMBOLS, ""))).cast("long"),
    }).drop(body)
    df = df.withColumns({
        hashes: F.transform(parts, lambda w: F.xxhash64(w)),
        "n_words": F.size(parts).cast("long"),
        "word_chars": F.length(F.array_join(parts, "")).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
    }).drop(parts, lines)
    df = df.withColumn(pairs, _pair_hashes(h))
    df = _with_repeated_words(df, hashes, pairs, "n_repeat_words")
    # the model joins the row last: every step before would copy it along
    df = df.withColumns({pairs: F.concat(h, p), model: weights.scalar()}).drop(hashes)
    total = F.aggregate(p, F.lit(0.0), lambda acc, x: acc + F.get(m, F.pmod(x, F.lit(buckets)).cast("int")))
    df = df.withColumns({
        "base_failed": (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
        # always true, but keeps Spark from moving a filter on the verdict below the
        # steps above, which would repeat them inside each other
        "llr": F.when((F.size(p) > 0) & (F.monotonically_increasing_id() >= 0), total / F.size(p)),
    })
    kept = ~F.col("base_failed") & F.coalesce(F.col("llr") >= threshold, F.lit(False))
    return df.withColumn("kept", kept).drop(pairs, model)


def trusted_ids(labels: DataFrame, limit: int) -> DataFrame:
    """At most ``limit`` ids of documents labelled good and harmless, picked by hash."""
    good = labels.where((F.col("quality") == 1) & (F.col("toxic") == 0) & F.col("doc_id").isNotNull())
    return good.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)


def judge_documents(docs: DataFrame, labels: DataFrame, buckets: int = 1 << 14,
                    threshold: float = -0.5, max_trusted: int = 20_000) -> DataFrame:
    """Learn the two multinomials from ``docs`` and ``labels``, then judge every document.

    The trusted corpus is the text of at most ``max_trusted`` labelled
    documents; the raw corpus is every document.
    """
    ids = F.broadcast(trusted_ids(labels, max_trusted).withColumn("trusted", F.lit(True)))
    marked = docs.select("doc_id", "text").join(ids, "doc_id", "left")
    weights = ngram_weights(marked, F.coalesce(F.col("trusted"), F.lit(False)), buckets)
    return apply_quality_rules(docs, weights, threshold, buckets)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, likelihood ratio and verdict of every document."""
    judged = judge_documents(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", "llr")

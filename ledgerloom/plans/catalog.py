"""Product catalogue: typed loads, the code-keyed master and catalogue changes."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import text_key, to_scale0, trimmed_key
from ledgerloom.operators.changes import delete_where, update_where
from ledgerloom.operators.checks import clashes
from ledgerloom.operators.dedup import pick_per_key
from ledgerloom.sources import StoredTables, Tables, TableSink

NAME_WIDTH = 50
MASTER_COLUMNS = ["code_key", "product_id", "code", "name", "category", "variety",
                  "list_price", "listed_at"]


def product_catalog_load(spark: SparkSession, tables_dir: str,
                         output_dir: str | None = None) -> DataFrame:
    """Load the catalogue into a typed product table.

    A product without price or with a name wider than 50 characters is
    rejected; of accepted products sharing a code (case and trailing spaces
    ignored) the smallest id is kept and the others are rejected as
    duplicates. Rejections go to a quarantine table with their reason.
    """
    t = Tables(spark, tables_dir)
    sink = TableSink(spark, "product_catalog_load", output_dir)
    products = t.products.withColumn("_code_key", text_key("code"))
    reason = (F.when(F.col("list_price").isNull(), "missing price")
               .when(F.char_length(F.rtrim("name")) > NAME_WIDTH, "name too long"))
    checked = products.withColumn("_reason", reason)
    accepted = checked.where(F.col("_reason").isNull())
    keepers = accepted.groupBy("_code_key").agg(F.min("product_id").alias("product_id"))
    kept = accepted.join(keepers.select("product_id"), "product_id", "left_semi")
    duplicates = (accepted.join(keepers.select("product_id"), "product_id", "left_anti")
                  .withColumn("_reason", F.lit("duplicate code")))
    rejected = checked.where(F.col("_reason").isNotNull()).unionByName(duplicates)
    table = kept.select("product_id", "code", "name", "category",
                        to_scale0("list_price").alias("price"), "description")
    quarantine = rejected.drop("_code_key").withColumnRenamed("_reason", "reason")
    return sink.write_all({"product_quarantine": quarantine, "products": table})["products"]


PRODUCT_CATALOG_LOAD_SQL = """
WITH accepted AS (
  SELECT * FROM products
  WHERE list_price IS NOT NULL AND length(rtrim(name)) <= 50)
SELECT product_id, code, name, category, CAST(round(list_price, 0) AS DECIMAL(18,0)) AS price,
       description
FROM accepted a
WHERE product_id = (SELECT min(product_id) FROM accepted b
                    WHERE lower(rtrim(b.code)) = lower(rtrim(a.code)))
"""


def upsert_latest(master: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge catalogue records into the master keyed by ``code_key``: the
    latest listing wins, ties by larger product_id.

    The merge is a max over (listed_at, product_id), so it is associative
    and commutative: batches merged in any order or grouping give the same
    master, and merging a batch twice changes nothing.
    """
    records = batch.withColumn("code_key", trimmed_key("code")).select(*MASTER_COLUMNS)
    if master is not None:
        records = master.select(*MASTER_COLUMNS).unionByName(records)
    values = [c for c in MASTER_COLUMNS if c != "code_key"]
    return pick_per_key(records, ["code_key"], ["listed_at", "product_id"],
                        values).select(*MASTER_COLUMNS)


def product_catalog_upsert(spark: SparkSession, tables_dir: str,
                           master_path: str | None = None,
                           output_dir: str | None = None) -> DataFrame:
    """Upsert the delivered catalogue into a product master keyed by
    normalised code; ``master_path`` names an existing master to merge into."""
    t = Tables(spark, tables_dir)
    master = spark.read.parquet(master_path) if master_path else None
    merged = upsert_latest(master, t.products)
    return TableSink(spark, "product_catalog_upsert", output_dir).write("product_master", merged)


PRODUCT_CATALOG_UPSERT_SQL = """
SELECT code_key, product_id, code, name, category, variety, list_price, listed_at FROM (
  SELECT lower(trim(code)) AS code_key, *, row_number() OVER (
    PARTITION BY lower(trim(code)) ORDER BY listed_at DESC, product_id DESC) AS rn
  FROM products) WHERE rn = 1
"""


def product_price_increment(spark: SparkSession, tables_dir: str, delta: str = "5.45",
                            output_dir: str | None = None) -> DataFrame:
    """Raise by ``delta`` the price of every product whose variety contains
    a slash; all other products are unchanged."""
    t = Tables(spark, tables_dir)
    changed = update_where(t.products, F.col("variety").contains("/"),
                           {"list_price": F.col("list_price") + F.lit(delta).cast("decimal(18,2)")})
    written = TableSink(spark, "product_price_increment", output_dir).write("products", changed)
    return written.select("product_id", "variety", "list_price")


PRODUCT_PRICE_INCREMENT_SQL = """
SELECT product_id, variety,
       CASE WHEN contains(variety, '/') THEN CAST(list_price + 5.45 AS DECIMAL(18,2))
            ELSE list_price END AS list_price
FROM products
"""


def product_delete_by_category(spark: SparkSession, tables_dir: str, category: str = "Fruit",
                               output_dir: str | None = None) -> DataFrame:
    """Delete products of one category (case and trailing spaces ignored);
    products without a category survive."""
    t = Tables(spark, tables_dir)
    kept = delete_where(t.products, text_key("category") == text_key(F.lit(category)))
    written = TableSink(spark, "product_delete_by_category", output_dir).write("products", kept)
    return written.select("product_id", "category")


PRODUCT_DELETE_BY_CATEGORY_SQL = """
SELECT product_id, category FROM products
WHERE category IS NULL OR lower(rtrim(category)) <> lower(rtrim('Fruit'))
"""


# Product type written into the new column for products with an even id.
BACKFILL_TYPE = "Voće"


def product_type_backfill(spark: SparkSession, tables_dir: str, value: str = BACKFILL_TYPE,
                          output_dir: str | None = None) -> DataFrame:
    """Add a nullable product_type column, filled for products with an even id."""
    t = Tables(spark, tables_dir)
    rows = t.products.withColumn(
        "product_type", F.when(F.col("product_id") % 2 == 0, F.lit(value)).cast("string"))
    written = TableSink(spark, "product_type_backfill", output_dir).write("products", rows)
    return written.select("product_id", "product_type")


PRODUCT_TYPE_BACKFILL_SQL = """
SELECT product_id, CASE WHEN product_id % 2 = 0 THEN 'Voće' END AS product_type FROM products
"""


def variety_dimension_extract(spark: SparkSession, tables_dir: str,
                              existing: Iterable[str] = ("Standard",),
                              output_dir: str | None = None) -> DataFrame:
    """Move product varieties into a lookup table, adding only those not
    already present.

    A candidate is skipped when an existing name matches it as a
    case-insensitive LIKE pattern (the candidate is the pattern). Names given
    as ``existing`` are a short list, so the test is one predicate per name. Names
    that earlier runs added to ``output_dir`` came from the same column, so a
    candidate among them is found by an equality join.
    """
    t = Tables(spark, tables_dir)
    stored = StoredTables.of_job(spark, "variety_dimension_extract", output_dir)
    candidates = (t.products.where(F.col("variety").isNotNull())
                  .groupBy(F.col("variety").alias("name"))
                  .agg(F.min("description").alias("description")))
    present = F.lit(False)
    for name in existing:
        # the pattern comes from the data: only % and _ are special, so the
        # escape character is one that text never holds
        matched = F.ilike(F.lit(name), F.col("name"), F.lit("\u0000"))
        present = present | F.coalesce(matched, F.lit(False))
    known = stored.read("varieties", candidates.schema).select("name")
    new_rows = candidates.where(~present).join(known, "name", "left_anti")
    return stored.append({"varieties": new_rows})["varieties"]


VARIETY_DIMENSION_EXTRACT_SQL = """
SELECT variety AS name, min(description) AS description
FROM products WHERE variety IS NOT NULL AND NOT ('Standard' ILIKE variety)
GROUP BY variety
"""


def product_name_lookup(spark: SparkSession, tables_dir: str, prefix: str = "red",
                        output_dir: str | None = None) -> DataFrame:
    """Build a narrow, name-sorted product lookup copy and answer a
    case-insensitive name prefix lookup from it.

    The copy stores the normalised name key, range-partitioned and sorted on
    it, so a prefix lookup is a ``startswith`` pushed into the Parquet scan,
    where row-group statistics skip everything outside the prefix.
    """
    t = Tables(spark, tables_dir)
    copy = (t.products.select(trimmed_key("name").alias("name_key"), "product_id", "name",
                              "code", "list_price")
            .repartitionByRange("name_key").sortWithinPartitions("name_key"))
    lookup = TableSink(spark, "product_name_lookup", output_dir).write("product_lookup", copy)
    return (lookup.where(F.col("name_key").startswith(prefix.lower()))
            .select("product_id", "name", "code", "list_price"))


PRODUCT_NAME_LOOKUP_SQL = """
SELECT product_id, name, code, list_price FROM products
WHERE starts_with(lower(trim(name)), 'red')
"""


def product_code_clashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products whose code clashes with another product's, ignoring case and
    trailing spaces."""
    t = Tables(spark, tables_dir)
    return clashes(t.products, "product_id", "code", text_key("code"), "code_key")


PRODUCT_CODE_CLASHES_SQL = """
SELECT product_id, code_key, code, clash_size FROM (
  SELECT product_id, lower(rtrim(code)) AS code_key, code,
         count(*) OVER (PARTITION BY lower(rtrim(code))) AS clash_size
  FROM products) WHERE clash_size > 1
"""

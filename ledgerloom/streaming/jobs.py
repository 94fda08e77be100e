"""Streaming ingest and running totals over arriving payments, transfers,
bookings and stock counts.

By default a job processes everything that has arrived, stops and returns the
resulting table. With ``available_now=False`` it keeps running and returns the
``StreamingQuery`` to watch and stop; a later default run on the same
``output_dir`` picks up from there and returns the table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.operators.dedup import pick_per_key
from ledgerloom.plans.common import TRANSFER_COLUMNS
from ledgerloom.sources import Tables
from ledgerloom.streaming.sinks import StreamRun, SumLog, UpsertLog, run_available
from ledgerloom.streaming.sources import stream_table

PAYMENT_COLUMNS = ["payment_id", "account_id", "paid_at", "received_at", "payee",
                   "payee_account", "payee_city", "payee_address", "purpose", "amount"]


def payment_stream_ingest(spark: SparkSession, tables_dir: str,
                          output_dir: str | None = None,
                          redelivery_bound: str | None = None,
                          max_files_per_trigger: int | None = None,
                          available_now: bool = True) -> DataFrame | StreamingQuery:
    """Ingest arriving payments into a payment table, one row per payment_id.

    Redeliveries are exact copies, so the first copy seen is kept; the ids
    seen so far live in the (RocksDB) state store, partitioned by id across
    the cluster. Without a ``redelivery_bound`` every id is remembered, which
    is exact whatever the delay. When the source guarantees copies arrive
    within a bound (e.g. ``"7 days"`` of arrival time), ids are forgotten
    after it via a watermark on ``received_at``, keeping state bounded.
    The Parquet file sink records committed batches in its own log, so a
    restart neither loses nor repeats payments.
    """
    run = StreamRun(spark, "payment_stream_ingest", output_dir)
    stream = stream_table(spark, tables_dir, "payments", max_files_per_trigger)
    if redelivery_bound is None:
        deduped = stream.dropDuplicates(["payment_id"])
    else:
        deduped = (stream.withColumn("_arrival", F.col("received_at").cast("timestamp"))
                   .withWatermark("_arrival", redelivery_bound)
                   .dropDuplicatesWithinWatermark(["payment_id"]))
    deduped = deduped.select(*PAYMENT_COLUMNS)
    query = run_available(deduped.writeStream.format("parquet").outputMode("append")
                          .option("path", run.table("payments")), run.checkpoint(), available_now)
    if not available_now:
        return query
    return spark.read.schema(deduped.schema).parquet(run.table("payments"))


def payment_daily_stream_totals(spark: SparkSession, tables_dir: str,
                                output_dir: str | None = None,
                                max_files_per_trigger: int | None = None,
                                available_now: bool = True,
                                compact_after: int | None = 20) -> DataFrame | StreamingQuery:
    """Per-account daily payment counts and totals, by the day of payment.

    Late payments update their own day whatever their delay, so the totals
    are kept in state per (account, day) and every change is appended to an
    upsert log; each payment_id counts once. With ``compact_after`` the log
    is compacted at the end of a run once that many batches have piled up.
    """
    run = StreamRun(spark, "payment_daily_stream_totals", output_dir)
    stream = stream_table(spark, tables_dir, "payments", max_files_per_trigger)
    totals = (stream.dropDuplicates(["payment_id"])
              .groupBy("account_id", F.to_date("paid_at").alias("day"))
              .agg(F.count(F.lit(1)).alias("payment_count"),
                   F.sum("amount").cast("decimal(38,2)").alias("amount_total")))
    log = UpsertLog(run.table("daily_totals"), ["account_id", "day"], totals.schema)
    query = run_available(totals.writeStream.outputMode("update").foreachBatch(log.write_batch),
                          run.checkpoint(), available_now)
    if not available_now:
        return query
    log.compact_if_needed(spark, compact_after)
    return log.read(spark).select("account_id", "day", "payment_count", "amount_total")


def transfer_stream_ingest(spark: SparkSession, tables_dir: str,
                           output_dir: str | None = None,
                           redelivery_days: int | None = 3,
                           max_files_per_trigger: int | None = None,
                           available_now: bool = True) -> DataFrame | StreamingQuery:
    """Ingest arriving transfers into a ledger, dropping redeliveries and
    quarantining transfers whose sender or receiver is unknown.

    Each micro-batch keeps the earliest-received copy per transfer_id and
    appends only ids the ledger does not hold yet. The ledger is partitioned
    by month of arrival, and since a copy arrives at most ``redelivery_days``
    after the first, only the months reaching back that far are read to
    check; ``None`` checks the whole ledger. A replayed batch finds its rows already
    written and appends nothing.
    """
    run = StreamRun(spark, "transfer_stream_ingest", output_dir)
    ledger_path, quarantine_path = run.table("transfers"), run.table("transfer_quarantine")
    persons = Tables(spark, tables_dir).persons.select("person_id")
    values = [c for c in TRANSFER_COLUMNS if c not in ("transfer_id", "received_at")]

    def written(path: str) -> DataFrame | None:
        try:
            return spark.read.parquet(path)
        except AnalysisException:  # nothing written yet
            return None

    def handle(batch: DataFrame, epoch_id: int) -> None:
        firsts = pick_per_key(batch, ["transfer_id"], ["received_at", *values],
                              ["received_at", *values], largest=False)
        flagged = (firsts.withColumn("received_month", F.trunc(F.to_date("received_at"), "month"))
                   .join(persons.select(F.col("person_id").alias("sender_id"), F.lit(True).alias("_s")),
                         "sender_id", "left")
                   .join(persons.select(F.col("person_id").alias("receiver_id"), F.lit(True).alias("_r")),
                         "receiver_id", "left")
                   .persist())  # both outputs read it
        try:
            tables = {path: written(path) for path in (ledger_path, quarantine_path)}
            since = None
            if redelivery_days is not None and any(v is not None for v in tables.values()):
                first_day = flagged.agg(F.min(F.to_date("received_at"))).first()[0]
                if first_day is None:
                    return
                since = (first_day - dt.timedelta(days=redelivery_days)).replace(day=1)
            known = F.col("_s").isNotNull() & F.col("_r").isNotNull()
            for path, rows in ((ledger_path, flagged.where(known)),
                               (quarantine_path, flagged.where(~known))):
                seen = tables[path]
                if seen is not None:
                    if since is not None:
                        seen = seen.where(F.col("received_month") >= F.lit(since))
                    rows = rows.join(seen.select("transfer_id"), "transfer_id", "left_anti")
                (rows.select(*TRANSFER_COLUMNS, "received_month").write.mode("append")
                 .partitionBy("received_month").parquet(path))
        finally:
            flagged.unpersist()

    stream = stream_table(spark, tables_dir, "transfers", max_files_per_trigger)
    query = run_available(stream.writeStream.foreachBatch(handle), run.checkpoint(), available_now)
    if not available_now:
        return query
    ledger = written(ledger_path)
    if ledger is None:  # no transfer has two known parties yet
        return spark.createDataFrame([], stream.select(*TRANSFER_COLUMNS).schema)
    return ledger.select(*TRANSFER_COLUMNS)


def changed_firsts(transfers: DataFrame) -> DataFrame:
    """What each batch changes in the earliest copies of a stream of transfers.

    A transfer whose earliest copy changes gives a row for the new one (sign 1) and, if there was
    one before, a row that takes it back (sign -1). State holds the copies of every transfer with the
    time of the batch that brought them, which tells new copies from old ones.
    """
    now = F.current_timestamp()  # the same in the whole batch, also when it is replayed
    copy = F.struct("received_at", "sent_at", "kind", "sender_id", "receiver_id", "purpose", "amount", "read_at")
    seen = (transfers.withColumn("read_at", now).groupBy("transfer_id").agg(F.collect_set(copy).alias("copies"))
                     .withColumn("now", now))
    firsts = seen.select("now", F.array_min("copies").alias("new"),
                         F.array_min(F.filter("copies", lambda c: c["read_at"] != F.col("now"))).alias("old"))
    signed = F.array(F.struct(F.lit(1).alias("sign"), F.col("new").alias("copy")),
                     F.struct(F.lit(-1).alias("sign"), F.col("old").alias("copy")))
    return (firsts.where(F.col("new.read_at") == F.col("now")).select(F.inline(signed)).where("copy is not null")
                  .select("sign", "copy.sent_at", "copy.sender_id", "copy.receiver_id", "copy.amount"))


def transfer_daily_stream_totals(spark: SparkSession, tables_dir: str,
                                 output_dir: str | None = None,
                                 max_files_per_trigger: int | None = None,
                                 available_now: bool = True,
                                 compact_after: int | None = 20) -> DataFrame | StreamingQuery:
    """Per-person daily counts and totals of transfers sent and received, by the day of sending.

    Of a transfer's copies the one received first counts, even if it is read last: what a later
    copy had added is then taken back. Each batch appends its changes per person and day to a log,
    whose sum is the totals table.
    """
    run = StreamRun(spark, "transfer_daily_stream_totals", output_dir)
    changes = changed_firsts(stream_table(spark, tables_dir, "transfers", max_files_per_trigger))
    log = SumLog(run.table("daily_totals"), ["person_id", "day"],
                 "person_id long, day date, sent_count long, sent_total decimal(38,2), "
                 "received_count long, received_total decimal(38,2)")

    def add(batch: DataFrame, epoch_id: int) -> None:
        none, nothing = F.lit(0), F.lit(0).cast("decimal(18,2)")
        one, paid = F.col("sign"), F.when(F.col("sign") > 0, F.col("amount")).otherwise(-F.col("amount"))
        sides = F.array(
            F.struct(F.col("sender_id").alias("person_id"), one.alias("sent"), paid.alias("out"),
                     none.alias("received"), nothing.alias("in")),
            F.struct(F.col("receiver_id").alias("person_id"), none.alias("sent"), nothing.alias("out"),
                     one.alias("received"), paid.alias("in")))
        sums = (batch.select(F.to_date("sent_at").alias("day"), F.explode(sides).alias("s"))
                     .groupBy("s.person_id", "day").agg(
            F.sum("s.sent").alias("sent_count"), F.sum("s.out").cast("decimal(38,2)").alias("sent_total"),
            F.sum("s.received").alias("received_count"), F.sum("s.in").cast("decimal(38,2)").alias("received_total")))
        log.write_batch(sums, epoch_id)

    query = run_available(changes.writeStream.outputMode("update").foreachBatch(add), run.checkpoint(), available_now)
    if not available_now:
        return query
    log.compact_if_needed(spark, compact_after)
    totals = log.read(spark).where((F.col("sent_count") > 0) | (F.col("received_count") > 0))
    return totals.select("person_id", "day", "sent_count", "sent_total", "received_count", "received_total")


def trip_booking_totals_stream(spark: SparkSession, tables_dir: str,
                               output_dir: str | None = None,
                               max_files_per_trigger: int | None = None,
                               available_now: bool = True,
                               compact_after: int | None = 20) -> DataFrame | StreamingQuery:
    """Running booking totals per trip: rows, adults, children and the
    latest booking time; every booking event counts."""
    run = StreamRun(spark, "trip_booking_totals_stream", output_dir)
    stream = stream_table(spark, tables_dir, "bookings", max_files_per_trigger)
    totals = (stream.groupBy("trip_id")
              .agg(F.count(F.lit(1)).alias("booking_rows"),
                   F.sum("adults").cast("bigint").alias("adults"),
                   F.sum("children").cast("bigint").alias("children"),
                   F.max("booked_at").alias("last_booked_at")))
    log = UpsertLog(run.table("trip_totals"), ["trip_id"], totals.schema)
    query = run_available(totals.writeStream.outputMode("update").foreachBatch(log.write_batch),
                          run.checkpoint(), available_now)
    if not available_now:
        return query
    log.compact_if_needed(spark, compact_after)
    return log.read(spark).select("trip_id", "booking_rows", "adults", "children", "last_booked_at")


def stock_count_stream(spark: SparkSession, tables_dir: str,
                       output_dir: str | None = None,
                       max_files_per_trigger: int | None = None,
                       available_now: bool = True,
                       compact_after: int | None = 20) -> DataFrame | StreamingQuery:
    """Keep current stock up to date from stock counts arriving in any order.

    The state per (warehouse, product) is the largest (counted_at, quantity)
    seen, so an older count arriving later never replaces a newer one.
    Counts of unknown warehouses or products are dropped by joins with the
    fixed tables.
    """
    run = StreamRun(spark, "stock_count_stream", output_dir)
    t = Tables(spark, tables_dir)
    stream = (stream_table(spark, tables_dir, "stock_levels", max_files_per_trigger)
              .join(F.broadcast(t.warehouses.select("warehouse_id")), "warehouse_id", "left_semi")
              .join(t.products.select("product_id"), "product_id", "left_semi"))
    latest = (stream.groupBy("warehouse_id", "product_id")
              .agg(F.max(F.struct("counted_at", "quantity")).alias("_c"))
              .select("warehouse_id", "product_id", "_c.quantity", "_c.counted_at"))
    log = UpsertLog(run.table("stock"), ["warehouse_id", "product_id"], latest.schema)
    query = run_available(latest.writeStream.outputMode("update").foreachBatch(log.write_batch),
                          run.checkpoint(), available_now)
    if not available_now:
        return query
    log.compact_if_needed(spark, compact_after)
    return log.read(spark).select(F.col("warehouse_id").cast(T.ShortType()), "product_id",
                                  "quantity", "counted_at")


def payment_hourly_watermark_totals(spark: SparkSession, tables_dir: str,
                                    output_dir: str | None = None, lateness: str = "2 hours",
                                    max_files_per_trigger: int | None = None,
                                    available_now: bool = True) -> DataFrame | StreamingQuery:
    """Hourly payment counts and totals per account by time of payment.

    An hour is closed and written once the largest payment time seen passes
    its end by ``lateness``; payments arriving after their hour was closed
    are dropped, and so are redelivered copies within the lateness bound.
    State therefore stays bounded by the open hours.
    """
    run = StreamRun(spark, "payment_hourly_watermark_totals", output_dir)
    stream = (stream_table(spark, tables_dir, "payments", max_files_per_trigger)
              .withColumn("event_time", F.col("paid_at").cast("timestamp")))
    hourly = (stream.withWatermark("event_time", lateness)
              .dropDuplicatesWithinWatermark(["payment_id"])
              .groupBy(F.window("event_time", "1 hour").alias("hour"), "account_id")
              .agg(F.count(F.lit(1)).alias("payment_count"),
                   F.sum("amount").cast("decimal(38,2)").alias("amount_total"))
              .select("account_id",
                      F.col("hour.start").cast("timestamp_ntz").alias("hour_start"),
                      F.col("hour.end").cast("timestamp_ntz").alias("hour_end"),
                      "payment_count", "amount_total"))
    query = run_available(hourly.writeStream.format("parquet").outputMode("append")
                          .option("path", run.table("hourly_totals")), run.checkpoint(), available_now)
    if not available_now:
        return query
    return spark.read.schema(hourly.schema).parquet(run.table("hourly_totals"))

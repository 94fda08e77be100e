"""Trip bookings: typed loads, summaries, revenue and price maintenance."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import date_text, like_ci, ntz_literal, round_to_scale, to_scale0
from ledgerloom.operators.changes import append_new
from ledgerloom.operators.dedup import pick_per_key
from ledgerloom.operators.sequence import latest_value, previous_value
from ledgerloom.plans.common import (
    NOW, PRICE_HISTORY_CTE, VALID_BOOKINGS_CTE, valid_bookings, valid_price_requests)
from ledgerloom.sources import StoredTables, Tables, TableSink


def trip_booking_build(spark: SparkSession, tables_dir: str,
                       output_dir: str | None = None) -> DataFrame:
    """Load trips (price at scale 0) and bookings keyed by (person, trip).

    Bookings of unknown persons or trips are quarantined; of repeated
    bookings of a pair the earliest is kept.
    """
    t = Tables(spark, tables_dir)
    sink = TableSink(spark, "trip_booking_build", output_dir)
    flagged = (t.bookings
               .join(t.persons.select("person_id", F.lit(True).alias("_p")), "person_id", "left")
               .join(t.trips.select("trip_id", F.lit(True).alias("_t")), "trip_id", "left"))
    quarantine = (flagged.where(F.col("_p").isNull() | F.col("_t").isNull())
                  .select(*t.bookings.columns, F.when(F.col("_p").isNull(), "unknown person")
                          .otherwise("unknown trip").alias("reason")))
    bookings = valid_bookings(t).select("person_id", "trip_id", "booked_at", "adults", "children")
    written = sink.write_all({"trips": t.trips.withColumn("price", to_scale0("price")),
                              "booking_quarantine": quarantine, "bookings": bookings})
    return written["bookings"]


TRIP_BOOKING_BUILD_SQL = "WITH " + VALID_BOOKINGS_CTE + " SELECT * FROM valid_bookings"


def trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trip with formatted dates, price at scale 0 and totals of
    bookings, travellers, adults and children."""
    t = Tables(spark, tables_dir)
    totals = (valid_bookings(t).groupBy("trip_id")
              .agg(F.count(F.lit(1)).alias("booking_count"),
                   F.sum(F.col("adults") + F.col("children")).cast("bigint").alias("travellers"),
                   F.sum("adults").cast("bigint").alias("adults"),
                   F.sum("children").cast("bigint").alias("children")))
    return (t.trips.join(totals, "trip_id", "left")
            .select("trip_id", "code", "name", date_text("departs").alias("departs"),
                    date_text("returns").alias("returns"), to_scale0("price").alias("price"),
                    F.coalesce("booking_count", F.lit(0)).cast("bigint").alias("booking_count"),
                    "travellers", "adults", "children"))


TRIP_SUMMARY_SQL = "WITH " + VALID_BOOKINGS_CTE + """,
totals AS (
  SELECT trip_id, count(*) AS booking_count, CAST(sum(adults + children) AS BIGINT) AS travellers,
         CAST(sum(adults) AS BIGINT) AS adults, CAST(sum(children) AS BIGINT) AS children
  FROM valid_bookings GROUP BY trip_id)
SELECT t.trip_id, t.code, t.name, strftime(t.departs, '%d.%m.%Y') AS departs,
       strftime(t.returns, '%d.%m.%Y') AS returns, CAST(round(t.price, 0) AS DECIMAL(18,0)) AS price,
       coalesce(b.booking_count, 0) AS booking_count, b.travellers, b.adults, b.children
FROM trips t LEFT JOIN totals b USING (trip_id)
"""


def trip_revenue(spark: SparkSession, tables_dir: str, code_pattern: str = "T00%") -> DataFrame:
    """Adult, half-price child and total revenue per trip name for trips
    whose code matches a LIKE pattern, at the current price."""
    t = Tables(spark, tables_dir)
    trips = t.trips.where(like_ci("code", code_pattern)).select("trip_id", "name", "price")
    joined = valid_bookings(t, trips).join(trips, "trip_id")
    adult = F.col("adults") * F.col("price")
    child = F.coalesce(F.col("children"), F.lit(0)) * F.col("price") * F.lit(0.5).cast("decimal(2,1)")
    grouped = joined.groupBy("name").agg(F.sum(adult).alias("_a"), F.sum(child).alias("_c"))
    return grouped.select(
        "name", F.col("_a").cast("decimal(38,2)").alias("adult_revenue"),
        F.col("_c").cast("decimal(38,2)").alias("child_revenue"),
        (F.col("_a") + F.col("_c")).cast("decimal(38,2)").alias("total_revenue"))


TRIP_REVENUE_SQL = "WITH " + VALID_BOOKINGS_CTE + """
SELECT t.name, CAST(sum(b.adults * t.price) AS DECIMAL(38,2)) AS adult_revenue,
       CAST(sum(coalesce(b.children, 0) * t.price * 0.5) AS DECIMAL(38,2)) AS child_revenue,
       CAST(sum(b.adults * t.price) + sum(coalesce(b.children, 0) * t.price * 0.5) AS DECIMAL(38,2))
         AS total_revenue
FROM valid_bookings b JOIN trips t USING (trip_id)
WHERE t.code ILIKE 'T00%'
GROUP BY t.name
"""


def price_history_rows(t: Tables) -> DataFrame:
    """Valid price requests applied one after another per trip, each with the
    price just before it (the trip's stored price for the first).

    The previous request per trip comes from ``previous_value``, which cuts
    a trip with very many requests into slices instead of ordering all of
    them in one task.
    """
    requests = (valid_price_requests(t).join(t.trips.select("trip_id", "price"), "trip_id")
                .select("update_id", "trip_id", "requested_at", "new_price", "price"))
    with_prev = previous_value(requests, "trip_id", ["requested_at", "update_id"],
                               "new_price", "_prev")
    return with_prev.select(
        "update_id", "trip_id", "requested_at", F.to_date("requested_at").alias("changed"),
        F.coalesce("_prev", "price").alias("old_price"), "new_price")


def trip_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every applied trip price change with old and new price, also when the
    price did not change."""
    return price_history_rows(Tables(spark, tables_dir)).drop("requested_at")


TRIP_PRICE_HISTORY_SQL = "WITH " + PRICE_HISTORY_CTE + """
SELECT update_id, trip_id, changed, old_price, new_price FROM price_history
"""


def latest_requests(t: Tables) -> DataFrame:
    """Per trip, the winning valid request: latest requested_at, then larger update_id."""
    return pick_per_key(valid_price_requests(t), ["trip_id"], ["requested_at", "update_id"],
                        ["update_id", "requested_at", "new_price"])


def trip_price_merge(spark: SparkSession, tables_dir: str,
                     output_dir: str | None = None) -> DataFrame:
    """Apply requested price changes: each trip's latest valid request sets
    its price; trips without one keep theirs. Invalid requests are
    quarantined. The history of applied requests (``trip_price_history`` in
    ``output_dir``) gets those that earlier runs have not added yet."""
    t = Tables(spark, tables_dir)
    sink = TableSink(spark, "trip_price_merge", output_dir)
    trips_known = t.trips.select("trip_id", F.lit(True).alias("_t"))
    checked = t.price_updates.join(trips_known, "trip_id", "left")
    reason = (F.when(F.col("_t").isNull(), "unknown trip")
               .when(F.col("new_price").isNull(), "missing price")
               .when(F.col("new_price") <= 0, "price not positive"))
    quarantine = checked.where(reason.isNotNull()).select(*t.price_updates.columns,
                                                          reason.alias("reason"))
    winners = latest_requests(t)
    merged = t.trips.join(winners, "trip_id", "left").select(
        "trip_id", F.col("price").alias("old_price"),
        F.coalesce("new_price", "price").alias("new_price"), "update_id",
        F.col("requested_at").alias("changed_at"))
    new_trips = (t.trips.join(winners.select("trip_id", "new_price"), "trip_id", "left")
                 .withColumn("price", F.coalesce("new_price", "price")).drop("new_price"))
    written = sink.write_all({"request_quarantine": quarantine, "price_merge": merged, "trips": new_trips})
    stored = StoredTables(spark, output_dir or sink.root)
    history = price_history_rows(t).drop("requested_at")
    stored.append({"trip_price_history": append_new(stored.read("trip_price_history", history.schema), history,
                                                    ["update_id"])})
    return written["price_merge"]


TRIP_PRICE_MERGE_SQL = """
WITH valid AS (
  SELECT * FROM price_updates
  WHERE new_price IS NOT NULL AND new_price > 0 AND trip_id IN (SELECT trip_id FROM trips)),
winners AS (
  SELECT trip_id, arg_max(update_id, (requested_at, update_id)) AS update_id,
         arg_max(new_price, (requested_at, update_id)) AS new_price,
         max(requested_at) AS changed_at
  FROM valid GROUP BY trip_id)
SELECT t.trip_id, t.price AS old_price, coalesce(w.new_price, t.price) AS new_price,
       w.update_id, w.changed_at
FROM trips t LEFT JOIN winners w USING (trip_id)
"""


def trip_price_history_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each logged price change beside the trip's code, name, departure and
    price after all changes."""
    t = Tables(spark, tables_dir)
    current = latest_requests(t).select("trip_id", F.col("new_price").alias("current_price"))
    trips = t.trips.select("trip_id", "code", "name", "departs")
    return (price_history_rows(t).join(trips, "trip_id").join(current, "trip_id")
            .select("update_id", "trip_id", "code", "name", "departs", "current_price",
                    "changed", "old_price", "new_price"))


TRIP_PRICE_HISTORY_REPORT_SQL = "WITH " + PRICE_HISTORY_CTE + """
SELECT h.update_id, h.trip_id, t.code, t.name, t.departs, h.current_price, h.changed,
       h.old_price, h.new_price
FROM price_history h JOIN trips t USING (trip_id)
"""


def busy_trip_discount(spark: SparkSession, tables_dir: str, min_bookings: int = 3,
                       factor: str = "0.9", now: dt.datetime = NOW,
                       output_dir: str | None = None) -> DataFrame:
    """Cut the price of trips with more than ``min_bookings`` bookings by
    10 percent and add every touched trip's old and new price to the history
    (``trip_price_history`` in ``output_dir``, which all runs share)."""
    t = Tables(spark, tables_dir)
    sink = TableSink(spark, "busy_trip_discount", output_dir)
    busy = (valid_bookings(t).groupBy("trip_id").agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > min_bookings).select("trip_id", F.lit(True).alias("touched")))
    rows = t.trips.join(busy, "trip_id", "left").select(
        "trip_id", F.col("price").alias("old_price"),
        F.when(F.col("touched"), round_to_scale(F.col("price") * F.lit(factor).cast("decimal(3,2)"), 2))
         .otherwise(F.col("price")).alias("new_price"),
        F.coalesce("touched", F.lit(False)).alias("touched"))
    rows = sink.write("price_changes", rows)  # bookings are read for this table alone
    new_trips = (t.trips.join(rows.select("trip_id", "new_price"), "trip_id")
                 .withColumn("price", F.col("new_price")).drop("new_price"))
    history = rows.where("touched").select(
        F.lit(None).cast("bigint").alias("update_id"), "trip_id", F.lit(now.date()).alias("changed"),
        "old_price", "new_price")
    sink.write("trips", new_trips)
    StoredTables(spark, output_dir or sink.root).append({"trip_price_history": history})
    return rows


BUSY_TRIP_DISCOUNT_SQL = "WITH " + VALID_BOOKINGS_CTE + """,
busy AS (SELECT trip_id FROM valid_bookings GROUP BY trip_id HAVING count(*) > 3)
SELECT t.trip_id, t.price AS old_price,
       CASE WHEN b.trip_id IS NOT NULL THEN CAST(round(t.price * 0.9, 2) AS DECIMAL(18,2))
            ELSE t.price END AS new_price,
       b.trip_id IS NOT NULL AS touched
FROM trips t LEFT JOIN busy b USING (trip_id)
"""


def unbooked_trip_prune(spark: SparkSession, tables_dir: str,
                        output_dir: str | None = None) -> DataFrame:
    """Delete trips that have no booking row at all."""
    t = Tables(spark, tables_dir)
    kept = t.trips.join(t.bookings.select("trip_id").distinct(), "trip_id", "left_semi")
    written = TableSink(spark, "unbooked_trip_prune", output_dir).write("trips", kept)
    return written.select("trip_id", "code")


UNBOOKED_TRIP_PRUNE_SQL = """
SELECT trip_id, code FROM trips WHERE trip_id IN (SELECT trip_id FROM bookings)
"""


def trip_booking_lead_time(spark: SparkSession, tables_dir: str, short_days: int = 14) -> DataFrame:
    """How far ahead trips are booked: per trip with valid bookings, the
    count, shortest, longest and average days from booking to departure,
    and how many were booked less than ``short_days`` ahead."""
    t = Tables(spark, tables_dir)
    lead = F.datediff(F.col("departs"), F.to_date("booked_at"))
    rows = (valid_bookings(t).join(t.trips.select("trip_id", "departs"), "trip_id")
            .select("trip_id", lead.alias("_lead")))
    return (rows.groupBy("trip_id")
            .agg(F.count(F.lit(1)).alias("booking_count"),
                 F.min("_lead").alias("min_lead_days"), F.max("_lead").alias("max_lead_days"),
                 F.round(F.avg("_lead"), 2).alias("avg_lead_days"),
                 F.count_if(F.col("_lead") < short_days).alias("short_notice")))


TRIP_BOOKING_LEAD_TIME_SQL = "WITH " + VALID_BOOKINGS_CTE + """,
leads AS (
  SELECT b.trip_id, datediff('day', CAST(b.booked_at AS DATE), t.departs) AS lead
  FROM valid_bookings b JOIN trips t USING (trip_id))
SELECT trip_id, count(*) AS booking_count, CAST(min(lead) AS INTEGER) AS min_lead_days,
       CAST(max(lead) AS INTEGER) AS max_lead_days, round(avg(lead), 2) AS avg_lead_days,
       count(*) FILTER (WHERE lead < 14) AS short_notice
FROM leads GROUP BY trip_id
"""


def booking_record_insert(spark: SparkSession, tables_dir: str, trip_id: int = 3, person_id: int | None = None,
                          adults: int = 2, children: int | None = 1, now: dt.datetime = NOW,
                          output_dir: str | None = None) -> DataFrame:
    """Record one booking, or nothing if the person already booked that trip or either is unknown.

    By default for the person with the smallest id who has not booked the trip. Bookings are kept in
    ``output_dir``, by default in one folder for all runs on the same ``tables_dir``, and count as existing
    from then on.
    """
    t = Tables(spark, tables_dir)
    stored = StoredTables.beside(spark, tables_dir, output_dir)
    row = spark.range(1).select(
        F.lit(person_id).cast("bigint").alias("person_id"), F.lit(trip_id).cast("bigint").alias("trip_id"),
        ntz_literal(now).alias("booked_at"), F.lit(adults).cast("int").alias("adults"),
        F.lit(children).cast("int").alias("children"))
    if t.trips.where(F.col("trip_id") == trip_id).isEmpty():
        return row.limit(0)
    keys = t.bookings.select("person_id", "trip_id")
    booked = keys.unionByName(stored.read("bookings", keys.schema)).where(F.col("trip_id") == trip_id)
    if person_id is None:
        person_id = t.persons.join(booked, "person_id", "left_anti").agg(F.min("person_id")).first()[0]
        row = row.withColumn("person_id", F.lit(person_id).cast("bigint"))
    known = not t.persons.where(F.col("person_id") == F.lit(person_id)).isEmpty()
    if not known or not booked.where(F.col("person_id") == person_id).isEmpty():
        return row.limit(0)
    return stored.append({"bookings": row})["bookings"]


BOOKING_RECORD_INSERT_SQL = """
SELECT min(person_id) AS person_id, CAST(3 AS BIGINT) AS trip_id, TIMESTAMP '2018-07-05 12:00:00' AS booked_at,
       2 AS adults, 1 AS children
FROM persons WHERE person_id NOT IN (SELECT person_id FROM bookings WHERE trip_id = 3)
  AND EXISTS (SELECT 1 FROM trips WHERE trip_id = 3)
HAVING min(person_id) IS NOT NULL
"""


def booking_invoice_build(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Invoice every booking at the price in force when it was booked, children at half price.

    Bookings and price requests of a trip are put in one order of time, in which each booking takes the last
    price before it. So no booking meets all requests of its trip, and busy trips are spread over several tasks.
    """
    t = Tables(spark, tables_dir)
    requests = valid_price_requests(t).select(
        "trip_id", F.col("requested_at").alias("at"), F.lit(0).alias("booking"), F.col("update_id").alias("id"), "new_price")
    bookings = valid_bookings(t).select(
        "trip_id", F.col("booked_at").alias("at"), F.lit(1).alias("booking"), F.col("person_id").alias("id"),
        "adults", "children")
    both = requests.unionByName(bookings, allowMissingColumns=True)
    priced = latest_value(both, "trip_id", ["at", "booking", "id"], "new_price", "asked").where("booking = 1")
    price = F.coalesce("asked", "price")
    half = F.coalesce("children", F.lit(0)) * price * F.lit(0.5).cast("decimal(2,1)")
    rows = priced.join(t.trips.select("trip_id", "price"), "trip_id").select(
        F.col("id").alias("person_id"), "trip_id", F.col("at").alias("booked_at"), price.alias("price"),
        (F.col("adults") * price).cast("decimal(38,2)").alias("adult_amount"),
        F.round(half, 2).cast("decimal(38,2)").alias("child_amount"))
    rows = rows.withColumn("amount", (F.col("adult_amount") + F.col("child_amount")).cast("decimal(38,2)"))
    return TableSink(spark, "booking_invoice_build", output_dir).write("invoices", rows)


BOOKING_INVOICE_BUILD_SQL = "WITH " + VALID_BOOKINGS_CTE + """,
priced AS (
  SELECT b.*, coalesce((SELECT arg_max(u.new_price, (u.requested_at, u.update_id)) FROM price_updates u
                        WHERE u.trip_id = b.trip_id AND u.new_price > 0 AND u.requested_at <= b.booked_at), t.price) AS price
  FROM valid_bookings b JOIN trips t USING (trip_id)),
parts AS (
  SELECT person_id, trip_id, booked_at, price, CAST(adults * price AS DECIMAL(38,2)) AS adult_amount,
         CAST(round(coalesce(children, 0) * price * 0.5, 2) AS DECIMAL(38,2)) AS child_amount FROM priced)
SELECT *, adult_amount + child_amount AS amount FROM parts
"""

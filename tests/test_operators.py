"""Generic operators on small hand-built tables, checked against brute force."""

import random
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerloom.operators.changes import append_new, delete_where, survivors, update_where
from ledgerloom.operators.checks import clashes, key_violations, null_counts, orphans, over_length
from ledgerloom.operators.dedup import pick_per_key
from ledgerloom.operators.graph import connected_components
from ledgerloom.operators.keys import assign_dense_keys
from ledgerloom.operators.snapshot import apply_diff, diff_states
from ledgerloom.plans.catalog import upsert_latest


def test_update_and_delete_leave_null_predicates_alone(spark):
    df = spark.createDataFrame([(1, "a", 10), (2, None, 20), (3, "b", 30)], "id int, c string, v int")
    updated = update_where(df, F.col("c") == "a", {"v": F.lit(99)})
    assert sorted(r["v"] for r in updated.collect()) == [20, 30, 99]
    kept = delete_where(df, F.col("c") == "a")
    assert sorted(r["id"] for r in kept.collect()) == [2, 3]
    assert delete_where(df).count() == 0


def test_survivors_keep_null_references(spark):
    child = spark.createDataFrame([(1, 10), (2, None), (3, 11)], "id int, parent int")
    doomed = spark.createDataFrame([(10,)], "parent int")
    assert sorted(r["id"] for r in survivors(child, ["parent"], doomed, ["parent"]).collect()) == [2, 3]


def test_pick_per_key_orders_with_nulls_lowest(spark):
    df = spark.createDataFrame(
        [(1, 5, None), (1, 5, Decimal("2.00")), (1, 3, Decimal("9.00")), (2, 1, None)],
        "k int, t int, q decimal(18,2)")
    got = {r["k"]: (r["t"], r["q"]) for r in
           pick_per_key(df, ["k"], [F.col("t"), F.col("q")], ["t", "q"]).collect()}
    assert got == {1: (5, Decimal("2.00")), 2: (1, None)}


def test_append_new_is_idempotent(spark):
    target = spark.createDataFrame([(1, "x")], "k int, v string")
    batch = spark.createDataFrame([(1, "y"), (2, "z"), (2, "z")], "k int, v string")
    new = append_new(target, batch, ["k"])
    assert [r["k"] for r in new.collect()] == [2]
    assert append_new(target.unionByName(new), batch, ["k"]).count() == 0


def test_checks_on_small_table(spark):
    df = spark.createDataFrame([(1, "abc  ", None), (1, "abcdef", "x"), (None, None, "y")],
                               "id int, s string, t string")
    nulls = {r["column_name"]: r["null_count"] for r in null_counts(df, "t1", ["s", "t"]).collect()}
    assert nulls == {"s": 1, "t": 1}
    over = {r["column_name"]: (r["over_count"], r["max_length"]) for r in
            over_length(df, "t1", {"s": 3}).collect()}
    assert over == {"s": (1, 6)}
    keys = {r["key_text"]: r["row_count"] for r in key_violations(df, "t1", ["id"]).collect()}
    assert keys == {"1": 2, "NULL": 1}


def test_clashes_group_nulls_and_case(spark):
    # made-up addresses
    df = spark.createDataFrame([(1, "A@x "), (2, "a@x"), (3, None), (4, None), (5, "b@x")],
                               "id int, e string")
    got = {r["id"]: r["clash_size"] for r in
           clashes(df, "id", "e", F.lower(F.rtrim("e")), "k").collect()}
    assert got == {1: 2, 2: 2, 3: 2, 4: 2}


def test_orphans_skip_null_keys(spark):
    child = spark.createDataFrame([(1,), (7,), (7,), (None,)], "p bigint")
    parent = spark.createDataFrame([(1,)], "p bigint")
    got = [(r["missing_key"], r["child_rows"]) for r in orphans(child, "p", parent, "p", "c.p").collect()]
    assert got == [(7, 2)]


def test_dense_keys_do_not_depend_on_partitioning(spark):
    rows = [(i, random.Random(i).randint(0, 50)) for i in range(500)]
    df = spark.createDataFrame(rows, "id int, t int")
    want = {i: n + 101 for n, (i, _) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    for parts in (1, 7):
        got = assign_dense_keys(df.repartition(parts), ["t", "id"], "seq", after=100, partitions=5)
        assert {r["id"]: r["seq"] for r in got.collect()} == want


def _brute_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e}
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_connected_components_match_union_find(spark):
    rng = random.Random(3)
    # a long chain, a star, self loops and random extra links
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, j) for j in range(101, 130)]
    edges += [(200, 200), (300, 301)] + [(rng.randint(0, 400), rng.randint(0, 400)) for _ in range(30)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert got == _brute_components(edges)


def test_components_of_a_long_shuffled_chain(spark):
    ids = list(range(1500))
    random.Random(5).shuffle(ids)
    df = spark.createDataFrame(list(zip(ids, ids[1:])), "src long, dst long")
    got = connected_components(df).collect()
    assert len(got) == 1500 and {r["component"] for r in got} == {0}


def test_diff_round_trip(spark):
    base = spark.createDataFrame([(1, 10), (2, None), (3, 30), (4, 40)], "k int, v int")
    cur = spark.createDataFrame([(1, 10), (2, None), (3, 31), (5, 50)], "k int, v int")
    diff = diff_states(base, cur, ["k"], "v")
    assert {r["k"]: r["op"] for r in diff.collect()} == {3: "update", 4: "delete", 5: "insert"}
    rebuilt = apply_diff(base, diff, ["k"], "v")
    assert sorted(map(tuple, rebuilt.collect()), key=str) == sorted(map(tuple, cur.collect()), key=str)


def test_upsert_order_and_batching_do_not_matter(spark):
    import datetime as dt
    schema = ("product_id bigint, code string, name string, category string, variety string, "
              "list_price decimal(18,2), listed_at timestamp_ntz")
    t0 = dt.datetime(2015, 1, 1)
    rows = [(1, "A1", "x", None, None, Decimal("1.00"), t0),
            (2, " a1", "y", None, None, Decimal("2.00"), t0),
            (3, "B", "z", None, None, None, t0 + dt.timedelta(days=1)),
            (4, "b ", "w", None, None, None, t0)]
    whole = upsert_latest(None, spark.createDataFrame(rows, schema))
    parts = upsert_latest(upsert_latest(None, spark.createDataFrame(rows[2:], schema)),
                          spark.createDataFrame(rows[:2], schema))
    again = upsert_latest(whole, spark.createDataFrame(rows, schema))
    key = lambda df: sorted(map(tuple, df.collect()), key=str)
    assert key(whole) == key(parts) == key(again)
    assert {r["code_key"]: r["product_id"] for r in whole.collect()} == {"a1": 2, "b": 3}


def test_previous_value_splits_a_hot_key(spark):
    from ledgerloom.operators.sequence import previous_value
    rng = random.Random(5)
    # key 1 holds most rows, so it spans several range partitions
    rows = [(1 if i % 10 else rng.randint(2, 6), rng.randint(0, 10_000), i, rng.randint(0, 99))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "k int, t int, id int, v int")
    got = {r["id"]: r["prev"] for r in
           previous_value(df, "k", ["t", "id"], "v", "prev", partitions=6).collect()}
    want, last = {}, {}
    for k, t, i, v in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        want[i] = last.get(k)
        last[k] = v
    assert got == want


def test_dense_keys_keep_columns_with_any_name(spark):
    names = ["_mid", "_part", "_POS", "_offset", "__mid"]
    df = spark.createDataFrame([(i, i, i, i, i) for i in range(20)], ", ".join(f"{n} long" for n in names))
    got = assign_dense_keys(df, ["_mid"], "seq", partitions=3)
    assert got.columns == [*names, "seq"]
    assert sorted(tuple(r) for r in got.collect()) == [(i,) * 5 + (i + 1,) for i in range(20)]

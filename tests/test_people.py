"""Merging persons, masking personal data and following money, on the regular
sample and on the one with odd rows."""

import datetime as dt
import os
import tempfile

import pytest

from ledgerloom.operators.trace import earliest_arrivals
from ledgerloom.plans import people
from ledgerloom.sources import Tables


def traced(rows, start):
    """One pass in order of time: (node, at, id, sender, steps)."""
    found = {}
    for id_, at, sender, receiver in sorted(rows, key=lambda r: (r[1], r[0])):
        if sender != start and (sender not in found or found[sender][1] >= at):
            continue
        if receiver != start and receiver != sender and receiver not in found:
            found[receiver] = (receiver, at, id_, sender, 1 if sender == start else found[sender][4] + 1)
    return sorted(found.values())


def test_trace_follows_time(spark):
    day = [dt.datetime(2018, 1, d) for d in range(1, 30)]
    rows = [(1, day[5], 1, 2), (2, day[5], 2, 3), (3, day[6], 2, 4), (4, day[4], 4, 5), (5, day[7], 4, 5),
            (6, day[7], 2, 5), (7, day[8], 5, 1), (8, day[9], 6, 7), (9, day[9], 5, 5),
            # 10 is first found late in one step, then earlier over 2 and 4
            (10, day[20], 1, 10), (11, day[8], 4, 10), (12, day[21], 10, 11), (13, day[9], 10, 12)]
    rows += [(100 + i, day[10] + dt.timedelta(hours=i), 12 + i, 13 + i) for i in range(12)]  # a long chain
    df = spark.createDataFrame(rows, "id long, at timestamp_ntz, sender long, receiver long")
    got = sorted(tuple(r) for r in earliest_arrivals(df, 1).collect())
    assert got == traced(rows, 1) and max(r[4] for r in got) == 16
    assert earliest_arrivals(df, 999).count() == 0


def test_merging_again_changes_nothing(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="ledgerloom-merge-")
    first = sorted(map(tuple, people.duplicate_person_merge(spark, odd_dir, output_dir=out).collect()), key=lambda r: r[0])
    (run,) = os.listdir(os.path.join(out, "duplicate_person_merge"))
    run = os.path.join(out, "duplicate_person_merge", run)
    merged = dict(map(tuple, spark.read.parquet(os.path.join(run, "merged_ids")).collect()))
    assert merged and sum(r[1] - 1 for r in first) == len(merged)
    used = spark.read.parquet(os.path.join(run, "transfers")).selectExpr("explode(array(sender_id, receiver_id))")
    assert not {r[0] for r in used.collect()} & set(merged)
    again = tempfile.mkdtemp(prefix="ledgerloom-merged-")
    for name in ("persons", "accounts", "order_headers", "transfers", "bookings"):
        spark.read.parquet(os.path.join(run, name)).write.parquet(os.path.join(again, f"{name}.parquet"))
    second = people.duplicate_person_merge(spark, again, output_dir=tempfile.mkdtemp(prefix="ledgerloom-merge-"))
    assert sorted((r[0], 1, *r[2:]) for r in first) == sorted(map(tuple, second.collect()), key=lambda r: r[0])


def _masked(spark, folder, secret):
    out = tempfile.mkdtemp(prefix="ledgerloom-mask-")
    people.masked_test_copy(spark, folder, secret, output_dir=out)
    (run,) = os.listdir(os.path.join(out, "masked_test_copy"))
    return lambda name: spark.read.parquet(os.path.join(out, "masked_test_copy", run, name))


MASKED = {"persons": ["first_name", "last_name", "email", "phone", "address"], "accounts": ["number"],
          "payments": ["payee", "payee_account", "payee_address"], "transfers": []}
CHANGED = {"notes", "extension", "purpose", "born"}


@pytest.mark.parametrize("sample", ["sf_dir", "odd_dir"])
def test_masking_keeps_what_is_equal(spark, request, sample):
    t = Tables(spark, request.getfixturevalue(sample))
    copy = _masked(spark, t.tables_dir, "made up for this test")
    numbers = {}
    for name, columns in MASKED.items():
        old, new = getattr(t, name), copy(name)
        kept = [c for c in old.columns if c not in columns and c not in CHANGED]
        assert old.select(kept).exceptAll(new.select(kept)).isEmpty() and old.count() == new.count()
        key = old.columns[0]
        for c in columns:
            pairs = old.select(key, c).distinct().join(new.select(key, new[c].alias("mask")).distinct(), key)
            masks = numbers if c in ("number", "payee_account") else {}
            if old.select(key).distinct().count() < old.select(key, c).distinct().count():
                continue  # repeated keys with different values cannot be paired here
            for _, value, mask in pairs.collect():
                assert (value is None) == (mask is None)
                if value is not None:
                    value = value.strip(" ").lower()
                    assert value != mask.strip(" ").lower()
                    value = value.replace("-", "") if masks is numbers else value
                    assert masks.setdefault(value, mask) == mask
            assert len(set(masks.values())) == len(masks) > 0
    assert copy("persons").where("notes is not null or extension is not null or born <> trunc(born, 'year')").isEmpty()
    assert copy("payments").where("purpose is not null").isEmpty()


def test_masks_depend_on_the_secret(spark, odd_dir):
    names = [{tuple(r) for r in _masked(spark, odd_dir, s)("persons").select("person_id", "first_name")
              .where("first_name is not null").collect()} for s in ("one", "one", "two", None)]
    assert names[0] == names[1] and not names[0] & names[2] and not names[0] & names[3]

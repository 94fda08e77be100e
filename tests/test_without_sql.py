"""Jobs whose result SQL cannot state exactly, checked against brute force
computed by DuckDB or Python over the same rows."""

import math

import pytest

from ledgerloom.plans import analytics, purchases
from ledgerloom.sources import Tables
from test_operators import _brute_components


@pytest.fixture(params=["sf0.01", "odd"])
def sample(request, sf_dir, duck, odd_dir, duck_odd):
    return (sf_dir, duck) if request.param == "sf0.01" else (odd_dir, duck_odd)


def test_approx_distinct_payees_within_bounds(spark, sample):
    sf_dir, duck = sample
    exact = dict(duck.execute(
        "SELECT account_id, count(DISTINCT payee_account) FROM payments "
        "WHERE account_id IS NOT NULL GROUP BY 1").fetchall())
    got = {r["account_id"]: r["estimate"] for r in analytics.approx_distinct_payees(spark, sf_dir).collect()}
    assert set(got) == set(exact)
    within = sum(abs(got[a] - c) <= max(2, 0.1 * c) for a, c in exact.items())
    assert within >= 0.99 * len(exact)
    assert min(got.values()) >= 1


def test_payment_quantiles_rank_bounds(spark, sample):
    sf_dir, duck = sample
    amounts = {}
    for month, amount in duck.execute(
            "SELECT CAST(date_trunc('month', paid_at) AS DATE), CAST(amount AS DOUBLE) "
            "FROM (SELECT DISTINCT * FROM payments)").fetchall():
        amounts.setdefault(month, []).append(amount)
    got = analytics.payment_amount_quantiles(spark, sf_dir).collect()
    assert {r["month"] for r in got} == set(amounts)
    for r in got:
        values = sorted(amounts[r["month"]])
        n = len(values)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, x in enumerate(values) if math.isclose(x, v, abs_tol=1e-9)]
            assert ranks, f"{v} is not an amount of {r['month']}"
            assert min(abs(rk - q * n) for rk in ranks) <= 0.01 * n + 1


def test_person_duplicates_match_union_find(spark, odd_dir, duck_odd):
    rows = duck_odd.execute("""
        SELECT person_id, lower(trim(email)), regexp_replace(phone, '[^0-9]', '', 'g') FROM persons
    """).fetchall()
    edges, first_by_key = [], {}
    for pid, email, phone in rows:
        for key in (("e", email), ("p", phone)):
            if key[1]:
                if key in first_by_key:
                    edges.append((first_by_key[key], pid))
                else:
                    first_by_key[key] = pid
    want = _brute_components(edges)
    got = {r["person_id"]: r["master_id"] for r in
           analytics.person_duplicate_resolution(spark, odd_dir).collect()}
    assert got == {p: m for p, m in want.items()}
    assert len(got) > 0


def test_purchase_batch_is_bounded_subset(spark, sf_dir):
    candidates = {tuple(r) for r in purchases.new_purchases(Tables(spark, sf_dir)).collect()}
    batch = [tuple(r) for r in purchases.purchase_batch_limited(spark, sf_dir).collect()]
    assert len(batch) == min(100, len(candidates)) and len(set(batch)) == len(batch)
    assert set(batch) <= candidates


def test_purchase_rerun_appends_nothing(spark, sf_dir):
    from ledgerloom.operators.changes import append_new
    from ledgerloom.plans.common import purchases as all_purchases
    t = Tables(spark, sf_dir)
    appended = purchases.purchase_incremental_load(spark, sf_dir)
    loaded = all_purchases(t).where("day < DATE'2017-01-01'").unionByName(appended)
    assert append_new(loaded, all_purchases(t), purchases.PURCHASE_KEY).count() == 0
    assert appended.where("day < DATE'2017-01-01'").count() == 0

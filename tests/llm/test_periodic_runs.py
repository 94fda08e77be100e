"""Runs of repeated words against a search over all periods, on small invented sequences."""

import hashlib
import random

import numpy as np

from ledgerloom.llm.periodic_runs import lyndon_lengths, run_report, runs_of, text_runs


def plain_lyndon(s):
    def is_lyndon(w):
        return all(w < w[k:] for k in range(1, len(w)))

    return [max(j - i for j in range(i + 1, len(s) + 1) if is_lyndon(s[i:j])) for i in range(len(s))]


def plain_runs(s, min_length):
    """Extend every agreement at every distance; the smallest period of a stretch names it."""
    found = {}
    for p in range(1, len(s) // 2 + 1):
        i = 0
        while i + p < len(s):
            j = i
            while j + p < len(s) and s[j] == s[j + p]:
                j += 1
            if j + p - i >= max(2 * p, min_length):
                found.setdefault((i, j + p - i), p)
            i = j + 1
    return sorted((start, length, p) for (start, length), p in found.items())


def sequences(count, longest, seed):
    rng = random.Random(seed)
    for _ in range(count):
        s = [rng.randrange(rng.choice([1, 2, 3, 6])) for _ in range(rng.randrange(longest))]
        if s and rng.random() < 0.5:
            a, p = rng.randrange(len(s)), rng.randint(1, 9)
            s = s[:a] + ((s[a:a + p]) * len(s))[:rng.randrange(longest)]
        yield s


def test_lyndon_lengths():
    for s in sequences(400, 25, 1):
        ranks = np.unique(np.array(s, dtype=int), return_inverse=True)[1]
        assert lyndon_lengths(ranks).tolist() == plain_lyndon(ranks.tolist())


def test_runs_equal_search_over_all_periods():
    for s in sequences(1500, 60, 2):
        assert sorted(runs_of(np.array(s, dtype=int), 2)) == plain_runs(s, 2)
        assert sorted(text_runs(" ".join(map(str, s)).encode())[0]) == plain_runs(s, 12)


def test_long_texts_take_no_quadratic_time():
    for words in (["x"] * 200_000, ["x", "y"] * 100_000, [str(i % 70_000) for i in range(200_000)]):
        runs, rest = text_runs(" ".join(words).encode())
        assert len(runs) == 1 and runs[0][:2] == (0, 200_000)
        assert len(rest.split()) == runs[0][2]


def test_report_on_odd_rows(spark):
    chant = "we sing " * 8
    texts = [None, "", " \t\n", "one", f"first {chant}then rest", f"first {chant}then rest",
             "a b c d e f " * 2 + "x y z " * 5, "é ü " * 12]
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    rows = {r["doc_id"]: r for r in run_report(docs).collect()}
    assert len(rows) == len(texts)
    empty = hashlib.sha256(b"").hexdigest()
    for i in range(4):
        assert rows[i]["n_runs"] == 0 and rows[i]["start"] is None and rows[i]["runs_sha256"] == empty
    assert rows[0]["collapsed_sha256"] == rows[2]["collapsed_sha256"] == empty
    for i in (4, 5):
        r = rows[i]
        assert (r["n_runs"], r["start"], r["length"], r["period"], r["exponent_milli"]) == (1, 1, 16, 2, 8000)
        assert r["runs_sha256"] == hashlib.sha256(b"1,16,2\n").hexdigest()
        assert r["collapsed_sha256"] == hashlib.sha256(b"first we sing then rest").hexdigest()
    assert (rows[6]["n_runs"], rows[6]["start"], rows[6]["length"]) == (2, 12, 15)
    assert (rows[7]["length"], rows[7]["period"]) == (12, 1)  # a no-break space is part of a word
    assert run_report(docs.limit(0)).count() == 0

"""Find passages that repeat back to back within a text, and collapse them.

A run is a longest stretch of words in which every word equals the one
``period`` places before it. Each run holds a Lyndon word as long as its
period: one smaller than all its proper suffixes, with words ordered either way
round. So the longest Lyndon word at every place, under both orders, names all
periods worth trying. They come from the first phase of Baier's suffix sorter,
which groups suffixes by exactly these words. Each is then extended in both
directions as far as the words at that distance agree.

A run of 12 words or more repeats a group of six words, so only stretches made of
repeated groups are examined; ordinary prose is passed over quickly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MIN_LENGTH = 12

RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
FOUND = T.StructType([T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType())])


def lyndon_lengths(symbols: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word that starts at each place of ``symbols`` (0, 1, 2, ...).

    Places begin in groups by symbol. The highest group left is final: its word
    is the longest one at its places. Each of them then lengthens the word of the nearest
    unfinished place to its left, which moves up into a group of its own kind.
    """
    n = len(symbols)
    group = symbols.tolist()
    groups = max(group, default=-1) + 1
    members: list[list[int]] = [[] for _ in range(groups)]
    for place, g in enumerate(group):
        members[g].append(place)
    lower, upper = list(range(-1, groups - 1)), list(range(1, groups + 1))
    length = [1] * n
    # left[k + 1] leads towards the nearest unfinished place up to k; 0 means there is none
    left = list(range(n + 1))
    g = groups - 1
    while g >= 0:
        final = [place for place in members[g] if group[place] == g]
        members[g] = []
        for place in final:
            left[place + 1] = place
        copies: dict[int, int] = {}
        for place in final:
            root = place
            while left[root] != root:
                left[root] = root = left[left[root]]
            if root:
                copies[root - 1] = copies.get(root - 1, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for place, count in copies.items():
            moved.setdefault((count, group[place]), []).append(place)
            length[place] += count * length[final[0]]
        # each new group goes right above the old one, so more copies end up higher
        for count, old in sorted(moved, reverse=True) if len(moved) > 1 else moved:
            new = len(members)
            members.append(moved[count, old])
            for place in moved[count, old]:
                group[place] = new
            lower.append(old)
            upper.append(upper[old])
            if upper[old] < len(lower) - 1:
                lower[upper[old]] = new
            upper[old] = new
        g = lower[g]
    return np.array(length, dtype=np.int64)


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading items of ``a`` and ``b`` agree."""
    at, step, end = 0, 64, min(len(a), len(b))
    while at < end:
        differ = a[at:min(at + step, end)] != b[at:min(at + step, end)]
        first = int(differ.argmax())
        if differ[first]:
            return at + first
        at, step = at + step, step * 4
    return end


def runs_of(symbols: np.ndarray, min_length: int = MIN_LENGTH) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of at least ``min_length`` symbols and two periods."""
    n = len(symbols)
    _, up = np.unique(symbols, return_inverse=True)
    places = np.arange(n)
    tries = []
    for ranks in (up, up.max(initial=0) - up):
        period = lyndon_lengths(ranks)
        inside = np.flatnonzero(places + period < n)
        inside = inside[up[inside] == up[inside + period[inside]]]
        tries.append(period[inside] * n + inside)
    tries = np.unique(np.concatenate(tries))
    found, at = [], 0
    while at < len(tries):
        period, place = divmod(int(tries[at]), n)
        end = place + period + _agreeing(up[place:], up[place + period:])
        start = place - _agreeing(up[:place][::-1], up[:place + period][::-1])
        if end - start >= max(2 * period, min_length):
            found.append((start, end - start, period))
        # places from here up to where the agreement ends would give the same stretch
        at = int(np.searchsorted(tries, period * n + end - period))
    return found


def repetitive_stretches(symbols: np.ndarray, min_length: int = MIN_LENGTH) -> list[tuple[int, int]]:
    """(start, end) of the stretches in which runs can lie: those covered by groups of
    ``min_length / 2`` symbols that occur more than once."""
    size = -(-min_length // 2)
    n = len(symbols) - size + 1
    if n < 2:
        return []
    mixed = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + symbols[k:k + n].astype(np.uint64)
        mixed ^= mixed >> np.uint64(29)
    order = np.argsort(mixed, kind="stable")
    same = mixed[order[1:]] == mixed[order[:-1]]
    if not same.any():
        return []
    edge = np.zeros(len(symbols) + 1, dtype=np.int64)
    repeated = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    edge[repeated] += 1
    edge[repeated + size] -= 1
    covered = np.concatenate([[False], np.cumsum(edge[:-1]) > 0, [False]])
    starts, ends = np.flatnonzero(covered[1:] > covered[:-1]), np.flatnonzero(covered[1:] < covered[:-1])
    return [(int(a), int(b)) for a, b in zip(starts, ends) if b - a >= min_length]


def text_runs(text: bytes, min_length: int = MIN_LENGTH) -> tuple[list[tuple[int, int, int]], bytes]:
    """Runs of the words of an UTF-8 text, by start, then period, and the text without repeats.

    Of each run only the first period stays; kept words are joined by one blank.
    """
    words = text.split()  # bytes part at blank and tab to carriage return only
    numbers: dict[bytes, int] = {}
    symbols = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), dtype=np.int64, count=len(words))
    runs = sorted((a + start, length, period) for a, b in repetitive_stretches(symbols, min_length)
                  for start, length, period in runs_of(symbols[a:b], min_length))
    runs.sort(key=lambda r: (r[0], r[2]))
    if runs:
        edge = np.zeros(len(words) + 1, dtype=np.int64)
        start, length, period = np.array(runs).T
        np.add.at(edge, start + period, 1)
        np.add.at(edge, start + length, -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]
    return runs, b" ".join(words)


def find_runs(text: Column, min_length: int = MIN_LENGTH) -> Column:
    """Struct (runs, collapsed) of a text; a null text counts as empty.

    ``runs`` holds (start, length, period) in words, ``collapsed`` the text with only the
    first period of every run.
    """

    @F.arrow_udf(FOUND)
    def search(texts: pa.Array) -> pa.Array:
        runs, ends, collapsed = [], [0], []
        for value in texts.cast(pa.binary()):
            found, rest = text_runs(value.as_py() or b"", min_length)
            runs += found
            ends.append(len(runs))
            collapsed.append(rest)
        fields = np.array(runs, dtype=np.int64).reshape(-1, 3).T
        each = pa.StructArray.from_arrays([pa.array(f) for f in fields], RUN.names)
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), each), pa.array(collapsed, pa.binary()).cast(pa.string())],
            FOUND.names)

    return search(text)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, its longest run and digests of all runs and of the collapsed text.

    Of equally long runs the one that starts first counts, then the shorter period. Texts
    without runs have none of these four values. Every row of ``docs`` gives one row.
    """
    found = docs.select("doc_id", find_runs(F.col("text")).alias("f")).select("doc_id", "f.runs", "f.collapsed")
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    return (found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.start")).alias("start"), F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"),
        F.floor(F.col("best.length") * 1000 / -F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256")))

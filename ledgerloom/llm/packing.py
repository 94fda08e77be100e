"""Pack tokenised documents into training sequences of a fixed length.

Texts longer than a sequence are cut; everything else stays in one piece. The
pieces are then packed into as few sequences as possible. Only the number of
pieces per length is needed to plan that, at most one number per length, so
the plan is made at one place whatever the number of documents:

1. Linear grouping: large lengths fall into groups of equally many pieces and
   count as the longest of their group, which leaves few sizes.
2. For these sizes, configurations (what shares a sequence) are built around
   the largest remaining size by an exact subset sum, and repeated as often as
   the pieces last.
3. Actual lengths take the places of the rounded ones, which frees room.
4. Small pieces go where they fit best.

The plan is a list of ranges over the pieces in order of length; each piece
finds its place by its number in that order.
"""

from __future__ import annotations

import bisect
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.llm.tokens import encoder, map_texts, vocabulary
from ledgerloom.llm.words import free_name, read
from ledgerloom.operators.keys import assign_dense_keys
from ledgerloom.session import ensure_checkpoint_dir


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every document with ``end_id`` after them, cut every
    ``capacity`` ids: (key, piece, start, length, ids); a null text is empty.
    """
    end = end_id.to_bytes(4, "little")

    def rows(_, body: str):
        ids = encoder(tokenizer).encode(body) + end
        for i, at in enumerate(range(0, len(ids), 4 * capacity)):
            part = ids[at:at + 4 * capacity]
            yield i, at // 4, len(part) // 4, part

    return map_texts(docs, key, text, [
        T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType())], rows)


def _configuration(sizes: list[int], left: list[int], capacity: int) -> dict[int, int]:
    """Fill one sequence as full as possible around the largest remaining size."""
    first = next(i for i, n in enumerate(left) if n)
    room = capacity - sizes[first]
    mask = (1 << (room + 1)) - 1
    reach = [(first, 0, 1)]  # sums that the sizes so far can make, as bits
    for i in range(first, len(sizes)):
        for copy in range(min(left[i] - (i == first), room // sizes[i])):
            before = reach[-1][2]
            now = (before | before << sizes[i]) & mask
            if now == before:
                break
            reach.append((i, sizes[i], now))
    best = reach[-1][2].bit_length() - 1
    config = Counter({first: 1})
    for k in range(len(reach) - 1, 0, -1):
        if not reach[k - 1][2] >> best & 1:
            config[reach[k][0]] += 1
            best -= reach[k][1]
    return config


def _large_runs(lengths: list[int], counts: dict[int, int], groups: int, capacity: int) -> list:
    """Runs (number of sequences, their lengths) that hold all of ``lengths`` (descending)."""
    per_group = -(-sum(counts[n] for n in lengths) // groups)
    sizes, members, filled = [], [], per_group
    for n in lengths:
        rest = counts[n]
        while rest:
            if filled == per_group:
                sizes.append(n)
                members.append([])
                filled = 0
            take = min(rest, per_group - filled)
            members[-1].append([n, take])
            filled, rest = filled + take, rest - take
    left, runs = [sum(m[1] for m in g) for g in members], []
    while any(left):
        config = _configuration(sizes, left, capacity)
        times = min(left[i] // k for i, k in config.items())
        for i, k in config.items():
            left[i] -= k * times
        # actual pieces take the places; a run ends where one of their lengths does
        slots = []
        for i, k in config.items():
            for _ in range(k):
                slot, need = [], times
                while need:
                    n, have = members[i][0]
                    take = min(have, need)
                    slot.append((n, take))
                    need -= take
                    members[i][0][1] -= take
                    if take == have:
                        members[i].pop(0)
                slots.append(slot)
        while slots[0]:
            m = min(s[0][1] for s in slots)
            runs.append((m, tuple((s[0][0], 1) for s in slots)))
            for s in slots:
                n, have = s[0]
                s[:1] = [(n, have - m)] if have > m else []
    return runs


def plan_packing(counts: dict[int, int], capacity: int, groups: int = 512,
                 small: float = 0.3) -> list[tuple[int, tuple[tuple[int, int], ...]]]:
    """Runs of equal sequences, each (how many, ((length, pieces of it), ...)).

    ``counts`` is the number of pieces per length from 1 to ``capacity``;
    lengths up to ``small`` times the capacity are placed last, by best fit.
    """
    limit = int(small * capacity)
    large = sorted((n for n in counts if n > limit), reverse=True)
    by_room = defaultdict(list)
    for m, items in _large_runs(large, counts, groups, capacity) if large else []:
        by_room[capacity - sum(n * k for n, k in items)].append((m, items))
    rooms = sorted(by_room)
    for n in sorted((n for n in counts if n <= limit), reverse=True):
        rest = counts[n]
        while rest:
            at = bisect.bisect_left(rooms, n)
            if at == len(rooms):  # nothing has room: open new sequences for the rest
                by_room[capacity].append((-(-rest // (capacity // n)), ()))
                rooms.append(capacity)
            room = rooms[at]
            m, items = by_room[room].pop()
            k = min(room // n, rest)
            use = min(m, rest // k)
            for count, new, space in ((m - use, items, room), (use, (*items, (n, k)), room - n * k)):
                if count:
                    if not by_room[space] and space not in rooms:
                        bisect.insort(rooms, space)
                    by_room[space].append((count, new))
            if not by_room[room]:
                rooms.remove(room)
            rest -= use * k
    return [run for room in sorted(by_room) for run in by_room[room]]


def _places(runs: list, counts: dict[int, int]) -> np.ndarray:
    """Plan as ranges over the pieces in order of length, one row each: first
    piece, first sequence, pieces per sequence, offset of the first, length."""
    next_piece, total = {}, 0
    for n in sorted(counts):
        next_piece[n], total = total, total + counts[n]
    rows, sequence = [], 0
    for m, items in runs:
        offset = 0
        for n, k in items:
            rows.append((next_piece[n], sequence, k, offset, n))
            next_piece[n] += m * k
            offset += n * k
        sequence += m
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def pack_pieces(pieces: DataFrame, capacity: int, order: list[str], length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` ids.

    ``order`` names columns that tell pieces of equal length apart. Repeated
    rows are packed as often as they occur.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    fixed = pieces.checkpoint()
    counts = {r[0]: r[1] for r in fixed.groupBy(length).count().collect()}  # a row per length
    table = _places(plan_packing(counts, capacity), counts)

    @F.pandas_udf("sequence_id long, offset long")
    def place(number: pd.Series) -> pd.DataFrame:
        at = number.to_numpy() - 1
        first, sequence, per, offset, n = table[np.searchsorted(table[:, 0], at, side="right") - 1].T
        return pd.DataFrame({"sequence_id": sequence + (at - first) // per,
                             "offset": offset + (at - first) % per * n})

    number, found = free_name(fixed, "number", "place")
    numbered = assign_dense_keys(fixed, [length, *order], number)
    return numbered.withColumn(found, place(number)).select("*", f"{found}.*").drop(found, number)


def assemble(packed: DataFrame) -> DataFrame:
    """The sequences themselves: (sequence_id, ids) from packed pieces that hold their ids."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(parts, F.lit(b""), lambda acc, p: F.concat(acc, p["ids"])).alias("ids"))


def document_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place of every piece of every document in sequences of 2048 tokens."""
    return pack_documents(read(spark, tables_dir, "documents"), tokenizer_dir)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = 2048) -> DataFrame:
    pieces = token_pieces(docs, vocabulary(tokenizer_dir, "word_bpe_49k.json"), capacity)
    # the plan needs no ids: their checksum goes along instead
    light = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    packed = pack_pieces(light, capacity, ["doc_id", "piece"])
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")

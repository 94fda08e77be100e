"""Language prediction: sums over segmentations against listing them, and held-out accuracy
on languages invented for the test."""

import random

import numpy as np
from pyspark.sql import functions as F

from ledgerloom.llm.language_id import (
    PIECES, document_languages, forward, language, learn_languages, piece_table, shares)
from ledgerloom.llm.tokens import vocabulary


def spellings(table, names, word):
    """All ways to cut ``word`` into pieces, letters without a piece into bytes."""
    if not word:
        yield []
    for k in range(1, len(word) + 1):
        first = names.get(word[:k])
        if first is not None or k == 1:
            first = [first] if first is not None else [table.byte[b] for b in word[0].encode()]
            for rest in spellings(table, names, word[k:]):
                yield first + rest


def test_forward_sums_all_segmentations():
    import sentencepiece
    path = vocabulary(None, PIECES)
    table = piece_table(path)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    names = {model.id_to_piece(i): i for i in range(table.size)}
    rng = np.random.default_rng(3)
    logs = np.log(rng.dirichlet(np.ones(table.size), 3).T)
    words = ["the", "tion", "x", "überall", "çãoꙮ", "的中", "zeitgeist"]
    counts = rng.integers(1, 5, (len(words), 3))
    totals, used = forward(table, logs, words)[0], np.zeros(logs.shape)
    for word, total, count in zip(words, totals, counts):
        ways = list(spellings(table, names, "▁" + word))
        chances = np.exp([logs[way].sum(axis=0) for way in ways])
        assert np.allclose(np.log(chances.sum(axis=0)), total)
        for way, chance in zip(ways, chances):
            np.add.at(used, way, chance / chances.sum(axis=0) * count)
    assert np.allclose(shares(table, logs, words, counts), used)


SYLLABLES = {"north": ["sk", "ja", "ur", "eth", "om"], "south": ["ja", "ur", "ello", "ita", "om"],
             "east": ["zh", "ur", "om", "ova", "iy"]}


def invented(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n))


def test_held_out_accuracy_and_odd_texts(spark, tmp_path):
    rng = random.Random(4)
    rows = [(i, invented(rng, lang, 30), lang, "s") for i in range(300) for lang in [rng.choice(sorted(SYLLABLES))]]
    odd = [None, "", "12 !?", "ja" * 30_000, "的" * 50]
    rows += [(1000 + i, t, None, "s") for i, t in enumerate(odd)] + [(None, rows[0][1], "north", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, lang_pred string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = document_languages(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    truth = {r[0]: r[2] for r in rows}
    held = [r for r in found if r["held_out"] and truth[r["doc_id"]]]
    assert len(held) > 30 and sum(r["lang_pred"] == truth[r["doc_id"]] for r in held) >= 0.95 * len(held)
    by_id = {r["doc_id"]: r for r in found}
    assert [by_id[1000 + i]["lang_pred"] for i in range(3)] == ["und"] * 3
    assert by_id[1003]["lang_pred"] in SYLLABLES and by_id[1004]["lang_pred"] in SYLLABLES
    assert all(0 <= r["score"] <= 1 for r in found)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    model = learn_languages(docs, vocabulary(None, PIECES))
    assert docs.select(language(F.col("text"), model).alias("l")).first()["l"] == ("und", 0.0)

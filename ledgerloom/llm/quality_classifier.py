"""Grade documents with an ordinal regression on rated examples.

Ratings have an order (0 toxic, 1 poor, 2 good), so one weight per hashed text
feature serves all grades and ordered thresholds part them: the chance of a
grade above k is the logistic function of (text score - threshold k). That
gives every document an expected grade and the chance of the top grade.

The model is fitted on a bounded number of rated documents and has a fixed
size. Grading reads every document once, without a shuffle.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.llm.words import read, struct_type

BUCKETS = 1 << 18
#: Words, and what stands between them: runs of signs tell markup and shouting from prose.
FEATURE = re.compile(r"\w+|[^\w\s]+")
TOP_GRADE = 2
MIN_DOCUMENTS = 8  # rated documents that must share a feature before it counts


def text_features(text: str | None) -> np.ndarray:
    """Buckets of the text's distinct words (in lower case) and runs of signs."""
    found = set(FEATURE.findall((text or "").lower()))
    return np.unique(np.fromiter((crc32(w.encode(errors="replace")) & (BUCKETS - 1) for w in found),
                                 dtype=np.int64, count=len(found)))


@dataclass
class GradeModel:
    weights: np.ndarray  # per bucket
    thresholds: np.ndarray  # ascending, one fewer than grades

    def chances_above(self, features: np.ndarray) -> np.ndarray:
        """Chance of a grade above 0, above 1, ..."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - self.weights[features].sum(), -500, 500)))


def fit_grades(features: list[np.ndarray], grades: np.ndarray, steps: int = 150,
               penalty: float = 1e-3, top: int = TOP_GRADE) -> GradeModel:
    """Maximum likelihood by Adam steps over all examples; ``penalty`` shrinks weights.

    Grades go from 0 to ``top``, whether or not examples have them all. Without any
    example all grades are equally likely for every text.
    """
    if not features:
        above = np.arange(top, 0, -1) / (top + 1)
        return GradeModel(np.zeros(BUCKETS), np.log((1 - above) / above))
    columns = np.concatenate([*features, np.zeros(0, dtype=np.int64)]).astype(np.int64)
    rows = np.repeat(np.arange(len(features)), [len(f) for f in features])
    common = np.bincount(columns, minlength=BUCKETS) >= MIN_DOCUMENTS
    rows, columns = rows[common[columns]], columns[common[columns]]
    used, columns = np.unique(columns, return_inverse=True)
    above = grades[:, None] > np.arange(top)
    start = np.clip(above.mean(axis=0), 0.01, 0.99)
    # thresholds as a first value and positive gaps, so they stay in order
    base = -np.log(start / (1 - start))
    values = np.concatenate([np.zeros(used.size), base[:1], np.log(np.maximum(np.diff(base), 1e-2))])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    n = max(1, len(features))
    for step in range(1, steps + 1):
        weights, gaps = values[: used.size], np.exp(values[used.size + 1:])
        thresholds = values[used.size] + np.concatenate([[0], np.cumsum(gaps)])
        score = np.bincount(rows, weights[columns], minlength=len(features))
        over = np.column_stack([np.ones(n), 1 / (1 + np.exp(thresholds - score[:, None])), np.zeros(n)])
        # d log(P(above g-1) - P(above g)) / d score = 1 - P(above g-1) - P(above g)
        high, low = over[np.arange(n), grades], over[np.arange(n), grades + 1]
        slope = 1 - high - low
        chance = np.maximum(high - low, 1e-12)
        to_threshold = np.zeros((n, top))
        at = np.flatnonzero(grades > 0)
        to_threshold[at, grades[at] - 1] -= (high * (1 - high) / chance)[at]
        at = np.flatnonzero(grades < top)
        to_threshold[at, grades[at]] += (low * (1 - low) / chance)[at]
        pull = to_threshold.sum(axis=0)
        later = np.cumsum(pull[::-1])[::-1]
        up = np.concatenate([np.bincount(columns, slope[rows], minlength=used.size) - penalty * n * weights,
                             later[:1], later[1:] * gaps]) / n
        mean, square = 0.9 * mean + 0.1 * up, 0.99 * square + 0.01 * up**2
        values = values + 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    full = np.zeros(BUCKETS)
    full[used] = values[: used.size]
    return GradeModel(full, values[used.size] + np.concatenate([[0], np.cumsum(np.exp(values[used.size + 1:]))]))


@F.pandas_udf(T.ArrayType(T.LongType()))
def _features(texts: pd.Series) -> pd.Series:
    return texts.map(text_features)


def rated_examples(docs: DataFrame, ratings: DataFrame, limit: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Features and grades of at most ``limit`` rated documents, picked by hash."""
    chosen = (ratings.where(F.col("doc_id").isNotNull() & F.col("grade").isNotNull())
                     .groupBy("doc_id").agg(F.min("grade").alias("grade"))
                     .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                .select("doc_id", "grade", _features("text").alias("f")).collect())  # ``limit`` rows
    rows.sort(key=lambda r: r["doc_id"])
    return [np.array(r["f"], dtype=np.int64) for r in rows], np.array([r["grade"] for r in rows], dtype=np.int64)


def grade(text: Column, model: GradeModel) -> Column:
    """Struct (expected_grade, tail_probability) of a text; a null text counts as empty.

    ``tail_probability`` is the chance of the top grade.
    """

    @F.pandas_udf(struct_type(expected_grade="double", tail_probability="double"))
    def predict(texts: pd.Series) -> pd.DataFrame:
        above = np.array([model.chances_above(text_features(t)) for t in texts])
        return pd.DataFrame({"expected_grade": above.sum(axis=1), "tail_probability": above[:, -1]})

    return predict(text)


def label_grades(labels: DataFrame) -> DataFrame:
    """(doc_id, grade): 0 for toxic documents, else 1 for poor and 2 for good ones."""
    known = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    return labels.select("doc_id", known.alias("grade"))


def document_grades(spark: SparkSession, tables_dir: str, max_examples: int = 6000,
                    min_probability: float = 0.5) -> DataFrame:
    """Expected grade and chance of the top grade of every document, and whether to keep it.

    The model is fitted on ``max_examples`` labelled documents at most.
    """
    docs = read(spark, tables_dir, "documents")
    model = fit_grades(*rated_examples(docs, label_grades(read(spark, tables_dir, "labels")), max_examples))
    graded = docs.select("doc_id", grade(F.col("text"), model).alias("g")).select("doc_id", "g.*")
    return graded.withColumn("kept", F.col("tail_probability") >= min_probability)

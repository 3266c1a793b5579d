"""Graded document quality by ordinal cumulative-link regression.

Raters give grades 0 to K - 1. One weight for each hashed text feature is shared
by all grades, and K - 1 ordered thresholds cut the score into grades:
P(grade > k) = sigmoid(score - threshold k). The model gives each document an
expected grade and the probability of the top grade, which selects documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tablecraft.llm import linear
from tablecraft.llm.frames import table
from tablecraft.llm.words import word_parts
from tablecraft.session import ship_package

#: Documents stay if the top grade is at least as likely as all others.
KEEP_FROM = 0.5


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


@dataclass
class GradeModel:
    """Shared weights and ordered thresholds."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, column: pa.Array) -> np.ndarray:
        """P(grade > k) for each text (rows) and threshold k (columns)."""
        out = np.empty((len(column), len(self.thresholds)))
        for at, end, words in word_parts(column):
            score = linear.scores(self.weights, *linear.features(words)) + linear.start_scores(self.weights, words)[:, None]
            out[at:end] = _sigmoid(score - self.thresholds)
        return out


def fit_grades(labelled: DataFrame, text_col: str, grade_col: str, grades: int = 3) -> GradeModel:
    """Fit on rated texts (``linear.MAX_LABELLED`` at most; rows without a grade take no part).

    Without rated texts every grade is as likely as the thresholds' start says,
    which keeps all documents.
    """
    rows, rated = linear.labelled_features(labelled.filter(F.col(grade_col).isNotNull()), text_col, grade_col, starts=True)
    if len(rated) and not (0 <= rated.min() and rated.max() < grades):
        raise ValueError(f"grades must be 0 to {grades - 1}")
    thresholds = np.arange(1 - grades, 0, dtype=float)

    def slope(picked: np.ndarray, out: np.ndarray) -> np.ndarray:
        grade, score = rated[picked], out[:, 0]
        low = np.where(grade > 0, _sigmoid(thresholds[grade - 1] - score), 0.0)  # P(below the grade)
        high = np.where(grade < grades - 1, _sigmoid(thresholds[np.minimum(grade, grades - 2)] - score), 1.0)
        likely = np.maximum(high - low, 1e-9)
        for k in range(grades - 1):
            down = (low * (1 - low) / likely)[grade == k + 1].sum() - (high * (1 - high) / likely)[grade == k].sum()
            thresholds[k] -= 0.5 * down / len(picked)
        thresholds.sort()
        return (1 - high - low)[:, None]

    return GradeModel(linear.fit(linear.linked(rows, rated), 1, slope, dims=2 * linear.DIMS, calm=1e-3), thresholds)


def with_grades(docs: DataFrame, model: GradeModel, text_col: str, expected: str, top: str) -> DataFrame:
    """Add each text's expected grade and the probability of the top grade.

    A text without words (NULL, empty, blank) has score 0: what the thresholds alone say.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<expected:double,top:double>")
    def grade(column: pa.Array) -> pa.Array:
        above = shared.value.above(column)
        return pa.StructArray.from_arrays([pa.array(above.sum(axis=1)), pa.array(above[:, -1])], ["expected", "top"])

    graded = docs.withColumn("__grade", grade(F.col(text_col).cast("binary")))
    return graded.withColumns({expected: F.col("__grade.expected"), top: F.col("__grade.top")}).drop("__grade")


def fit_document_grades(docs: DataFrame, labels: DataFrame) -> GradeModel:
    """Fit on the documents that ``labels`` rates. A grade counts what is right with a
    document: well written, and free of abuse."""
    rated = linear.labelled_sample(docs.select("doc_id", "text"), labels.select("doc_id", "quality", "toxic"))
    return fit_grades(rated.withColumn("grade", F.expr("quality + 1 - toxic")), "text", "grade")


def document_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade, probability of the top grade and selection of every document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_document_grades(docs, table(spark, tables_dir, "labels"))
    graded = with_grades(docs, model, "text", "expected_grade", "top_grade_probability")
    return graded.drop("text").withColumn("keep", F.col("top_grade_probability") >= KEEP_FROM)


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier selects, with their columns as they are."""
    graded = with_grades(docs, fit_document_grades(docs, labels), "text", "__expected", "__top")
    return graded.filter(F.col("__top") >= KEEP_FROM).select(*docs.columns)

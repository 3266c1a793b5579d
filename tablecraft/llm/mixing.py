"""Mixing documents to target weights of domains, with soft membership.

A classifier fitted on labelled documents gives every document a probability for each
domain. Document i with n_i tokens and probabilities p_i then adds r_i * n_i * p_i
expected tokens if it is used r_i times. The rates r_i >= 0 are fitted by projected
gradient steps on the least squares between these totals and the targets: all rates move from 1 against
the gradient and are cut off at 0. The gradient at a document is its probabilities times the totals'
gaps, so the sum of all steps is one number for each domain, and any task can
compute any document's rate from it. Steps are scaled by the curvature of the documents that are still in
use, and a few shares of each step are tried in the same pass. A dozen passes are usual.

Of all rates that reach the targets, or come nearest, these are the ones closest to 1.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tablecraft.llm import linear
from tablecraft.llm.frames import stored, table
from tablecraft.llm.words import word_parts
from tablecraft.session import ship_package

#: Shares of tokens that the mixed corpus should have, by language.
LANGUAGE_TARGETS = {"en": 0.4, "fr": 0.2, "de": 0.2, "es": 0.2}
#: Room above the smallest budget that thins no domain, for documents of mixed membership.
HEADROOM = 1.02
MAX_STEPS = 100
#: Largest gradient at the end, and the weight of keeping rates near 1, as shares of all tokens.
TOLERANCE, CLOSENESS = 1e-9, 1e-8
#: Shares of a step that are tried.
SHARES = 0.5 ** np.arange(12)


@dataclass
class Mixture:
    """A domain classifier, and how far each domain's membership moves a document's rate down from 1."""

    weights: np.ndarray
    domains: list[str]
    moved: np.ndarray

    def members(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each text's number of words and domain probabilities."""
        tokens, chances = np.empty(len(column), np.int64), np.empty((len(column), len(self.domains)))
        for at, end, words in word_parts(column):
            tokens[at:end] = np.diff(words.splits)
            chances[at:end] = softmax(linear.scores(self.weights, *linear.features(words)))
        return tokens, chances

    def rates(self, chances: np.ndarray) -> np.ndarray:
        return np.maximum(1 - chances @ self.moved, 0)


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def fit_domains(labelled: DataFrame, text_col: str, domain_col: str, domains: list[str]) -> np.ndarray:
    """Weights of a softmax classifier; labelled rows of other domains take no part."""
    number = F.array_position(F.array(*map(F.lit, domains)), F.col(domain_col)) - 1
    rows, label = linear.labelled_features(labelled.filter(F.col(domain_col).isin(domains)).withColumn("__domain", number),
                                           text_col, "__domain")

    def slope(picked: np.ndarray, out: np.ndarray) -> np.ndarray:
        return softmax(out) - np.eye(len(domains))[label[picked]]

    return linear.fit(rows, len(domains), slope, steps=256)


def _summed(members: DataFrame, moves: np.ndarray) -> np.ndarray:
    """For each of some ``moves``, over all documents: half the squared rates, the totals by domain, and the
    curvature of the documents in use, each weighted by tokens."""
    k, size = moves.shape[1], len(moves) * (1 + moves.shape[1] + moves.shape[1] ** 2)

    def partial(batches):
        total = np.zeros(size)
        for batch in batches:
            tokens, chances = batch.column(0).to_numpy(), batch.column(1).flatten().to_numpy().reshape(len(batch), k).astype(float)
            for i, rates in enumerate(np.maximum(1 - moves @ chances.T, 0)):
                used = (chances * (tokens * (rates > 0))[:, None]).T @ chances
                total.reshape(len(moves), -1)[i] += np.concatenate([[tokens @ rates ** 2 / 2], (tokens * rates) @ chances, used.ravel()])
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(total)], ["i", "x"])

    sums = members.mapInArrow(partial, "i int, x double").groupBy("i").sum("x").collect()
    return np.array([x for _, x in sorted(map(tuple, sums))] or np.zeros(size)).reshape(len(moves), -1)


def fit_rates(members: DataFrame, wanted: np.ndarray, budget: float | None = None) -> np.ndarray:
    """How far each domain moves the rates of its documents, so that expected totals come nearest to ``budget`` times ``wanted``.

    ``members`` has each document's tokens and chances. Raises a RuntimeError if the steps don't lead to a minimum.
    """
    k = len(wanted)
    moves, lowest = np.zeros((1, k)), np.inf
    for _ in range(MAX_STEPS):
        sums = _summed(members, moves)
        if lowest == np.inf:
            held = sums[0, 1:k + 1]
            if not held.sum():
                return moves[0]
            goal, near = wanted * (budget or HEADROOM * (held / wanted).max()), CLOSENESS * held.sum()
        heights = near / 2 * (moves ** 2).sum(axis=1) + sums[:, 0] + moves @ goal
        best = heights.argmin()
        slope = near * moves[best] - (sums[best, 1:k + 1] - goal)
        if np.abs(slope).max() <= TOLERANCE * held.sum():
            return moves[best]
        if heights[best] >= lowest:
            break
        lowest = heights[best]
        step = np.linalg.solve(near * np.eye(k) + sums[best, k + 1:].reshape(k, k), slope)
        moves = moves[best] - SHARES[:, None] * step
    raise RuntimeError("the rates do not settle")


def fit_mixture(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float], text_col: str = "text",
                domain_col: str = "domain", budget: float | None = None) -> Mixture:
    """Fit rates so that expected domain tokens are ``budget`` times the targets' shares.

    Without a budget it is just above the smallest at which no domain is thinned, so scarce
    domains are repeated and nothing is thrown away. Targets out of reach get the nearest totals
    in the least-squares sense. Without documents or words all rates are 1.
    """
    ship_package(docs.sparkSession)
    domains, wanted = list(targets), np.array([*targets.values()], float)
    if (wanted <= 0).any():
        raise ValueError("targets must be positive")
    wanted /= wanted.sum()
    mixture = Mixture(fit_domains(labelled, text_col, domain_col, domains), domains, np.zeros(len(domains)))
    model, k = docs.sparkSession.sparkContext.broadcast(mixture), len(domains)

    def describe(batches):
        for batch in batches:
            tokens, chances = model.value.members(batch.column(0))
            yield pa.RecordBatch.from_arrays(
                [pa.array(tokens), pa.ListArray.from_arrays(np.arange(len(tokens) + 1, dtype=np.int32) * k,
                                                            chances.astype(np.float32).ravel())], ["tokens", "chances"])

    members = stored(docs.select(F.col(text_col).cast("binary")).mapInArrow(describe, "tokens long, chances array<float>"),
                     "domain-members")
    mixture.moved = fit_rates(members, wanted, budget)
    return mixture


def with_rates(docs: DataFrame, mixture: Mixture, text_col: str, rate: str, copies: str,
               tokens: str | None = None, domain: str | None = None) -> DataFrame:
    """Add each document's rate and its copies in the mixed corpus.

    ``copies`` is the rate rounded up or down, by a hash of the text, so that it is right on
    average. ``tokens`` and ``domain`` name columns for the word count and likeliest domain.
    """
    ship_package(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(mixture)

    @F.arrow_udf("struct<tokens:long,domain:string,rate:double>")
    def describe(column: pa.Array) -> pa.Array:
        n, p = model.value.members(column)
        p = p.astype(np.float32)
        names = np.array(model.value.domains, object)[p.argmax(axis=1)]
        return pa.StructArray.from_arrays([pa.array(n), pa.array(names, pa.string()), pa.array(model.value.rates(p))],
                                          ["tokens", "domain", "rate"])

    mixed = docs.withColumn("__mixed", describe(F.col(text_col).cast("binary")))
    draw = F.pmod(F.xxhash64(F.coalesce(text_col, F.lit("")), F.lit("copies")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    new = {rate: F.col("__mixed.rate"), copies: F.floor(F.col("__mixed.rate") + draw)}
    new |= {tokens: F.col("__mixed.tokens")} if tokens else {}
    new |= {domain: F.col("__mixed.domain")} if domain else {}
    return mixed.withColumns(new).drop("__mixed")


def mix_languages(docs: DataFrame, labels: DataFrame) -> Mixture:
    """Fit rates for ``LANGUAGE_TARGETS``; the classifier learns from labelled documents' recorded language."""
    labelled = linear.labelled_sample(docs.select("doc_id", "text", "lang"), labels.select("doc_id"))
    return fit_mixture(docs, labelled, LANGUAGE_TARGETS, domain_col="lang")


def document_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens, likeliest language, rate and copies of every document in the mixed corpus."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    mixture = mix_languages(docs, table(spark, tables_dir, "labels"))
    return with_rates(docs.select("doc_id", "text"), mixture, "text", "rate", "copies", "tokens", "domain").select(
        "doc_id", "tokens", "domain", "rate", "copies")


def mixed_corpus(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents of the mixed corpus with their columns, ``rate`` and ``copies`` (1 at least)."""
    kept = docs.drop("rate", "copies")
    return with_rates(kept, mix_languages(docs, labels), "text", "rate", "copies").filter("copies > 0")

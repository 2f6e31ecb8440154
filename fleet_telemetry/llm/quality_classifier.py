"""Classify document quality with logistic regression on hashed word n-grams.

Training runs FTRL-Proximal (McMahan et al., KDD 2013) on shards in parallel and combines them by iterative parameter
mixing (McDonald, Hall and Mann, NAACL 2010). Scoring is one sparse dot product per text, with no shuffle.
"""

import math
import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from fleet_telemetry.llm.common import (
    attach_lookup,
    bounded_sample,
    fold,
    apply_text_udf,
    read_table,
    utf8,
)
from fleet_telemetry.sources.scratch import materialize, short_lived_scratch

# Matches a run of letters and digits, or a run of punctuation. Non-ASCII bytes count as letters.
_TOKEN_PATTERN = re.compile(rb"[\w\x80-\xff]+|[^\w\s\x80-\xff]+")
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class HashedNgrams:
    """Sparse text vectorizer: ``2 ** bits`` hashed n-gram features, one repetition feature per order, and a bias."""

    bits: int = 18
    longest: int = 2

    @property
    def size(self) -> int:
        return 2**self.bits + self.longest + 1

    def __call__(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return unique feature indices and values, using square-rooted relative frequencies to normalise for length."""
        tokens = np.fromiter(
            map(zlib.crc32, _TOKEN_PATTERN.findall(text.lower())), np.uint64
        )
        ngrams = [tokens * _GOLDEN_RATIO]
        for order in range(1, self.longest):
            ngrams.append((ngrams[-1][:-1] ^ tokens[order:]) * _GOLDEN_RATIO)
        hashed = np.concatenate(ngrams) >> np.uint64(64 - self.bits)
        indices, counts = np.unique(hashed.astype(np.int32), return_counts=True)
        # Consecutive repeats of an n-gram carry the same signal regardless of the words, so pool them per order.
        repeat_counts = [
            np.count_nonzero(hashes[order:] == hashes[:-order])
            for order, hashes in enumerate(ngrams, 1)
        ]
        frequencies = np.concatenate([counts, repeat_counts]) / max(len(hashed), 1)
        return np.concatenate([indices, np.arange(2**self.bits, self.size)]), np.sqrt(
            np.append(frequencies, 1.0)
        )


@dataclass(frozen=True)
class FtrlParams:
    """FTRL hyperparameters: the per-feature learning rate ``alpha / (beta + sqrt(n))`` and the L1 and L2 penalties."""

    alpha: float = 1.0
    beta: float = 0.05
    l1: float = 0.01
    l2: float = 0.001

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute regularised weights from the adjusted gradient sums ``z`` and the squared gradient sums ``n``."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def learn(
        self,
        z: np.ndarray,
        n: np.ndarray,
        indices: np.ndarray,
        values: np.ndarray,
        label: int,
    ) -> None:
        """Update ``z`` and ``n`` in place with one example."""
        n_old = n[indices]
        weights = self.weights(z[indices], n_old)
        gradient = (_sigmoid(weights @ values) - label) * values
        n[indices] = n_new = n_old + gradient**2
        z[indices] += (
            gradient - (np.sqrt(n_new) - np.sqrt(n_old)) / self.alpha * weights
        )


@dataclass(frozen=True)
class QualityModel:
    """Linear model with one weight per feature. Its size depends only on ``features``, not on the training data."""

    features: HashedNgrams
    weights: np.ndarray

    def probability(self, text: bytes) -> float:
        indices, values = self.features(text)
        return _sigmoid(self.weights[indices] @ values)


def _sigmoid(margin: float) -> float:
    return 0.5 + 0.5 * math.tanh(margin / 2)


@short_lived_scratch()
def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    features: HashedNgrams = HashedNgrams(),
    ftrl: FtrlParams = FtrlParams(),
    max_rows: int = 20_000,
    shard_rows: int = 1_000,
    mixes: int = 2,
    epochs: int = 4,
    seed: int = 0,
) -> QualityModel:
    """Train on the full texts of ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``quality`` 0 or 1).

    At most ``max_rows`` labels are used. In each of ``mixes`` rounds, every shard of about ``shard_rows`` texts trains
    for ``epochs`` passes from the shared state, and Spark averages the updates. The result does not depend on
    partitioning. Null ids and labels are ignored, duplicate rows count once, and null text is treated as empty.
    With no training examples, all weights are zero.
    """
    valid_labels = (
        labels.select("doc_id", "quality")
        .filter("doc_id IS NOT NULL AND quality IN (0, 1)")
        .distinct()
    )
    labelled = attach_lookup(
        docs.select("doc_id", "text"),
        bounded_sample(valid_labels, max_rows, seed),
        ["doc_id"],
        "inner",
    )
    sort_key = xxhash64("doc_id", "quality", "text", lit(seed)).alias("turn")
    examples = materialize(
        labelled.select(sort_key, utf8("text").alias("text"), "quality").distinct()
    )
    num_shards = math.ceil(examples.count() / shard_rows)
    state = np.zeros((2, features.size))

    def train_shard(shard: pa.Table) -> pa.Table:
        rows = [
            (*features(row["text"]), row["quality"])
            for row in shard.sort_by("turn").to_pylist()
        ]
        z, n = local_state = state.copy()
        for example in rows * epochs:
            ftrl.learn(z, n, *example)
        updated_indices = np.flatnonzero((local_state != state).any(axis=0))
        return pa.table(
            [updated_indices, *(local_state - state)[:, updated_indices]],
            names=["slot", "z", "n"],
        )

    for _ in range(mixes if num_shards else 0):
        sharded = examples.withColumn("shard", pmod("turn", lit(num_shards))).groupBy(
            "shard"
        )
        deltas = sharded.applyInArrow(train_shard, "slot long, z double, n double")
        # Decimal sums are exact, so the model does not depend on the order in which shards are aggregated.
        sum_exprs = (
            F.sum(col(name).cast("decimal(28, 15)")).cast("double").alias(name)
            for name in "zn"
        )
        totals = deltas.groupBy("slot").agg(*sum_exprs).toArrow()
        state[:, totals["slot"].to_numpy()] += (
            np.array([totals["z"].to_numpy(), totals["n"].to_numpy()]) / num_shards
        )
    return QualityModel(features, ftrl.weights(*state))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is good quality, and ``predicted`` (score >= 0.5).

    Null and empty texts are scored on the bias term alone. Existing columns with these names are overwritten.
    """
    scored = docs.withColumn(
        "score", apply_text_udf(model.probability, "double", "text")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, holding out one of three folds from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = fold(3) == 1
    model = train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_quality(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )

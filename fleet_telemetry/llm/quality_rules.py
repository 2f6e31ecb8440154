"""Heuristic quality rules with risk-controlled cutoffs (Learn then Test; Angelopoulos et al., 2021).

All cutoffs tighten together, from lenient at level 1 to strict at ``STRICTNESS_LEVELS``; level 0 rejects nothing.
For each stratum, a labelled holdout set certifies the levels with a low false rejection rate, and the most effective
certified level is applied.
"""

import operator
import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    expr,
    floor,
    greatest,
    least,
    lit,
    struct,
    when,
)

from fleet_telemetry.llm.common import (
    attach_lookup,
    apply_text_udf,
    read_table,
    with_struct_fields,
)
from fleet_telemetry.sources.scratch import materialize

STRICTNESS_LEVELS = 64
REPEAT_WINDOW = 8
BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
METRICS = (*BASE_METRICS, "n_stutters", "n_lines", "n_capitals", "n_non_letters")
BASE_FAILED = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"

_SYMBOLS = b"#*$%&|<>"
_CAPITALS = string.ascii_uppercase.encode()
_NON_LETTERS = (string.digits + string.punctuation).encode()
_SPACE_AND_CONTINUATION = string.whitespace.encode() + bytes(range(0x80, 0xC0))
_CALIBRATION_SCHEMA = "struct<strictness: int, good: long, good_rejected: long, bad_rejected: long, risk_bound: double>"


@dataclass(frozen=True)
class Rule:
    """Rejects documents whose ``signal``, a SQL expression over the metric columns, exceeds a cutoff."""

    name: str
    signal: str
    lenient: float
    strict: float

    def cutoff(self, level: Column) -> Column:
        return when(
            level > 0,
            self.lenient
            + (self.strict - self.lenient) * (level - 1) / (STRICTNESS_LEVELS - 1),
        )

    def fails_from(self) -> Column:
        """Return the lowest failing level, or ``STRICTNESS_LEVELS + 1`` if no level fails or the signal is null."""
        levels_passed = (
            floor(
                (self.lenient - expr(self.signal))
                / (self.lenient - self.strict)
                * (STRICTNESS_LEVELS - 1)
            )
            + 1
        )
        return (
            greatest(least(levels_passed, lit(STRICTNESS_LEVELS)), lit(0)).cast("int")
            + 1
        )


RULES = (
    Rule("symbols", "try_divide(n_symbols, word_chars)", 0.3, 0.01),
    Rule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.9, 0.3),
    Rule("repeated_words", "try_divide(n_repeat_words, n_words)", 0.6, 0.2),
    Rule("stutters", "try_divide(n_stutters, n_words)", 0.9, 0.2),
    Rule("capitals", "try_divide(n_capitals, word_chars)", 0.9, 0.15),
    Rule("non_letters", "try_divide(n_non_letters, word_chars)", 0.9, 0.2),
    Rule("long_words", "try_divide(word_chars, n_words)", 30, 10),
)


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Add the ``METRICS`` columns and ``base_failed`` for each row's full ``text``, overwriting existing columns.

    Words are split on ASCII whitespace and lines on line feeds; blank lines are ignored. ``n_repeat_words`` counts
    words in any eight-word window that occurs more than once, and ``n_stutters`` counts words equal to the previous
    word. All metrics are zero for null text. Two fixed base rules reject texts with fewer than 20 words or more than
    30% repeated words.
    """
    metrics = apply_text_udf(
        _compute_metrics, ", ".join(f"{name} long" for name in METRICS), "text"
    )
    return with_struct_fields(docs, metrics).withColumn(
        "base_failed", expr(BASE_FAILED)
    )


def _compute_metrics(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_ignored_bytes, n_symbols, n_capitals, n_non_letters = (
        len(text) - len(text.translate(None, byte_set))
        for byte_set in (_SPACE_AND_CONTINUATION, _SYMBOLS, _CAPITALS, _NON_LETTERS)
    )
    repeat_counts = (
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        sum(map(operator.eq, words, words[1:])),
    )
    return (
        len(words),
        len(text) - n_ignored_bytes,
        n_symbols,
        *repeat_counts,
        len(lines),
        n_capitals,
        n_non_letters,
    )


def _count_repeated_words(words: list[bytes]) -> int:
    def iter_windows() -> zip:
        return zip(*(islice(words, offset, None) for offset in range(REPEAT_WINDOW)))

    counts = Counter(iter_windows())
    if len(counts) > len(words) - REPEAT_WINDOW:
        return 0
    starts = [
        start for start, window in enumerate(iter_windows()) if counts[window] > 1
    ]
    return REPEAT_WINDOW + sum(
        min(next_start - start, REPEAT_WINDOW) for start, next_start in pairwise(starts)
    )


def binomial_upper_bound(failures: int, trials: int, alpha: float) -> float:
    """Return the exact (Clopper-Pearson) upper bound on the failure rate at confidence level ``1 - alpha``."""
    if failures >= trials:
        return 1.0
    counts = np.arange(failures + 1)
    log_binom_coeffs = np.cumsum(
        np.log(np.append(1.0, (trials - counts[:-1]) / counts[1:]))
    )
    low, high = 0.0, 1.0
    for _ in range(50):
        rate = (low + high) / 2
        tail_prob = np.exp(
            log_binom_coeffs
            + counts * np.log(rate)
            + (trials - counts) * np.log1p(-rate)
        ).sum()
        low, high = (rate, high) if tail_prob > alpha else (low, rate)
    return high


def _min_failing_strictness(rules: Sequence[Rule]) -> Column:
    return array_min(
        array(lit(STRICTNESS_LEVELS + 1), *(rule.fails_from() for rule in rules))
    )


def calibrate(
    holdout: DataFrame,
    stratum_col: str,
    rules: Sequence[Rule] = RULES,
    max_risk: float = 0.05,
    alpha: float = 0.05,
) -> DataFrame:
    """Return each stratum's ``strictness`` and supporting statistics from ``holdout`` metrics and ``quality`` labels.

    With probability ``1 - alpha``, simultaneously across all strata, the rules reject at most ``max_risk`` of the good
    documents that pass the base rules. Levels are tested in order until one fails (fixed-sequence testing, which needs
    no correction), and ``alpha`` is divided among the strata (Bonferroni). The certified level that maximises bad
    rejections minus good rejections is selected, with ties going to the most lenient. A stratum with too few labels
    gets level 0. Null is treated as its own stratum; null labels are ignored. Documents are pre-aggregated by level,
    so a large stratum does not cause skew.
    """
    histograms = materialize(
        holdout.filter("NOT base_failed AND quality IN (0, 1)")
        .groupBy(
            col(stratum_col).alias("stratum"),
            col("quality").cast("int"),
            _min_failing_strictness(rules).alias("level"),
        )
        .count()
        .groupBy("stratum")
        .agg(collect_list(array("quality", "level", "count")).alias("cells"))
    )
    alpha_per_stratum = alpha / max(histograms.count(), 1)

    def select_level(histogram: list[list[int]]) -> tuple:
        counts = np.zeros((2, STRICTNESS_LEVELS + 2), np.int64)
        for quality, level, count in histogram:
            counts[quality, level] = count
        cum_bad, cum_good = counts.cumsum(axis=1)
        bounds = [0.0]
        for n_rejected in cum_good[1:-1]:
            if (
                bound := binomial_upper_bound(
                    n_rejected, cum_good[-1], alpha_per_stratum
                )
            ) > max_risk:
                break
            bounds.append(bound)
        level = int((cum_bad - cum_good)[: len(bounds)].argmax())
        return (
            np.int32(level),
            cum_good[-1],
            cum_good[level],
            cum_bad[level],
            bounds[level],
        )

    @arrow_udf(_CALIBRATION_SCHEMA)
    def calibrate_strata(histogram_batch: pa.Array) -> pa.Array:
        fields = map(pa.array, zip(*map(select_level, histogram_batch.to_pylist())))
        return pa.StructArray.from_arrays(
            fields,
            ["strictness", "good", "good_rejected", "bad_rejected", "risk_bound"],
        )

    cutoffs = struct(
        *(rule.cutoff(col("strictness")).alias(rule.name) for rule in rules)
    )
    calibration = (
        with_struct_fields(histograms, calibrate_strata("cells"))
        .drop("cells")
        .withColumn("cutoffs", cutoffs)
    )
    return calibration.withColumnRenamed("stratum", stratum_col)


def apply_rules(
    metrics_df: DataFrame,
    calibration: DataFrame,
    stratum_col: str,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Add the stratum's ``strictness``, the ``failed_rules`` at that level and ``kept``, overwriting existing columns.

    A signal equal to its cutoff passes. Only the base rules apply to uncalibrated strata.
    """
    with_strictness = attach_lookup(
        metrics_df, calibration.select(stratum_col, "strictness"), [stratum_col]
    )
    with_strictness = with_strictness.withColumn(
        "strictness", coalesce("strictness", lit(0))
    )
    failed_rules = array(
        *(when(rule.fails_from() <= col("strictness"), rule.name) for rule in rules)
    )
    evaluated = with_strictness.withColumn("failed_rules", array_compact(failed_rules))
    return evaluated.withColumn(
        "kept", expr("NOT base_failed AND size(failed_rules) = 0")
    )


def evaluate_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    max_risk: float = 0.05,
) -> DataFrame:
    """Calibrate the rules on ``labels`` and return ``doc_id``, ``stratum``, metrics and rule results for each row.

    The rules are predefined and only their strictness is fitted, so all labels serve as the holdout set. Texts are
    read once and never shuffled. Duplicate rows are each evaluated but count once in calibration; an id with
    conflicting labels counts as good. Other columns are ignored.
    """
    metrics_df = materialize(
        compute_text_metrics(
            docs.select("doc_id", "text", col(stratum_col).alias("stratum"))
        ).drop("text")
    )
    holdout = metrics_df.distinct().join(
        labels.groupBy("doc_id").agg(F.max("quality").alias("quality")), "doc_id"
    )
    return apply_rules(
        metrics_df, calibrate(holdout, "stratum", max_risk=max_risk), "stratum"
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and ``kept`` flag, calibrated to a 5% maximum false rejection rate per language."""
    evaluated = evaluate_quality_rules(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    reasons = array_join("failed_rules", ",").alias("failed_rules")
    return evaluated.select(
        "doc_id", *BASE_METRICS, "base_failed", "kept", "strictness", reasons
    )

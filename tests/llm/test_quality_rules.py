import math
import random
import re

import pytest

from fleet_telemetry.llm.common import read_table
from fleet_telemetry.llm.quality_rules import (
    BASE_METRICS,
    Rule,
    apply_rules,
    binomial_upper_bound,
    calibrate,
    evaluate_quality_rules,
    compute_text_metrics,
    rule_verdicts,
)
from tests.llm.corpus import (
    collect_by_id,
    documents,
    make_edge_case_texts,
    prose,
    with_colliding_columns,
)
from tests.support import create_df, values

LABEL_SCHEMA = "doc_id bigint, quality int"
NOISE_RULE = [Rule("noisy", "noise", 1.0, 0.0)]


def reference_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngram_starts = {}
    for start in range(len(words) - 7):
        ngram_starts.setdefault(tuple(words[start : start + 8]), []).append(start)
    repeated_positions = {
        start + offset
        for starts in ngram_starts.values()
        if starts[1:]
        for start in starts
        for offset in range(8)
    }
    duplicate_lines = sum(line in lines[:i] for i, line in enumerate(lines))
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        duplicate_lines,
        len(repeated_positions),
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "a ", "é#\n", "\n"], k=rng.randrange(60)))
        for _ in range(200)
    ] + make_edge_case_texts()
    metrics_df = compute_text_metrics(with_colliding_columns(documents(spark, texts)))
    assert values(metrics_df, *BASE_METRICS, by=["doc_id"]) == [
        reference_metrics(text or "") for text in texts
    ]


def test_base_rules_at_boundary_values(spark):
    texts = [
        " ".join(["a"] * n_repeated + list(map(str, range(n_unique))))
        for n_repeated, n_unique in [(0, 19), (0, 20), (9, 21), (9, 20)]
    ]
    assert values(
        compute_text_metrics(documents(spark, texts)), "base_failed", by=["doc_id"]
    ) == [True, False, False, True]


@pytest.mark.parametrize(("failures", "trials"), [(0, 1), (0, 59), (3, 100), (40, 900)])
def test_binomial_tail_at_upper_bound_equals_significance_level(failures, trials):
    rate = binomial_upper_bound(failures, trials, 0.05)
    tail = sum(
        math.comb(trials, count) * rate**count * (1 - rate) ** (trials - count)
        for count in range(failures + 1)
    )
    assert tail == pytest.approx(0.05)


def test_risk_bound_holds_per_stratum_with_overlapping_classes(spark):
    """Noise is uniform, so cutoff c rejects 1 - c of good documents; a stricter cutoff always rejects more bad ones."""
    rng = random.Random(0)
    rows = [
        (stratum, quality, rng.random(), False)
        for stratum in range(30)
        for quality in (0, 0, 0, 1) * 300
    ]
    holdout_df = create_df(
        spark, rows, "stratum int, quality int, noise double, base_failed boolean"
    )
    for row in calibrate(holdout_df, "stratum", NOISE_RULE, max_risk=0.2).collect():
        assert 0.05 < 1 - row.cutoffs.noisy <= 0.2 and row.risk_bound <= 0.2


def test_more_strata_require_more_samples(spark):
    """59 clean examples bound the risk at 5% at a significance level of 5%, but not at 2.5%."""
    schema = "stratum string, quality int, noise double, base_failed boolean"
    rows = [(None, 1, 0.0, False)] * 59 + [
        (None, 0, 0.9, False),
        (None, 1, 0.9, True),
        (None, None, 0.9, False),
    ]
    for extra_rows, expected_kept in [([], False), ([("other", 1, 0.0, False)], True)]:
        calibration = calibrate(
            create_df(spark, rows + extra_rows, schema), "stratum", NOISE_RULE
        )
        test_df = create_df(
            spark, [(None, 0, 0.9, False), ("unseen", 0, 0.9, False)], schema
        )
        assert values(
            apply_rules(test_df, calibration, "stratum", NOISE_RULE),
            "kept",
            by=["stratum"],
        ) == [expected_kept, True]


def test_rejects_low_quality_documents_and_handles_edge_case_rows(spark):
    # These texts are intentionally corrupted to serve as low-quality examples.
    low_quality_texts = [prose(seed).upper() for seed in range(3)]
    texts = [*map(prose, range(100)), *low_quality_texts, None, prose(500)]
    docs = with_colliding_columns(documents(spark, texts, ids=[*range(104), None]))
    labels = create_df(
        spark,
        [(doc_id, int(doc_id < 100)) for doc_id in range(102)] + [(5, 0), (None, 1)],
        LABEL_SCHEMA,
    )
    verdicts_df = evaluate_quality_rules(docs.union(docs), labels)
    rows = collect_by_id(verdicts_df)
    assert {doc_id for doc_id, row in rows.items() if not row.kept} == {
        100,
        101,
        102,
        103,
    }
    assert rows[102].failed_rules == ["capitals"] and verdicts_df.count() == 2 * len(
        texts
    )


def test_handles_empty_documents_and_labels(spark):
    assert (
        evaluate_quality_rules(
            documents(spark, []), create_df(spark, [], LABEL_SCHEMA)
        ).collect()
        == []
    )
    assert values(
        evaluate_quality_rules(
            documents(spark, [prose(1).upper()]), create_df(spark, [], LABEL_SCHEMA)
        ),
        "kept",
    ) == [True]


def test_job_keeps_good_documents_and_drops_bad_ones(spark, fleet):
    verdicts_df = rule_verdicts(spark, fleet).join(
        read_table(spark, fleet, "labels"), "doc_id"
    )
    rows = (
        verdicts_df.filter("NOT base_failed AND strictness > 0")
        .select("quality", "kept")
        .collect()
    )
    good_kept, bad_kept = (
        [kept for quality, kept in rows if quality == label] for label in (1, 0)
    )
    assert sum(good_kept) >= 0.98 * len(good_kept) and sum(bad_kept) < 0.1 * len(
        bad_kept
    )

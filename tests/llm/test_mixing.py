import math
import random
from collections import Counter

import numpy as np
import pytest

from fleet_telemetry.llm.mixing import (
    compute_capped_targets,
    mix_documents,
    pivotal_sample,
    plan_mix,
    source_mix,
    compute_word_counts,
)
from tests.llm.corpus import documents, make_edge_case_texts, with_colliding_columns
from tests.support import create_df, values

DOC_SIZE_SCHEMA = "doc_id bigint, source string, size bigint"


def test_redistributes_excess_until_no_target_exceeds_cap():
    assert compute_capped_targets([10, 100, 40], [3, 1, 2], 1.5, 2) == [20, 125, 80]
    assert compute_capped_targets([100, 100, 100], [1, 1, 1], 1.5, 2) == [150] * 3
    assert compute_capped_targets([0, 10, 90], [3, 1, 0], 1.5, 2) == [0, 20, 0]


def test_pivotal_sample_preserves_total_size_and_inclusion_probabilities():
    probs = [0.1, 0.5, 0.5, 0.9, 0.3, 0.7]
    sizes = [5, 1, 1, 40, 7, 13]
    rng = random.Random(0)
    outcomes = np.array(
        [
            pivotal_sample(list(probs), sizes, [rng.random() for _ in sizes])
            for _ in range(20_000)
        ]
    )
    assert np.allclose(outcomes @ sizes, np.dot(probs, sizes))
    assert ((outcomes > 0) & (outcomes < 1)).sum(axis=1).max() == 1
    assert outcomes.mean(axis=0) == pytest.approx(probs, abs=0.015)


def test_multilevel_sampling_is_deterministic_and_within_half_a_document_of_target(
    spark,
):
    rng = random.Random(0)
    rows = [
        (doc_id, rng.choice(["hot"] * 4 + ["Z", "é", None]), rng.randint(1, 50))
        for doc_id in range(900)
    ]
    sizes_df = create_df(spark, rows, DOC_SIZE_SCHEMA)
    plan = sorted(plan_mix(sizes_df, [1, 5, 1], fan_in=6).collect())
    for source in ("hot", "Z", "é", None):
        source_rows = [
            (row, size) for row, (_, _, size) in zip(plan, rows) if row.source == source
        ]
        target = source_rows[0][0].target
        epochs = source_rows[0][0].target / sum(size for _, size in source_rows)
        assert abs(sum(row.copies * size for row, size in source_rows) - target) <= 25
        assert {row.copies for row, _ in source_rows} == {
            math.floor(epochs),
            math.ceil(epochs),
        }
    assert plan == sorted(
        plan_mix(sizes_df.repartition(7), [1, 5, 1], fan_in=6).collect()
    )
    assert plan != sorted(plan_mix(sizes_df, [1, 5, 1], seed=1).collect())


def test_weights_cycle_over_sources_in_code_point_order_with_nulls_last(spark):
    sizes_df = create_df(
        spark,
        [
            (doc_id, source, 100)
            for doc_id, source in enumerate(["B", "a", "\uffff", "😀", None])
        ],
        DOC_SIZE_SCHEMA,
    )
    assert values(plan_mix(sizes_df, [3, 1, 2], budget=1), "target", by=["doc_id"]) == [
        150,
        50,
        100,
        150,
        50,
    ]
    assert values(
        plan_mix(sizes_df, {None: 1, "a": 1}, budget=0.4), "copies", by=["doc_id"]
    ) == [0, 1, 0, 0, 1]
    with pytest.raises(ValueError):
        plan_mix(sizes_df, [-1])


def test_word_counts_for_edge_case_texts(spark):
    sizes = values(
        compute_word_counts(documents(spark, make_edge_case_texts())),
        "size",
        by=["doc_id"],
    )
    assert sizes == [0, 0, 0, 1, 3, 3, 6, 4, 60, 1, 60_000]


@pytest.mark.usefixtures("tight_limits")
def test_upsampling_preserves_rows_with_duplicate_or_null_ids(spark):
    docs = documents(
        spark,
        ["a b", "a b", "c", None, "d"],
        [1, 1, None, 3, 4],
        sources=["s", "s", None, "s", "t"],
    )
    mixed_df = mix_documents(
        docs := with_colliding_columns(docs), {"s": 1, None: 1}, budget=2
    )
    assert Counter(values(mixed_df, "doc_id", "text", "copies")) == {
        (1, "a b", "extra"): 4,
        (None, "c", "extra"): 2,
    }
    assert mixed_df.columns == docs.columns


def test_handles_empty_input_and_null_size(spark):
    assert mix_documents(documents(spark, [])).collect() == []
    assert values(
        plan_mix(create_df(spark, [(1, "s", None)], DOC_SIZE_SCHEMA), [1]),
        "target",
        "copies",
    ) == [(0, 0)]


def test_job_samples_150_percent_of_corpus_size(spark, fleet):
    mix_pdf = source_mix(spark, fleet).toPandas()
    source_stats = mix_pdf.groupby("source").agg(
        {"taken": "sum", "target": "first", "size": "max"}
    )
    assert len(mix_pdf) == 1000 and (mix_pdf["taken"] <= 2 * mix_pdf["size"]).all()
    assert source_stats["target"].sum() == pytest.approx(1.5 * mix_pdf["size"].sum())
    assert (
        (source_stats["taken"] - source_stats["target"]).abs()
        <= source_stats["size"] / 2
    ).all()

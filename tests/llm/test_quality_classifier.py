import numpy as np
import pytest

from fleet_telemetry.llm.common import read_table
from fleet_telemetry.llm.quality_classifier import (
    FtrlParams,
    HashedNgrams,
    quality_scores,
    score_quality,
    train_quality_model,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_texts,
    prose,
    with_colliding_columns,
)
from tests.support import create_df, get_physical_plan, values

LABEL_SCHEMA = "doc_id bigint, quality int"


def example(seed):
    # Every third text is intentionally corrupted to serve as a low-quality example.
    return prose(seed) if seed % 3 else prose(seed).replace(" ", "$$$ ")


@pytest.fixture(scope="module")
def training(spark):
    labels = [(seed, int(seed % 3 > 0)) for seed in range(120)]
    return documents(spark, [example(seed) for seed in range(120)]), create_df(
        spark, labels, LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(training):
    return train_quality_model(*training, shard_rows=30)


def test_ftrl_updates_match_hand_computed_values():
    ftrl = FtrlParams(alpha=1, beta=1, l1=0.2, l2=0)
    z = np.zeros(2)
    n = np.zeros(2)
    ftrl.learn(z, n, np.array([0, 1]), np.array([1.0, 0.2]), 1)
    assert ftrl.weights(z, n) == pytest.approx([0.3 / 1.5, 0])
    ftrl.learn(z, n, np.array([0]), np.array([1.0]), 0)
    gradient = 1 / (1 + np.exp(-0.2))
    assert z[0] == pytest.approx(
        -0.5 + gradient - (np.hypot(0.5, gradient) - 0.5) * 0.2
    )


def test_features_capture_word_order_and_repetition_but_ignore_case():
    featurizer = HashedNgrams()
    assert len(featurizer(b"a b c")[0]) == 3 + 2 + 3
    assert (
        set(featurizer(b"a b c")[0])
        == set(featurizer(b"A  B\nc")[0])
        != set(featurizer(b"c b a")[0])
    )
    assert featurizer(b"a a a")[1][-3:] ** 2 == pytest.approx([2 / 5, 0, 1])


def test_model_trained_on_shards_classifies_unseen_texts(spark, model):
    seeds = range(500, 560)
    scored_df = score_quality(
        documents(spark, [example(seed) for seed in seeds]), model
    )
    assert values(scored_df, "predicted", by=["doc_id"]) == [
        int(seed % 3 > 0) for seed in seeds
    ]
    assert "Exchange" not in get_physical_plan(scored_df)


def test_training_ignores_partitioning_duplicates_nulls_and_extra_columns(
    spark, training, model
):
    docs, labels = training
    labels = labels.union(labels).union(
        create_df(spark, [(None, 1), (1, None), (999, 0)], LABEL_SCHEMA)
    )
    retrained = train_quality_model(
        with_colliding_columns(docs.union(docs).repartition(5)), labels, shard_rows=30
    )
    assert np.array_equal(retrained.weights, model.weights)


def test_scores_all_edge_case_rows(spark, model):
    texts = make_edge_case_texts()
    docs = with_colliding_columns(documents(spark, texts, ids=[None] * len(texts)))
    for row in score_quality(docs.union(docs), model).collect():
        assert row.score == pytest.approx(model.probability((row.text or "").encode()))
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)


def test_long_text_is_not_truncated(model):
    clean_text = prose(1, 20_000)
    assert (
        model.probability(clean_text.encode())
        > 0.5
        > model.probability((clean_text + "$$$ the" * 200_000).encode())
    )


def test_untrained_model_returns_neutral_score(spark):
    untrained = train_quality_model(
        documents(spark, []), create_df(spark, [], LABEL_SCHEMA)
    )
    assert (
        values(
            score_quality(documents(spark, ["a", None]), untrained),
            "score",
            "predicted",
        )
        == [(0.5, 1)] * 2
    )
    assert score_quality(documents(spark, []), untrained).collect() == []


def test_held_out_accuracy(spark, fleet):
    holdout_df = (
        quality_scores(spark, fleet)
        .filter("held_out")
        .join(read_table(spark, fleet, "labels"), "doc_id")
    )
    positive_rates = dict(holdout_df.groupBy("quality").avg("predicted").collect())
    assert positive_rates[1] > 0.97 and positive_rates[0] < 0.1

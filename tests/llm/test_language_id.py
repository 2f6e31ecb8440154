import numpy as np
import pytest

from fleet_telemetry.llm.byte_gru import PAD, ByteGru, init_byte_gru
from fleet_telemetry.llm.common import read_table
from fleet_telemetry.llm.language_id import (
    identify_languages,
    filter_by_language_score,
    label_language_spans,
    language_predictions,
    train_language_model,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_texts,
    prose,
    with_colliding_columns,
)
from tests.support import get_physical_plan, values

LANGUAGES = ["de", "en", "fr"]


@pytest.fixture(scope="module")
def training(spark):
    langs = LANGUAGES * 20
    texts = [prose(seed, lang=lang) for seed, lang in enumerate(langs)]
    return documents(
        spark, [*texts, None, "123", "unlabelled"], langs=[*langs, "xx", "yy", None]
    )


@pytest.fixture(scope="module")
def model(training):
    return train_language_model(training, steps=60)


@pytest.fixture
def network():
    return ByteGru(
        *(
            weights.astype(float)
            for weights in init_byte_gru(3, 2, np.random.default_rng(0))
        )
    )


def test_backpropagation_matches_finite_differences(network):
    windows = np.array([[1, 2, 0, 1, 2], [2, 2, 1, PAD, PAD]], np.uint8)
    labels = np.array([0, 1])

    def loss():
        return -np.log(
            network.probabilities(windows)[:, labels, [0, 1]][windows.T != PAD]
        ).mean()

    for weights, gradient in zip(network, network.gradients(windows, labels)):
        for index in (
            idx
            for idx in np.ndindex(weights.shape)
            if weights is not network.inputs or idx[1] % 256 < 4
        ):
            base_loss = loss()
            weights[index] += 1e-7
            assert gradient[index] == pytest.approx(
                (loss() - base_loss) / 1e-7, abs=1e-5
            )
            weights[index] -= 1e-7


@pytest.mark.filterwarnings("error")
@pytest.mark.parametrize("scale", [1, 10_000])
def test_forward_pass_matches_reference_gru_including_saturated_gates(network, scale):
    network, text = network._replace(inputs=network.inputs * scale), list(
        b"gated units"
    )

    def reference_logits(direction, symbols):
        state = np.zeros(3)
        for symbol in symbols:
            input_proj = network.inputs[:, 256 * direction + symbol]
            hidden_proj = state @ network.recurrent[:, direction]
            reset, update = 0.5 + 0.5 * np.tanh((input_proj[:2] + hidden_proj[:2]) / 2)
            state = update * state + (1 - update) * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            yield network.output[direction] @ state

    exp_logits = np.exp(
        np.array([*reference_logits(0, text)])
        + np.array([*reference_logits(1, text[::-1])])[::-1]
        + network.bias.T
    )
    actual = network.probabilities(np.array([text], np.uint8))[:, :, 0]
    assert np.allclose(actual, exp_logits / exp_logits.sum(axis=1, keepdims=True))


def test_uses_bidirectional_context_and_ignores_padding(network):
    baseline, changed_end, changed_start = network.probabilities(
        np.array([[1, 2, 3], [1, 2, 4], [4, 2, 3]], np.uint8)
    ).T
    assert baseline[0, 0] != changed_end[0, 0] and baseline[0, 2] != changed_start[0, 2]
    padded = network.probabilities(np.array([[1, 2, 3, PAD, PAD]], np.uint8)).T[0]
    assert np.allclose(padded[:, :3], baseline) and not padded[:, 3:].any()


def test_identifies_unseen_texts_using_all_bytes(spark, model):
    texts = [prose(100, lang=lang) for lang in LANGUAGES] + [
        prose(1, 9000, "en") + " " + prose(2, 20_000, "fr")
    ]
    predictions_df = identify_languages(documents(spark, texts), model)
    assert model.languages == tuple(LANGUAGES)
    assert values(predictions_df, "lang_pred", by=["doc_id"]) == [*LANGUAGES, "fr"]
    assert "Exchange" not in get_physical_plan(predictions_df)


def test_spans_locate_language_boundary(spark, model):
    english = prose(1, 100, "en") + " "
    german = prose(2, 100, "de")
    spans, null_text_spans = values(
        label_language_spans(documents(spark, [english + german, None]), model),
        "lang_spans",
    )[::-1]
    labels = [span.lang for span in spans for _ in range(span.start, span.end)]
    expected = ["en"] * len(english.encode()) + ["de"] * len(german.encode())
    assert null_text_spans == [] and np.mean(np.array(labels) == expected) > 0.9


def test_handles_edge_case_rows(spark, model):
    texts = make_edge_case_texts() * 2
    docs = with_colliding_columns(
        documents(spark, texts, ids=[None] * len(texts), langs=[None] * len(texts))
    )
    for row in identify_languages(docs, model).collect():
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (LANGUAGES if has_letter else ["und"])
        assert 1 / 3 <= row.score <= 1 if has_letter else row.score == 0
    filtered_df = filter_by_language_score(docs, model, min_score=0)
    assert (
        filtered_df.columns == docs.columns
        and filtered_df.filter("lang IS NOT NULL").count() == len(texts) - 8
    )
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1


def test_filters_out_evenly_mixed_language_text(spark, model):
    mixed_text = " ".join(prose(1, 300, lang)[:1000] for lang in LANGUAGES)
    assert values(
        filter_by_language_score(documents(spark, [mixed_text, prose(7)]), model),
        "doc_id",
    ) == [1]


def test_training_does_not_depend_on_partitioning(training):
    first, second = (
        train_language_model(docs, steps=2)
        for docs in (training, training.repartition(3))
    )
    assert all(map(np.array_equal, first.network, second.network))


def test_untrained_model_predicts_undetermined(spark):
    untrained = train_language_model(documents(spark, []))
    assert values(
        identify_languages(documents(spark, ["words"]), untrained), "lang_pred", "score"
    ) == [("und", 0)]
    assert identify_languages(documents(spark, []), untrained).collect() == []


def test_held_out_accuracy(spark, fleet):
    holdout_df = (
        language_predictions(spark, fleet)
        .filter("held_out")
        .join(read_table(spark, fleet, "documents"), "doc_id")
    )
    assert holdout_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.97

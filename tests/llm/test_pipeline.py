from collections import Counter

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from fleet_telemetry.llm.piece_vocabulary import load_vocabulary
from fleet_telemetry.sources.scratch import materialize
from tests.llm.corpus import documents, prose, with_colliding_columns


def test_each_stage_consumes_previous_stage_output(spark):
    langs = ["de", "en", "fr"] * 10
    clean_texts = [prose(seed, 200, lang) for seed, lang in enumerate(langs)]
    # The password is a dummy test value.
    edge_cases = [
        None,
        "",
        "12 34",
        clean_texts[1],
        clean_texts[1].upper(),
        f"{prose(40)} password=hunter22",
        prose(41, 20_000),
        clean_texts[0],
    ]
    ids = [*range(36), None, 0]
    sources = ["a", None] * 19
    docs = with_colliding_columns(
        documents(spark, clean_texts + edge_cases, ids, langs + [None] * 8, sources)
    )
    input_columns, results = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_columns
        docs = materialize(stage(spark, docs, "unused"))
        results.append(docs.collect())
    identified, deduplicated, redacted, mixed, encoded = results

    assert Counter(row.doc_id for row in identified) == Counter(ids) - Counter(
        [30, 31, 32]
    )
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [*range(30), 35, None]
    )
    assert {row.text for row in redacted} - {row.text for row in deduplicated} == {
        f"{prose(40)} [REDACTED]"
    }
    assert len(redacted) == len(deduplicated) and all(
        row.n_chars == len(row.text) for row in redacted
    )
    assert set(mixed) <= set(redacted) and max(Counter(mixed).values()) == 2
    decode = SentencePieceProcessor(model_proto=load_vocabulary().model).decode
    assert Counter((row.doc_id, decode(row.ids)) for row in encoded) == Counter(
        (row.doc_id, row.text) for row in mixed
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.collect() == [] and result.columns == [
        "doc_id",
        "ids",
        "n_pieces",
        "round_trip",
    ]

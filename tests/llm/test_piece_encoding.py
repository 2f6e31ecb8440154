import os
import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from fleet_telemetry.llm.common import read_table
from fleet_telemetry.llm.piece_encoding import (
    decode_ids,
    encode_texts,
    piece_ids,
    tokenize_documents,
)
from fleet_telemetry.llm.piece_lattice import segment_words
from fleet_telemetry.llm.piece_vocabulary import load_vocabulary
from tests.llm.corpus import (
    documents,
    make_edge_case_texts,
    prose,
    with_colliding_columns,
)
from tests.support import create_df, get_physical_plan, values

# Serialized protobuf fields that override the model type and whitespace handling when appended to a model.
UNIGRAM_MODEL_PROTO = b"\x12\x02\x18\x01"
REMOVE_EXTRA_WHITESPACE_PROTO = b"\x1a\x02\x20\x01"


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )


def altered(vocabulary, model_dir: Path, proto_override: bytes):
    (model_dir / "altered.model").write_bytes(vocabulary.model + proto_override)
    return load_vocabulary(str(model_dir / "altered.model"))


def encode_with_sentencepiece(vocabulary, texts):
    return SentencePieceProcessor(model_proto=vocabulary.model).encode(
        [text or "" for text in texts], num_threads=1
    )


def test_encoding_matches_sentencepiece_on_adversarial_texts(spark, vocabulary):
    rng = random.Random(0)
    pieces = vocabulary.pieces["piece"].to_pylist()
    texts = ["".join(rng.choices(pieces, k=6)) for _ in range(600)]
    texts += [
        "".join(rng.choices(alphabet, k=30))
        for alphabet in ("ab", " =-", "eraint ", " \r;}")
        for _ in range(50)
    ]
    texts += [
        f"x{char * count}{suffix}"
        for char in (" ", "a", "=")
        for count in range(50)
        for suffix in ("", "the")
    ]
    texts += ["<s> </s> <unk> <0x41>", "a▁b ▁", "ﬁ ① 🜁 e\u0301"]
    encoded_df = encode_texts(documents(spark, texts), vocabulary)
    assert values(encoded_df, "ids", by=["doc_id"]) == encode_with_sentencepiece(
        vocabulary, texts
    )


@pytest.mark.parametrize(
    "limits",
    [{}, {"broadcast_bytes": 0}, {"broadcast_bytes": 2000, "longest_word": 6}],
    ids=str,
)
def test_edge_case_rows_round_trip_regardless_of_limits(spark, vocabulary, limits):
    texts = make_edge_case_texts(3000) * 2
    docs = with_colliding_columns(
        documents(spark, texts, ids=[None, 1] * (len(texts) // 2))
    )
    encoded_df = encode_texts(docs, vocabulary, **limits)
    rows = encoded_df.withColumn("decoded", decode_ids("ids", vocabulary)).collect()
    assert len(rows) == len(texts) and encoded_df.columns == docs.columns
    assert [row.ids for row in rows] == encode_with_sentencepiece(
        vocabulary, [row.text for row in rows]
    )
    assert all(row.decoded == (row.text or "") for row in rows)


def test_multi_megabyte_texts_round_trip(spark, vocabulary):
    docs = documents(spark, [(prose(1, 50) + "\n") * 15_000, "end"] * 2).coalesce(1)
    assert values(tokenize_documents(docs, vocabulary), "round_trip") == [True] * 4


def test_unigram_model_selects_highest_scoring_segmentation(
    spark, vocabulary, tmp_path
):
    unigram = altered(vocabulary, tmp_path, UNIGRAM_MODEL_PROTO)
    texts = [prose(seed, 3, "fr") + "\t🜁" for seed in range(60)]
    get_score = SentencePieceProcessor(model_proto=unigram.model).get_score
    rows = (
        tokenize_documents(documents(spark, texts), unigram).orderBy("doc_id").collect()
    )
    assert (
        vocabulary.is_bpe and not unigram.is_bpe and all(row.round_trip for row in rows)
    )
    assert [sum(get_score(row.ids)) for row in rows] == [
        sum(get_score(ids)) for ids in encode_with_sentencepiece(unigram, texts)
    ]


def test_rejects_model_with_normalization(vocabulary, tmp_path):
    with pytest.raises(ValueError):
        altered(vocabulary, tmp_path, REMOVE_EXTRA_WHITESPACE_PROTO)


def test_segmentation_avoids_extra_shuffles_and_python_udfs(spark, vocabulary):
    words_df = create_df(spark, [(" the",), (" the",), ("",), (None,)], "word string")
    segmented_df = segment_words(words_df, vocabulary, characters=10**6)
    plan = get_physical_plan(segmented_df)
    assert "ENSURE_REQUIREMENTS" not in plan and "Python" not in plan
    assert values(segmented_df, "ids") == encode_with_sentencepiece(vocabulary, ["the"])


def test_decode_handles_special_null_and_invalid_ids(spark, vocabulary):
    ids_df = spark.sql(
        "VALUES (1, array(1, 272, NULL, -4, 99999, 2)), (2, NULL), (3, array(258)) AS t(n, ids)"
    )
    assert values(
        ids_df.withColumn("text", decode_ids("ids", vocabulary)), "text", by=["n"]
    ) == ["the", "", "\ufffd"]


def test_handles_empty_input_and_null_text(spark, vocabulary):
    assert tokenize_documents(documents(spark, []), vocabulary).collect() == []
    assert values(
        tokenize_documents(documents(spark, [None]), vocabulary), "ids", "round_trip"
    ) == [([], True)]


def test_job_encodes_every_document(spark, vocabulary, small_fleet):
    texts = values(read_table(spark, small_fleet, "documents"), "text", by=["doc_id"])
    expected = [
        (ids, len(ids), True) for ids in encode_with_sentencepiece(vocabulary, texts)
    ]
    assert (
        values(
            piece_ids(spark, small_fleet),
            "ids",
            "n_pieces",
            "round_trip",
            by=["doc_id"],
        )
        == expected
    )

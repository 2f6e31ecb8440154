from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleet_telemetry.llm.chunk_fingerprints import (
    GEAR_TABLE,
    Chunker,
    fingerprint_documents,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_texts,
    prose,
    with_colliding_columns,
)
from tests.support import create_df, get_physical_plan, values


def reference_chunks(text: bytes) -> list[bytes]:
    boundaries, rolling_hash = [0], 0
    for end, byte in enumerate(text, start=1):
        rolling_hash = (4 * rolling_hash + int(GEAR_TABLE[byte])) % 2**32
        length = end - boundaries[-1]
        if (
            end == len(text)
            or length == 256
            or length >= 16
            and rolling_hash < (2**24 if length < 64 else 2**28)
        ):
            boundaries.append(end)
    return [text[start:end] for start, end in pairwise(boundaries)]


@given(st.binary(max_size=40), st.integers(0, 40), st.integers(0, 400))
@settings(deadline=None)
def test_chunk_boundaries_match_sequential_gear_hash(pattern, num_repeats, num_words):
    text = pattern * num_repeats + prose(num_words, num_words).encode()
    assert [
        text[start:end] for start, end in pairwise(Chunker().cuts(text))
    ] == reference_chunks(text)


def test_normalisation_reduces_chunk_size_variance():
    text = prose(1, 20_000).encode()
    baseline_sizes, normalised_sizes = (
        np.diff(Chunker(normalisation=level).cuts(text)) for level in (0, 2)
    )
    assert normalised_sizes.std() < 0.6 * baseline_sizes.std()


def test_containment_is_length_weighted_and_shift_resistant(spark):
    text = prose(1, 2000)
    other_texts = [
        text,
        "x" + text,
        prose(2) + text + prose(3),
        text[:5000] + "edit" + text[5000:],
        text[:6000],
        prose(4),
    ]
    df = create_df(
        spark,
        [(doc_id, text, other) for doc_id, other in enumerate(other_texts)],
        "doc_id int, text string, b string",
    )
    result_df = fingerprint_documents(df, other="b")
    scores = values(result_df, "near_other", by=["doc_id"])
    text_chunks = set(reference_chunks(text.encode()))
    shared_chunks = [
        text_chunks.intersection(reference_chunks(other.encode()))
        for other in other_texts
    ]
    assert scores == pytest.approx(
        [sum(map(len, chunks)) / sum(map(len, text_chunks)) for chunks in shared_chunks]
    )
    assert (
        scores[0] == 1
        and min(scores[1:4]) > 0.9
        and scores[4] == pytest.approx(6000 / len(text), abs=0.02)
    )
    assert scores[5] == 0 and "Exchange" not in get_physical_plan(result_df)


def test_handles_edge_case_documents(spark):
    texts = make_edge_case_texts()
    docs_df = with_colliding_columns(documents(spark, texts * 2))
    rows = (
        fingerprint_documents(docs_df, same="text", other="lang")
        .orderBy("doc_id")
        .collect()
    )
    fingerprints = [bytes(row.fingerprint) for row in rows]
    assert (
        fingerprints[:2] == [b"", b""]
        and fingerprints[: len(texts)] == fingerprints[len(texts) :]
    )
    assert len(set(fingerprints)) == len(texts) - 1
    assert {(row.near_same, row.near_other) for row in rows} == {(1, 0)}
    assert fingerprint_documents(documents(spark, [])).collect() == []


def test_rejects_invalid_chunk_sizes():
    with pytest.raises(ValueError):
        Chunker(shortest=100, usual=64)

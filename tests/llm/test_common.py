import zlib
from collections import Counter

import pytest

from fleet_telemetry.llm.common import attach_lookup, bounded_sample, fold
from tests.llm.corpus import documents, with_colliding_columns
from tests.support import LOW_THRESHOLD_CONF, create_df, settings, values


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    docs_df = documents(spark, ["x"] * 2000, langs=["en"] * 1950 + ["fr"] * 50)
    sample = values(bounded_sample(docs_df, 200, 0, "lang"), "doc_id", "lang")
    lang_counts = Counter(lang for _, lang in sample)
    assert lang_counts["fr"] == 50 and 70 < lang_counts["en"] <= 150
    assert sample == values(
        bounded_sample(docs_df.repartition(5), 200, 0, "lang"), "doc_id", "lang"
    )
    assert all(bounded_sample(docs_df, 10, seed).count() <= 10 for seed in range(3))


@pytest.mark.parametrize(
    "limits", [{}, LOW_THRESHOLD_CONF], ids=["broadcast", "salted"]
)
def test_attach_lookup_matches_null_and_hot_keys_and_replaces_colliding_columns(
    spark, limits
):
    docs_df = with_colliding_columns(
        documents(spark, ["x"] * 100, sources=[None] * 99 + ["other"])
    )
    with settings(spark, limits):
        joined_df = attach_lookup(
            docs_df,
            create_df(spark, [(None, 7)], "source string, score int"),
            ["source"],
        )
        assert Counter(values(joined_df, "score", "_salt")) == {
            (7, "extra"): 99,
            (None, "extra"): 1,
        }
    assert sorted(joined_df.columns) == sorted(docs_df.columns)


def test_folds_are_assigned_by_crc32_of_id_string(spark):
    ids = [-5, 0, 7, 2**62]
    folds_df = documents(spark, ["x"] * 4, ids).withColumn("fold", fold(5))
    assert values(folds_df, "fold", by=["doc_id"]) == [
        zlib.crc32(str(doc_id).encode()) % 5 for doc_id in ids
    ]

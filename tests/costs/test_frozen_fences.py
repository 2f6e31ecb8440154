"""With frozen IQR fences, a load cleans only its own turbine-days and copies the other rows in those partitions."""

import pytest

from fleet_telemetry.operators.joins import join_sparse
from fleet_telemetry.settings import BROADCAST_BYTES, compact_parquet_settings
from tests.support import assert_same_rows, settings, values


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_sparse_join_above_broadcast_threshold_matches_regular_join(spark, how):
    df = spark.range(3000).selectExpr("nullif(id % 1000, 7) AS k", "id")
    lookup_df = spark.range(0, 2000, 10).selectExpr(
        "int(nullif(id, 20)) AS k", "id AS v"
    )
    with settings(spark, {BROADCAST_BYTES: 2000}):
        assert_same_rows(
            join_sparse(df, lookup_df, ["k"], how), df.join(lookup_df, "k", how)
        )


def test_compact_parquet_settings_keep_smaller_split_size_and_restore_conf_on_exit(
    spark,
):
    split_size_key = "spark.sql.files.maxPartitionBytes"
    codec_key = "spark.sql.parquet.compression.codec"
    with settings(spark, {split_size_key: "1m", codec_key: "gzip"}):
        with compact_parquet_settings(spark):
            assert [spark.conf.get(split_size_key), spark.conf.get(codec_key)] == [
                str(2**20),
                "zstd",
            ]
        assert [spark.conf.get(split_size_key), spark.conf.get(codec_key)] == [
            "1m",
            "gzip",
        ]

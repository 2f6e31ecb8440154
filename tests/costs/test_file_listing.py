"""File listing parallelism does not grow with the number of input files."""

from fleet_telemetry.sources.csv_files import stream_feeds
from fleet_telemetry.streaming import ingest
from tests.support import CSV_HEADER, hour, create_csv_lines_df, values


def test_stream_is_defined_once_with_two_listing_tasks_per_core(
    spark, tmp_path, monkeypatch
):
    listing_task_counts = []

    def spy_stream_feeds(session, path):
        listing_task_counts.append(
            int(
                session.conf.get(
                    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
                )
            )
        )
        return stream_feeds(session, path)

    monkeypatch.setattr(ingest, "stream_feeds", spy_stream_feeds)
    files = {f"{name}.csv": [CSV_HEADER, f"{hour(0)},1,5,90,2"] for name in "abcdef"}
    create_csv_lines_df(spark, files).write.parquet(f"{tmp_path}/csv_lines.parquet")
    assert values(
        ingest.stream_ingest_csv(spark, str(tmp_path)), "source_file"
    ) == list(files)
    assert listing_task_counts == [2 * spark.sparkContext.defaultParallelism]

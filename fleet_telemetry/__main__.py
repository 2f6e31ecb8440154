"""Rebuild the cleaned and summary tables from turbine CSV files, and print the first anomalies."""

from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from fleet_telemetry.operators.peers import DEFAULT_THRESHOLD
from fleet_telemetry.plans.refresh import (
    DEFAULT_DATABASE,
    describe_anomaly,
    refresh_from_csv,
)
from fleet_telemetry.turbines import DEFAULT_IQR_MULTIPLIER

# CLI options as (flag, ``refresh_from_csv`` parameter, default, help text).
_OPTIONS = (
    ("--input", "input_path", "data/*.csv", "folder, file or glob to read"),
    ("--database", "database", DEFAULT_DATABASE, "database that gets the two tables"),
    (
        "--anomaly-stddev",
        "threshold",
        DEFAULT_THRESHOLD,
        "deviations from the fleet that make a day anomalous",
    ),
    (
        "--iqr-multiplier",
        "iqr_multiplier",
        DEFAULT_IQR_MULTIPLIER,
        "interquartile ranges between quartile and fence",
    ),
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the full refresh in the active Spark session, or in a new one with a persistent Hive catalog."""
    parser = ArgumentParser(
        "fleet_telemetry",
        description=__doc__,
        formatter_class=ArgumentDefaultsHelpFormatter,
    )
    for flag, dest, default, help_text in _OPTIONS:
        parser.add_argument(
            flag, dest=dest, type=type(default), default=default, help=help_text
        )
    bounds_help = "first and last hour to publish, in UTC; readings outside go to a quarantine table"
    parser.add_argument(
        "--bounds",
        nargs=2,
        type=datetime.fromisoformat,
        metavar=("FIRST", "LAST"),
        help=bounds_help,
    )
    options = vars(parser.parse_args(argv))
    spark = (
        SparkSession.getActiveSession()
        or SparkSession.builder.enableHiveSupport().getOrCreate()
    )
    anomalies = refresh_from_csv(spark, **options).anomalies
    print("\n".join(map(describe_anomaly, anomalies)) or "No anomalies.")


if __name__ == "__main__":
    main()

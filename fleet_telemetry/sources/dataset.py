"""Schemas and loaders for the fleet dataset, a folder of named Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "turbine_readings": (
        "ingest_seq bigint, reading_time timestamp_ntz, turbine_id bigint, wind_speed double, wind_direction int, "
        "power_output double, source_file string, delivery_id bigint, ingested_at timestamp_ntz"
    ),
    "csv_lines": "source_file string, line_no bigint, line_text string",
    "file_deliveries": (
        "delivery_id bigint, source_file string, covers_date date, sent_at timestamp_ntz, declared_rows bigint"
    ),
    "reading_edits": (
        "edit_id bigint, turbine_id bigint, reading_time timestamp_ntz, edit_kind string, measure_name string, "
        "new_value double, issued_at timestamp_ntz, edit_note string"
    ),
    "turbines": (
        "turbine_id bigint, site_id bigint, model_name string, east_m int, north_m int, "
        "in_service_from date, in_service_to date"
    ),
    "work_orders": (
        "work_order_id bigint, turbine_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, remarks string"
    ),
    "fault_reviews": "review_id bigint, turbine_id bigint, event_date date, fault_found boolean",
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string",
}
SCHEMAS["stray_readings"] = SCHEMAS["turbine_readings"]


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load a table from ``data_dir`` using its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw, unvalidated turbine readings, including duplicates and late-arriving rows."""
    return load(spark, data_dir, "turbine_readings")

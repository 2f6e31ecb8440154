"""Helpers for building small inputs and comparing results."""

from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from io import StringIO

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fleet_telemetry.settings import BROADCAST_BYTES, ROWS_PER_TASK
from fleet_telemetry.sources.dataset import SCHEMAS

START_TIME = datetime(2024, 3, 1)
CSV_HEADER = "timestamp,turbine_id,wind_speed,wind_direction,power_output"
# Low thresholds force operators onto the code paths meant for very large datasets.
LOW_THRESHOLD_CONF = {
    BROADCAST_BYTES: -1,
    ROWS_PER_TASK: 20,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def hour(offset: float) -> datetime:
    return START_TIME + timedelta(hours=offset)


def make_reading(
    turbine,
    offset,
    speed=10.0,
    direction=90,
    power=2.0,
    file="a.csv",
    seq=None,
    delay=1,
):
    """Build a raw reading taken ``offset`` hours after ``START_TIME`` and loaded ``delay`` hours later."""
    reading_time = None if offset is None else hour(offset)
    return [
        seq,
        reading_time,
        turbine,
        speed,
        direction,
        power,
        file,
        1,
        hour((offset or 0) + delay),
    ]


def create_readings_df(spark, readings) -> DataFrame:
    """Create a DataFrame of raw readings, defaulting a missing ``ingest_seq`` to the row number."""
    rows = [
        [row_number if row[0] is None else row[0], *row[1:]]
        for row_number, row in enumerate(readings, start=1)
    ]
    return create_df(spark, rows, SCHEMAS["turbine_readings"])


def create_arrow_table(rows, schema: str) -> pa.Table:
    arrow_types = {
        "bigint": pa.int64(),
        "int": pa.int32(),
        "double": pa.float64(),
        "string": pa.string(),
        "boolean": pa.bool_(),
        "date": pa.date32(),
        "timestamp_ntz": pa.timestamp("us"),
    }
    fields = [field.split() for field in schema.split(", ")]
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], arrow_types[dtype])
            for i, (name, dtype) in enumerate(fields)
        }
    )


def create_df(spark, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def create_csv_lines_df(spark, files: dict[str, list[str]]) -> DataFrame:
    rows = [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    return create_df(spark, rows, SCHEMAS["csv_lines"])


def values(df: DataFrame, *columns: str, by=None) -> list:
    """Collect ``columns`` as a list of scalars (one column) or tuples, sorted on ``by`` or else on ``columns``."""
    rows = df.orderBy(*(by or columns)).select(*columns).collect()
    return [tuple(row) if len(columns) > 1 else row[0] for row in rows]


def get_physical_plan(df: DataFrame) -> str:
    with settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": 1000}
    ), redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual, expected, tolerance: float = 1e-8) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Doubles may differ by ``tolerance``. Null and NaN are treated as different values.
    """
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    got, want = (
        [f"{field.name} {field.type}" for field in table.schema]
        for table in (actual, expected)
    )
    assert got == want, f"columns {got}, expected {want}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        matches = pc.equal(left.is_null(), right.is_null()).to_numpy()
        if pa.types.is_floating(left.type):
            matches &= np.isclose(
                left.to_numpy(),
                right.to_numpy(),
                rtol=tolerance,
                atol=tolerance,
                equal_nan=True,
            )
        else:
            matches &= pc.equal(left, right).fill_null(True).to_numpy()
        if not matches.all():
            mismatch_index = int(np.argmin(matches))
            got, want = (
                table.slice(mismatch_index, 1).to_pylist()[0]
                for table in (actual, expected)
            )
            raise AssertionError(
                f"{name} differs in {(~matches).sum()} rows, first:\n{got}\n{want}"
            )


@contextmanager
def settings(spark, changes: dict):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def stop_at(owner, method: str, table: str):
    """Inject a crash when the block calls ``owner.method(table, ...)``, and assert that the call was made."""
    original_method = getattr(owner, method)
    intercepted_calls = []

    def patched_method(name, *args, **kwargs):
        if name == table:
            intercepted_calls.append(name)
            raise SimulatedCrash
        return original_method(name, *args, **kwargs)

    setattr(owner, method, patched_method)
    try:
        yield
    except Exception:
        if not intercepted_calls:
            raise
    finally:
        setattr(owner, method, original_method)
    assert intercepted_calls, f"{method}({table!r}) was never called"


def _sort_rows(table: pa.Table) -> pa.Table:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])

"""Fixtures that capture the physical plans of table reads and writes."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import get_physical_plan, create_readings_df


@pytest.fixture
def plans(monkeypatch):
    """Capture the physical plans of all writes, concatenated per table. Scratch writes use the key ``scratch``."""
    plans_by_table = defaultdict(str)
    original_insert = DataFrameWriter.insertInto
    original_parquet = DataFrameWriter.parquet

    def spy_insert(writer, table, **options):
        plans_by_table[
            table.split("`")[-2].removesuffix("_staging")
        ] += get_physical_plan(writer._df)
        original_insert(writer, table, **options)

    def spy_parquet(writer, path, **options):
        plans_by_table["scratch"] += get_physical_plan(writer._df)
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "insertInto", spy_insert)
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return plans_by_table


@pytest.fixture
def scans(spark, plans, monkeypatch):
    """Return a function that counts scans per table across all writes and collects since its last call."""
    dataframe_cls = type(spark.range(0))
    original_collect = dataframe_cls.collect

    def spy_collect(df):
        plans["collected"] += get_physical_plan(df)
        return original_collect(df)

    def pop_scan_counts():
        scan_counts = Counter(
            re.findall(
                r"FileScan parquet spark_catalog\.\w+\.(\w+)", "".join(plans.values())
            )
        )
        plans.clear()
        return scan_counts

    monkeypatch.setattr(dataframe_cls, "collect", spy_collect)
    return pop_scan_counts


@pytest.fixture
def landed(spark, warehouse):
    """Return a function that writes raw readings to the ``landed`` table and returns it, so scans can be counted."""
    return lambda rows: warehouse.replace("landed", create_readings_df(spark, rows))

"""Change detection between two DataFrames without shuffling their rows."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from fleet_telemetry.functions.sql import quoted


def fingerprint(df: DataFrame, decimals: int | None = None) -> Column:
    """Return an order-independent checksum aggregate that is sensitive to all values and to duplicate rows.

    The checksum is the exact sum of 64-bit row hashes. Spark's hash skips nulls, so null flags are hashed too.
    ``decimals`` rounds doubles first, since the last bits of means and deviations depend on summation order.
    """
    hash_inputs = []
    for name, dtype in df.dtypes:
        value = (
            f"round({quoted(name)}, {decimals})"
            if decimals and dtype == "double"
            else quoted(name)
        )
        hash_inputs += [value, f"{quoted(name)} IS NULL"]
    return expr(f"sum(CAST(xxhash64({', '.join(hash_inputs)}) AS DECIMAL(28, 0)))")


def find_changed_dates(
    before_df: DataFrame,
    after_df: DataFrame,
    date_col: str,
    decimals: int | None = None,
) -> list[date]:
    """Return the dates whose rows differ, including dates present on only one side. Collects one row per date."""
    old_checksums, new_checksums = (
        dict(df.groupBy(date_col).agg(fingerprint(after_df, decimals)).collect())
        for df in (before_df, after_df)
    )
    return sorted(
        day
        for day in old_checksums.keys() | new_checksums.keys()
        if old_checksums.get(day) != new_checksums.get(day)
    )

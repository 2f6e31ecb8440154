"""Fixed-radius neighbour search on planar coordinates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fleet_telemetry.functions.numeric import ceil_div
from fleet_telemetry.functions.sql import columns, double, aliased_columns, quoted
from fleet_telemetry.operators.joins import join_lookup
from fleet_telemetry.settings import rows_per_task
from fleet_telemetry.sources.scratch import materialize


def find_pairs_within_radius(
    points_df: DataFrame,
    id_col: str,
    area_keys: Sequence[str],
    x: str,
    y: str,
    radius: float,
) -> DataFrame:
    """Pair each point with every ``neighbour`` in its area within ``radius``, including itself, and add ``distance``.

    Points are bucketed into square cells of side ``radius`` and compared only within the surrounding 3x3 block of
    cells, so the cost scales with the number of nearby pairs rather than the number of points in an area. Dense
    cells are salted into shards to avoid skew, so that no single task generates all of a cell's pairs.
    """
    x = quoted(x)
    y = quoted(y)
    cell_keys = [*area_keys, "_cell_x", "_cell_y"]
    bucketed_df = (
        points_df.select(
            id_col, *area_keys, *aliased_columns(_x=f"double({x})", _y=f"double({y})")
        )
        .dropna()
        .withColumns(
            columns(
                _cell_x=f"floor(_x / {double(radius)})",
                _cell_y=f"floor(_y / {double(radius)})",
            )
        )
    )
    # A cell with n points produces about n * n pairs.
    shard_count = f"least({ceil_div('count(*) * count(*)', rows_per_task(points_df.sparkSession))}, count(*))"
    cell_shards_df = materialize(
        bucketed_df.groupBy(*cell_keys).agg(*aliased_columns(_shards=shard_count))
    )

    exploded_df = bucketed_df
    for axis in ("_cell_x", "_cell_y"):
        exploded_df = exploded_df.withColumn(
            axis, expr(f"explode(sequence({axis} - 1, {axis} + 1))")
        )
    probe_df = join_lookup(exploded_df, cell_shards_df, cell_keys, "inner").selectExpr(
        "*", "explode(sequence(0, _shards - 1)) AS _shard"
    )
    candidates_df = join_lookup(bucketed_df, cell_shards_df, cell_keys, "inner").select(
        *cell_keys,
        *aliased_columns(
            _shard=f"pmod(xxhash64({quoted(id_col)}), _shards)",
            neighbour=quoted(id_col),
            _x2="_x",
            _y2="_y",
        ),
    )
    squared_distance = "pow(_x - _x2, 2) + pow(_y - _y2, 2)"
    return (
        probe_df.join(candidates_df, [*cell_keys, "_shard"])
        .filter(f"{squared_distance} <= {double(radius**2)}")
        .selectExpr(
            quoted(id_col), "neighbour", f"sqrt({squared_distance}) AS distance"
        )
    )

"""Exact k-nearest-neighbour search for stations on a sphere, without a cross join.

Coordinates are converted to unit vectors, so the date line and poles need no special handling and
Euclidean distance gives the same ranking as great-circle distance. Stations are indexed in nested cubic
cells, subdivided only where they are dense. All points traverse this spatial index together, one join
per level, pruning cells that cannot contain one of their nearest stations. A point far from any
station, or next to a dense cluster, therefore costs about as much as any other.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.functions.columns import alias_columns, stack_cases
from isotherm.operators.blocks import unbounded_frame
from isotherm.operators.selection import top_k
from isotherm.operators.skew import can_broadcast, join_dimension
from isotherm.session import checkpoint, get_target_partitions

EARTH_RADIUS_KM = 6371.0

# A cell with more stations than this is subdivided.
MAX_STATIONS_PER_LEAF = 16

# Bits per axis at each level: from the eight octants down to cells twelve metres wide.
_LEVEL_BITS = (1, *range(2, 21, 2))
_OCTANTS = list(range(8, 16))
_AXES = ("x", "y", "z")
_BOUNDING_BOX_COLS = tuple(f"{axis}_{end}" for axis in _AXES for end in ("min", "max"))

# Floating-point tolerances: an epsilon for cell bounds (Earth radii), and the decimal places (km) used to detect ties.
_WITHIN_RADIUS_CONDITION = "near <= reach + 1e-11"
_TIE_DECIMALS = 9


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Return the haversine distance between two positions given in degrees."""
    sin_half_dlat = F.sin(F.radians(lat2 - lat1) / 2)
    sin_half_dlon = F.sin(F.radians(lon2 - lon1) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(lat1))
        * F.cos(F.radians(lat2))
        * sin_half_dlon
        * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))


def nearest_stations(
    points_df: DataFrame, stations_df: DataFrame, k: int = 4, key: str = "site_id"
) -> DataFrame:
    """Return each point's ``k`` nearest stations as ``key``, ``nearness``, ``station_id`` and ``distance_km``.

    Both inputs need ``lat`` and ``lon``; rows where either is null are dropped. Ties are broken by the smaller id.
    """
    station_cells_df = _assign_stations_to_cells(stations_df, k)
    cells_df = checkpoint(_summarize_reachable_cells(station_cells_df))
    levels = cells_df.groupBy("bits").agg(
        F.count("*").alias("cells"), F.sum("size").alias("stations")
    )
    levels = sorted(levels.collect())

    frontier_df = (
        _add_unit_vectors(points_df, key)
        .repartition(get_target_partitions(points_df.sparkSession), key)
        .withColumn("cell", F.explode(F.lit(_OCTANTS).cast("array<bigint>")))
        .withColumns(
            {
                "reach": F.lit(math.inf),
                **dict.fromkeys(("size", "near", "far"), F.lit(None)),
            }
        )
    )
    for level in levels:
        frontier_df = _descend(
            frontier_df, cells_df.filter(F.col("bits") == level.bits), level.cells, key
        )
        frontier_df = _prune_cells(frontier_df, k, key)

    leaf_stations_df = station_cells_df.join(
        cells_df.filter("is_leaf"), "cell", "left_semi"
    ).select(
        "cell",
        "station_id",
        F.col("lat").alias("station_lat"),
        F.col("lon").alias("station_lon"),
    )
    candidates_df = _join_on_cell(
        frontier_df, leaf_stations_df, levels[0].stations if levels else 0, key, "inner"
    )
    distance = great_circle_km(
        F.col("lat"), F.col("lon"), F.col("station_lat"), F.col("station_lon")
    )
    distances_df = candidates_df.select(
        key, "station_id", distance.alias("distance_km")
    )
    nearest_df = top_k(
        distances_df,
        -F.rint(F.col("distance_km") * 10.0**_TIE_DECIMALS),
        k,
        "station_id",
        [key],
    )
    return nearest_df.select(
        key, F.col("place").alias("nearness"), "station_id", "distance_km"
    )


def _add_unit_vectors(df: DataFrame, key: str) -> DataFrame:
    lat, lon = F.radians("lat"), F.radians("lon")
    vector = {
        "x": F.cos(lat) * F.cos(lon),
        "y": F.cos(lat) * F.sin(lon),
        "z": F.sin(lat),
    }
    return df.dropna(subset=["lat", "lon"]).select(
        key, "lat", "lon", *alias_columns(vector)
    )


def _cell_id(bits: int) -> Column:
    """Return the cell id: a leading 1 bit that makes ids unique across levels, then the index along each axis."""
    cells_per_axis, id_sql = 2**bits, "1L"
    for axis in _AXES:
        id_sql = f"({id_sql}) * {cells_per_axis} + least(floor(({axis} + 1) * {cells_per_axis // 2}), {cells_per_axis - 1})"
    return F.expr(id_sql)


def _assign_stations_to_cells(stations_df: DataFrame, k: int) -> DataFrame:
    """Assign each station a cell and parent cell per level. Keep ``k`` stations per position, as no more can be nearest."""
    position_keys = ["lat", F.when(F.abs("lat") < 90, F.col("lon"))]
    row_number = F.row_number().over(
        Window.partitionBy(*position_keys).orderBy("station_id")
    )
    candidates_df = (
        _add_unit_vectors(stations_df, "station_id")
        .withColumn("turn", row_number)
        .filter(F.col("turn") <= k)
    )
    cell_ids = {bits: _cell_id(bits) for bits in _LEVEL_BITS}
    levels = {
        bits: {"parent": cell_ids[parent_bits], "cell": cell_ids[bits]}
        for parent_bits, bits in pairwise(_LEVEL_BITS)
    }
    return candidates_df.select(
        "station_id", "lat", "lon", *_AXES, stack_cases("bits", levels)
    )


def _summarize_reachable_cells(station_cells_df: DataFrame) -> DataFrame:
    """Return the station count and bounding box of each top-level cell and each child of a subdivided cell."""
    bounding_box_aggs = [
        agg_func(axis) for axis in _AXES for agg_func in (F.min, F.max)
    ]
    return (
        station_cells_df.groupBy("bits", "parent", "cell")
        .agg(
            F.count("*").alias("size"),
            *alias_columns(dict(zip(_BOUNDING_BOX_COLS, bounding_box_aggs))),
        )
        .withColumn("parent_size", F.sum("size").over(Window.partitionBy("parent")))
        .filter(
            (F.col("bits") == _LEVEL_BITS[1])
            | (F.col("parent_size") > MAX_STATIONS_PER_LEAF)
        )
        .withColumn(
            "is_leaf",
            (F.col("size") <= MAX_STATIONS_PER_LEAF)
            | (F.col("bits") == _LEVEL_BITS[-1]),
        )
    )


def _descend(
    frontier_df: DataFrame, cells_df: DataFrame, n_cells: int, key: str
) -> DataFrame:
    """Replace each subdivided cell with its children and compute the min and max distance to their bounding boxes."""
    children_df = cells_df.select(
        *alias_columns({"cell": "parent", "child": "cell", "child_size": "size"}),
        *_BOUNDING_BOX_COLS,
    )
    min_distance_sql = _norm_sql(
        f"greatest({axis}_min - {axis}, {axis} - {axis}_max, 0)" for axis in _AXES
    )
    max_distance_sql = _norm_sql(
        f"greatest({axis} - {axis}_min, {axis}_max - {axis})" for axis in _AXES
    )
    child_exprs = {
        "cell": "child",
        "size": "child_size",
        "near": min_distance_sql,
        "far": max_distance_sql,
    }
    select_exprs = [
        f"if(child is null, {name}, {expr}) as {name}"
        for name, expr in child_exprs.items()
    ]
    joined_df = _join_on_cell(frontier_df, children_df, n_cells, key, "left")
    return joined_df.selectExpr(
        key, "lat", "lon", *_AXES, "reach", *select_exprs
    ).filter(_WITHIN_RADIUS_CONDITION)


def _join_on_cell(
    frontier_df: DataFrame,
    dimension_df: DataFrame,
    n_dimension_rows: int,
    key: str,
    how: str,
) -> DataFrame:
    """Join on ``cell``. A salted join reads the frontier twice, so checkpoint it first to avoid recomputing earlier levels."""
    if not can_broadcast(frontier_df.sparkSession, n_dimension_rows):
        frontier_df = checkpoint(frontier_df)
    return join_dimension(
        frontier_df, dimension_df, ["cell"], key, how, n_dimension_rows
    )


def _prune_cells(frontier_df: DataFrame, k: int, key: str) -> DataFrame:
    """Drop cells entirely outside ``reach``, a search radius guaranteed to contain ``k`` stations."""
    distance_window = unbounded_frame(Window.partitionBy(key).orderBy("far"))
    single_cell_bound = F.min(F.when(F.col("size") >= k, F.col("far"))).over(
        distance_window
    )
    kth_cell_bound = F.nth_value("far", k).over(distance_window)
    search_radius = F.least(single_cell_bound, kth_cell_bound, F.lit(math.inf))
    return frontier_df.withColumn("reach", search_radius).filter(
        _WITHIN_RADIUS_CONDITION
    )


def _norm_sql(components: Iterable[str]) -> str:
    return (
        "sqrt("
        + " + ".join(f"{component} * {component}" for component in components)
        + ")"
    )

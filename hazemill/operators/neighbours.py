"""Exact nearest-neighbour and radius searches over sites.

Sites are joined on a 3D grid with cells as wide as the search diameter, so each search covers eight
cells. Co-located sites share one search, and hot cells are processed separately to handle skew.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazemill.functions.geo import (
    AXES,
    EARTH_RADIUS_KM,
    cells_in_reach,
    distance_km,
    grid_cell,
    home_cell,
    points_within_km,
    to_point,
    within_km,
)
from hazemill.functions.measures import round_for_comparison
from hazemill.functions.times import calendar_month
from hazemill.operators.skew import SALT, HotKeys, salted_join
from hazemill.schemas import to_ddl
from hazemill.session import checkpoint

# Maximum number of sites whose values for one day are collected into a single array, at 32 bytes per site.
SITES_PER_NEIGHBOURHOOD = 50_000
_POSITIONS_PER_BATCH = 32
_MEDIAN_RANKS = {
    f"middle_{step}": lambda size, step=step: F.floor(size / 2) - 1 + step
    for step in range(3)
}

# Search radii stop halving at 1 cm, well above the 1 mm precision at which distances tie.
_MIN_RADIUS_KM = 1e-5


def get_site_points(site_coords: DataFrame) -> DataFrame:
    """Return the `location` and `point` of each geolocated site."""
    return site_coords.select(
        "location", to_point("latitude", "longitude").alias("point")
    )


def get_geolocated_levels(
    daily: DataFrame, site_coords: DataFrame, pollutant: str
) -> DataFrame:
    """Return one pollutant's `daily_mean` per site and `date`, with the site's `point`."""
    levels = daily.where(F.col("pollutant") == pollutant).select(
        "location", "date", "daily_mean"
    )
    return levels.join(get_site_points(site_coords), "location")


def nearest_sites(
    site_coords: DataFrame, count: int = 3, radius_km: float = 25.0
) -> DataFrame:
    """Return each site's `count` nearest neighbours within the radius, breaking ties by name.

    Each position's radius is halved while the smaller radius is guaranteed to contain enough
    sites, which keeps the number of candidates similar in dense and sparse areas.
    """
    sites = checkpoint(get_site_points(site_coords))
    count_with_self = count + 1

    def take_top_n(
        df: DataFrame, n: int, partition_by: str, *order_by: Column | str
    ) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(partition_by).orderBy(*order_by))
        return df.withColumn("neighbour_rank", rank).where(F.col("neighbour_rank") <= n)

    max_zoom = max(0, math.floor(math.log2(radius_km / _MIN_RADIUS_KM)))
    radii = F.posexplode(
        F.lit([radius_km / 2**zoom for zoom in range(max_zoom + 1)])
    ).alias("zoom", "radius")
    sites_by_zoom = take_top_n(sites, count_with_self, "point", "location").select(
        "location", "point", radii
    )
    radius = F.col("radius")

    # All points in a cube with sides of half the radius are within the radius of each other.
    cubes = sites_by_zoom.withColumn("cube", grid_cell("point", radius / 2))
    dense_cubes = checkpoint(
        cubes.groupBy("zoom", "cube").count().where(F.col("count") >= count_with_self)
    )
    queries = (
        cubes.join(dense_cubes, ["zoom", "cube"], "left")
        .where(F.col("count").isNotNull() | (F.col("zoom") == 0))
        .groupBy("point")
        .agg(F.max("zoom").alias("zoom"), F.min(radius).alias("radius"))
        .withColumn("cell", F.explode(cells_in_reach("point", radius)))
    )
    candidates = sites_by_zoom.select(
        "zoom",
        home_cell("point", radius).alias("cell"),
        F.col("location").alias("neighbour"),
        F.col("point").alias("other"),
    )
    matches = queries.join(candidates, ["zoom", "cell"]).where(
        within_km("point", "other", radius)
    )
    matches = matches.select(
        "point", "neighbour", distance_km("point", "other").alias("distance_km")
    )
    by_distance = (round_for_comparison("distance_km"), "neighbour")
    nearest = take_top_n(matches, count_with_self, "point", *by_distance)
    neighbours = salted_join(sites, nearest, ["point"], ["location"]).where(
        F.col("location") != F.col("neighbour")
    )
    return take_top_n(neighbours, count, "location", *by_distance).select(
        "location", "neighbour_rank", "neighbour", "distance_km"
    )


def _get_median_candidates_in_memory(
    cell_levels: DataFrame, radius_km: float
) -> DataFrame:
    """Compute `_get_median_candidates` for cells whose values for one day fit in a single sorted array."""

    def select_middle_values(
        query_points: np.ndarray, points: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        running_counts = points_within_km(query_points, points, radius_km).cumsum(
            axis=1
        )
        size = running_counts[:, -1:]
        selected = [
            values[(running_counts >= size // 2 + step).argmax(axis=1)]
            for step in range(len(_MEDIAN_RANKS))
        ]
        return np.column_stack([query_points, size, *selected])

    def search_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            results, dates = [], []
            for date, queries, levels in batch.itertuples(index=False):
                queries = queries.reshape(-1, 3)
                levels = levels.reshape(-1, 4)
                for i in range(0, len(queries), _POSITIONS_PER_BATCH):
                    results.append(
                        select_middle_values(
                            queries[i : i + _POSITIONS_PER_BATCH],
                            levels[:, 1:],
                            levels[:, 0],
                        )
                    )
                dates += [date] * len(queries)
            yield pd.DataFrame(
                np.vstack(results), columns=[*AXES, "size", *_MEDIAN_RANKS]
            ).assign(date=dates)

    coordinates = [f"other.{axis}" for axis in AXES]
    is_home_cell = F.col("cell") == home_cell("other", radius_km)
    collected = cell_levels.groupBy("cell", "date").agg(
        F.flatten(F.collect_set(F.when(is_home_cell, F.array(*coordinates)))).alias(
            "spots"
        ),
        F.flatten(F.sort_array(F.collect_list(F.array("value", *coordinates)))).alias(
            "around"
        ),
    )
    schema = to_ddl(
        dict.fromkeys([*AXES, *_MEDIAN_RANKS], "double")
        | {"size": "bigint", "date": "date"}
    )
    results = (
        collected.where(F.size("spots") > 0)
        .drop("cell")
        .mapInPandas(search_partition, schema)
    )
    return results.select(
        F.struct(*AXES).alias("point"), "date", "size", *_MEDIAN_RANKS
    )


def _get_median_candidates_tiled(
    positions: DataFrame,
    cell_levels: DataFrame,
    hot_cells: HotKeys,
    radius_km: float,
    sites_per_task: int,
) -> DataFrame:
    """Compute `_get_median_candidates` for hot cells without materialising a row per pair of sites.

    Each day's values are sorted and split into chunks. The first pass counts each position's neighbours
    per chunk to locate the chunk containing each middle rank. The second pass reads the value at that rank.
    """
    sort_key = ["cell", "date", "value", "other"]
    chunk_key = ["cell", "date", "chunk"]
    ordered = cell_levels.repartitionByRange(*sort_key).sortWithinPartitions(*sort_key)
    chunked = checkpoint(
        ordered.withColumn(
            "chunk", F.floor(F.monotonically_increasing_id() / sites_per_task)
        )
    )
    # Aliasing assigns new expression IDs, without which Spark cannot distinguish the tile and query columns.
    tile_key = [F.col(name).alias(name) for name in (*chunk_key, SALT)]
    tiles = (
        hot_cells.replicate(chunked)
        .select(*tile_key, "value", "other.*")
        .groupBy(*chunk_key, SALT)
    )
    fields = dict.fromkeys([*AXES, "value"], "double") | dict.fromkeys(
        ["chunk", "step", "in_reach"], "bigint"
    )

    def search_tile(queries_pdf: pd.DataFrame, tile_pdf: pd.DataFrame) -> pd.DataFrame:
        tile_pdf = tile_pdf.sort_values("value")
        points = tile_pdf[list(AXES)].to_numpy()
        values = tile_pdf["value"].to_numpy()
        query_points = queries_pdf[list(AXES)].to_numpy()
        ranks = queries_pdf[["rank"]].to_numpy()
        match_counts, indices = np.zeros((2, len(queries_pdf)), np.int64)
        for start in range(0, len(queries_pdf), _POSITIONS_PER_BATCH):
            batch = slice(start, start + _POSITIONS_PER_BATCH)
            running_counts = points_within_km(
                query_points[batch], points, radius_km
            ).cumsum(axis=1)
            match_counts[batch], indices[batch] = running_counts[:, -1], (
                running_counts >= ranks[batch]
            ).argmax(axis=1)
        return queries_pdf.assign(in_reach=match_counts, value=values[indices])[
            [*fields, "date"]
        ]

    def run_queries(queries: DataFrame) -> DataFrame:
        """Return, per position and chunk, the count within the radius (`in_reach`) and the `value` at `rank`."""
        salted = hot_cells.scatter(queries, ["point"]).select(
            *tile_key, "point.*", "step", "rank"
        )
        results = (
            salted.groupBy(*chunk_key, SALT)
            .cogroup(tiles)
            .applyInPandas(search_tile, to_ddl(fields | {"date": "date"}))
        )
        return results.withColumn("point", F.struct(*AXES)).drop(*AXES)

    chunks = checkpoint(chunked.select(*chunk_key).distinct())
    counts = checkpoint(
        run_queries(
            positions.join(chunks, ["cell", "date"]).withColumns(
                {"step": F.lit(0), "rank": F.lit(0)}
            )
        )
    )
    window = Window.partitionBy("point", "date")
    size = F.sum("in_reach").over(window)
    offset = F.sum("in_reach").over(window.orderBy("chunk")) - F.col("in_reach")
    with_offsets = counts.withColumns(
        {"size": size, "before": offset, "cell": home_cell("point", radius_km)}
    )
    ranks = F.array(
        *[rank(F.col("size")) + 1 - F.col("before") for rank in _MEDIAN_RANKS.values()]
    )
    rank_queries = with_offsets.drop("step").select(
        "*", F.posexplode(ranks).alias("step", "rank")
    )
    aggs = [
        F.expr(f"max(value) FILTER (WHERE step = {step}) AS {name}")
        for step, name in enumerate(_MEDIAN_RANKS)
    ]
    results = run_queries(rank_queries.where("rank BETWEEN 1 AND in_reach"))
    sizes = counts.groupBy("point", "date").agg(F.sum("in_reach").alias("size"))
    return results.groupBy("point", "date").agg(*aggs).join(sizes, ["point", "date"])


def _get_median_candidates(
    levels: DataFrame, site_coords: DataFrame, radius_km: float, sites_per_task: int
) -> DataFrame:
    """Return, per position and date, the number of values within the radius (`size`) and the middle three.

    These three are enough to compute the median after excluding any single value.
    """
    search_cells = F.explode(cells_in_reach("point", radius_km)).alias("cell")
    cell_levels = levels.select(
        search_cells,
        "date",
        F.col("daily_mean").alias("value"),
        F.col("point").alias("other"),
    )
    hot_cells = HotKeys(
        get_site_points(site_coords).select(search_cells), ["cell"], sites_per_task
    )
    regular, skewed = hot_cells.split(cell_levels)
    candidates = _get_median_candidates_in_memory(regular, radius_km)
    if hot_cells:
        positions = (
            levels.select("point", "date")
            .distinct()
            .withColumn("cell", home_cell("point", radius_km))
        )
        candidates = candidates.unionByName(
            _get_median_candidates_tiled(
                positions, skewed, hot_cells, radius_km, sites_per_task
            )
        )
    return candidates


def neighbour_outliers(
    daily: DataFrame,
    site_coords: DataFrame,
    pollutant: str = "pm2_5",
    radius_km: float = 25.0,
    max_ratio: float = 2.0,
    sites_per_task: int = SITES_PER_NEIGHBOURHOOD,
) -> DataFrame:
    """Compare each site-day that has at least two neighbours with their exact median, and flag outliers."""
    levels = checkpoint(get_geolocated_levels(daily, site_coords, pollutant))
    candidates = _get_median_candidates(levels, site_coords, radius_km, sites_per_task)
    site_mean = F.col("daily_mean")
    neighbour_count = F.col("size") - 1

    def leave_one_out(step: int) -> Column:
        value = F.col(f"middle_{step}")
        return F.when(value < site_mean, value).otherwise(F.col(f"middle_{step + 1}"))

    median = F.when(neighbour_count % 2 == 1, leave_one_out(0)).otherwise(
        (leave_one_out(0) + leave_one_out(1)) / 2
    )
    compared = salted_join(
        levels, candidates.where(neighbour_count >= 2), ["point", "date"], ["location"]
    ).select(
        "location",
        "date",
        site_mean,
        neighbour_count.alias("neighbours"),
        median.alias("neighbour_median"),
        F.try_divide(site_mean, median).alias("ratio"),
    )
    is_outlier = ~round_for_comparison("ratio").between(1 / max_ratio, max_ratio)
    return compared.withColumn("is_outlier", F.coalesce(is_outlier, F.lit(False)))


def _explode_map_cells(
    positions: DataFrame, cell_degrees: float, radius_km: float
) -> DataFrame:
    """Explode each position into one row per (`lat_cell`, `lon_cell`) centred within the radius, with its `distance`."""
    num_rows = round(180 / cell_degrees)
    num_columns = round(360 / cell_degrees)

    def get_index(degrees: Column, origin: int) -> Column:
        return F.floor((degrees - origin) / cell_degrees).cast("int")

    def get_centre(cell: str, origin: int) -> Column:
        return origin + cell_degrees * (F.col(cell) + 0.5)

    lat, lon = F.col("latitude"), F.col("longitude")
    radius_degrees = math.degrees(radius_km / EARTH_RADIUS_KM)
    south = F.greatest(get_index(lat - radius_degrees, -90), F.lit(0))
    north = F.least(get_index(lat + radius_degrees, -90), F.lit(num_rows - 1))

    # A circle spans more longitude towards the poles, and all longitudes if it contains a pole.
    half_width = F.degrees(
        F.asin(math.sin(math.radians(radius_degrees)) / F.cos(F.radians(lat)))
    )
    half_width = F.when(
        F.abs(lat) + radius_degrees < 90, F.nanvl(half_width, F.lit(180.0))
    ).otherwise(180.0)
    west = get_index(lon - half_width, -180)
    east = F.least(get_index(lon + half_width, -180), west + num_columns - 1)

    distance = distance_km(
        to_point(lat, lon),
        to_point(get_centre("lat_cell", -90), get_centre("lon_cell", -180)),
    )
    return (
        positions.withColumn("lat_cell", F.explode(F.sequence(south, north)))
        .withColumn("lon_cell", F.explode(F.sequence(west, east)))
        .withColumn("lon_cell", F.pmod("lon_cell", F.lit(num_columns)))
        .withColumn("distance", distance)
        .where(F.col("distance") <= radius_km)
    )


def build_pollution_map(
    hourly: DataFrame,
    site_coords: DataFrame,
    pollutant: str = "pm2_5",
    cell_degrees: float = 0.05,
    radius_km: float = 10.0,
    min_distance_km: float = 0.1,
) -> DataFrame:
    """Interpolate monthly levels onto a latitude/longitude grid using inverse squared distance weighting.

    Cells are generated only around site positions, so areas without sites add no cost.
    """
    positions = (
        hourly.where(F.col(pollutant).isNotNull())
        .groupBy("location", calendar_month("hour_start").alias("month_start"))
        .agg(F.avg(pollutant).alias("level"))
        .join(site_coords, "location")
        .groupBy("month_start", "latitude", "longitude")
        .agg(F.count("*").alias("sites_here"), F.sum("level").alias("total"))
    )
    weight = 1 / F.pow(F.greatest("distance", F.lit(min_distance_km)), 2)
    level = F.sum(weight * F.col("total")) / F.sum(weight * F.col("sites_here"))
    cells = _explode_map_cells(positions, cell_degrees, radius_km).groupBy(
        "month_start", "lat_cell", "lon_cell"
    )
    return cells.agg(F.sum("sites_here").alias("sites"), level.alias(pollutant))

"""Spatial clustering of sites using connected components. Neither job materializes the site-level edge list."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazemill.functions.geo import (
    AXES,
    cells_in_reach,
    grid_cell,
    home_cell,
    points_within_km,
    within_km,
)
from hazemill.functions.measures import round_for_comparison
from hazemill.operators.correlation import pairwise_pearson
from hazemill.operators.graph import connected_components, find_component_roots
from hazemill.operators.neighbours import get_geolocated_levels, get_site_points
from hazemill.operators.skew import SALT, HotKeys, salted_join
from hazemill.session import checkpoint

# Approximate maximum number of sites on each side of a task's pairwise comparison.
SITES_PER_TILE = 1_000


def _build_node_id(cell_col: str, date_col: str) -> Column:
    return F.concat_ws(" ", *[F.col(cell_col)[axis] for axis in AXES], F.col(date_col))


def _build_cell_edges(
    polluted: DataFrame, radius_km: float, sites_per_tile: int
) -> DataFrame:
    """Build edges between cell-days that are at most one day apart and have a site pair within `radius_km`."""
    points = polluted.select("cell", "date", "point").distinct()
    bounding_boxes = polluted.groupBy(F.col("cell").alias("other_cell")).agg(
        *[
            F.array(F.min(f"point.{axis}"), F.max(f"point.{axis}")).alias(axis)
            for axis in AXES
        ]
    )
    # The radius is less than two cell widths, so a neighbour is at most two cells away along each axis.
    neighbour_cells = polluted.select("cell").distinct()
    for axis in AXES:
        neighbour_cells = neighbour_cells.withColumn(
            axis,
            F.explode(F.sequence(F.col("cell")[axis] - 2, F.col("cell")[axis] + 2)),
        )
    cell_pairs = (
        neighbour_cells.select("cell", F.struct(*AXES).alias("other_cell"))
        .where(F.col("cell") <= F.col("other_cell"))
        .join(bounding_boxes, "other_cell")
    )
    nearest_in_box = F.struct(
        *[
            F.least(F.greatest(f"point.{axis}", F.col(axis)[0]), F.col(axis)[1]).alias(
                axis
            )
            for axis in AXES
        ]
    )
    probes = (
        salted_join(
            points,
            cell_pairs,
            ["cell"],
            ["date", "point"],
            hot=HotKeys(polluted, ["cell"]),
        )
        .where(within_km("point", nearest_in_box, radius_km))
        .withColumn(
            "other_date",
            F.explode(F.array(*[F.date_add("date", offset) for offset in (-1, 0, 1)])),
        )
    )

    # Probes are prefiltered by distance to the other cell's bounding box, and the semi join stops at the first match.
    join_keys = ["other_cell", "other_date"]
    candidates = points.toDF(*join_keys, "its_point")
    hot_keys = HotKeys(candidates, join_keys, sites_per_tile)
    candidates = hot_keys.replicate(candidates).toDF(
        "its_cell", "its_date", "its_point", "its_salt"
    )
    same_tile = F.expr(
        f"other_cell = its_cell AND other_date = its_date AND {SALT} = its_salt"
    )
    probes = hot_keys.scatter(probes, ["point"])
    matched = probes.join(
        candidates, same_tile & within_km("point", "its_point", radius_km), "left_semi"
    )
    return matched.select(
        _build_node_id("cell", "date").alias("a"),
        _build_node_id("other_cell", "other_date").alias("b"),
    ).distinct()


def regional_episodes(
    daily: DataFrame,
    geolocated_sites: DataFrame,
    pollutant: str = "pm2_5",
    threshold: float = 15.0,
    radius_km: float = 25.0,
    sites_per_tile: int = SITES_PER_TILE,
) -> DataFrame:
    """Cluster polluted site-days into episodes, transitively linking those within one day and `radius_km`.

    Grid cells are sized so that all sites in a cell are within the radius of each other.
    The graph therefore needs only one node per cell and day, regardless of site density.
    """
    exceedances = get_geolocated_levels(daily, geolocated_sites, pollutant).where(
        round_for_comparison("daily_mean") > threshold
    )
    polluted = checkpoint(
        exceedances.withColumn(
            "cell", grid_cell("point", 0.99 * radius_km / math.sqrt(3))
        )
    )
    components = connected_components(
        _build_cell_edges(polluted, radius_km, sites_per_tile)
    )
    with_node_ids = polluted.withColumn("node", _build_node_id("cell", "date"))
    members = salted_join(
        with_node_ids, components, ["node"], spread_by=["location"], how="left"
    )
    episodes = members.groupBy(F.coalesce("component", "node")).agg(
        F.min(
            F.struct(
                F.col("date").alias("first_date"),
                F.col("location").alias("first_location"),
            )
        ).alias("first"),
        F.max("date").alias("last_date"),
        F.count_distinct("location").alias("sites"),
        F.count("*").alias("site_days"),
        F.max("daily_mean").alias("peak_daily_mean"),
    )
    return episodes.select(
        "first.*", "last_date", "sites", "site_days", "peak_daily_mean"
    )


def _build_daily_matrix(sites: pd.DataFrame, calendar: np.ndarray) -> np.ndarray:
    """Pivot daily levels into a site-by-day matrix over `calendar`, with NaN for missing values."""
    matrix = np.full((len(sites), len(calendar)), np.nan)
    for row, days, levels in zip(matrix, sites["days"], sites["levels"], strict=True):
        row[calendar.searchsorted(days)] = levels
    return matrix


def _build_edges_by_tile(
    series: DataFrame,
    radius_km: float,
    min_days: int,
    min_correlation: float,
    sites_per_tile: int,
) -> DataFrame:
    """Return each linked site's edge count (`links`) and local component root (`joined_to`) per tile."""

    def compute_tile_edges(
        left_pdf: pd.DataFrame, right_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        if left_pdf.empty or right_pdf.empty:
            return pd.DataFrame()
        codes, names = pd.factorize(
            np.concatenate([left_pdf["location"], right_pdf["location"]])
        )
        left_codes, right_codes = np.split(codes, [len(left_pdf)])
        calendar = np.unique(np.concatenate([*left_pdf["days"], *right_pdf["days"]]))
        _, correlation = pairwise_pearson(
            _build_daily_matrix(left_pdf, calendar),
            _build_daily_matrix(right_pdf, calendar),
            min_days,
        )
        within_radius = points_within_km(
            left_pdf[list(AXES)].to_numpy(), right_pdf[list(AXES)].to_numpy(), radius_km
        )
        adjacency = (
            within_radius
            & (correlation.round(6) >= min_correlation)
            & np.not_equal.outer(left_codes, right_codes)
        )

        left_idx, right_idx = np.nonzero(adjacency)
        src = left_codes[left_idx]
        dst = right_codes[right_idx]
        roots = names[find_component_roots(src, dst, len(names))]
        sites = pd.DataFrame(
            {
                "location": names,
                "links": np.bincount(src, minlength=len(names)),
                "joined_to": roots,
            }
        )
        return sites.iloc[np.union1d(src, dst)]

    columns = ("location", "point.*", "days", "levels")
    left = series.select(home_cell("point", radius_km).alias("cell"), *columns)
    right = series.select(
        F.explode(cells_in_reach("point", radius_km)).alias("cell"), *columns
    )
    hot_keys = HotKeys(right, ["cell"], sites_per_tile)
    right = right.join(left.select("cell").distinct(), "cell", "left_semi")
    left = hot_keys.replicate(hot_keys.scatter(left, ["location"], "row"), "column")
    right = hot_keys.replicate(hot_keys.scatter(right, ["location"], "column"), "row")
    tile_keys = ("cell", "row", "column")
    # `toDF` gives each side new column IDs, avoiding ambiguous references in the self-cogroup.
    tiles = (
        left.toDF(*left.columns)
        .groupBy(*tile_keys)
        .cogroup(right.toDF(*right.columns).groupBy(*tile_keys))
    )
    return tiles.applyInPandas(
        compute_tile_edges, "location string, links bigint, joined_to string"
    )


def redundant_site_groups(
    daily: DataFrame,
    geolocated_sites: DataFrame,
    pollutant: str = "pm2_5",
    radius_km: float = 10.0,
    min_days: int = 7,
    min_correlation: float = 0.9,
    sites_per_tile: int = SITES_PER_TILE,
) -> DataFrame:
    """Assign each geolocated site to a connected component of nearby, highly correlated sites.

    Series are compared within tiles of bounded size, with dense cells split into many tiles.
    Each tile returns one row per site, so the output does not grow with the number of edges.
    """
    by_site = daily.where(F.col("pollutant") == pollutant).groupBy("location")
    series = by_site.agg(
        F.collect_list(F.struct(F.unix_date("date").alias("day"), "daily_mean")).alias(
            "series"
        )
    )
    series = series.select(
        "location",
        F.col("series.day").alias("days"),
        F.col("series.daily_mean").alias("levels"),
    )
    series = checkpoint(series.join(get_site_points(geolocated_sites), "location"))
    edges = checkpoint(
        _build_edges_by_tile(
            series, radius_km, min_days, min_correlation, sites_per_tile
        )
    )

    components = connected_components(
        edges.select(F.col("location").alias("a"), F.col("joined_to").alias("b"))
    )
    members = checkpoint(
        geolocated_sites.join(
            edges.groupBy("location").agg(F.sum("links").alias("links")),
            "location",
            "left",
        )
        .join(components.withColumnRenamed("node", "location"), "location", "left")
        .select(
            "location",
            F.coalesce("component", "location").alias("component"),
            F.coalesce("links", F.lit(0)).alias("links"),
        )
    )
    groups = members.groupBy("component").agg(
        F.min("location").alias("group_name"), F.count("*").alias("group_size")
    )
    site_groups = salted_join(members, groups, ["component"], spread_by=["location"])
    return site_groups.select("location", "group_name", "group_size", "links")

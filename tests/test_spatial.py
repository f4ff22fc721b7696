"""Compare grid-based spatial searches with all-pairs reference SQL on synthetic sites of highly skewed density."""

import math
import random

import pytest

from hazemill.functions.times import DAY, HOUR
from hazemill.operators import neighbours, regions
from hazemill.plans import inputs
from hazemill.session import checkpoint
from tests.awkward import write_source
from tests.compare import assert_same_rows, run_reference_sql
from tests.rows import (
    FIRST_HOUR,
    make_daily_df,
    day,
    to_epoch_seconds,
    make_raw_row,
    collect_sorted_rows,
    make_site_df,
)

pytestmark = pytest.mark.usefixtures("like_a_cluster")

# (site count, centre latitude, centre longitude, spread), with coordinates and spread in degrees.
CLUSTERS = {
    "one spot": (25, 48, 11, 0),
    "yard": (25, 48.01, 11, 1e-7),
    "town": (50, 48, 11, 0.1),
    "region": (60, 48, 11, 1),
    "date line": (30, 0, 180, 0.3),
    "pole": (15, -90, 0, 0),
}


@pytest.fixture(scope="module")
def uneven(spark, tmp_path_factory):
    rng, sites, raw_rows = random.Random(4), [], []
    for site_count, centre_lat, centre_lon, spread in CLUSTERS.values():
        for _ in range(site_count):
            lat, lon = (
                centre + rng.uniform(-spread, spread)
                for centre in (centre_lat, centre_lon)
            )
            if centre_lat == -90:
                lat = rng.uniform(-90, -89.7)
                lon = rng.uniform(-180, 180)
            sites.append((f"site {rng.random():.8f}", lat, (lon + 180) % 360 - 180))
    for name, _, _ in sites:
        for day_offset in rng.sample(range(12), 10):
            concentration = round(12 + 5 * math.sin(day_offset) + rng.gauss(0, 1.5), 1)
            timestamps = (
                to_epoch_seconds(FIRST_HOUR) + day_offset * DAY + hour * HOUR
                for hour in range(18)
            )
            raw_rows += [
                make_raw_row(location=name, time=str(timestamp), pm2_5=concentration)
                for timestamp in timestamps
            ]
    return write_source(
        tmp_path_factory.mktemp("uneven"), {"sites": sites, "raw_readings": raw_rows}
    )


@pytest.fixture(scope="module")
def network(spark, uneven):
    return checkpoint(
        inputs.read_daily(spark, uneven, ["pm2_5"])
    ), inputs.read_geolocated_sites(spark, uneven)


def test_nearest_sites(spark, uneven):
    assert_same_rows(
        neighbours.nearest_sites(inputs.read_geolocated_sites(spark, uneven)),
        run_reference_sql("nearest_sites", uneven),
    )


@pytest.mark.parametrize("sites_per_task", [neighbours.SITES_PER_NEIGHBOURHOOD, 20])
def test_neighbour_outliers(network, uneven, sites_per_task):
    outliers_df = neighbours.neighbour_outliers(*network, sites_per_task=sites_per_task)
    assert_same_rows(outliers_df, run_reference_sql("neighbour_outliers", uneven))


@pytest.mark.parametrize("sites_per_tile", [regions.SITES_PER_TILE, 20])
def test_redundant_site_groups(network, uneven, sites_per_tile):
    groups_df = regions.redundant_site_groups(*network, sites_per_tile=sites_per_tile)
    assert_same_rows(groups_df, run_reference_sql("redundant_site_groups", uneven))


@pytest.mark.parametrize("sites_per_tile", [regions.SITES_PER_TILE, 5])
def test_regional_episodes(network, uneven, sites_per_tile):
    episodes_df = regions.regional_episodes(*network, sites_per_tile=sites_per_tile)
    assert_same_rows(episodes_df, run_reference_sql("regional_episodes", uneven))


def test_episode_links_sites_transitively_within_distance_threshold(spark):
    offsets_km = [*(24.9 * i for i in range(40)), 24.9 * 39 + 25.1]
    sites = [
        (f"site {i:02}", 0.0, math.degrees(km / 6371))
        for i, km in enumerate(offsets_km)
    ]
    daily_df = make_daily_df(
        spark, {name: {i: 20.0} for i, (name, _, _) in enumerate(sites)}
    )
    episodes_df = regions.regional_episodes(daily_df, make_site_df(spark, sites))
    assert collect_sorted_rows(episodes_df, "first_date", "last_date", "sites") == [
        (day(0), day(39), 40),
        (day(40), day(40), 1),
    ]

"""Helpers for site-days, the grain at which incremental jobs recompute data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazemill.functions.conditions import is_in_null_safe
from hazemill.functions.times import calendar_day, epoch_to_timestamp
from hazemill.operators.frames import join_null_safe
from hazemill.operators.skew import fits_broadcast
from hazemill.operators.staging import drop_null_keys

SITE_DAY = ("date", "location")


def with_date(raw: DataFrame) -> DataFrame:
    """Drop raw rows with null keys and add a UTC `date`, which is null if the time cannot be parsed."""
    return drop_null_keys(raw).withColumn(
        "date", calendar_day(epoch_to_timestamp("time"))
    )


def with_month(site_days: DataFrame) -> DataFrame:
    """Add `month_start`, the partition column of site-day tables."""
    return site_days.withColumn("month_start", F.trunc("date", "month"))


def get_affected_site_days(raw: DataFrame) -> DataFrame:
    """Return the distinct site-days in the raw rows."""
    return with_date(raw).select(*SITE_DAY).distinct()


def prefilter_raw_by_site_days(raw: DataFrame, site_days: DataFrame) -> DataFrame:
    """Filter raw rows with non-null keys to a superset of the given site-days, without shuffling them.

    If `site_days` is too large to broadcast, filter by date only, keeping rows from all sites.
    `site_days` is read twice, so it should be cached or checkpointed.
    """
    sites_per_day = dict(site_days.groupBy(F.unix_date("date")).count().collect())
    if fits_broadcast(sum(sites_per_day.values())):
        return join_null_safe(
            with_date(raw),
            F.broadcast(site_days.select(*SITE_DAY)),
            SITE_DAY,
            "left_semi",
        )
    return (
        with_date(raw)
        .withColumn("_day", F.unix_date("date"))
        .filter(is_in_null_safe("_day", sites_per_day))
        .drop("_day")
    )

"""Bounded-size summaries: percentile sketches, distinct-count sketches and stratified sampling."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from hazemill.functions.measures import is_finite, valid_concentration_or_null
from hazemill.functions.times import calendar_day, calendar_month, seconds_to_timestamp
from hazemill.operators.frames import (
    unpivot_pollutants,
    get_pollutant_columns,
    stack_rows,
)
from hazemill.operators.staging import drop_null_keys, filter_valid_times
from hazemill.schemas import READING_KEY
from hazemill.session import checkpoint

SCALE_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2^15 HyperLogLog registers: a standard error of 0.6 percent, in at most 32 KB.
HLL_PRECISION = 15

# KLL sketch size for a rank error within 0.1 percent at 99 percent confidence.
KLL_SIZE = 3000


def approx_percentiles(
    staged_df: DataFrame, quantiles: Mapping[str, float] = SCALE_PERCENTILES
) -> DataFrame:
    """Estimate network-wide percentiles of valid values, per month and overall (null `month_start`).

    The overall row merges the monthly sketches, so the readings are scanned only once.
    """
    pollutants = get_pollutant_columns(staged_df)
    by_month = filter_valid_times(staged_df).groupBy(
        calendar_month("measurement_time").alias("month_start")
    )
    monthly_df = by_month.agg(
        *[
            F.kll_sketch_agg_double(valid_concentration_or_null(c), KLL_SIZE).alias(c)
            for c in pollutants
        ]
    )
    sketches_df = monthly_df.select(
        "month_start", unpivot_pollutants(pollutants, lambda c: {"sketch": F.col(c)})
    )
    merged_df = (
        sketches_df.filter(F.kll_sketch_get_n_double("sketch") > 0)
        .groupingSets(
            [["pollutant", "month_start"], ["pollutant"]], "pollutant", "month_start"
        )
        .agg(F.kll_merge_agg_double("sketch", KLL_SIZE).alias("sketch"))
    )
    return merged_df.select(
        "pollutant",
        "month_start",
        F.kll_sketch_get_n_double("sketch").alias("readings"),
        *[
            F.kll_sketch_get_quantile_double("sketch", F.lit(rank)).alias(name)
            for name, rank in quantiles.items()
        ],
    )


def daily_load_sketches(raw_df: DataFrame) -> DataFrame:
    """Compute the row count and an HLL sketch of distinct readings per load day, excluding rows with null keys."""
    by_day = drop_null_keys(raw_df).groupBy(
        calendar_day(seconds_to_timestamp("ingest_seq")).alias("load_day")
    )
    return by_day.agg(
        F.count("*").alias("raw_rows"),
        F.hll_sketch_agg(F.xxhash64(*READING_KEY), HLL_PRECISION).alias("sketch"),
    )


def estimate_distinct_readings(sketches_df: DataFrame) -> DataFrame:
    """Roll up `daily_load_sketches` into row counts and estimated distinct readings by day, by month and in total."""
    period_starts = {
        "day": F.col("load_day"),
        "month": F.trunc("load_day", "month"),
        "total": F.lit(None).cast("date"),
    }
    agg_exprs = [
        F.coalesce(F.sum("raw_rows"), F.lit(0)).alias("raw_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_readings"),
    ]
    periods = stack_rows(
        {"level": F.lit(level), "period_start": period_starts[level]}
        for level in ("day", "month")
    )
    by_period_df = (
        sketches_df.select("raw_rows", "sketch", periods)
        .groupBy("level", "period_start")
        .agg(*agg_exprs)
    )
    total_df = sketches_df.agg(
        F.lit("total").alias("level"),
        period_starts["total"].alias("period_start"),
        *agg_exprs,
    )
    return by_period_df.unionByName(total_df)


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column in a single scan: exact null count, finite min and max, and approximate distinct count."""

    def build_profile(field: StructField) -> Column:
        column = F.col(field.name)
        numeric_value = (
            column.cast("double")
            if isinstance(field.dataType, NumericType)
            else F.lit(None).cast("double")
        )
        finite_value = F.when(is_finite(numeric_value), numeric_value)
        sketch = F.hll_sketch_agg(
            F.when(column.isNotNull(), F.xxhash64(column)), HLL_PRECISION
        )
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(column)).alias("null_count"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
            F.hll_sketch_estimate(sketch).alias("distinct_values"),
        )

    return df.agg(F.array(*map(build_profile, df.schema)).alias("profiles")).select(
        F.inline("profiles")
    )


def stratified_sample(
    staged_df: DataFrame, per_stratum: int = 50, seed: int = 0
) -> DataFrame:
    """Sample up to `per_stratum` readings per site and month, weighted by inverse sampling probability.

    Rows are ranked by a hash of the key, so the sample is deterministic regardless of partitioning and each
    task shuffles only its local top-k. The readings are checkpointed because both the sample and count use them.
    """
    strata_cols = ["location", "_month"]
    readings_df = checkpoint(
        filter_valid_times(staged_df).withColumn(
            "_month", calendar_month("measurement_time")
        )
    )
    window = Window.partitionBy(*strata_cols).orderBy(
        F.xxhash64("measurementid", F.lit(seed)), "measurementid"
    )
    sample_df = readings_df.withColumn("_draw", F.row_number().over(window)).filter(
        F.col("_draw") <= per_stratum
    )
    weight = F.col("count") / F.least("count", F.lit(per_stratum))
    return sample_df.join(
        readings_df.groupBy(*strata_cols).count(), strata_cols
    ).select(*staged_df.columns, weight.alias("weight"))

"""Models trained on historical data and evaluated on later data.

Each takes the end of its training period in epoch seconds, and returns only rows that it
was not trained on, with the actual value alongside the prediction where available.
"""

from collections.abc import Sequence

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazemill.functions.conditions import all_of
from hazemill.functions.measures import (
    is_valid,
    valid_concentration_or_null,
    valid_aqi_or_null,
)
from hazemill.functions.times import HOUR, epoch_hour_to_timestamp, timestamp_to_epoch
from hazemill.operators.series import hourly_window, with_hour
from hazemill.operators.staging import filter_valid_times
from hazemill.schemas import POLLUTANTS
from hazemill.session import cached, checkpoint

# Upper bound on a log concentration, so that exponentiating it does not overflow.
_MAX_LOG = 700.0

_ID_COLUMNS = ("measurementid", "location", "measurement_time")


def _fit_concentration(
    train_df: DataFrame, target: Column, features: Sequence[Column], untrained: Column
) -> Column:
    """Regress ln(1 + target) on the features, and return the predicted target as a column expression.

    Falls back to `untrained` if the training set is empty.
    The small ridge penalty keeps the solution unique when a feature is constant or collinear.
    `train_df` is read more than once, so it should be cached or checkpointed.
    """
    if train_df.isEmpty():
        return untrained
    labeled_df = train_df.select(
        F.log1p(target).alias("label"),
        array_to_vector(F.array(*features)).alias("features"),
    )
    model = LinearRegression(solver="normal", regParam=1e-6).fit(labeled_df)
    terms = (
        float(weight) * feature
        for weight, feature in zip(model.coefficients.toArray(), features, strict=True)
    )
    return F.expm1(
        F.least(
            F.greatest(sum(terms, F.lit(model.intercept)), F.lit(0.0)), F.lit(_MAX_LOG)
        )
    )


def classify_aqi(staged: DataFrame, train_until: int) -> DataFrame:
    """Predict AQI from concentrations, for readings after the training period or without a valid AQI.

    AQI is defined by thresholds on the concentrations, which makes a decision tree a good fit.
    """
    complete_df = (
        filter_valid_times(staged)
        .filter(all_of(map(is_valid, POLLUTANTS)))
        .withColumn("aqi", valid_aqi_or_null("aqi"))
    )
    is_training = (timestamp_to_epoch("measurement_time") < train_until) & F.col(
        "aqi"
    ).isNotNull()
    with cached(complete_df.select(*_ID_COLUMNS, "aqi", *POLLUTANTS)) as readings_df:
        features_df = readings_df.withColumn(
            "features", array_to_vector(F.array(*POLLUTANTS))
        )
        train_df = features_df.filter(is_training)
        holdout_df = features_df.filter(~is_training)
        if train_df.isEmpty():
            predictions_df = holdout_df.withColumn("prediction", F.lit(1))
        else:
            classifier = DecisionTreeClassifier(
                labelCol="aqi", maxDepth=8, maxBins=256, seed=0
            )
            predictions_df = classifier.fit(train_df).transform(holdout_df)
        predicted_aqi = F.col("prediction").cast("bigint").alias("predicted_aqi")
        return checkpoint(predictions_df.select(*_ID_COLUMNS, "aqi", predicted_aqi))


def impute_pm2_5(staged: DataFrame, train_until: int) -> DataFrame:
    """Estimate PM2.5 from the other pollutants, for readings after the training period or without a valid PM2.5.

    PM10 is a much stronger predictor than the gases, so readings with and without it get
    separate coefficients. Each gas also has a missing-value indicator feature.
    """
    is_training = (timestamp_to_epoch("measurement_time") < train_until) & F.col(
        "pm2_5"
    ).isNotNull()

    def log_concentration(name: str) -> Column:
        return F.coalesce(F.log1p(valid_concentration_or_null(name)), F.lit(0.0))

    def missing_indicator(name: str) -> Column:
        return valid_concentration_or_null(name).isNull().cast("double")

    gases = [name for name in POLLUTANTS if name not in ("pm2_5", "pm10")]
    gas_features = [
        feature_fn(name)
        for name in gases
        for feature_fn in (log_concentration, missing_indicator)
    ]
    features = [
        log_concentration("pm10"),
        missing_indicator("pm10"),
        *gas_features,
        *[missing_indicator("pm10") * feature for feature in gas_features],
    ]
    with cached(
        filter_valid_times(staged)
        .select(*_ID_COLUMNS, *POLLUTANTS)
        .withColumn("pm2_5", valid_concentration_or_null("pm2_5"))
    ) as readings_df:
        estimate = _fit_concentration(
            readings_df.filter(is_training),
            F.col("pm2_5"),
            features,
            untrained=F.lit(0.0),
        )
        return checkpoint(
            readings_df.filter(~is_training).select(
                *_ID_COLUMNS, "pm2_5", estimate.alias("estimated_pm2_5")
            )
        )


def forecast_pm2_5(
    hourly_df: DataFrame, train_until: int, horizon_hours: int = 24
) -> DataFrame:
    """Forecast PM2.5 `horizon_hours` ahead from each hour after the training period.

    Features use only the site's own history: the current log concentration, its 4-hour and
    24-hour rolling means, and its expanding means, overall and for the same hour of day.
    """
    log_pm2_5 = F.col("level")
    expanding_bounds = (Window.unboundedPreceding, 0)
    feature_windows = {
        "last_hours": hourly_window().rangeBetween(-3, 0),
        "last_day": hourly_window().rangeBetween(-23, 0),
        "history": hourly_window().rowsBetween(*expanding_bounds),
        "history_at_this_hour": hourly_window("hour_of_day").rowsBetween(
            *expanding_bounds
        ),
    }
    log_pm2_5_df = with_hour(hourly_df.filter(F.col("pm2_5").isNotNull())).withColumns(
        {"level": F.log1p("pm2_5"), "hour_of_day": F.col("hour") % 24}
    )
    features_df = checkpoint(
        log_pm2_5_df.select(
            "location",
            "hour",
            "pm2_5",
            F.max("pm2_5")
            .over(hourly_window().rangeBetween(horizon_hours, horizon_hours))
            .alias("actual_pm2_5"),
            *[
                F.avg(log_pm2_5).over(window).alias(name)
                for name, window in feature_windows.items()
            ],
        )
    )
    target_hour = F.col("hour") + horizon_hours
    train_df = features_df.filter(
        (target_hour * HOUR < train_until) & F.col("actual_pm2_5").isNotNull()
    )
    features = [F.log1p("pm2_5"), *map(F.col, feature_windows)]
    forecast = _fit_concentration(
        train_df, F.col("actual_pm2_5"), features, untrained=F.col("pm2_5")
    )
    return features_df.filter(F.col("hour") * HOUR >= train_until).select(
        "location",
        epoch_hour_to_timestamp("hour").alias("issued_hour"),
        epoch_hour_to_timestamp(target_hour).alias("target_hour"),
        F.col("pm2_5").alias("current_pm2_5"),
        "actual_pm2_5",
        forecast.alias("forecast_pm2_5"),
    )

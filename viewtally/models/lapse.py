"""Predict the risk that a device becomes inactive."""

from datetime import date, datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.time import (
    DAY_MS,
    HOUR_MS,
    floor_time,
    timestamp_literal,
    midnight,
    millis_between,
)
from viewtally.operators.viewing import before, device_minutes, minute_bit
from viewtally.session import checkpoint
from viewtally.sources import logs

LAPSE_DAY = date(2025, 3, 8)
HORIZON = timedelta(days=2)
# Round for reproducibility: the last digits of a fitted model depend on task completion order.
RISK_DIGITS = 6


def lapse_risk(
    events: DataFrame, cutoff: datetime, horizon: timedelta = HORIZON
) -> DataFrame:
    """Estimate the probability that each device seen before `cutoff` sends no events in the following `horizon`.

    Training uses only data before the cutoff: a logistic regression is fitted on features as of one
    horizon earlier, labelled by whether the device then stayed inactive. If there is only one label
    class, falls back to a risk that grows with the time since the last event.
    """
    train_cutoff = cutoff - horizon
    hourly_activity = checkpoint(
        before(events, cutoff)
        .filter(F.col("mac").isNotNull())
        .withColumns(
            {
                "hour": floor_time("event_ts", HOUR_MS),
                "early": F.col("event_ts") < timestamp_literal(train_cutoff),
            }
        )
        .groupBy("mac", "hour", "early")
        .agg(
            F.bit_or(minute_bit("event_ts")).alias("minutes"),
            F.max("event_ts").alias("last_seen"),
        )
    )
    scoring_df = _activity_features(hourly_activity, cutoff)
    labels = hourly_activity.groupBy("mac").agg(
        F.bool_and("early").cast("double").alias("label")
    )
    train_df = checkpoint(
        _activity_features(hourly_activity.filter("early"), train_cutoff)
        .join(labels, "mac")
        .select("features", "label")
    )
    if train_df.select("label").distinct().count() < 2:
        inactivity = millis_between("last_seen", timestamp_literal(cutoff)) / (
            horizon / timedelta(milliseconds=1)
        )
        return scoring_df.select(
            "mac", "last_seen", (1 - F.exp(-inactivity)).alias("risk")
        )
    model = LogisticRegression(regParam=0.02, maxIter=30, tol=1e-4).fit(train_df)
    # Score manually: the model references its session, which is not serialisable once it has observed any metrics.
    terms = [
        vector_to_array("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    ]
    risk = F.round(1 / (1 + F.exp(-(sum(terms) + model.intercept))), RISK_DIGITS)
    return scoring_df.select("mac", "last_seen", risk.alias("risk"))


def _activity_features(hourly_activity: DataFrame, as_of: datetime) -> DataFrame:
    """Build each device's recency, frequency and volume `features` at time `as_of`."""
    days_inactive = (
        millis_between(F.max("last_seen"), timestamp_literal(as_of)) / DAY_MS
    )
    active_days = F.size(F.collect_set(floor_time("hour", DAY_MS)))
    features = F.array(
        days_inactive, F.log(active_days), F.log(F.count("*")), F.log(device_minutes())
    )
    return hourly_activity.groupBy("mac").agg(
        F.max("last_seen").alias("last_seen"),
        array_to_vector(features).alias("features"),
    )


def run_lapse_risk(
    spark: SparkSession, data_dir: str, day: date = LAPSE_DAY
) -> DataFrame:
    """Score each device's risk of becoming inactive in the coming days."""
    return lapse_risk(logs.events(spark, data_dir), midnight(day))

"""Forecasting models trained on historical data and evaluated on a more recent holdout period."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulwatt.functions.clock import DAY, HOUR, add_seconds, seconds_between, utc_hour
from haulwatt.functions.columns import clamp_min, clamp, total
from haulwatt.operators.deliveries import nominal_hours
from haulwatt.operators.history import VEHICLE_DAY_KEY, distinct_snapshots, daily_delta
from haulwatt.operators.rows import scalar_aggregate
from haulwatt.operators.weather import RouteWeather
from haulwatt.sources.workspace import materialize

# A state-of-health change above this many points per day is a pack replacement or a bad reading, not capacity fade.
MAX_DAILY_FADE_PCT = 0.5

# Weight of the peer-group fade rate, in equivalent days of a vehicle's own history.
PEER_WEIGHT_DAYS = 10

# The ridge penalty on the lateness model, as the precision of a normal prior on each coefficient.
_PRIOR_PRECISION = 1.0

_CATEGORICAL_FEATURES = ("weather_condition", "hour", "vehicle_type")
_HASHED_FEATURES = 2**12
_PROBABILITY_DIGITS = 4


def forecast_health(
    vehicle_days: DataFrame, vehicles: DataFrame, horizon_days: int = 30
) -> DataFrame:
    """Forecast each vehicle's battery state of health over the last ``horizon_days`` of history from earlier days.

    Health declines linearly from its last known value at the vehicle's historical daily fade rate. That rate is
    shrunk towards the rate of vehicles with the same type and chemistry, more strongly for shorter histories.
    """
    health = F.col("state_of_health_pct")
    is_training = F.col("report_date") <= scalar_aggregate(
        vehicle_days, F.date_sub(F.max("report_date"), horizon_days)
    )
    deltas = distinct_snapshots(
        vehicle_days.filter(is_training), "state_of_health_pct"
    ).withColumns(
        {"loss": daily_delta(-health), "days": daily_delta(F.unix_date("report_date"))}
    )
    is_fade = F.abs("loss") <= MAX_DAILY_FADE_PCT * F.col("days")
    vehicle_stats = materialize(
        deltas.groupBy("vehicle_id")
        .agg(
            F.max("report_date").alias("known_until"),
            F.max_by(health, "report_date").alias("last_known_soh_pct"),
            total("loss", is_fade).alias("lost"),
            total("days", is_fade).alias("observed_days"),
        )
        .join(
            vehicles.select("vehicle_id", "vehicle_type", "battery_chemistry"),
            "vehicle_id",
            "left",
        )
        .withColumn("peer_group", F.struct("vehicle_type", "battery_chemistry"))
    )
    pooled_rate = F.try_divide(F.sum("lost"), F.sum("observed_days"))
    peer_rates = vehicle_stats.groupBy("peer_group").agg(pooled_rate.alias("peer_rate"))
    prior = F.coalesce(
        "peer_rate", scalar_aggregate(vehicle_stats, pooled_rate), F.lit(0.0)
    )
    fade_rate = (F.col("lost") + PEER_WEIGHT_DAYS * prior) / (
        F.col("observed_days") + PEER_WEIGHT_DAYS
    )
    projected_fade = clamp_min(F.col("rate"), 0.0) * F.datediff(
        "report_date", "known_until"
    )
    return (
        distinct_snapshots(vehicle_days.filter(~is_training), "state_of_health_pct")
        .join(
            vehicle_stats.join(peer_rates, "peer_group").withColumn("rate", fade_rate),
            "vehicle_id",
        )
        .select(
            *VEHICLE_DAY_KEY,
            "last_known_soh_pct",
            (F.col("last_known_soh_pct") - projected_fade).alias("forecast_soh_pct"),
            health.alias("actual_soh_pct"),
        )
    )


def health_forecast_error(forecast: DataFrame) -> DataFrame:
    """Compute the median absolute error of the forecast and of a last-known-value baseline."""
    prediction_columns = {
        "forecast_error_pct": "forecast_soh_pct",
        "last_known_error_pct": "last_known_soh_pct",
    }
    return forecast.agg(
        F.count("*").alias("row_count"),
        *(
            F.percentile_approx(
                F.abs(F.col(prediction) - F.col("actual_soh_pct")), 0.5
            ).alias(name)
            for name, prediction in prediction_columns.items()
        ),
    )


def _dispatch_time_features(legs: DataFrame, weather: RouteWeather) -> DataFrame:
    """Build each leg's label and features: log ratio of promised to nominal time, weather, hour and vehicle type."""
    promised_hours = seconds_between("dispatched_at", "promised_arrival_at") / HOUR
    allowance_ratio = clamp(
        F.coalesce(F.try_divide(promised_hours, nominal_hours()), F.lit(1.0)), 0.5, 2.0
    )
    return weather.attach(legs, "dispatched_at").select(
        "dispatch_id",
        (~F.col("delivered_on_time")).alias("was_late"),
        # One unit is 5% more time, which puts its effect on the same scale as the other features.
        F.round(F.log(1.05, allowance_ratio), 1).alias("allowance"),
        "weather_condition",
        utc_hour("dispatched_at").cast("string").alias("hour"),
        "vehicle_type",
    )


def _with_feature_vector(df: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=list(_CATEGORICAL_FEATURES),
        outputCol="circumstances",
        numFeatures=_HASHED_FEATURES,
    )
    assembler = VectorAssembler(
        inputCols=["allowance", "circumstances"], outputCol="features"
    )
    return assembler.transform(hasher.transform(df))


def predict_lateness(
    legs: DataFrame, weather: RouteWeather, holdout_days: int = 14
) -> DataFrame:
    """Predict the probability that each load in the last ``holdout_days`` is late, using logistic regression.

    The model is trained only on loads that arrived before the holdout period. Identical examples are
    first aggregated into one weighted row, so the cost of a solver pass does not grow with the ledger.
    """
    cutoff = scalar_aggregate(
        legs, add_seconds(F.max("dispatched_at"), -holdout_days * DAY)
    )
    promised_legs = legs.filter(F.col("promised_arrival_at").isNotNull())
    training_legs = promised_legs.filter(
        (F.col("dispatched_at") < cutoff)
        & (F.col("actual_arrival_at") < cutoff)
        & F.col("delivered_on_time").isNotNull()
    )
    training_set = materialize(
        _dispatch_time_features(training_legs, weather)
        .groupBy("was_late", "allowance", *_CATEGORICAL_FEATURES)
        .count()
    )
    holdout_set = _dispatch_time_features(
        promised_legs.filter(F.col("dispatched_at") >= cutoff), weather
    )
    training_count, late_count = training_set.agg(
        total("count"), total("count", F.col("was_late"))
    ).first()
    if 0 < late_count < training_count:
        reg_param = _PRIOR_PRECISION / training_count
        estimator = LogisticRegression(
            weightCol="count", regParam=reg_param, standardization=False
        )
        model = estimator.fit(
            _with_feature_vector(training_set).withColumn(
                "label", F.col("was_late").cast("double")
            )
        )
        holdout_set = model.transform(_with_feature_vector(holdout_set))
        probability = vector_to_array(F.col("probability"))[1]
    else:
        # Training needs both classes, so fall back to the Laplace-smoothed base rate.
        probability = F.lit((late_count + 1) / (training_count + 2))
    return holdout_set.select(
        "dispatch_id",
        F.round(probability, _PROBABILITY_DIGITS).alias("late_probability"),
        "was_late",
    )


def evaluate_lateness_predictions(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC and calibration over the scored legs whose outcome is known.

    Legs are first aggregated by rounded probability, so the ranking window covers at most 10,001 rows.
    """
    score_bins = (
        predictions.filter(F.col("was_late").isNotNull())
        .groupBy(F.round("late_probability", _PROBABILITY_DIGITS).alias("level"))
        .agg(
            F.count_if("was_late").alias("late"),
            F.count_if(~F.col("was_late")).alias("punctual"),
        )
        .withColumn(
            "outranked",
            F.sum("punctual").over(Window.orderBy("level")) - F.col("punctual") / 2,
        )
    )
    leg_count = F.col("late") + F.col("punctual")
    pair_count = F.sum("late").cast("double") * F.sum("punctual")
    return score_bins.agg(
        total(leg_count).alias("labelled_count"),
        F.try_divide(F.sum(F.col("late") * F.col("outranked")), pair_count).alias(
            "auc"
        ),
        (F.sum(leg_count * F.col("level")) / F.sum(leg_count)).alias(
            "mean_probability"
        ),
        (F.sum("late") / F.sum(leg_count)).alias("late_share"),
    )

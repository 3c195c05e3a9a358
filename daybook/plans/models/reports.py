"""Model scoring and evaluation reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from daybook.functions.dates import in_year, month_label, month_start
from daybook.functions.vectors import binarize, is_complete, linear_score, relu, sigmoid
from daybook.networks import Network, with_prediction
from daybook.networks.scoring import cross_entropy
from daybook.operators.cleaning import UNKNOWN, fill_missing
from daybook.plans.models.recipes import HIGH_DELAY, METRICS


def with_linear_scores(
    samples_df: DataFrame, weights: Sequence[float], bias: float
) -> DataFrame:
    """Add the linear ``score`` of ``features``, its ``rectified`` value, ``probability`` and ``predicted`` class."""
    scored_df = samples_df.withColumn(
        "score", linear_score(col("features"), weights, bias)
    )
    activations_df = scored_df.withColumns(
        {"rectified": relu(col("score")), "probability": sigmoid(col("score"))}
    )
    return activations_df.withColumn("predicted", binarize(col("probability")))


def compare_risk_with_delays(
    readings_df: DataFrame, delays_df: DataFrame, network: Network, year: int
) -> DataFrame:
    """Return each corridor's count of distinct scorable readings, mean risk and total delay minutes for ``year``.

    ``delays_df`` must already be cleaned. Both sides are aggregated by corridor before the join.
    """
    features = HIGH_DELAY.problem.features
    scorable_df = readings_df.filter(
        in_year(col("service_date"), year) & is_complete(features, len(METRICS))
    )
    deduplicated_df = (
        fill_missing(scorable_df, {"corridor": UNKNOWN})
        .select("reading_id", "corridor", *METRICS)
        .distinct()
    )
    risk_df = (
        with_prediction(deduplicated_df, network, features)
        .groupBy("corridor")
        .agg(count("*").alias("readings"), avg("prediction").alias("mean_risk"))
    )
    delay_totals_df = (
        delays_df.filter(in_year(col("delay_day"), year))
        .groupBy("corridor")
        .agg(F.sum("minutes_delayed").alias("total_minutes"))
    )
    return risk_df.join(delay_totals_df, "corridor", "full").fillna(
        0, ["readings", "total_minutes"]
    )


def monthly_forecast_quality(scored_df: DataFrame) -> DataFrame:
    """Compute monthly evaluation metrics for the predicted ``probability`` over distinct labelled readings.

    ``mean_risk`` should be close to ``high_share``, and ``accuracy`` should exceed the majority-class baseline.
    """
    probability = col("probability")
    label = col("high_delay")
    labelled_df = scored_df.filter(
        probability.isNotNull() & HIGH_DELAY.problem.has_target
    )
    deduplicated_df = labelled_df.select(
        "reading_id",
        month_start(col("service_date")).alias("month"),
        probability,
        label,
    ).distinct()
    metrics_df = deduplicated_df.groupBy("month").agg(
        count("*").alias("readings"),
        avg(label).alias("high_share"),
        avg(probability).alias("mean_risk"),
        avg((binarize(probability) == label).cast("int")).alias("accuracy"),
        avg(cross_entropy(probability, label)).alias("loss"),
    )
    return metrics_df.withColumn("month", month_label(col("month"))).withColumnRenamed(
        "month", "month_label"
    )

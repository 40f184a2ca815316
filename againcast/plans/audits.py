"""Training set audits for join fan-out and training-serving skew."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from againcast.operators.ranges import sample_rows
from againcast.plans.history_features import with_features, with_live_features
from againcast.plans.labels import first_purchases, labelled_first_purchases
from againcast.schemas import LABEL
from againcast.sources.scratch import stage

COMPARED_FEATURES = (
    "events_count",
    "purchase_count",
    "view_count",
    "amount_sum",
    "amount_mean",
    "amount_min",
    "amount_max",
)
TOLERANCE = 1e-6


def user_join_fanout(events: DataFrame) -> DataFrame:
    """Count the rows per user from joining cutoffs, features and labels on ``user_id`` alone.

    That join yields every (cutoff, pair, pair) triple, so its size is calculated without running it.
    """
    per_cutoff = (
        labelled_first_purchases(events)
        .groupBy("user_id", "cutoff_time")
        .agg(F.count("*").alias("pairs"), F.sum(LABEL).alias("positives"))
    )
    per_user = per_cutoff.groupBy("user_id").agg(
        F.sum("pairs").alias("pair_count"),
        F.count("*").alias("cutoff_count"),
        F.sum("positives").alias("positive_count"),
    )
    cutoff_count = "CAST(cutoff_count AS decimal(38,0))"
    return per_user.selectExpr(
        "*",
        f"{cutoff_count} * pair_count * pair_count AS joined_rows",
        f"{cutoff_count} * pair_count * (pair_count - 1) AS wrong_product_rows",
        f"{cutoff_count} * 2 * positive_count * (pair_count - positive_count) AS wrong_label_rows",
    )


def training_serving_skew(events: DataFrame) -> DataFrame:
    """Compare each feature's training and serving values at the training cutoffs."""
    cutoffs = stage(first_purchases(events).groupBy("user_id", "cutoff_time").count())
    sample = stage(sample_rows(events))
    training = with_features(
        cutoffs, "cutoff_time", events, COMPARED_FEATURES, sample=sample
    )
    serving = with_live_features(
        cutoffs, "cutoff_time", events, COMPARED_FEATURES, sample
    )
    joined = training.alias("training").join(serving.alias("serving"), cutoffs.columns)

    def weighted_mean_sql(value: str) -> str:
        return f"sum(double({value}) * count) / sum(count)"

    def comparison_sql(name: str) -> str:
        difference = f"abs(training.{name} - serving.{name})"
        return f"""struct(
            '{name}' AS feature_name,
            coalesce(sum(count), 0) AS examples,
            coalesce(sum(IF({difference} > {TOLERANCE}, count, 0)), 0) AS differing_examples,
            {weighted_mean_sql(f"training.{name}")} AS training_mean,
            {weighted_mean_sql(f"serving.{name}")} AS serving_mean,
            {weighted_mean_sql(difference)} AS mean_abs_difference)"""

    comparisons = joined.selectExpr(
        f"array({', '.join(map(comparison_sql, COMPARED_FEATURES))}) AS lines"
    )
    return comparisons.select(F.inline("lines"))

"""Binary classification metrics, computed per group from ``will_repurchase`` and ``probability``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from againcast.functions.measures import Measure
from againcast.functions.scores import predict_label, is_probability
from againcast.jobs import Report, collect_records
from againcast.model.inputs import filter_labelled
from againcast.operators.ranges import Ranges
from againcast.operators.running import with_running_aggregates
from againcast.schemas import LABEL

# Each label's scores are summarised by this many quantiles, each with a rank error of at most 1 / accuracy.
# This bounds the AUC error at 1 / points + 2 / accuracy = 0.0007, regardless of the score distribution.
SUMMARY_POINTS = 2_000
SUMMARY_ACCURACY = 10_000

_CONFUSION_CELLS = [(actual, predicted) for actual in (0, 1) for predicted in (0, 1)]


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    return filter_labelled(scores).where(is_probability(F.col("probability")))


def confusion_matrix(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return four rows per group: the count of each (actual, predicted) pair, including zero counts."""
    cells = ", ".join(
        f"{actual}, {predicted}, n{actual}{predicted}"
        for actual, predicted in _CONFUSION_CELLS
    )
    return _count_confusion_cells(scores, by).selectExpr(
        *by, f"stack(4, {cells}) AS (actual, predicted, row_count)"
    )


def classification_report(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, macro and weighted averages, and accuracy."""
    total = "(n00 + n01 + n10 + n11)"
    support = {c: f"(n{c}0 + n{c}1)" for c in (0, 1)}
    predicted = {c: f"(n0{c} + n1{c})" for c in (0, 1)}

    def build_metric_exprs(c: int) -> list[str]:
        ratios = [
            (f"n{c}{c}", predicted[c]),
            (f"n{c}{c}", support[c]),
            (f"2 * n{c}{c}", f"{predicted[c]} + {support[c]}"),
        ]
        return [
            f"coalesce(try_divide({numerator}, {denominator}), 0)"
            for numerator, denominator in ratios
        ]

    metric_pairs = list(zip(build_metric_exprs(0), build_metric_exprs(1)))
    report_rows = [
        ["'0'", *build_metric_exprs(0), support[0]],
        ["'1'", *build_metric_exprs(1), support[1]],
        ["'macro_avg'", *[f"({a} + {b}) / 2" for a, b in metric_pairs], total],
        [
            "'weighted_avg'",
            *[
                f"try_divide({a} * {support[0]} + {b} * {support[1]}, {total})"
                for a, b in metric_pairs
            ],
            total,
        ],
    ]
    values = ", ".join(value for row in report_rows for value in row)
    return _count_confusion_cells(scores, by).selectExpr(
        *by,
        f"stack(4, {values}) AS (report_line, precision_score, recall_score, f1_score, support)",
        f"try_divide(n00 + n11, {total}) AS accuracy",
    )


def roc_auc(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC AUC, counting ties as half. The AUC is null if either class is missing.

    The positives at each distinct score outrank all negatives below it, so no pairwise join is needed.
    """
    valid_scores = filter_valid_scores(scores)
    score_counts = valid_scores.groupBy(*by, "probability").agg(
        F.expr(f"count_if({LABEL} = 1) AS positives"),
        F.expr(f"count_if({LABEL} = 0) AS negatives"),
    )
    return _compute_auc(score_counts, Ranges.of(valid_scores, by, ["probability"]))


def approximate_roc_auc(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Estimate the ROC AUC from a quantile sketch of each label's scores, without shuffling the scores."""
    percentiles = ",".join(
        str((i + 0.5) / SUMMARY_POINTS) for i in range(SUMMARY_POINTS)
    )
    percentiles_sql = f"CAST(split('{percentiles}', ',') AS array<double>)"
    sketches = (
        filter_valid_scores(scores)
        .groupBy(*by, LABEL)
        .agg(
            F.expr("count(1) AS size"),
            F.expr(
                f"percentile_approx(probability, {percentiles_sql}, {SUMMARY_ACCURACY}) AS points"
            ),
        )
    )
    quantile_counts = (
        sketches.withColumn("probability", F.explode("points"))
        .groupBy(*by, "probability")
        .agg(
            F.expr(f"sum(IF({LABEL} = 1, size, 0)) AS positives"),
            F.expr(f"sum(IF({LABEL} = 0, size, 0)) AS negatives"),
        )
    )
    return _compute_auc(
        quantile_counts, Ranges(tuple(by), ("probability",))
    ).selectExpr(
        *by,
        f"positives div {SUMMARY_POINTS} AS positives",
        f"negatives div {SUMMARY_POINTS} AS negatives",
        "auc",
    )


def summarize_folds(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each fold's AUC with its group's mean and spread (two population standard deviations)."""
    window = Window.partitionBy(*by)
    return roc_auc(scores, [*by, "fold_no"]).select(
        *by,
        "fold_no",
        F.expr("positives + negatives AS row_count"),
        F.col("auc").alias("fold_auc"),
        F.avg("auc").over(window).alias("mean_auc"),
        (2 * F.stddev_pop("auc").over(window)).alias("auc_spread"),
    )


def evaluate_scores(scores: DataFrame) -> Report:
    """Collect the confusion matrix, classification report and AUC for one set of scores."""
    return {
        "confusion_matrix": collect_records(confusion_matrix(scores)),
        "classes": collect_records(classification_report(scores)),
        "auc": roc_auc(scores).first().auc,
    }


def _count_confusion_cells(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per group with the count columns ``n<actual><predicted>``."""
    predictions = filter_valid_scores(scores).withColumn(
        "_decision", predict_label(F.col("probability"))
    )
    counts = [
        F.expr(f"count_if({LABEL} = {a} AND _decision = {p}) AS n{a}{p}")
        for a, p in _CONFUSION_CELLS
    ]
    return predictions.groupBy(*by).agg(*counts)


def _compute_auc(score_counts: DataFrame, ranges: Ranges) -> DataFrame:
    cumulative = with_running_aggregates(
        score_counts, ranges, [Measure("negatives_so_far", "sum", "negatives")]
    )
    totals = cumulative.groupBy(*ranges.keys).agg(
        F.expr("sum(positives * (negatives_so_far - negatives / 2)) AS wins"),
        F.expr("sum(positives) AS positives"),
        F.expr("sum(negatives) AS negatives"),
    )
    auc = "try_divide(wins, double(positives) * negatives) AS auc"
    return totals.selectExpr(*ranges.keys, "positives", "negatives", auc)

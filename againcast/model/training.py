"""Jobs that train, evaluate and save the repeat-purchase random forest."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime, time
from functools import partial, reduce
from statistics import fmean, pstdev

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from againcast.functions.scores import predict_label
from againcast.functions.times import at, utc_now
from againcast.jobs import Report, job, log
from againcast.model import metrics
from againcast.model.fitting import (
    FittedForest,
    ForestSettings,
    fit_forest,
    fit_concurrently,
)
from againcast.model.forest import Forest
from againcast.model.inputs import (
    ID_COLUMNS,
    class_counts,
    get_key_columns,
    get_feature_names,
    read_examples,
)
from againcast.model.registry import save_model
from againcast.model.splits import IS_TEST, IS_TRAIN, stratified_folds, stratified_split
from againcast.operators.running import bucketed_totals
from againcast.plans.history_features import with_features
from againcast.plans.labels import HORIZON, labelled_first_purchases
from againcast.plans.training_sets import build_training_set
from againcast.schemas import FEATURES, HABIT_FEATURES, LABEL
from againcast.sources.events import read_events
from againcast.sources.outputs import Output
from againcast.sources.scratch import stage
from againcast.sources.tables import read_table

_DEFAULT_SETTINGS = ForestSettings()


@job
def train_model(
    spark: SparkSession,
    training: str,
    registry: str,
    trained_at: datetime | None = None,
    settings: ForestSettings = _DEFAULT_SETTINGS,
) -> Report:
    """Fit the forest on the full training table and save it, versioned by training time."""
    return _save_and_report(
        _fit_on_all(spark, training, settings), registry, trained_at
    )


@job
def evaluate_holdout(
    spark: SparkSession,
    training: str,
    scores: str,
    settings: ForestSettings = _DEFAULT_SETTINGS,
) -> Report:
    """Fit on a stratified 80% split, score the 20% holdout and report its metrics."""
    examples_df = _drop_unused_ids(read_examples(spark, training))
    split_df = stage(
        stratified_split(examples_df, get_key_columns(examples_df), seed=settings.seed)
    )
    model = fit_forest(
        split_df.where(IS_TRAIN), get_feature_names(examples_df), settings
    )
    scored_df = _score_test_rows(split_df, {"probability": model.forest})
    Output(spark, scores).replace(
        scored_df.withColumn("predicted", predict_label(F.col("probability")))
    )
    return metrics.evaluate_scores(read_table(spark, scores))


@job
def cross_validate(
    spark: SparkSession,
    training: str,
    scores: str,
    folds: int = 5,
    settings: ForestSettings = _DEFAULT_SETTINGS,
) -> Report:
    """Run stratified k-fold cross-validation and report the ROC AUC of each fold."""
    examples_df = _drop_unused_ids(read_examples(spark, training))
    keys = get_key_columns(examples_df)
    features = get_feature_names(examples_df)
    folds_df = stage(stratified_folds(examples_df, keys, folds))

    def fit_and_score_fold(fold: int) -> DataFrame:
        model = fit_forest(folds_df.where(f"fold_no <> {fold}"), features, settings)
        return model.forest.score(folds_df.where(f"fold_no = {fold}"))

    fold_tasks = [partial(fit_and_score_fold, fold) for fold in range(1, folds + 1)]
    scored_df = reduce(DataFrame.union, fit_concurrently(spark, settings, *fold_tasks))
    Output(spark, scores).replace(
        scored_df.select(*keys, LABEL, "fold_no", "probability")
    )
    auc_by_fold = _auc_by_model(read_table(spark, scores), "fold_no")
    valid_aucs = [auc for auc in auc_by_fold.values() if auc is not None]
    return Report(
        fold_auc=auc_by_fold,
        mean_auc=fmean(valid_aucs) if valid_aucs else None,
        auc_spread=2 * pstdev(valid_aucs) if valid_aucs else None,
    )


def feature_importance(
    examples_df: DataFrame, settings: ForestSettings = _DEFAULT_SETTINGS
) -> DataFrame:
    """Fit a forest on the examples and return its features ranked by importance."""
    ranking = fit_forest(
        examples_df, get_feature_names(examples_df), settings
    ).importances()
    log.info("The most important features: %s", ranking[:10])
    (names, importances), ranks = zip(*ranking), range(1, len(ranking) + 1)
    # Unlike a list of rows, an Arrow table is read without starting a Python worker on every core.
    arrow_table = pa.table(
        {"feature_name": names, "importance": importances, "importance_rank": ranks}
    )
    schema = "feature_name string, importance double, importance_rank int"
    return examples_df.sparkSession.createDataFrame(arrow_table, schema)


@job
def retrain(
    spark: SparkSession,
    events: str,
    training: str,
    scores: str,
    registry: str,
    trained_at: datetime | None = None,
    settings: ForestSettings = _DEFAULT_SETTINGS,
) -> Report:
    """Build the training table from the event log, run a holdout evaluation and save a new model.

    The model is saved last and atomically, so an interrupted run is safe to retry.
    """
    training_set_report = build_training_set(spark, events, training)
    holdout_report, model = fit_concurrently(
        spark,
        settings,
        partial(evaluate_holdout, spark, training, scores, settings),
        partial(_fit_on_all, spark, training, settings),
    )
    model_report = _save_and_report(model, registry, trained_at)
    return Report(
        training_set=training_set_report, holdout=holdout_report, model=model_report
    )


@job
def walk_forward(
    spark: SparkSession,
    training: str,
    scores: str,
    registry: str,
    months: Sequence[date],
    settings: ForestSettings = _DEFAULT_SETTINGS,
) -> Report:
    """Backtest monthly retraining, fitting each month's model on labels that were final before it began.

    Each model is saved with the start of its month as the version. If a month's training data is
    missing a class, no model is fitted and its probabilities are null. Rerunning on different data
    requires a new registry.
    """
    examples_df = read_examples(spark, training)
    features = get_feature_names(examples_df)
    cutoff = F.col("cutoff_time")
    month_starts = sorted(
        {datetime.combine(month.replace(day=1), time()) for month in months}
    )

    def backtest(start: datetime) -> tuple[FittedForest | None, DataFrame]:
        train_df = examples_df.where(cutoff <= at(start - HORIZON))
        label_counts = class_counts(train_df)
        model = (
            fit_forest(train_df, features, settings) if len(label_counts) == 2 else None
        )
        test_df = examples_df.where(
            (cutoff >= at(start)) & (cutoff < at(start) + F.expr("interval 1 month"))
        )
        unscored_df = test_df.withColumn("probability", F.lit(None).cast("double"))
        return model, (
            model.forest.with_probability(test_df) if model else unscored_df
        ).select(
            *get_key_columns(examples_df),
            F.lit(start.date()).alias("test_month"),
            F.lit(sum(label_counts.values())).cast("bigint").alias("train_count"),
            LABEL,
            "probability",
        )

    models, scored_dfs = zip(
        *fit_concurrently(
            spark, settings, *[partial(backtest, start) for start in month_starts]
        )
    )
    versions = [
        save_model(model, registry, start)
        for model, start in zip(models, month_starts)
        if model
    ]
    Output(spark, scores).replace(reduce(DataFrame.union, scored_dfs))
    auc_by_month = _auc_by_model(read_table(spark, scores), "test_month")
    return Report(
        model_versions=versions,
        monthly_auc={month.isoformat(): auc for month, auc in auc_by_month.items()},
    )


@job
def try_habit_features(
    spark: SparkSession,
    events: str,
    scores: str,
    registry: str,
    trained_at: datetime | None = None,
    settings: ForestSettings = _DEFAULT_SETTINGS,
) -> Report:
    """Compare models with and without the four habit features on the same split, and save the extended one."""
    events_df = read_events(spark, events)
    extended_features = [*FEATURES, *HABIT_FEATURES]
    pairs_df = stage(labelled_first_purchases(events_df).drop("next_purchase_time"))
    pairs_df = stage(
        stratified_split(pairs_df, get_key_columns(pairs_df), seed=settings.seed)
    )
    with bucketed_totals(spark):
        split_df = stage(
            with_features(pairs_df, "cutoff_time", events_df, extended_features)
        )
    fit = partial(fit_forest, split_df.where(IS_TRAIN), settings=settings)
    base_model, extended_model = fit_concurrently(
        spark, settings, partial(fit, list(FEATURES)), partial(fit, extended_features)
    )

    forests = {
        "base_probability": base_model.forest,
        "extended_probability": extended_model.forest,
    }
    Output(spark, scores).replace(_score_test_rows(split_df, forests))
    model_scores_df = read_table(spark, scores).unpivot(
        LABEL, list(forests), "model", "probability"
    )
    model_aucs = _auc_by_model(model_scores_df, "model")
    return Report(
        base_auc=model_aucs.get("base_probability"),
        extended_auc=model_aucs.get("extended_probability"),
        model_version=save_model(extended_model, registry, trained_at or utc_now()),
    )


def _drop_unused_ids(examples_df: DataFrame) -> DataFrame:
    """Drop non-key ID columns so that a split does not needlessly shuffle, sort and stage them."""
    return examples_df.drop(
        *[name for name in ID_COLUMNS if name not in get_key_columns(examples_df)]
    )


def _fit_on_all(
    spark: SparkSession, training: str, settings: ForestSettings
) -> FittedForest:
    examples_df = read_examples(spark, training)
    return fit_forest(examples_df, get_feature_names(examples_df), settings)


def _save_and_report(
    model: FittedForest, registry: str, trained_at: datetime | None
) -> Report:
    return Report(
        model_version=save_model(model, registry, trained_at or utc_now()),
        rows=sum(model.class_counts.values()),
        features=len(model.feature_names),
        class_counts=model.class_counts,
        most_important=model.importances()[:10],
    )


def _score_test_rows(split_df: DataFrame, forests: Mapping[str, Forest]) -> DataFrame:
    """Return each example's keys, label and split name, plus a score per forest (null for training rows)."""
    columns = [*get_key_columns(split_df), LABEL, "split_name"]
    test_df = split_df.where(IS_TEST)
    for score_col, forest in forests.items():
        test_df = forest.with_probability(test_df, score_col)
    train_df = split_df.where(IS_TRAIN).select(*columns)
    return test_df.select(*columns, *forests).unionByName(
        train_df, allowMissingColumns=True
    )


def _auc_by_model(scores: DataFrame, model: str) -> dict:
    """Collect the ROC AUC for each value of the low-cardinality column named by ``model``."""
    return dict(sorted(metrics.roc_auc(scores, [model]).select(model, "auc").collect()))

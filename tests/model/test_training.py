"""Test training jobs on synthetic data where no single feature determines the label."""

import json
from dataclasses import replace
from datetime import date, datetime
from math import inf, nan
from random import Random

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array

from againcast.model import training
from againcast.model.fitting import ForestSettings, fit_forest
from againcast.model.inputs import impute_features, read_examples
from againcast.model.registry import load_model, read_model_versions, save_model
from againcast.schemas import EVENTS, FEATURES, HABIT_FEATURES, LABEL
from againcast.serving.monitoring import describe_models
from againcast.sources.tables import read_table
from tests.building import DAY, HOUR, START, make_dataframe, purchase, view, write
from tests.comparing import assert_rows_equal

SMALL_FOREST_SETTINGS = ForestSettings(trees=12, max_depth=5)
INPUT_COLUMNS = ["views", "spend", "noise", "constant"]
SCHEMA = {
    "row_id": "bigint",
    "cutoff_time": "timestamp_ntz",
    **dict.fromkeys(INPUT_COLUMNS, "double"),
    LABEL: "int",
}


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    rng, rows = Random(1), []
    for row_id in range(600):
        views = rng.random()
        spend = rng.random()
        noise = rng.choice([rng.random(), None, nan, -inf])
        cutoff = datetime(2024, 1, 1) + row_id // 5 * DAY
        rows.append(
            (row_id, cutoff, views, spend, noise, 1.0, int(views + spend > 1.3))
        )
    invalid_label_row = (600, None, 0.0, 0.0, 0.0, 0.0, 2)
    return write(
        tmp_path_factory.mktemp("examples"), SCHEMA, [*rows, invalid_label_row]
    )


@pytest.fixture(scope="module")
def events(spark, tmp_path_factory):
    """Write events where users repurchase a product if they viewed it three times before buying."""
    rows = [view(None, "tea", START)]
    for i in range(200):
        user, view_count = f"user-{i}", i % 4
        rows += [view(user, "tea", START - HOUR)] * view_count + [
            purchase(user, "tea", START)
        ]
        rows += [purchase(user, "tea", START + DAY)] * (view_count == 3)
    return write(tmp_path_factory.mktemp("events"), EVENTS, rows)


def compute_roc_auc(rows, score_col="probability"):
    positives, negatives = (
        [row[score_col] for row in rows if row[LABEL] == label] for label in (1, 0)
    )
    u_statistic = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    return u_statistic / (len(positives) * len(negatives))


def test_saved_forest_scores_match_original_model(spark, table, tmp_path):
    examples_df = read_examples(spark, table)
    fitted = fit_forest(examples_df, INPUT_COLUMNS, SMALL_FOREST_SETTINGS)
    save_model(fitted, f"{tmp_path}/models", START)
    vectors_df = VectorAssembler(
        inputCols=INPUT_COLUMNS, outputCol="features"
    ).transform(impute_features(examples_df, INPUT_COLUMNS))
    expected = (
        fitted.model.transform(vectors_df)
        .select("row_id", vector_to_array("probability")[1])
        .collect()
    )
    scored_df = load_model(spark, f"{tmp_path}/models").score(examples_df)
    assert_rows_equal(scored_df.select("row_id", "probability"), expected)

    refitted = fit_forest(
        examples_df.repartition(5), INPUT_COLUMNS, SMALL_FOREST_SETTINGS
    )
    assert_rows_equal(
        refitted.forest.score(examples_df).select("row_id", "probability"), expected
    )


def test_training_reports_input_stats_and_saves_metadata(spark, table, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent"):
        training.train_model(spark, f"{tmp_path}/absent", f"{tmp_path}/models")
    report = training.train_model(
        spark, table, f"{tmp_path}/models", START, SMALL_FOREST_SETTINGS
    )
    assert (
        report["rows"],
        report["features"],
        sum(report["class_counts"].values()),
    ) == (600, 4, 600)
    (metadata,) = read_model_versions(spark, f"{tmp_path}/models").collect()
    assert metadata[:3] == (
        "2025-03-01T12:00:00.000000",
        "random_forest",
        INPUT_COLUMNS,
    )
    assert json.loads(metadata.model_params)["trees"] == SMALL_FOREST_SETTINGS.trees


def test_holdout_auc_exceeds_single_feature_baselines(spark, table, tmp_path):
    report = training.evaluate_holdout(
        spark, table, f"{tmp_path}/scores", SMALL_FOREST_SETTINGS
    )
    rows = (
        read_table(spark, f"{tmp_path}/scores")
        .join(read_table(spark, table), ["row_id", LABEL])
        .collect()
    )
    test_rows = [row for row in rows if row.split_name == "test"]
    assert len(rows) == 600 and all(
        (row.probability is None) == (row.split_name == "train") for row in rows
    )
    assert report["auc"] == pytest.approx(compute_roc_auc(test_rows))
    assert report["auc"] > max(
        0.95, compute_roc_auc(test_rows, "views"), compute_roc_auc(test_rows, "spend")
    )
    assert sum(cell["row_count"] for cell in report["confusion_matrix"]) == len(
        test_rows
    )


def test_cross_validation_has_no_leakage_between_folds(spark, tmp_path):
    rng = Random(2)
    noise_rows = [
        (n, None, *[rng.random() for _ in INPUT_COLUMNS], rng.randrange(2))
        for n in range(450)
    ]
    table = write(tmp_path / "noise", SCHEMA, noise_rows)
    deep_settings = ForestSettings(trees=12)
    report = training.cross_validate(
        spark, table, f"{tmp_path}/scores", folds=3, settings=deep_settings
    )
    rows = read_table(spark, f"{tmp_path}/scores").collect()
    auc_by_fold = {
        fold: compute_roc_auc([row for row in rows if row.fold_no == fold])
        for fold in (1, 2, 3)
    }
    assert len(rows) == 450 and report["fold_auc"] == pytest.approx(auc_by_fold)
    assert report["mean_auc"] == pytest.approx(0.5, abs=0.1)


def test_feature_importance_ranks_predictive_features_first(spark, table):
    ranking = training.feature_importance(
        read_examples(spark, table), SMALL_FOREST_SETTINGS
    ).collect()
    assert {row.feature_name for row in ranking[:2]} == {"views", "spend"}
    assert ranking[3] == ("constant", 0.0, 4)
    assert sum(row.importance for row in ranking) == pytest.approx(1)


def test_backtest_trains_only_on_labels_finalized_before_each_month(
    spark, table, tmp_path
):
    january, april = months = [date(2024, 1, 1), date(2024, 4, 1)]
    report = training.walk_forward(
        spark,
        table,
        f"{tmp_path}/scores",
        f"{tmp_path}/models",
        months,
        SMALL_FOREST_SETTINGS,
    )
    scores_df = read_table(spark, f"{tmp_path}/scores")
    counts_df = scores_df.groupBy(
        "test_month", "train_count", scores_df.probability.isNull()
    ).count()
    assert_rows_equal(
        counts_df, [(january, 0, True, 31 * 5), (april, 62 * 5, False, 29 * 5)]
    )
    assert report["model_versions"] == ["2024-04-01T00:00:00.000000"]
    assert report["monthly_auc"]["2024-04-01"] > 0.9


def test_training_encodes_text_features_and_supports_single_class(spark, tmp_path):
    schema = {"row_id": "bigint", "channel": "string", LABEL: "int"}
    rows = [(1, "web", 0), (2, "app", 0), (3, None, 0)]
    examples_df = read_examples(spark, write(tmp_path / "examples", schema, rows))
    fitted = fit_forest(examples_df, ["channel"], SMALL_FOREST_SETTINGS)
    assert_rows_equal(
        fitted.codes.select("text_value", "code"), [("app", 0), ("nan", 1), ("web", 2)]
    )
    assert_rows_equal(
        fitted.forest.score(examples_df).select("row_id", "channel", "probability"),
        [(*row[:2], 0.0) for row in rows],
    )


def test_text_encodings_are_saved_with_model_and_applied_to_new_rows(spark, tmp_path):
    schema = {"row_id": "bigint", "channel": "string", LABEL: "int"}
    rows = [(n, ("app", "mail", "web")[n % 3], int(n % 3 == 2)) for n in range(90)]
    training.train_model(
        spark,
        write(tmp_path / "examples", schema, rows),
        f"{tmp_path}/models",
        START,
        SMALL_FOREST_SETTINGS,
    )
    scored_df = load_model(spark, f"{tmp_path}/models").score(
        make_dataframe(spark, {"channel": "string"}, [("web",), ("x",)])
    )
    assert_rows_equal(
        scored_df.select("channel", "probability"), [("web", 1.0), ("x", 0.0)]
    )


def test_seeded_training_is_deterministic_across_shuffle_partition_counts(spark):
    def fit_trees(shuffle_partitions):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", shuffle_partitions)
        df = session.range(30_000).selectExpr(
            "id AS row_id", "hash(id) AS spend", f"pmod(hash(id, 1), 2) AS {LABEL}"
        )
        return sorted(
            fit_forest(
                df, ["spend"], ForestSettings(trees=2, max_depth=3)
            ).trees.collect()
        )

    assert fit_trees("4") == fit_trees("200")


def test_version_cannot_be_reused_for_different_model(spark, table, tmp_path):
    registry = f"{tmp_path}/models"
    for _ in range(2):
        training.train_model(spark, table, registry, START, SMALL_FOREST_SETTINGS)
    with pytest.raises(FileExistsError, match="another model"):
        training.train_model(
            spark, table, registry, START, replace(SMALL_FOREST_SETTINGS, seed=1)
        )
    assert describe_models(spark, registry, f"{tmp_path}/metadata")["rows"] == 1
    metadata = spark.read.parquet(f"{tmp_path}/metadata").first()
    assert (metadata.tree_count, metadata.n_estimators, metadata.training_date) == (
        SMALL_FOREST_SETTINGS.trees,
        SMALL_FOREST_SETTINGS.trees,
        START,
    )
    assert json.loads(metadata.model_params)["partitions"] == 2


def test_interrupted_retraining_saves_no_model_and_can_be_retried(
    spark, events, tmp_path, monkeypatch
):
    output_paths = [f"{tmp_path}/{name}" for name in ("training", "scores", "models")]

    def raise_interrupted(*args):
        raise InterruptedError

    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(training, "fit_forest", raise_interrupted)
        training.retrain(spark, events, *output_paths, START, SMALL_FOREST_SETTINGS)
    with pytest.raises(FileNotFoundError):
        load_model(spark, output_paths[2])

    report = training.retrain(
        spark, events, *output_paths, START, SMALL_FOREST_SETTINGS
    )
    assert report["training_set"]["rows"] == report["model"]["rows"] == 200
    assert report["holdout"]["auc"] == 1
    assert (
        load_model(spark, output_paths[2]).version == report["model"]["model_version"]
    )


def test_habit_feature_experiment_saves_extended_model(spark, events, tmp_path):
    registry = f"{tmp_path}/models"
    report = training.try_habit_features(
        spark, events, f"{tmp_path}/scores", registry, START, SMALL_FOREST_SETTINGS
    )
    assert (report["base_auc"], report["extended_auc"]) == (1, 1)
    assert read_model_versions(spark, registry).first().feature_names == [
        *FEATURES,
        *HABIT_FEATURES,
    ]


@pytest.mark.parametrize(
    "evaluate", [training.evaluate_holdout, training.cross_validate]
)
def test_split_keeps_only_key_feature_and_label_columns(
    spark, table, tmp_path, monkeypatch, evaluate
):
    def raise_with_columns(df):
        raise InterruptedError(df.columns[:-1])

    monkeypatch.setattr(training, "stage", raise_with_columns)
    with pytest.raises(InterruptedError) as exc_info:
        evaluate(spark, table, f"{tmp_path}/scores")
    assert exc_info.value.args == (["row_id", *INPUT_COLUMNS, LABEL],)

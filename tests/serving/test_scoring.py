import json
from datetime import datetime

import pytest

from againcast.model.registry import load_model
from againcast.schemas import (
    CACHE_WRITES,
    EVENTS,
    FEATURES,
    MESSAGES,
    MODEL_TREES,
    MODEL_VERSIONS,
)
from againcast.serving import monitoring, scoring
from againcast.serving.defaults import VIEW_DEFAULTS
from againcast.sources.dataset import Dataset
from againcast.sources.tables import read_table
from againcast.store.queries import point_in_time_view_join
from againcast.store.views import USER_BEHAVIOR
from tests.building import (
    HOUR,
    START,
    TICK,
    make_dataframe,
    purchase,
    make_decision_stump,
    view,
    write,
)
from tests.comparing import assert_rows_equal, get_query_plan


@pytest.fixture
def score(spark, tmp_path):
    """Return a scoring job runner whose model predicts 0.5 for at most one product view, else 0.9."""
    registry_path = write(
        tmp_path / "trees",
        MODEL_TREES,
        [(1, "v1", make_decision_stump("product_view_count", 1.0, 0.5, 0.9))],
    )

    def run_job(job, features_path, *requests):
        requests_path = write(
            tmp_path / "requests",
            scoring.SCORING_REQUEST_SCHEMA,
            [(n, *row) for n, row in enumerate(requests)],
        )
        report = job(
            spark,
            requests_path,
            features_path,
            registry_path,
            f"{tmp_path}/answers",
            f"{tmp_path}/rejects",
        )
        return report, sorted(read_table(spark, f"{tmp_path}/answers").collect())

    return run_job


def test_cache_hit_requires_latest_write_to_be_unexpired_and_valid(
    spark, score, tmp_path
):
    # The second payload for jam is intentionally truncated.
    writes = [
        ("tea", "{}"),
        ("jam", '{"product_view_count": 1}'),
        ("jam", '{"product_view'),
    ]
    rows = [
        (n, START, f"features:ann:{product}", payload)
        for n, (product, payload) in enumerate(writes)
    ]
    requests = [
        ("ann", "tea", START + age) for age in (-TICK, 0 * HOUR, HOUR - TICK, HOUR)
    ]
    requests += [("ann", "jam", START), ("ann", None, START)]
    cache_path = write(tmp_path / "cache", CACHE_WRITES, rows)
    report, predictions = score(scoring.score_from_cache, cache_path, *requests)

    hit = ("cache", 0.5, "medium")
    miss = ("default", 0.9, "high")
    assert [prediction[3:6] for prediction in predictions] == [
        miss,
        hit,
        hit,
        miss,
        miss,
    ]
    assert report.pop("absent_inputs") == []
    assert report == {
        "scored": 5,
        "scored_with_defaults": 3,
        "rejected": 1,
        "model_version": "v1",
    }
    rejects = read_table(spark, f"{tmp_path}/rejects").select(
        "request_id", "missing_fields"
    )
    assert_rows_equal(rejects, [(5, ["product_id"])])


def test_view_scoring_records_features_used_and_warns_on_missing_features(
    score, tmp_path, caplog
):
    row = {"user_id": "ann", "row_id": 1, "feature_timestamp": START, "view_count": 4}
    feature_log_path = write(tmp_path / "log", USER_BEHAVIOR.schema, [row])
    _, (known_user, unknown_user) = score(
        scoring.score_from_view,
        feature_log_path,
        ("ann", "tea", START),
        ("bob", "tea", START),
    )
    assert (known_user.confidence, known_user.features_used) == (
        "low",
        dict.fromkeys(FEATURES, 0) | {"view_count": 4},
    )
    assert unknown_user.features_used == VIEW_DEFAULTS
    assert "lacks the model's features ['product_view_count']" in caplog.text


def test_scoring_from_event_log_computes_all_training_features(spark, tmp_path):
    trees = [
        make_decision_stump("distinct_products_viewed", 1.0, 0.1, 0.9),
        make_decision_stump("height", 1.0, 0.9, 0.1),
    ]
    registry_path = write(
        tmp_path / "trees",
        MODEL_TREES,
        [(n, "v1", nodes) for n, nodes in enumerate(trees)],
    )
    events = [
        view("ann", "tea", START),
        view("ann", "jam", START),
        purchase("ann", "tea", START),
    ]
    events_path = write(tmp_path / "events", EVENTS, events)
    requests_path = write(
        tmp_path / "requests",
        scoring.SCORING_REQUEST_SCHEMA,
        [(1, "ann", "tea", START)],
    )
    reports = [
        scoring.score_from_history(
            spark,
            requests_path,
            events_path,
            registry_path,
            f"{tmp_path}/0",
            f"{tmp_path}/rejects",
        ),
        scoring.score_purchased_pairs(
            spark, events_path, registry_path, f"{tmp_path}/1", START
        ),
    ]
    for n, report in enumerate(reports):
        assert report["absent_inputs"] == ["height"]
        assert_rows_equal(
            spark.read.parquet(f"{tmp_path}/{n}").select("probability"), [(0.9,)]
        )


def test_history_scans_use_predicate_pushdown_and_semi_join(spark, sample_shop):
    dataset = Dataset(spark, sample_shop)
    request_time = datetime(2025, 7, 1, 12)
    requests = make_dataframe(
        spark, scoring.SCORING_REQUEST_SCHEMA, [(1, "ann", "tea", request_time)]
    )
    model = load_model(spark, dataset.path("model_trees"))
    cache_predictions = scoring.predict_from_cache(
        requests, dataset.cache_writes(), model
    )
    view_predictions = scoring.predict_from_view(
        requests, dataset.read("user_feature_log", USER_BEHAVIOR.schema), model
    )
    history_predictions = scoring.predict_from_history(
        requests, dataset.events(), model
    )
    df_by_pushed_filter = {
        "GreaterThanOrEqual(written_at,2025-07-01T11:00)": cache_predictions,
        "GreaterThanOrEqual(feature_timestamp,2025-06-01T12:00)": view_predictions,
        "LessThanOrEqual(event_time,2025-07-01T12:00)": history_predictions,
        "GreaterThanOrEqual(feature_timestamp,": point_in_time_view_join(
            spark, sample_shop
        ),
    }
    for pushed_filter, df in df_by_pushed_filter.items():
        plan = get_query_plan(df, "formatted")
        assert pushed_filter in plan and "LeftSemi" in plan


def test_builds_input_vectors_for_many_models(spark):
    models = [
        (f"v{n}", None, [f"f{n}", "events_count", None], None) for n in range(1001)
    ]
    writes = make_dataframe(
        spark,
        CACHE_WRITES,
        [(1, START, "features:ann:tea", '{"f1000": 2, "f3": "4", "COUNT(events)": 5}')],
    )
    vectors = scoring.input_vectors(
        writes, make_dataframe(spark, MODEL_VERSIONS, models)
    )
    assert_rows_equal(
        vectors,
        [
            *[(1, f"v{n}", [0, 5, 0], 2) for n in range(1000)],
            (1, "v1000", [2, 5, 0], 1),
        ],
    )


def test_warns_on_missing_inputs_per_model_and_store(spark, tmp_path, caplog):
    requests_path = write(
        tmp_path / "requests",
        scoring.SCORING_REQUEST_SCHEMA,
        [(1, "ann", "tea", START), (2, "bob", "tea", START)],
    )
    cache_path = write(
        tmp_path / "cache",
        CACHE_WRITES,
        [(1, START, "features:ann:tea", '{"height": 1e999, "events_count": 1}')],
    )
    models_path = write(
        tmp_path / "models",
        MODEL_VERSIONS,
        [("v1", None, ["height", "events_count", "height"], None)],
    )
    monitoring.check_model_inputs(
        spark,
        requests_path,
        cache_path,
        write(tmp_path / "log", USER_BEHAVIOR.schema, []),
        models_path,
        f"{tmp_path}/out",
    )
    counts = read_table(spark, f"{tmp_path}/out").select(
        "store_name", "feature_name", "absent_count", "unusable_count"
    )
    assert_rows_equal(
        counts,
        [
            ("cache", "height", 1, 1),
            ("cache", "events_count", 1, 0),
            ("view", "height", 2, 0),
            ("view", "events_count", 0, 0),
        ],
    )
    assert "For model v1, the view lacks the input height in 2 requests" in caplog.text


def test_model_metadata_ignores_hyperparameters_with_invalid_types(spark):
    invalid_params = {
        "max_depth": 7.0,
        "min_samples_split": "7",
        "min_samples_leaf": 2**31,
        "class_weight": 1,
    }
    params_json = json.dumps({"n_estimators": 7, **invalid_params})
    versions = make_dataframe(
        spark, MODEL_VERSIONS, [("described", None, ["a"], params_json)]
    )
    trees = make_dataframe(
        spark,
        MODEL_TREES,
        [(1, "2025-03-01T13:00:00+01:00", [{"positive_share": 0.5}])],
    )
    expected = [
        (
            "described",
            "model_not_found",
            False,
            0,
            "Unknown",
            1,
            ["a"],
            None,
            params_json,
            7,
            *[None] * 4,
        ),
        (
            "2025-03-01T13:00:00+01:00",
            "metadata_not_found",
            True,
            1,
            "Unknown",
            0,
            [],
            START,
            *[None] * 6,
        ),
    ]
    assert_rows_equal(monitoring.model_metadata(versions, trees), expected)

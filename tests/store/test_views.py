from datetime import datetime

import pytest

from againcast.schemas import EVENTS, HABIT_FEATURES
from againcast.sources.dataset import NOW, Dataset
from againcast.sources.tables import read_table
from againcast.sql_specs import load_sql_spec
from againcast.store import offline, online
from againcast.store.point_in_time import (
    ViewLookup,
    group_features_by_view,
    join_views_as_of,
    retrieve_past_features,
)
from againcast.store.views import USER_BEHAVIOR, USER_PUSHED
from tests.building import DAY, HOUR, START, make_dataframe, purchase, write
from tests.comparing import assert_matches_sql, assert_rows_equal

PROBE_SCHEMA = {"user_id": "string", "time": "timestamp_ntz"}


def test_incremental_materialization_is_order_independent(
    spark, awkward_shop, tmp_path
):
    log_path = Dataset(spark, awkward_shop).path("user_feature_log")
    online_path = f"{tmp_path}/online"
    for start_days_ago, end_days_ago in [(7, 0), (30, 7), (30, 7)]:
        online.materialize_view(
            spark,
            log_path,
            online_path,
            NOW - start_days_ago * DAY,
            NOW - end_days_ago * DAY,
        )
    assert_matches_sql(
        read_table(spark, online_path),
        load_sql_spec("feature_view_materialize"),
        awkward_shop,
    )


def test_online_merge_ignores_stale_rows(spark, awkward_shop, tmp_path):
    dataset = Dataset(spark, awkward_shop)
    online_path = f"{tmp_path}/online"
    for as_of in (NOW, NOW - 9 * DAY):
        source_paths = dataset.path("user_feature_log"), dataset.path("feature_pushes")
        online.merge_online_sources(spark, *source_paths, online_path, as_of)
    merged_df = read_table(spark, online_path).drop("written_at")
    assert_matches_sql(merged_df, load_sql_spec("online_store_merge"), awkward_shop)


def test_training_file_to_online_retrieval_reports_missing_fields(
    spark, awkward_shop, tmp_path
):
    source_path, online_path, output_path = (
        f"{tmp_path}/{name}" for name in ("source", "online", "output")
    )
    source_report = offline.prepare_view_source(
        spark, f"{awkward_shop}/training_rows.parquet", source_path, NOW
    )
    assert source_report["missing_fields"] == list(HABIT_FEATURES)
    with pytest.raises(ValueError, match="lacks the columns distinct_products_viewed"):
        online.materialize_view(spark, source_path, online_path, NOW, NOW)
    online.materialize_view(
        spark, source_path, online_path, NOW, NOW, allow_missing_fields=True
    )

    users_path = write(
        tmp_path / "users", {"user_id": "string"}, [("guest",), ("stranger",), (None,)]
    )
    report = online.retrieve_features(
        spark, users_path, online_path, output_path, "user_behavior", ["view_count"]
    )
    assert report == {"rows": 3, "found": 1}
    with pytest.raises(ValueError, match="Unknown feature view 'users'"):
        online.retrieve_features(
            spark, users_path, online_path, output_path, "users", ["view_count"]
        )
    with pytest.raises(ValueError, match="Unknown feature .* 'product_view_count'"):
        online.retrieve_features(
            spark,
            users_path,
            online_path,
            output_path,
            "user_behavior",
            ["product_view_count"],
        )


def test_build_user_view_is_idempotent_per_timestamp(spark, tmp_path):
    events_path = write(tmp_path / "events", EVENTS, [purchase("ann", "tea", START)])
    log_path = f"{tmp_path}/log"
    for as_of in (START, START + DAY, START):
        offline.build_user_view(spark, events_path, log_path, as_of)
    log_df = USER_BEHAVIOR.read_log(spark, log_path).select(
        "feature_timestamp", "days_since_last_purchase"
    )
    assert_rows_equal(log_df, [(START, 0.0), (START + DAY, 1.0)])


def test_backfill_overwrites_only_requested_weeks(spark, tmp_path):
    mondays = [datetime(2025, 3, day) for day in (3, 10, 17)]
    output_path = f"{tmp_path}/snapshots"
    events_path = write(tmp_path / "events", EVENTS, [purchase("ann", "tea", START)])
    offline.backfill_snapshots(spark, events_path, output_path, mondays[0], weeks=3)
    write(tmp_path / "events", EVENTS, [purchase("ann", "jam", START)])
    offline.backfill_snapshots(spark, events_path, output_path, mondays[1], weeks=1)
    counts_df = read_table(spark, output_path).select(
        "feature_timestamp", "purchase_count"
    )
    assert_rows_equal(counts_df, zip(mondays, [1, 2, 1]))


@pytest.mark.parametrize(
    ("options", "row_id"),
    [({}, 2), ({"as_known": True}, 1), ({"lifetime": HOUR}, None)],
)
def test_point_in_time_lookup_can_exclude_later_corrections_and_shorten_ttl(
    spark, tmp_path, options, row_id
):
    original = {
        "user_id": "ann",
        "row_id": 1,
        "feature_timestamp": START,
        "created_timestamp": START,
    }
    correction = {**original, "row_id": 2, "created_timestamp": START + 2 * DAY}
    log_path = write(tmp_path / "log", USER_BEHAVIOR.schema, [original, correction])
    probes_path = write(tmp_path / "probes", PROBE_SCHEMA, [("ann", START + DAY)])
    output_path = f"{tmp_path}/output"
    retrieve_past_features(
        spark, probes_path, "time", log_path, output_path, USER_BEHAVIOR.name, **options
    )
    assert_rows_equal(read_table(spark, output_path).select("row_id"), [(row_id,)])


def test_rejects_unknown_and_duplicate_feature_names(spark):
    probes_df = make_dataframe(spark, PROBE_SCHEMA, [])

    def make_lookups(*features):
        return [
            ViewLookup(v, make_dataframe(spark, v.schema, []), features)
            for v in (USER_BEHAVIOR, USER_PUSHED)
        ]

    with pytest.raises(ValueError, match="repeat the columns view_count"):
        join_views_as_of(probes_df, "time", *make_lookups("view_count"))
    with pytest.raises(ValueError, match="Unknown feature .* 'tenure'"):
        join_views_as_of(probes_df, "time", *make_lookups("tenure"))
    with pytest.raises(ValueError, match="Unknown feature view 'users'"):
        group_features_by_view(["users:view_count"])

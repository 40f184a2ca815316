import pytest

from againcast.plans import training_sets
from againcast.plans.audits import training_serving_skew
from againcast.schemas import (
    EVENTS,
    FEATURES,
    LABEL,
    LONG_FEATURE_NAMES,
    MESSAGES,
    TRAINING_FILE,
)
from againcast.sources.dataset import LOG_END, Dataset
from againcast.sources.events import read_events
from againcast.sources.tables import read_table
from againcast.sources.topic import decode_messages, to_log_events, read_topic
from againcast.sources.training_files import read_training_file
from tests.building import (
    DAY,
    HOUR,
    START,
    TICK,
    make_event_json,
    make_dataframe,
    purchase,
    view,
    write,
)
from tests.comparing import assert_rows_equal, rows_scanned

HISTORY = [
    purchase("ann", "jam", START - 31 * DAY, "30"),
    purchase("ann", "jam", START - 47 * HOUR, "0"),
    view("ann", "tea", START),
    purchase("ann", "tea", START, "50"),
    view("ann", "tea", START + TICK),
    purchase("ann", "tea", START + DAY, "999"),
]


@pytest.mark.parametrize(
    ("recipe", "features"),
    [
        (
            "first_purchase",
            (4, 50.0, 20.0, 0.0, 80.0, 80.0, 80 / 3, 0, 0, 3, 1, 1, 1, 1 / 3),
        ),
        (
            "every_purchase",
            (2, 30.0, 15.0, 0.0, 30.0, 30.0, 15.0, 1, 0, 2, 0, 0, 0, 0.0),
        ),
        (
            "trailing_window",
            (3, 50.0, 50.0, 50.0, 50.0, 50.0, 50.0, 0, 0, 2, 1, 1, 1, 0.5),
        ),
    ],
)
def test_builder_computes_expected_features(spark, recipe, features):
    examples = training_sets.TRAINING_SET_BUILDERS[recipe](
        make_dataframe(spark, EVENTS, HISTORY)
    )
    examples_at_start = examples.where(f"cutoff_time = timestamp_ntz '{START}'")
    assert_rows_equal(examples_at_start, [("ann", "tea", START, *features, 1)])


def test_build_reports_metrics_and_overwrites_previous_output(spark, tmp_path):
    output_path = f"{tmp_path}/training"
    with pytest.raises(FileNotFoundError, match="absent"):
        training_sets.build_training_set(spark, f"{tmp_path}/absent", output_path)
    invalid_events = [view(None, "tea", START), view("ann", "tea", None)]
    events_path = write(tmp_path / "events", EVENTS, HISTORY + invalid_events)
    with pytest.raises(ValueError, match="Unknown recipe"):
        training_sets.build_training_set(spark, events_path, output_path, "guesswork")

    report = training_sets.build_training_set(spark, events_path, output_path)
    assert report == {
        "rows": 2,
        "positive_share": 1.0,
        "feature_names": [*FEATURES],
        "events_set_aside": 2,
    }
    other_events_path = write(
        tmp_path / "others", EVENTS, [purchase("bob", "tea", START)]
    )
    training_sets.build_training_set(spark, other_events_path, output_path)
    assert_rows_equal(read_table(spark, output_path).select("user_id"), [("bob",)])


def test_refresh_matches_full_rebuild_and_is_idempotent(spark, awkward_shop, tmp_path):
    dataset = Dataset(spark, awkward_shop)
    training_path = f"{tmp_path}/training"
    events_path = dataset.path("shop_events")
    topic_path = dataset.path("topic_messages")
    training_sets.build_training_set(spark, events_path, training_path)

    def refresh():
        output_paths = training_path, f"{tmp_path}/changes", f"{tmp_path}/rejects"
        return training_sets.refresh_training_set(
            spark, events_path, topic_path, LOG_END, *output_paths
        )

    first_report = refresh()
    assert (
        first_report["inserted"]
        and first_report["updated"]
        and first_report["invalid_messages"]
    )
    assert refresh() == {**first_report, "inserted": 0, "updated": 0}
    messages = read_topic(spark, topic_path).where(
        f"received_at >= timestamp_ntz '{LOG_END}'"
    )
    rebuilt = training_sets.at_first_purchases(
        dataset.events().union(to_log_events(decode_messages(messages)))
    )
    assert_rows_equal(read_table(spark, training_path), rebuilt.collect())


def test_refresh_rebuilds_only_pairs_affected_by_new_events(spark):
    existing_examples = training_sets.at_first_purchases(
        make_dataframe(spark, EVENTS, HISTORY)
    ).localCheckpoint()

    def get_affected_pairs(*events):
        return training_sets.find_affected_pairs(
            existing_examples, make_dataframe(spark, EVENTS, events)
        )

    assert_rows_equal(
        get_affected_pairs(view("ann", "jam", START + TICK), view("bob", "tea", START)),
        [],
    )
    assert_rows_equal(get_affected_pairs(view("ann", "jam", START)), [("ann", "tea")])
    assert_rows_equal(
        get_affected_pairs(purchase("ann", "jam", START + TICK)), [("ann", "jam")]
    )


def test_refreshes_accumulate_events_until_next_full_build(spark, tmp_path):
    events_path = write(tmp_path / "events", EVENTS, [view("ann", "tea", START)])
    training_path = f"{tmp_path}/training"

    def refresh_with_purchase(day, product):
        event_time = START + day * DAY
        topic_path = write(
            tmp_path / "topic",
            MESSAGES,
            [
                (
                    day,
                    event_time,
                    None,
                    make_event_json("ann", product, "purchase", 1, event_time),
                )
            ],
        )
        training_sets.refresh_training_set(
            spark,
            events_path,
            topic_path,
            event_time,
            training_path,
            f"{tmp_path}/changes",
            f"{tmp_path}/rejects",
        )
        return spark.read.parquet(training_path).select(
            "product_id", "events_count", LABEL
        )

    training_sets.build_training_set(spark, events_path, training_path)
    assert_rows_equal(refresh_with_purchase(1, "tea"), [("tea", 2, 0)])
    assert_rows_equal(refresh_with_purchase(2, "jam"), [("tea", 2, 0), ("jam", 3, 0)])
    assert_rows_equal(refresh_with_purchase(3, "tea"), [("tea", 2, 1), ("jam", 3, 0)])
    training_sets.build_training_set(spark, events_path, training_path)
    assert_rows_equal(refresh_with_purchase(4, "jam"), [("jam", 2, 0)])


def test_import_of_user_joined_file_drops_labels_from_other_products(spark, tmp_path):
    feature_names = [LONG_FEATURE_NAMES.get(name, name) for name in FEATURES]
    values = ["3.0"] * 13 + [""]
    lines = [
        ["user_id", *feature_names, "product_id_x", "product_id_y", LABEL],
        ["007", *values, "tea", "tea", "1"],
        ["007", *values, "tea", "jam", "0"],
    ]
    (tmp_path / "file.csv").write_text("\n".join(map(",".join, lines)))
    training_sets.import_training_set(
        spark, f"{tmp_path}/file.csv", f"{tmp_path}/training"
    )
    imported = read_table(spark, f"{tmp_path}/training")
    assert imported.dtypes == list(TRAINING_FILE.items())
    assert_rows_equal(imported, [(0, "007", "tea", None, *[3] * 13, None, 1)])


def test_import_of_user_joined_file_rejects_rows_from_other_cutoffs(spark, tmp_path):
    def make_csv_line(
        user, events_count, amount_sum, product, purchase_count, label_fields
    ):
        values = dict.fromkeys(FEATURES, 0) | {
            "events_count": events_count,
            "amount_sum": amount_sum,
            "amount_max": "much",
        }
        values |= {"purchase_count": purchase_count, "total_spend": 10 * purchase_count}
        return ",".join(map(str, [user, *values.values(), product, *label_fields]))

    # Ann also has events that are neither views nor purchases. Bob's first cutoff is not in the file.
    cutoffs = [("ann", 2, 10), ("ann", 5, 20), ("bob", 2, 20)]
    pairs = [("tea", 1), ("jam", 2)]
    lines = [
        make_csv_line(*cutoff, *pair, label_fields)
        for cutoff in cutoffs
        for pair in pairs
        for label_fields in [("tea", 1), ("jam", 0)]
    ]
    header = ",".join(["user_id", *FEATURES, "product_id_x", "product_id_y", LABEL])
    (tmp_path / "file.csv").write_text("\n".join([header, *lines, "cut,off"]))
    report = training_sets.import_training_set(
        spark, f"{tmp_path}/file.csv", f"{tmp_path}/out", f"{tmp_path}/aside"
    )
    imported = read_table(spark, f"{tmp_path}/out").select(
        "user_id", "product_id", "events_count", LABEL
    )
    assert_rows_equal(
        imported, [("ann", "tea", 2, 1), ("ann", "jam", 5, 0), ("bob", "jam", 2, 0)]
    )
    assert report["rejected"] == {
        "field_count": 1,
        "other_cutoff": 3,
        "other_product": 6,
    }
    assert (
        report["unreadable_values"],
        read_table(spark, f"{tmp_path}/aside").count(),
    ) == (3, 10)


def test_large_file_is_split_across_partitions(spark, tmp_path):
    lines = [
        ",".join(["user_id", "product_id", *FEATURES, LABEL]),
        *["ann,tea" + ",1" * 15] * 500,
    ]
    (tmp_path / "file.csv").write_text("\n".join(lines))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    df = read_training_file(session, f"{tmp_path}/file.csv")
    records = df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert len({row.row_id for row in records if not row.reject_reason}) == 500
    assert len({row.task for row in records}) > 3


def test_event_log_is_scanned_three_times_for_training_set_and_four_for_skew_report(
    spark, tmp_path
):
    events = [
        (view if n % 200 else purchase)(f"user-{n % 999}", "tea", START + n * TICK)
        for n in range(20_000)
    ]
    events_path = write(
        tmp_path / "events", EVENTS, [*events, view(None, "tea", START)]
    )
    with rows_scanned(spark) as build_scan:
        training_sets.build_training_set(spark, events_path, f"{tmp_path}/training")
    with rows_scanned(spark) as skew_scan:
        training_serving_skew(read_events(spark, events_path)).collect()
    assert (build_scan.total // len(events), skew_scan.total // len(events)) == (3, 4)

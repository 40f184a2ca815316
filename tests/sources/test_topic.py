from decimal import Decimal

from againcast.schemas import EVENTS, MESSAGES
from againcast.sources.layout import PARSE_TASKS_SETTING
from againcast.sources.topic import (
    decode_messages,
    from_kafka_records,
    parse_kafka_address,
    read_topic,
    send_events,
)
from againcast.streaming.runner import TriggerConfig, kafka_options
from tests.building import START, make_event_json, make_dataframe, purchase
from tests.comparing import assert_rows_equal, get_query_plan


def test_decode_reports_first_error_and_tolerates_invalid_amounts(spark):
    valid_json = make_event_json("ann", "tea", "purchase", 2.125, START)
    # All payloads except the first are intentionally malformed.
    expected_by_payload = {
        valid_json: (Decimal("2.13"), None),
        valid_json.replace("2.125", '"2.125"'): (0, None),
        valid_json.replace('"amount": 2.125, ', ""): (0, None),
        valid_json[:-1]: (None, "not_object"),
        None: (None, "not_object"),
        valid_json.replace('"ann"', "7").replace("2025", "year"): (
            None,
            "missing_field",
        ),
        valid_json.replace("2025", "year"): (None, "bad_timestamp"),
    }
    messages = make_dataframe(
        spark,
        MESSAGES,
        [
            (message_id, START, None, payload)
            for message_id, payload in enumerate(expected_by_payload)
        ],
    )
    decoded = decode_messages(messages).select("message_id", "amount", "reject_reason")
    assert_rows_equal(
        decoded,
        [
            (message_id, *expected)
            for message_id, expected in enumerate(expected_by_payload.values())
        ],
    )


def test_converts_kafka_records_to_message_schema(spark):
    records = spark.sql("""SELECT *, binary('ann') AS key, binary('{}') AS value,
            timestamp '2025-03-01 12:00:00Z' AS timestamp
        FROM VALUES (0, 7L), (1, 7L), (0, 8L) AS positions(partition, offset)""")
    messages = from_kafka_records(records)
    assert messages.dtypes == list(MESSAGES.items())
    assert_rows_equal(messages.drop("message_id"), [(START, "ann", "{}")] * 3)
    first_id, other_partition_id, second_id = (
        row.message_id for row in messages.collect()
    )
    assert first_id < second_id and other_partition_id not in (first_id, second_id)


def test_parse_kafka_address_distinguishes_uris_from_directories():
    assert parse_kafka_address("kafka://one:9092,two:9092/events") == (
        "one:9092,two:9092",
        "events",
    )
    assert parse_kafka_address("/data/topic") is None


def test_kafka_options_set_starting_position():
    def get_offset_options(trigger_config, start_at=None):
        options = kafka_options("one:9092", "events", trigger_config, start_at)
        assert (options.pop("kafka.bootstrap.servers"), options.pop("subscribe")) == (
            "one:9092",
            "events",
        )
        return options

    assert get_offset_options(TriggerConfig(batch_limit=7)) == {
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": 7,
    }
    assert get_offset_options(TriggerConfig(from_latest=True), START) == {
        "startingOffsets": "latest"
    }
    assert (
        get_offset_options(TriggerConfig(), START)["startingTimestamp"]
        == 1_740_830_400_000
    )


def test_message_ids_increase_across_sends(spark, tmp_path):
    for product in ("tea", "jam"):
        send_events(
            make_dataframe(spark, EVENTS, [purchase("ann", product, START)] * 2),
            f"{tmp_path}/topic",
            2,
        )
    messages = sorted(
        decode_messages(read_topic(spark, f"{tmp_path}/topic"))
        .select("message_id", "product_id")
        .collect()
    )
    assert len({row.message_id for row in messages}) == 4
    assert [row.product_id for row in messages] == ["tea", "tea", "jam", "jam"]


def test_read_topic_repartitions_only_when_configured(spark, sample_shop):
    configured_session = spark.newSession()
    configured_session.conf.set(PARSE_TASKS_SETTING, "5")
    assert "Exchange" not in get_query_plan(
        read_topic(spark, f"{sample_shop}/topic_messages.parquet")
    )
    assert "RoundRobinPartitioning(5)" in get_query_plan(
        read_topic(configured_session, f"{sample_shop}/topic_messages.parquet")
    )

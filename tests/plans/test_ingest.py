import json
from collections import Counter, defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from againcast.plans import ingest, queries
from againcast.schemas import EVENTS, MESSAGES
from againcast.sources.csv_exports import HEADER
from againcast.sources.tables import read_table
from tests.building import DAY, START, make_event_json, purchase, write
from tests.comparing import assert_rows_equal, run_sql


def read_rows_in_file_order(directory):
    files = sorted(directory.rglob("*.parquet"))
    return [
        (file.parent.name, row)
        for file in files
        for row in pq.ParquetFile(file).read().to_pylist()
    ]


def test_csv_import_sorts_by_event_time_and_quarantines_invalid_lines(spark, tmp_path):
    # The last four lines are intentionally malformed.
    reject_reason_by_line = {
        '"say ""hi"", ann", tea ,purchase,1.005,2025-03-02 12:00:00': None,
        "bob,tea,view,,2025-03-01T13:00:00+01:00": None,
        "bob,tea,view": "field_count",
        "bob,,view,ten,never": "missing_field",
        "bob,tea,view,ten,never": "bad_amount",
        "bob,tea,view,0,never": "bad_timestamp",
    }
    (tmp_path / "log.csv").write_text("\n".join([HEADER, "", *reject_reason_by_line]))
    paths = [f"{tmp_path}/{name}" for name in ("log.csv", "events", "rejects")]
    assert ingest.import_history(spark, *paths) == {"accepted": 2, "rejected": 4}
    assert [
        row["event_time"] for _, row in read_rows_in_file_order(tmp_path / "events")
    ] == [START, START + DAY]

    ingest.import_history(spark, *paths)
    quoted_row = ('say "hi", ann', " tea ", "purchase", Decimal("1.01"), START + DAY)
    assert_rows_equal(
        read_table(spark, paths[1], EVENTS),
        [quoted_row, ("bob", "tea", "view", None, START)],
    )
    rejected = read_table(spark, paths[2]).select("line_text", "reject_reason")
    assert_rows_equal(
        rejected, [item for item in reject_reason_by_line.items() if item[1]]
    )


def test_import_raises_for_missing_csv(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        ingest.import_history(
            spark, f"{tmp_path}/absent.csv", f"{tmp_path}/events", f"{tmp_path}/rejects"
        )


def test_export_quarantines_invalid_rows_and_does_not_overwrite(spark, tmp_path):
    rows = [purchase(user, "tea", START) for user in ("ann", "two\nlines", "", None)]
    paths = (
        write(tmp_path / "events", EVENTS, rows),
        f"{tmp_path}/files",
        f"{tmp_path}/rejects",
    )
    assert ingest.export_history(spark, *paths) == {"exported": 1, "rejected": 3}
    with pytest.raises(FileExistsError):
        ingest.export_history(spark, *paths)


def test_published_messages_decode_to_source_events(spark, awkward_shop):
    complete_events_sql = (
        "SELECT * FROM shop_events WHERE COLUMNS(* EXCLUDE amount) IS NOT NULL"
    )
    expected = Counter(
        (user, product, event_type, float(amount or 0), event_time.isoformat())
        for user, product, event_type, amount, event_time in run_sql(
            complete_events_sql, awkward_shop
        )[1]
    )
    published = queries.event_topic_publish(spark, awkward_shop).collect()
    assert Counter((key, *decoded) for key, _, *decoded in published) == expected
    json_fields = ("user_id", "product_id", "event_type", "amount", "timestamp")
    for key, value, *decoded in published:
        assert json.loads(value) == dict(zip(json_fields, [key, *decoded]))


def test_publish_partitions_by_user_and_orders_by_event_time(
    spark, awkward_shop, tmp_path
):
    events_path = f"{awkward_shop}/shop_events.parquet"
    unsent_path = f"{tmp_path}/unsent"
    report = ingest.publish_events(
        spark, events_path, f"{tmp_path}/topic", unsent_path, partitions=3
    )
    messages_by_key = defaultdict(list)
    for partition, message in read_rows_in_file_order(tmp_path / "topic"):
        messages_by_key[message["message_key"]].append(
            (partition, json.loads(message["message_value"])["timestamp"])
        )
    for messages in messages_by_key.values():
        assert messages == sorted(messages) and messages[0][0] == messages[-1][0]
    assert report == {
        "sent": sum(map(len, messages_by_key.values())),
        "not_sent": read_table(spark, unsent_path).count(),
    }


def test_merge_topic_is_idempotent(spark, tmp_path):
    payloads = [
        make_event_json("ann", "tea", "purchase", 99, event_time)
        for event_time in (START, START + DAY, START + DAY)
    ]
    messages = [
        (message_id, START, None, payload)
        for message_id, payload in enumerate([*payloads, "junk"])
    ]
    topic_path = write(tmp_path / "topic", MESSAGES, messages)
    events_path = write(tmp_path / "events", EVENTS, [purchase("ann", "tea", START)])
    merged_path = f"{tmp_path}/merged"
    rejects_path = f"{tmp_path}/rejects"
    first_report = ingest.merge_topic(
        spark, events_path, topic_path, merged_path, rejects_path
    )
    assert first_report == {
        "rows": 3,
        "added": 2,
        "oversized_amounts": 0,
        "invalid_messages": 1,
    }
    assert ingest.merge_topic(
        spark, merged_path, topic_path, merged_path, rejects_path
    ) == {**first_report, "added": 0}

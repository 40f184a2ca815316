from concurrent.futures import ThreadPoolExecutor
from time import monotonic, sleep

import pytest
from pyspark.errors import StreamingQueryException

from againcast.schemas import EVENTS, MESSAGES, MODEL_TREES
from againcast.serving.scoring import SCORING_REQUEST_SCHEMA
from againcast.sources.folders import Location
from againcast.sources.outputs import Output
from againcast.sources.tables import read_table
from againcast.store.views import USER_PUSHED
from againcast.streaming import changelog, ingest, pushes, requests, tracking
from againcast.streaming.runner import TriggerConfig
from tests.building import DAY, HOUR, START, TICK, make_event_json, purchase, write
from tests.comparing import assert_rows_equal, rows_scanned


class Run:
    """Test harness holding an appendable input topic and the paths of the streaming job that consumes it."""

    def __init__(self, spark, base_dir):
        self._spark = spark
        self._folder = base_dir
        self._sent = 0
        self.topic = f"{base_dir}/topic"
        self.output = f"{base_dir}/output"
        self.side = f"{base_dir}/side"
        self.rejects = f"{base_dir}/rejects"
        self.checkpoint = f"{base_dir}/checkpoint"

    def send(self, received_at, *payloads):
        rows = [
            (self._sent + index, received_at, None, payload)
            for index, payload in enumerate(payloads)
        ]
        write(self._folder / "topic", MESSAGES, rows)
        self._sent += len(payloads)

    def read(self, *columns, table=None):
        return read_table(self._spark, table or self.output).select(*columns)


@pytest.fixture
def run(spark, tmp_path):
    return Run(spark, tmp_path)


def make_purchase_json(product, event_time=START, user="ann"):
    return make_event_json(user, product, "purchase", 10, event_time)


def make_view_json(product, event_time=START, user="ann"):
    return make_event_json(user, product, "view", 0, event_time)


def test_missing_topic_raises_file_not_found(spark, run):
    with pytest.raises(FileNotFoundError, match="No stream source"):
        ingest.ingest_topic(spark, run.topic, run.output, run.rejects, run.checkpoint)


def test_dead_letters_preserve_payload_and_reject_reason(spark, run):
    run.send(START, "junk", make_purchase_json("tea"))
    ingest.ingest_topic(spark, run.topic, run.output, run.rejects, run.checkpoint)
    assert_rows_equal(
        run.read("message_value", "reject_reason", table=run.rejects),
        [("junk", "not_object")],
    )


def test_oversized_amount_is_nulled_and_counted_with_raw_value_preserved(spark, run):
    payload = make_event_json("ann", "gold", "purchase", 1e17, START)
    run.send(START, payload, make_purchase_json("tea"))
    report = ingest.ingest_topic(
        spark, run.topic, run.output, run.rejects, run.checkpoint
    )
    assert report["oversized_amounts"] == 1
    assert_rows_equal(
        run.read("amount", "sent_amount", "message_value"),
        [(None, 1e17, payload), (10, None, None)],
    )


def test_job_with_processing_time_trigger_runs_until_stopped(spark, run):
    def wait_for_row_count(expected_count):
        deadline = monotonic() + 120
        while not (
            Output(spark, run.output).exists()
            and run.read("*").count() == expected_count
        ):
            assert not future.done() and monotonic() < deadline
            sleep(0.2)

    run.send(START, make_view_json("tea"))
    paths = run.topic, run.output, run.rejects, run.checkpoint
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            ingest.ingest_topic, spark, *paths, TriggerConfig(every_seconds=0.5)
        )
        try:
            wait_for_row_count(1)
            run.send(START, make_view_json("jam"))
            wait_for_row_count(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert future.result() == {"batches": 2, "oversized_amounts": 0}


def test_label_resolves_after_window_and_late_purchase_updates_cutoff(spark, run):
    def refresh_labels():
        tracking.track_labels(spark, run.topic, run.output, run.checkpoint)
        return run.read("cutoff_time", "repeat_time", "label_state")

    run.send(START, make_purchase_json("tea"), make_purchase_json("tea"))
    assert_rows_equal(refresh_labels(), [(START, None, "pending")])
    run.send(START + 30 * DAY, make_view_json("tea", user="bob"))
    assert_rows_equal(refresh_labels(), [(START, None, "negative")])
    run.send(START + 40 * DAY, make_purchase_json("tea", START - DAY))
    assert_rows_equal(refresh_labels(), [(START - DAY, START, "positive")])


def test_each_retry_extends_deduplication_window_across_restarts(spark, run):
    for delays in [(0 * HOUR, HOUR), (2 * HOUR, 3 * HOUR + TICK)]:
        for delay in delays:
            run.send(START + delay, "same text")
        ingest.drop_retries(spark, run.topic, run.output, run.checkpoint)
    assert_rows_equal(run.read("message_id"), [(0,), (3,)])


def test_routes_events_beyond_allowed_lateness_to_side_output(spark, run):
    event_times = {
        "ahead": START + TICK,
        "just": START - DAY,
        "late": START - DAY - TICK,
    }
    run.send(
        START,
        *[
            make_view_json(product, event_time)
            for product, event_time in event_times.items()
        ],
    )
    ingest.route_late_events(
        spark, run.topic, run.output, run.side, run.rejects, run.checkpoint, DAY
    )
    columns = "product_id", "route", "is_out_of_order"
    assert_rows_equal(
        run.read(*columns), [("ahead", "ahead", False), ("just", "on_time", True)]
    )
    assert_rows_equal(run.read(*columns, table=run.side), [("late", "late", True)])


def make_push(push_id, pushed_at, event_time, user="ann"):
    return {
        "push_id": push_id,
        "pushed_at": pushed_at,
        "event_timestamp": event_time,
        "user_id": user,
    }


def test_push_log_is_deduplicated_and_late_push_does_not_overwrite_newer_row(
    spark, run, tmp_path
):
    first_push = make_push(1, START, START)
    late_push = make_push(2, START + HOUR, START - HOUR)
    null_key_push = make_push(3, START, START, user=None)
    for batch in [(first_push, first_push, null_key_push), (first_push, late_push)]:
        pushes_path = write(tmp_path / "pushes", USER_PUSHED.schema, batch)
        pushes.apply_pushes(
            spark, pushes_path, run.side, run.output, run.rejects, run.checkpoint
        )
    assert_rows_equal(run.read("push_id", table=run.side), [(1,), (2,)])
    assert_rows_equal(run.read("push_id"), [(1,)])
    assert_rows_equal(run.read("push_id", table=run.rejects), [(3,)])


def test_request_is_buffered_until_push_stream_catches_up(spark, run, tmp_path):
    scoring_requests = [(1, "ann", "tea", START), (2, "ann", "tea", START + DAY)]
    scoring_requests = write(
        tmp_path / "requests", SCORING_REQUEST_SCHEMA, scoring_requests
    )

    def push_and_enrich(*batch):
        pushes_path = write(tmp_path / "pushes", USER_PUSHED.schema, batch)
        requests.enrich_requests(
            spark,
            scoring_requests,
            pushes_path,
            run.output,
            run.rejects,
            run.checkpoint,
        )
        return run.read("request_id", "push_id")

    assert_rows_equal(push_and_enrich(make_push(1, START - HOUR, START - HOUR)), [])
    assert_rows_equal(
        push_and_enrich(
            make_push(2, START, START - TICK), make_push(3, START + TICK, START)
        ),
        [(1, 2)],
    )


def test_consumer_ignores_uncommitted_write_after_crash(spark, run, monkeypatch):
    def simulate_crash(*args):
        raise RuntimeError("made-up crash")

    run.send(
        START,
        make_purchase_json("tea"),
        make_purchase_json("tea"),
        make_purchase_json("jam"),
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(Location, "move_to", simulate_crash)
        patch.setattr(Location, "remove", lambda location: None)
        ingest.drop_retries(spark, run.topic, run.side, run.checkpoint)
    ingest.drop_retries(spark, run.topic, run.side, run.checkpoint)
    ingest.ingest_topic(
        spark, run.side, run.output, run.rejects, f"{run.checkpoint}-next"
    )
    assert_rows_equal(run.read("product_id"), [("tea",), ("jam",)])


def test_aggregations_use_rocksdb_state_store(spark, run, tmp_path):
    run.send(START, make_purchase_json("tea"))
    ingest.keep_daily_totals(spark, run.topic, run.output, run.checkpoint)
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "checkpoint/progress/offsets/0").read_text()
    )


@pytest.mark.parametrize("job", [tracking.track_labels, changelog.log_feature_changes])
def test_rows_scanned_by_small_batch_do_not_scale_with_state_size(
    spark, tmp_path_factory, job
):
    def count_scanned_rows(n_users):
        run = Run(spark, tmp_path_factory.mktemp("state"))
        output_paths = (
            (run.output,) if job is tracking.track_labels else (run.output, run.rejects)
        )
        run.send(
            START,
            *[
                make_purchase_json("tea", user=f"user-{index}")
                for index in range(n_users)
            ],
        )
        job(spark, run.topic, *output_paths, run.checkpoint)
        run.send(
            START + HOUR,
            *[make_purchase_json("tea", START + HOUR, user="user-2500")] * 10,
        )
        with rows_scanned(spark) as scan_metrics:
            job(spark, run.topic, *output_paths, run.checkpoint)
        return scan_metrics.total

    assert 0 < count_scanned_rows(50_000) < 1.5 * count_scanned_rows(5_000)

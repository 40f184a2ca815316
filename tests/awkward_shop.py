"""Generate a dataset of small synthetic tables covering the edge cases their schemas allow.

Timestamps fall on a coarse grid or one microsecond off it, so ties and exact window boundaries are
common. The data is skewed toward one user and one group of duplicate rows, nullable columns contain
nulls, and some JSON and CSV records are deliberately malformed. Streaming tables are split into three files.
"""

import csv
import io
import json
from datetime import datetime
from decimal import Decimal
from itertools import batched
from math import ceil, inf, nan
from pathlib import Path
from random import Random

from againcast import schemas
from againcast.schemas import FEATURES, LONG_FEATURE_NAMES, Schema
from againcast.sources.csv_exports import HEADER
from againcast.sources.dataset import LOG_END, NOW
from againcast.store.views import USER_BEHAVIOR, USER_PUSHED
from tests.building import DAY, HOUR, TICK, write

USER_IDS = [
    "ann",
    "Ann",
    "ann ",
    "a",
    "a:b",
    'say "x", y',
    "\u00e9",
    "e\u0301",
    "",
    "123",
    "nan",
    "u" * 300,
]
PRODUCT_IDS = [
    "tea",
    "Tea",
    "tea ",
    "c",
    "b:c",
    "～",
    "\U0001f600",
    "true",
    "{jam}",
    "p1",
    "p2",
    "p3",
]
EVENT_TYPES = ["view"] * 5 + ["purchase"] * 5 + ["refund", "Purchase", "view "]
AMOUNTS = ["0", "0", "19.99", "5", "0.01", "120.5", "-7.25", "99999999.99"]
PROBABILITIES = [
    0.0,
    0.1,
    0.29,
    0.3,
    0.375,
    0.4,
    0.5,
    0.6,
    0.7,
    0.71,
    0.9,
    1.0,
    1.5,
    -0.1,
    nan,
]
MODEL_VERSION_IDS = [
    "2025-01-01T00:00:00",
    "2025-03-01T00:00:00",
    "2025-05-01T00:00:00",
]
INVALID_TIMESTAMPS = [
    "yesterday",
    "2025-02-30T00:00:00",
    "2025-07-01",
    "2025-07-01T24:00:00",
    "2025-07-01T10:00",
]

# This local time does not exist in the test session's time zone.
DST_GAP_TIME = datetime(2025, 3, 9, 2, 30)


class RandomDataGenerator(Random):
    def or_null(self, value, null_rate=0.04):
        return None if self.random() < null_rate else value

    def user(self, guest_share=0.35):
        return "guest" if self.random() < guest_share else self.choice(USER_IDS)

    def product(self):
        return self.choice(PRODUCT_IDS)

    def time(self, end, days):
        """Return a random timestamp in the ``days`` days up to ``end``, or one microsecond after it."""
        day_offset = self.choice(
            [
                0,
                0,
                1,
                7,
                30,
                31,
                60,
                90,
                120,
                self.randrange(days),
                self.randrange(days),
            ]
        )
        hour_offset = self.choice([0, 0, 0, 1, 2, 23])
        return (
            end
            - day_offset % days * DAY
            - hour_offset * HOUR
            + self.choice([0, 0, 0, 1, -1]) * TICK
        )

    def iso(self, timestamp):
        ist_string = f"{(timestamp + 5.5 * HOUR).isoformat()}+05:30"
        return self.choice(
            [
                timestamp.isoformat(),
                timestamp.isoformat(" "),
                f"{timestamp.isoformat()}Z",
                ist_string,
            ]
        )

    def features(self, fields: Schema):
        choices = {
            "bigint": [-1, 0, 1, 2, 3, 8, 40],
            "double": [0.0, 1.5, 2.0, 19.99, 150.0, 750.0] * 4,
        }
        choices["double"] += [nan, inf, -inf]
        return [
            self.or_null(self.choice(choices[data_type]), 0.1)
            for data_type in fields.values()
        ]

    def damaged(self, fields: dict) -> str:
        """Serialize ``fields`` as JSON, corrupting one field or the whole payload 20% of the time."""
        fields = dict(self.sample(list(fields.items()), len(fields)))
        draw = self.random()
        field_name = self.choice(list(fields))
        if draw < 0.04:
            del fields[field_name]
        elif draw < 0.15:
            fields[field_name] = self.choice(
                [None, 7, "12.5", True, [1], {"a": 1}, *INVALID_TIMESTAMPS]
            )
        payload = json.dumps(fields, ensure_ascii=self.random() < 0.5)
        invalid_payloads = [
            payload[:-9],
            f"{payload} x",
            f"{payload},{payload}",
            f"[{payload}]",
            "null",
            "7",
            "",
        ]
        return self.choice(invalid_payloads) if draw > 0.95 else payload


def write_edge_case_dataset(data_dir: Path, seed: int = 1) -> None:
    rng = RandomDataGenerator(seed)
    batch_tables = {
        "shop_events": (schemas.EVENTS, _generate_events(rng)),
        "event_csv_lines": (schemas.CSV_LINES, _generate_csv_lines(rng)),
        "training_rows": (schemas.TRAINING_FILE, _generate_training_rows(rng)),
        "user_feature_log": (USER_BEHAVIOR.schema, _generate_view_log(rng)),
        "cache_writes": (schemas.CACHE_WRITES, _generate_cache_writes(rng)),
        "served_predictions": (schemas.PREDICTIONS, _generate_predictions(rng)),
        "holdout_scores": (schemas.HOLDOUT_SCORES, _generate_holdout_scores(rng)),
        "model_versions": (schemas.MODEL_VERSIONS, _generate_model_versions()),
        "model_trees": (
            schemas.MODEL_TREES,
            [(i, MODEL_VERSION_IDS[i % 3], _generate_tree(rng)) for i in range(15)],
        ),
        "orders": (schemas.ORDERS, _generate_orders(rng)),
        "lineitem": (schemas.ORDER_LINES, _generate_order_lines(rng)),
    }
    streaming_tables = {
        "topic_messages": (schemas.MESSAGES, _generate_messages(rng)),
        "feature_pushes": (USER_PUSHED.schema, _generate_pushes(rng)),
        "score_requests": (schemas.REQUESTS, _generate_requests(rng)),
    }
    for name, (schema, rows) in batch_tables.items():
        write(data_dir / f"{name}.parquet", schema, rng.sample(rows, len(rows)))
    for name, (schema, rows) in streaming_tables.items():
        for chunk in batched(rows, ceil(len(rows) / 3)):
            write(data_dir / f"{name}.parquet", schema, rng.sample(chunk, len(chunk)))


def _generate_events(rng: RandomDataGenerator) -> list[tuple]:
    def make_row():
        amount = Decimal(rng.choice(AMOUNTS))
        event_time = rng.time(LOG_END, 185)
        return tuple(
            map(
                rng.or_null,
                (
                    rng.user(),
                    rng.product(),
                    rng.choice(EVENT_TYPES),
                    amount,
                    event_time,
                ),
            )
        )

    duplicates = [("guest", "tea", "purchase", Decimal("3.10"), DST_GAP_TIME)] * 300
    return (
        [make_row() for _ in range(700)]
        + duplicates
        + [("browser", "tea", "view", None, LOG_END - DAY)]
    )


def _generate_csv_lines(rng: RandomDataGenerator) -> list[tuple]:
    def make_line():
        amount = rng.choice(
            [*AMOUNTS, "", "1.005", "-1.005", "ten", "1e3", " 5", "9" * 17]
        )
        timestamp = rng.choice(
            [rng.iso(rng.time(DST_GAP_TIME, 9))] * 15 + INVALID_TIMESTAMPS
        )
        fields = [
            rng.user(),
            rng.product(),
            rng.choice(EVENT_TYPES),
            amount,
            timestamp,
            "surplus",
        ]
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
            lineterminator="",
        )
        writer.writerow(fields[: rng.choice([5] * 10 + [1, 4, 6])])
        return buffer.getvalue()

    lines = [HEADER, "", ",,,,", *[make_line() for _ in range(150)], HEADER]
    return [
        (line_number, "export.csv", line)
        for line_number, line in enumerate(lines + lines[:9])
    ]


def _generate_messages(rng: RandomDataGenerator) -> list[tuple]:
    payloads, rows = [None], []
    for message_id, received_at in enumerate(
        sorted(rng.time(NOW, 38) for _ in range(1900))
    ):
        event = {
            "user_id": rng.user(guest_share=0.8),
            "product_id": rng.product() if message_id > 20 else f"early-{message_id}",
            "event_type": rng.choice(EVENT_TYPES),
            "amount": float(rng.choice([*AMOUNTS, "2.125"])),
            "timestamp": rng.iso(
                rng.time(received_at + rng.choice([0, 0, 0, 3]) * DAY, 50)
            ),
            "session_id": "s-1",
        }
        payloads.append(
            rng.choice(payloads[-60:]) if rng.random() < 0.08 else rng.damaged(event)
        )
        rows.append(
            (
                message_id,
                received_at,
                rng.or_null(event["user_id"]),
                rng.or_null(payloads[-1], 0.01),
            )
        )
    return rows


def _generate_training_rows(rng: RandomDataGenerator) -> list[tuple]:
    def make_example():
        cutoff = rng.or_null(rng.time(datetime(2024, 10, 1), 270))
        return (
            rng.user(),
            rng.product(),
            cutoff,
            *rng.features(FEATURES),
            rng.choice([0, 0, 0, 1, 1, 2]),
        )

    examples = [make_example() for _ in range(150)]
    return [(row_id, *row) for row_id, row in enumerate(examples + examples[:1] * 50)]


def _generate_view_log(rng: RandomDataGenerator) -> list[tuple]:
    def make_row(row_id):
        event_time = rng.time(rng.choice([NOW, LOG_END]), 125)
        written_at = rng.or_null(event_time + rng.choice([0, 0, 1, 7]) * DAY, 0.2)
        values = rng.features(USER_BEHAVIOR.fields)
        return (
            rng.or_null(rng.user(guest_share=0.6)),
            row_id,
            rng.or_null(event_time),
            written_at,
            *values,
        )

    return [make_row(row_id) for row_id in range(150)]


def _generate_pushes(rng: RandomDataGenerator) -> list[tuple]:
    rows = []
    for push_id, pushed_at in enumerate(sorted(rng.time(NOW, 33) for _ in range(200))):
        user = rng.or_null(rng.user())
        event_time = rng.or_null(rng.time(pushed_at + HOUR, 2))
        rows += [
            (user, push_id, event_time, pushed_at, *rng.features(USER_PUSHED.fields))
        ] * rng.choice([1, 2, 3])
    return rows


def _generate_cache_writes(rng: RandomDataGenerator) -> list[tuple]:
    def make_row(write_id):
        user = rng.user()
        product = rng.choice(PRODUCT_IDS[:5])
        values = {
            LONG_FEATURE_NAMES.get(name, name): rng.choice([0, 2, 19.99, 750])
            for name in FEATURES
        }
        payload = rng.damaged({**values, "user_id": user, "product_id": product})
        prefix = rng.choice(["features"] * 10 + ["Features", "session"])
        return write_id, rng.time(NOW, 2), f"{prefix}:{user}:{product}", payload

    return [make_row(write_id) for write_id in range(300)]


def _generate_requests(rng: RandomDataGenerator) -> list[tuple]:
    def make_row(request_id, requested_at):
        fields = (
            rng.user(),
            rng.choice(PRODUCT_IDS[:6]),
            float(rng.choice(AMOUNTS)),
            rng.choice(EVENT_TYPES),
        )
        return (
            request_id,
            rng.or_null(rng.randrange(9), 0.3),
            requested_at,
            *map(rng.or_null, fields),
        )

    rows = [
        make_row(*id_and_time)
        for id_and_time in enumerate(sorted(rng.time(NOW, 62) for _ in range(300)))
    ]
    return [*rows, (300, None, NOW + HOUR, "stranger", "tea", None, None)]


def _generate_predictions(rng: RandomDataGenerator) -> list[tuple]:
    def make_row(row_id):
        version = rng.choice([*MODEL_VERSION_IDS[1:], "unknown"])
        probability = rng.choice(PROBABILITIES)
        return (
            row_id,
            rng.time(LOG_END, 125),
            rng.user(0.7),
            rng.product(),
            version,
            probability,
        )

    rows = [make_row(row_id) for row_id in range(250)]
    return [*rows, *rows[:40], (250, LOG_END - DAY, "browser", "tea", "unknown", 0.1)]


def _generate_holdout_scores(rng: RandomDataGenerator) -> list[tuple]:
    def make_row():
        score = rng.choice([rng.choice(PROBABILITIES), rng.random()])
        return (
            rng.choice(MODEL_VERSION_IDS),
            rng.randint(1, 5),
            rng.or_null(rng.randrange(3)),
            rng.or_null(score),
        )

    degenerate_rows = [
        ("one-sided", 1, 1, 0.9),
        ("one-sided", 2, 1, 0.2),
        ("unusable", 1, None, 0.5),
    ]
    return (
        [make_row() for _ in range(400)]
        + [(MODEL_VERSION_IDS[0], 1, 0, 0.5)] * 200
        + degenerate_rows
    )


def _generate_model_versions() -> list[tuple]:
    return [
        (
            MODEL_VERSION_IDS[0],
            None,
            ["view_count", "View_Count", "tenure", "user_id", "view_count"],
            None,
        ),
        (MODEL_VERSION_IDS[1], "random_forest", list(reversed(FEATURES)), "{}"),
        (MODEL_VERSION_IDS[2], "random_forest", list(FEATURES), "{}"),
        ("featureless", "constant", [], None),
    ]


def _generate_tree(rng: RandomDataGenerator) -> list[dict]:
    """Generate a full tree of depth 3. Integer thresholds let count features hit split boundaries exactly."""

    def make_split_node(node_id):
        name = rng.choice([*FEATURES, "tenure"])
        threshold = rng.choice(
            [0, 1, 2, 3, 8]
            if FEATURES.get(name) == "bigint"
            else [0, 17.3137, 333.3137]
        )
        children = {"left_child": 2 * node_id + 1, "right_child": 2 * node_id + 2}
        return {"feature_name": name, "threshold": threshold, **children}

    return [make_split_node(node_id) for node_id in range(7)] + [
        {"positive_share": rng.random()} for _ in range(8)
    ]


def _generate_orders(rng: RandomDataGenerator) -> list[tuple]:
    customers = [1, 1, 1, 2, 3, 4, None]
    return [
        (key, rng.choice(customers), rng.or_null(rng.time(LOG_END, 125)))
        for key in range(60)
    ]


def _generate_order_lines(rng: RandomDataGenerator) -> list[tuple]:
    def make_row():
        price = rng.choice([10.0, 19.99, 1234.5678, -5.0, nan, inf, None])
        return (
            rng.randrange(65),
            rng.or_null(rng.randrange(9)),
            price,
            rng.choice([0.0, 0.07, 1.0, None]),
        )

    rows = [make_row() for _ in range(200)]
    return rows + rows[:20]

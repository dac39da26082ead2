"""A small synthetic dataset dominated by edge cases.

IDs, users, timestamps and amounts are sampled from small pools, so duplicates, ties, window
boundaries, nulls and deliberately corrupted payloads occur in every combination.
"""

import json
import math
import random
from datetime import timedelta
from decimal import Decimal

from tests.builders import at

_USERS = ["hot"] * 5 + [
    "ann",
    "Ann",
    "bo",
    "cy",
    "di",
    "ed",
    "flo",
    "",
    "\U0001d518",
    "ｚ",
    None,
]
_CATEGORIES = ["food"] * 8 + [
    "Food",
    " food ",
    "",
    'say "hi", ok',
    "two\nlines",
    "#1",
    "a\\",
    None,
]
_COUNTRIES = ["NO"] * 12 + ["no", "FR", "MV", "", "A,B", None]
_CITIES = ["Oslo"] * 12 + ["Oslo ", "", "霧", "x" * 40_000, None]
_AMOUNTS = [
    1.005,
    2.675,
    -1.005,
    0.0,
    -0.0,
    12.5,
    999.0,
    1000.0,
    5000.0,
    5000.004,
    4999.996,
    1e-9,
]
_AMOUNTS += [7000.0] * 5 + [15_000.01, 3e18, -3e18, math.inf, -math.inf, math.nan, None]
_STORED_AMOUNTS = [
    "-3.10",
    "0.00",
    "7000.00",
    "7000.01",
    "8000.00",
    "9000.00",
    "99999999999999.99",
]

_TIMES_OF_DAY = [timedelta(hours=hours) for hours in (0, 0, 6, 12, 18, 18.25, 23.75)]
_TIME_STEPS = [
    timedelta(seconds=n) for n in (0, 0, 1, 10, 60, 120, 300, 600, 900, 1200, 1800)
]
_TIME_JITTERS = [
    timedelta(microseconds=micros) for micros in (0, 0, 0, 1, -1, 999, 1000)
]
_DELAYS = [
    timedelta(minutes=minutes)
    for minutes in (0, 0, 0, 0.1, 1, 15, 30, 1440, -2, -2.1, -20)
]


class _RowFactory:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def time(self, *days):
        step = self.pick(_TIME_STEPS) * self.pick([1, -1])
        return (
            at(self.pick(days))
            + self.pick(_TIMES_OF_DAY)
            + step
            + self.pick(_TIME_JITTERS)
        )

    def txn_id(self):
        return self.pick(
            [f"t{self.random.randrange(900)}"] * 12 + ["hot", "hot", "HOT", "", None]
        )

    def txn(self, *days):
        return {
            "txn_id": self.txn_id(),
            "user_id": self.pick(_USERS),
            "event_time": self.time(
                *(days if self.random.random() > 0.02 else ["1970-01-01"])
            ),
            "merchant_category": self.pick(_CATEGORIES),
            "amount": self.pick(_AMOUNTS),
            "country": self.pick(_COUNTRIES),
            "city": self.pick(_CITIES),
        }

    def arrival(self):
        txn = self.txn("2025-03-28", "2025-03-29")
        sent_at = max(txn["event_time"], at("2025-03-27 23:00"))
        return txn | {"received_at": sent_at + self.pick(_DELAYS)}

    def alert(self):
        txn = self.txn("2025-03-27", "2025-03-28")
        return {
            field: "none" if value is None else value for field, value in txn.items()
        } | {
            "amount": Decimal(self.pick(_STORED_AMOUNTS)),
            "fraud_type": self.pick(["HIGH_SPEND", "IMPOSSIBLE_TRAVEL"]),
            "detected_at": txn["event_time"] + self.pick(_DELAYS),
        }

    def metric(self):
        start = at("2025-03-27") + timedelta(
            hours=self.pick([0, 6, 13, 18, 24, 36, 42, -48])
        )
        end = start + timedelta(hours=self.pick([6, 6, 6, 1]))
        return {
            "window_start": start,
            "window_end": end,
            "total_amount": Decimal(self.pick(_STORED_AMOUNTS)),
            "txn_count": self.random.randrange(9),
            "updated_at": end + self.pick(_TIME_STEPS[-4:]),
        }

    def review(self):
        return {
            "txn_id": self.txn_id() or "unknown",
            "is_fraud": self.pick([True, False, False, False, False, None]),
            "reviewed_at": at("2025-03-30") + self.pick(_TIME_STEPS[:3]),
        }

    def payload(self, txn):
        event_time = txn["event_time"]
        timestamp_variants = [f"{event_time.isoformat()}Z"] * 12 + [
            f"{event_time.isoformat(timespec='milliseconds')}Z",
            f"{(event_time + timedelta(hours=5.5)).isoformat()}+05:30",
            f"{(event_time - timedelta(minutes=30)).isoformat(' ')}-00:30",
            event_time.isoformat(" "),
            event_time.date().isoformat(),
            *[
                "2025-02-30",
                "2025-04-10T24:00:00Z",
                "10/04/2025",
                "2025",
                "",
                1744286400,
                None,
            ],
        ]
        amount = txn["amount"]
        if amount is not None and not math.isfinite(amount):
            amount = self.pick(["NaN", "12.5", 9000, True, {"value": 1}])
        fields = txn | {"event_time": self.pick(timestamp_variants), "amount": amount}
        fields |= self.pick(
            [{}] * 9 + [{"txn_id": 77}, {"extra": {"city": [1]}}, {"CITY": "x"}]
        )
        encoded = json.dumps(fields, ensure_ascii=self.pick([True, False])).encode()
        truncated = encoded[: self.random.randrange(len(encoded))]
        malformed = [
            truncated,
            truncated,
            b"[" + encoded + b"]",
            b"\xff" + encoded,
            b"",
            b"7",
            None,
        ]
        return self.pick([encoded] * 40 + malformed)

    def message(self):
        txn = self.txn("2025-04-08", "2025-04-10", "2025-04-12")
        return {
            "msg_partition": self.pick([0, 0, 1, 7]),
            "received_at": txn["event_time"] + self.pick(_DELAYS),
            "payload": self.payload(txn),
        }

    def numbered(self, make_row, id_col, count, ids):
        return [
            make_row() | {id_col: row_id} for row_id in self.random.sample(ids, count)
        ]


def make_edge_case_tables(seed=1):
    factory = _RowFactory(seed)
    txns = [factory.txn("2025-03-27", "2025-03-28") for _ in range(400)]
    txns = [row for row in txns + txns[:40] + txns[:5] if row["amount"] is not None]
    messages = sorted(
        (factory.message() for _ in range(700)), key=lambda msg: msg["received_at"]
    )
    offset = 16_000
    for message in messages:
        offset += factory.pick([1] * 30 + [20_000])
        message["msg_offset"] = offset
        message["received_at"] += factory.pick(_TIME_STEPS[:4])
    run_times = [
        factory.time("2025-03-27", "2025-03-28", "2025-03-29") for _ in range(40)
    ]
    return {
        "transactions_raw": messages,
        "card_txns": factory.numbered(
            factory.arrival, "arrival_id", 900, range(-500, 500)
        ),
        "validated_txns": txns,
        "fraud_alerts": factory.numbered(factory.alert, "alert_id", 200, range(1000)),
        "ingress_metrics": factory.numbered(factory.metric, "metric_id", 25, range(50)),
        "txn_reviews": factory.numbered(factory.review, "review_id", 300, range(400)),
        "report_runs": [
            {"run_id": run_id, "started_at": started_at, "run_kind": "manual"}
            for run_id, started_at in enumerate(run_times)
        ],
    }

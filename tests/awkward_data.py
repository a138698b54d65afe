"""Generate a small test data directory made up mostly of edge cases.

All data is synthetic, including the deliberately malformed timestamps and CSV lines.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from sessionflow.schema import EVENT_COLUMNS
from sessionflow.sources.datasets import DECLARED_SCHEMAS
from tests.support import make_arrow_table, at, event, make_message

# Just before UTC month boundaries, local day and week boundaries, and New York's DST transition.
# The week of 2024-03-18 is left without events.
SHOP_START_TIMES = (
    "2024-02-29 23:50:00",
    "2024-03-01 14:50:00",
    "2024-03-03 14:50:00",
    "2024-03-09 17:00:00",
    "2024-03-10 14:50:00",
    "2024-03-11 03:50:00",
    "2024-03-31 14:50:00",
    "2024-03-31 23:50:00",
)
EVENT_GAPS_SECONDS = (0, 0, 0, 1, 1, 7, 59, 60, 150, 299, 299, 300, 301, 900, 1800)
ARRIVAL_DELAYS_SECONDS = (-90, 0, 0.5, 3, 3, 3, 599, 600, 600.000001, 601, 200_000)
USER_IDS = (None, -7, 0, 1, 2, 7_000_000_001)
INVALID_TIMESTAMPS = (
    None,
    "",
    "2024-02-30 10:00:00 UTC",
    "2024-03-01 24:00:00 UTC",
    "2024-03-01 10:00:60",
    "2024-3-01 10:00:00 UTC",
    "2024-03-01 10:00:00.250 UTC",
    "2024-03-01 10:00:00 utc",
    "2024-03-01 10:00:00 UTC UTC",
    " 2024-03-01 10:00:00",
    "2024-03-01T10:00:00Z",
)
FIELD_VALUES = {
    "event_type": ("view",) * 6
    + ("cart", "purchase") * 3
    + ("remove_from_cart", "View", "", None),
    "product_id": (None, -1, 1, 1, 2, 3, 4, 2**40),
    "category_id": (None, 3417000250000000174, 3417000250000000175),
    "category_code": (
        None,
        "",
        ".",
        "a",
        "a.b",
        "A.B",
        "a..c",
        ".b",
        "thé.물고기",
        "unknown",
    ),
    "brand": (
        None,
        "",
        " ",
        "acme",
        "ACME ",
        "é, ltd",
        *(f"brand{n}" for n in range(12)),
    ),
    "price": (None, 0.0, -1.0, 9.5, 9.5, 9.5, 12.25, float("nan"), float("inf")),
}
EDGE_CASE_LINES = (
    "",
    "   ",
    ",".join(EVENT_COLUMNS),
    "2024-03-01 10:00:00 UTC,view,1",
    "2024-03-01 10:00:00 UTC,view,1,2,a,b,1.5,1,s,extra,fields",
    "2024-03-01 10:00:01 UTC,view,sku-1,3.4E+18,a,b,n/a,guest,s",
    "2024-03-01 10:00:02 UTC,view,1,9223372036854775808,a,b,1.5,1,s",
    "2024-03-01 10:00:03 UTC;view;1;2;a;b;1.5;1;s",
    '"2024-03-01 10:00:04 UTC","view","1","2","","b, c\\","1.5","1","s"',
    "2024-03-01 10:00:05 UTC, view ,1,2,#a,b ,-1e2, 1,s",
    *(
        f"2024-03-01 10:00:06 UTC,view,1,2,a,b,{n},1,s"
        for n in ("12d", "3f", "0x1p3", ".5")
    ),
    "2024-03-01 10:00:07 UTC,view,１２３,2,a,b,1.5,1,s",
    ",,,,,,,,",
)


def write_edge_case_data(data_dir: Path, seed: int = 0) -> None:
    rng = random.Random(seed)
    invalid_events = [
        event(rng.choice(USER_IDS), event_time) for event_time in INVALID_TIMESTAMPS
    ]
    shop_events = (
        _generate_visit_events(rng, SHOP_START_TIMES) + _build_scenario_events()
    )
    # The reload overwrites the day on which some sessions start, but not the day on which they end.
    reload_events = _generate_visit_events(
        rng, ("2024-03-03 01:00:00", "2024-04-08 14:50:00")
    )
    reload_events += [
        row for row in shop_events if row["event_time"].startswith("2024-03-09")
    ][::2]
    deliveries = {
        "in/0": _generate_visit_events(rng, SHOP_START_TIMES[:3]),
        "in/1": _generate_visit_events(rng, SHOP_START_TIMES[2:4]),
        "in/bad": shop_events[:3] + invalid_events,
    }
    datasets = {
        "shop_events": shop_events + invalid_events,
        "reload_events": reload_events + invalid_events,
        "feed_events": _generate_feed(rng),
        "event_csv_lines": _build_csv_lines(shop_events + invalid_events),
        "delivery_events": [
            {"input_path": path, **row}
            for path, rows in deliveries.items()
            for row in rows
        ],
    }
    for name, rows in datasets.items():
        rng.shuffle(rows)
        pq.write_table(
            make_arrow_table(rows, DECLARED_SCHEMAS[name]), data_dir / f"{name}.parquet"
        )
    pq.write_table(_build_load_requests(), data_dir / "load_requests.parquet")
    generic_events = [
        {
            "user_id": row["user_id"],
            "ts": make_message(0, row, rng.random())["received_at"],
        }
        for row in shop_events
    ]
    pq.write_table(
        pa.Table.from_pylist([*generic_events, {"user_id": 1}]),
        data_dir / "events.parquet",
    )


def _generate_visit_events(
    rng: random.Random, start_times: tuple[str, ...]
) -> list[dict]:
    rows = []
    for start_time in start_times:
        for user_id in rng.sample(USER_IDS, 4):
            offset_seconds = rng.choice(EVENT_GAPS_SECONDS)
            session_tokens = (
                None,
                "",
                f"{user_id}{start_time}",
                f"t{rng.randrange(40)}",
            )
            for _ in range(rng.randrange(1, 25)):
                offset_seconds += rng.choice(EVENT_GAPS_SECONDS)
                fields = {
                    name: rng.choice(values) for name, values in FIELD_VALUES.items()
                }
                event_time = at(start_time, offset_seconds)[: rng.choice((19, 23, 23))]
                row = event(
                    user_id,
                    event_time,
                    user_session=rng.choice(session_tokens),
                    **fields,
                )
                rows += [row] * rng.choice((1, 1, 1, 3))
    return rows


def _build_scenario_events() -> list[dict]:
    """Build a crawl spanning a week boundary, and purchases 7 days and 7 days + 1s after a cart."""
    crawler_events = [
        event(99, at(SHOP_START_TIMES[2], n * n // 20), product_id=100 + n % 30)
        for n in range(160)
    ]
    delayed_purchase_events = [
        event(50, at(SHOP_START_TIMES[1], offset), event_type, product_id=product_id)
        for product_id, delay_seconds in ((1, 604_800), (2, 604_801))
        for event_type, offset in (
            ("view", 0),
            ("cart", 0),
            ("purchase", delay_seconds),
        )
    ]
    return crawler_events + delayed_purchase_events


def _generate_feed(rng: random.Random) -> list[dict]:
    rows = _generate_visit_events(rng, (*SHOP_START_TIMES[2:], "2024-04-01 14:50:00"))
    messages = [
        make_message(n, row, rng.choice(ARRIVAL_DELAYS_SECONDS))
        for n, row in enumerate(rows)
    ]
    clock_skew_message = make_message(
        -1, event(2, at("2024-06-01 00:00:00")), -7_500_000
    )
    invalid_messages = [
        {**messages[n], "message_id": -2 - n, "event_time": t}
        for n, t in enumerate(INVALID_TIMESTAMPS)
    ]
    messages += [clock_skew_message, *invalid_messages]
    return messages + rng.sample(messages, 40)


def _build_csv_lines(rows: list[dict]) -> list[dict]:
    def format_field(value: object) -> str:
        text = {"None": "", "nan": "NaN", "inf": "Inf"}.get(str(value), str(value))
        return f'"{text}"' if "," in text else text

    lines = [
        ",".join(format_field(row.get(name)) for name in EVENT_COLUMNS) for row in rows
    ]
    lines_by_file = {
        "2024 03=a%20.csv": [
            ",".join(reversed(EVENT_COLUMNS)),
            *lines[::2],
            *EDGE_CASE_LINES,
        ],
        "_007": ["", *lines[1::2]],
        "header_only.csv": [",".join(EVENT_COLUMNS)],
    }
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, file_lines in lines_by_file.items()
        for line_no, text in enumerate(file_lines, 1)
    ]


def _build_load_requests() -> pa.Table:
    requests = [
        (9, 0, " daily ", ["in/0", "in/0", None]),
        (3, 1, "daily", ["in/1"]),
        (2, 1, None, ["in/1", "in/none"]),
        (4, 2, "a/b", ["in/0"]),
        (5, 3, "daily", ["in/0", "in/bad"]),
        (6, 4, "", []),
        (7, 5, "Daily", None),
    ]
    base_time = datetime(2024, 3, 5, microsecond=123_456)
    return pa.Table.from_pylist(
        [
            {
                "request_id": request_id,
                "submitted_at": base_time + timedelta(hours=offset_hours),
                "run_id": run_id,
                "input_paths": paths,
            }
            for request_id, offset_hours, run_id, paths in requests
        ]
    )

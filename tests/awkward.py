"""Synthetic test tables in which every meter covers invalid data or an edge case."""

from __future__ import annotations

from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from meterwatch.functions.network import Network
from meterwatch.parameters import TrainingParams
from tests.support import QUARTER_HOUR, make_daily_load, make_feed_rows

START = datetime(2025, 10, 31)
SPRING_CLOCK_CHANGE = datetime(2025, 3, 9)


def write_edge_case_tables(folder: Path) -> str:
    rng = np.random.default_rng(7)
    feed = _make_feed_rows(rng)
    layer_sizes = TrainingParams().layer_sizes(13)
    models_with_duplicate = [
        (n, *Network.random(layer_sizes, seed=n % 2).to_lists().values())
        for n in (1, 2, 3)
    ]
    events = [
        (reading_id % 7, LOG_TYPES.get(meter_id), ts, kw)
        for reading_id, meter_id, ts, kw, _ in feed
    ]
    tables = {
        "meter_readings": ("reading_id meter_id ts kw received_at", feed),
        "reading_revisions": (
            "revision_id reading_id meter_id ts kw withdrawn issued_at",
            _build_revisions(feed),
        ),
        "meters": ("meter_id site_id meter_name load_kind", METERS),
        "detector_settings": (SETTING_COLUMNS, SETTINGS),
        "stored_models": ("model_id weights biases", models_with_duplicate),
        "events": ("event_id event_type ts value", events),
    }
    for name, (columns, rows) in tables.items():
        shuffled = [
            dict(zip(columns.split(), rows[i])) for i in rng.permutation(len(rows))
        ]
        pq.write_table(pa.Table.from_pylist(shuffled), folder / f"{name}.parquet")
    return str(folder)


def _make_faulty_load(length: int, seed: int) -> np.ndarray:
    """Generate a daily load profile with spikes and drops lasting one to seven readings."""
    load = make_daily_load(length, seed)
    for i, start in enumerate(range(140, length, 23)):
        load[start : start + i % 7 + 1] += 900 if i % 3 else -700
    return load


def _make_timestamps(
    length: int, step: timedelta = QUARTER_HOUR, start: datetime = START
) -> list[datetime]:
    return [start + i * step for i in range(length)]


def _make_feed_rows(rng: np.random.Generator) -> list[tuple]:
    jittered_times = [
        START + timedelta(microseconds=int(us))
        for us in rng.integers(0, 12e8, 2600).cumsum()
    ]
    times_with_gap = _make_timestamps(200) + _make_timestamps(
        200, start=START + timedelta(days=9)
    )
    loads = {
        1: (_make_faulty_load(2600, 1), jittered_times),
        2: (_make_faulty_load(400, 2), [START] * 330 + _make_timestamps(70)),
        3: ([0.0, -0.0] * 80 + [0.01] * 4 + [0.0] * 200, _make_timestamps(364)),
        4: ([42.0], [START]),
        5: ([None, nan, inf, -inf], _make_timestamps(4)),
        6: (make_daily_load(96, 6), _make_timestamps(96)),
        7: (make_daily_load(97, 7), _make_timestamps(97)),
        8: (_make_faulty_load(400, 8), times_with_gap),
        9: (
            _make_faulty_load(303, 9),
            _make_timestamps(303, start=SPRING_CLOCK_CHANGE - timedelta(days=2)),
        ),
        10: (
            [
                *make_daily_load(200, 10),
                3e6,
                *make_daily_load(150, 11),
                *make_daily_load(260, 12) + 5000,
            ],
            _make_timestamps(611),
        ),
    }
    rows = [
        row
        for meter_id, (values, times) in loads.items()
        for row in make_feed_rows(values, meter_id, times)
    ]
    delays = [
        timedelta(hours=2),
        timedelta(hours=2, microseconds=1),
        timedelta(days=6),
        timedelta(hours=-30),
    ]
    for i, row_index in enumerate(range(0, len(rows), 41)):
        rows[row_index] = (
            *rows[row_index][:4],
            rows[row_index][2] + delays[i % len(delays)],
        )
    blank_rows = [(99, 1, None, 5.0, START), (98, 11, None, None, datetime(1970, 1, 1))]
    return [*rows, *rows[::17], *[rows[3100]] * 1500, *blank_rows]


def _build_revisions(feed: list[tuple]) -> list[tuple]:
    early = START + timedelta(days=20)
    late = START + timedelta(days=21)
    readings = {row[0]: row[:4] for row in feed}
    return [
        (1, *readings[1_000_210], True, early),
        (2, *readings[1_000_233], True, early),
        (3, *readings[1_000_233], False, late),
        (5, *readings[1_000_256][:3], 300.0, False, early),
        (4, *readings[1_000_256][:3], 9000.0, False, early),
        (6, 8_000_187, 9, *readings[8_000_187][2:], False, early),
        (7, 8_000_233, 8, None, 1.0, False, early),
        (8, 99, 1, START, 5.0, False, early),
        (9, 77, 12, START, 1.0, True, early),
        *[(10, 78, 12, START, 2.0, False, early)] * 3,
    ]


METERS = [
    (1, 100, "fast", " MAIN "),
    (2, 100, None, "main"),
    (3, 200, "flat", ""),
    (4, None, "lone", None),
    (8, 100, "fast", "Dock"),
    (10, 100, "stepped", "dock"),
    (50, 300, "never heard", "dock"),
]
LOG_TYPES = {1: "view", 2: "View", 3: "view ", 8: ""}
SETTING_COLUMNS = (
    "setting_id meter_id changed_at window_rows z_thresh min_consecutive max_gap_minutes freq_minutes ae_percentile "
    "combine_mode"
)
SETTINGS = [
    (1, 1, START, 19, 1.0, 1, 1.0, 1.0, 1.0, "and"),
    (2, 1, START, 300, nan, None, nan, 7.5, nan, "AND"),
    (3, 2, START, 20, 0.0, 0, -1.0, None, 100.0, "and "),
    (4, 3, START, 19, None, None, None, None, None, None),
    (5, 8, START, 40, 3.0, 5, 120.0, None, 0.0, "both"),
    (6, 9, START, None, None, None, None, None, 100.5, "or"),
    (7, 10, START, 2**31 - 1, None, 2**31 - 1, inf, None, 97.5, None),
    (8, 60, START, 5, None, None, None, None, None, None),
]

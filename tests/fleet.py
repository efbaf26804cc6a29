"""Synthetic fleet data with the edge cases jobs must handle and skew (1/3 of rows in one unit).

All values, including the malformed raw lines, are synthetic test data.
"""

from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from wearline.schema import CHANNELS, CYCLE, READING_COLUMNS, UNIT

SKEWED_UNIT = 7
UNITS = (-3, 0, 1, 2, 5, 10, 24, 31, 2**33 + 1)
DEGRADING_SENSORS = ("t24", "t50", "ps30")
VARYING_CHANNELS = ("setting_1", *DEGRADING_SENSORS, "p15")

# The feed spans the transition to daylight saving time.
FEED_START = datetime(2026, 3, 6)

_READING_FIELDS = [
    (UNIT, pa.int64()),
    (CYCLE, pa.int64()),
    *((c, pa.float64()) for c in CHANNELS),
]
_READINGS_SCHEMA = pa.schema([("row_id", pa.int64()), *_READING_FIELDS])
_TIMESTAMP_FIELDS = [
    (name, pa.timestamp("us")) for name in ("received_at", "measured_at")
]
_LINES_SCHEMA = pa.schema(
    {"dataset": pa.string(), "line_no": pa.int64(), "line_text": pa.string()}
)
SCHEMAS = {
    "train_readings": _READINGS_SCHEMA,
    "train_updates": _READINGS_SCHEMA,
    "test_readings": _READINGS_SCHEMA,
    "test_truth": pa.schema({UNIT: pa.int64(), "rul": pa.int64()}),
    "live_feed": pa.schema(
        [("message_id", pa.int64()), *_TIMESTAMP_FIELDS, *_READING_FIELDS]
    ),
    "train_lines": _LINES_SCHEMA,
    "test_lines": _LINES_SCHEMA,
    "rul_lines": _LINES_SCHEMA,
}

EDGE_CASE_LINES = (
    "",
    " \t\r",
    "unit cycle setting",
    "1",
    "1.5 2 0.1",
    "u17 2",
    "2 3.0",
    "9" * 24 + " 1",
    "١ 1 0.5",
    "1 1 " + "0.5 " * 6000,
    "+02.00\x0b4\x0c1e999 0x1p3 41.2f 12,75 NaN -inf −1 \x011",
)


def write_table(data_dir: Path, table_name: str, rows: list[dict]) -> None:
    """Write ``rows`` to the named Parquet input table, filling missing columns with nulls."""
    pq.write_table(
        pa.Table.from_pylist(rows, SCHEMAS[table_name]),
        Path(data_dir) / f"{table_name}.parquet",
    )


def write_edge_case_fleet(data_dir: Path) -> None:
    """Write all input tables with their rows in random order."""
    rng = np.random.default_rng(1)
    rul_by_unit = {unit: int(rng.integers(0, 70)) for unit in UNITS}
    tables = {
        "train_readings": _numbered(_generate_train_readings(rng)),
        "train_updates": _numbered(_generate_train_updates(rng)),
        "test_readings": _numbered(_generate_test_readings(rng, rul_by_unit)),
        "test_truth": [
            {UNIT: u, "rul": rul} for u, rul in {**rul_by_unit, 2: None, 99: 5}.items()
        ],
        "live_feed": _generate_feed_messages(rng),
        **_generate_raw_lines(rng),
    }
    for table_name, rows in tables.items():
        write_table(data_dir, table_name, [rows[i] for i in rng.permutation(len(rows))])


def _generate_unit_history(rng, unit, cycles, failure_cycle) -> list[dict]:
    readings = []
    for cycle in map(int, cycles):
        wear = max(0, 120 - (failure_cycle - cycle)) / 120
        reading = {
            UNIT: unit,
            CYCLE: cycle,
            **dict.fromkeys(CHANNELS, 14.21),
            "w32": None,
        }
        reading["setting_1"] = round(rng.normal(0, 0.002), 4)
        reading["setting_2"] = rng.choice([0.0, -0.0])
        reading["p15"] = 22.36 if rng.random() < 0.1 else 22.37
        for i, sensor in enumerate(DEGRADING_SENSORS, start=1):
            reading[sensor] = round(
                600 * i + (-1) ** i * wear**i + rng.normal(0, 0.08), 3
            )
        if rng.random() < 0.15:
            reading[rng.choice(VARYING_CHANNELS)] = [None, np.nan, np.inf, -np.inf][
                rng.integers(4)
            ]
        readings.append(reading)
    return readings


def _with_dirty_rows(rng, readings: list[dict]) -> list[dict]:
    def sample_rows() -> list[dict]:
        return [readings[i] for i in rng.integers(len(readings), size=6)]

    null_key_rows = [
        {**reading, key: None} for key in (UNIT, CYCLE) for reading in sample_rows()
    ]
    conflicting_rows = [{**reading, "t50": 1200.25} for reading in sample_rows()]
    unit_without_cycles = {**readings[0], UNIT: 404, CYCLE: None}
    return [
        *readings,
        *sample_rows(),
        *conflicting_rows,
        *null_key_rows,
        unit_without_cycles,
        {},
    ]


def _numbered(readings: list[dict]) -> list[dict]:
    return [{**reading, "row_id": 3 * i - 50} for i, reading in enumerate(readings)]


def _generate_train_readings(rng) -> list[dict]:
    readings = _generate_unit_history(
        rng, SKEWED_UNIT, rng.integers(1, 40, size=400), 39
    )
    for unit in UNITS:
        lifetime = int(rng.integers(100, 230))
        readings += _generate_unit_history(
            rng, unit, range(1 + unit % 2, lifetime + 1, 2), lifetime
        )
    return _with_dirty_rows(rng, readings) + _generate_unit_history(
        rng, 50, range(1, 4), 3
    )


def _generate_train_updates(rng) -> list[dict]:
    new_unit_rows = _generate_unit_history(rng, 77, range(1, 30), 29)
    new_cycle_rows = _generate_unit_history(rng, 24, range(240, 250), 249)
    corrections = _generate_unit_history(
        rng, SKEWED_UNIT, rng.integers(30, 40, size=30), 39
    )
    return _with_dirty_rows(rng, new_unit_rows + new_cycle_rows + corrections)


def _generate_test_readings(rng, rul_by_unit: dict) -> list[dict]:
    readings = []
    for step in range(1, 300):
        cycle = step * 10_007
        readings += _generate_unit_history(
            rng, SKEWED_UNIT, [cycle], cycle + 25 + step % 20
        )
    for unit in UNITS:
        age = int(rng.integers(40, 90))
        sensor_faults = {5: {"t24": None}, 10: {"t50": 1200.5}, 31: {"farb": 15.0}}.get(
            unit, {}
        )
        history = _generate_unit_history(
            rng, unit, range(1, age + 1), age + rul_by_unit[unit]
        )
        readings += [{**reading, **sensor_faults} for reading in history]
    return _with_dirty_rows(rng, readings) + _generate_unit_history(rng, 50, [1], 200)


def _generate_feed_messages(rng) -> list[dict]:
    delays = [timedelta(hours=h) for h in (0, 0.5, 1, 1, 3, 24, 24.000001, 30)]
    messages = []
    for unit in (*UNITS, SKEWED_UNIT):
        n, received_at = (
            (500, FEED_START)
            if unit == SKEWED_UNIT
            else (30, FEED_START + rng.choice(delays))
        )
        cycles = np.arange(60, 60 + n) - rng.choice([0, 1, 25], n, p=[0.8, 0.1, 0.1])
        for reading in _generate_unit_history(
            rng, unit, cycles, 75 + n + unit % 3 * 20
        ):
            received_at += (
                timedelta(minutes=10) if unit == SKEWED_UNIT else rng.choice(delays)
            )
            measured_at = (
                None if rng.random() < 0.05 else received_at - rng.choice(delays)
            )
            messages.append(
                {**reading, "received_at": received_at, "measured_at": measured_at}
            )
    feed_end = max(message["received_at"] for message in messages) + timedelta(hours=25)
    messages = [
        {"received_at": feed_end, **message}
        for message in _with_dirty_rows(rng, messages)
    ]
    for message, message_id in zip(messages, rng.permutation(len(messages))):
        message["message_id"] = message_id
    return messages + messages[::20]


def _generate_raw_lines(rng) -> dict[str, list[dict]]:
    def generate_lines(
        n_units: int, n_cycles: int, rul_step: int, **overrides
    ) -> list[str]:
        readings = [
            {**reading, **overrides}
            for unit in range(1, n_units + 1)
            for reading in _generate_unit_history(
                rng, unit, range(1, n_cycles + 1), n_cycles + rul_step * unit
            )
        ]
        delimiters = [" ", "  ", "\t"]
        return [
            rng.choice(delimiters).join(str(r[c]) for c in READING_COLUMNS)
            for r in readings
        ]

    files = {
        "train_lines": {
            "large": [*generate_lines(3, 140, 0), *EDGE_CASE_LINES],
            "a/b=%20 é": generate_lines(2, 60, 0, t24="ERR"),
            "007": generate_lines(1, 3, 0),
            "": generate_lines(1, 50, 0),
            "all rejected": ["note"],
        },
        "test_lines": {
            "large": [*EDGE_CASE_LINES, *generate_lines(90, 3, 1)],
            "a/b=%20 é": generate_lines(3, 9, 9),
            "007": generate_lines(2, 4, 5),
            "": generate_lines(2, 5, 0),
        },
        "rul_lines": {
            "large": [
                "",
                " 1 ",
                "2.0",
                "n/a",
                "\t",
                "004\r",
                "5 5",
                *map(str, range(6, 200)),
            ],
            "a/b=%20 é": ["9", "18", "27"],
            "007": ["5", "10"],
            "": ["3", "3"],
            "only truth": [" "],
        },
    }
    return {
        table_name: [
            {"dataset": dataset, "line_no": line_no, "line_text": text}
            for dataset, lines in datasets.items()
            for line_no, text in enumerate(lines, start=1)
        ]
        for table_name, datasets in files.items()
    }

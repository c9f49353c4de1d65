"""Test dataset builders. All rows and API responses are synthetic, including malformed ones."""

from __future__ import annotations

import json
import random
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from plantlake.schemas import (
    ALERT_TARGETS,
    API_ONLY_TABLES,
    PAYLOADS,
    RAW_TABLES,
    TECHNICIAN_ROSTER,
    RawTable,
)

TABLES = RAW_TABLES | {
    table.name: table for table in (PAYLOADS, ALERT_TARGETS, TECHNICIAN_ROSTER)
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us"),
}


def _to_arrow_table(types: dict[str, str], rows: Iterable[dict]) -> pa.Table:
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in types.items()})
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, table: str, rows: Iterable[dict | tuple]) -> DataFrame:
    """Build a DataFrame for a known table name or a column list. Omitted values are null."""
    table_def = TABLES.get(table) or RawTable("rows", table)
    dicts = (
        row if isinstance(row, dict) else dict(zip(table_def.columns, row))
        for row in rows
    )
    return spark.createDataFrame(_to_arrow_table(table_def.types, dicts), table_def.ddl)


def add_file(data_dir: Path | str, table: str, rows: Iterable[dict]) -> None:
    """Append a Parquet part file to a table. Omitted values are null."""
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    filename = f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    pq.write_table(_to_arrow_table(TABLES[table].types, rows), table_dir / filename)


def get_file_mtimes(data_dir: Path | str) -> dict[Path, int]:
    """Return each data file's modification time, for asserting that no file was rewritten."""
    return {file: file.stat().st_mtime_ns for file in Path(data_dir).rglob("part-*")}


def write_delivery(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write an input dataset and return its path. Unspecified tables are written empty."""
    for name in TABLES:
        if name not in API_ONLY_TABLES:
            add_file(data_dir, name, tables.get(name, ()))
    return str(data_dir)


def body(**tables: object) -> str:
    return json.dumps({"tables": tables}, default=str)


def responses(runs: dict[datetime, list[str | None]]) -> list[dict]:
    bodies = [(run_at, text) for run_at, texts in runs.items() for text in texts]
    return [
        dict(payload_id=i, run_at=run_at, body=text)
        for i, (run_at, text) in enumerate(bodies)
    ]


def make_reading(
    reading_id: int | None, event_time: object, **overrides: object
) -> dict:
    defaults = dict(
        sensor_id=1, machine_id=1, value=1.0, quality_score=95, is_anomaly=False
    )
    return dict(defaults, reading_id=reading_id, timestamp=str(event_time), **overrides)


EDGE_CASE_STRINGS = [
    "",
    " x ",
    'say "hi"',
    "a,b;c",
    "two\nlines",
    "cr\r\nlf",
    "back\\",
    "Ü",
    "😀",
    "～",
]

# Candidate values for columns where a job depends on the exact spelling or magnitude.
COLUMN_VALUE_CHOICES = {
    "quality_score": [0, 90, 100, 255, 2**31],
    "min_threshold": [8.5, 9.0, 13.0],
    "max_threshold": [7.0, 11.0, 11.5],
    "alert_type": ["quality_threshold", "machine_offline", "Offline", "quality", ""],
    "severity": ["high", "critical", "HIGH", "low"],
    "resolved_by": ["unknown", "", "crew"],
    "result": ["pass", "PASS", "pass ", "fail", ""],
    "maintenance_type": ["corrective", "corrective", "Corrective", "preventive"],
    "performed_by": [
        "Tech 1",
        "007",
        "-2 and 3",
        "crew",
        "٣",
        "9" * 25,
        "0" * 30 + "4",
    ],
    "role_type": ["technician", "inspector"],
    "start_time": [
        "00:00",
        "06:00",
        "06:00",
        "09:55",
        "22:00",
        "23:59",
        "6:00",
        "24:00",
        "",
        "😀",
    ],
    "end_time": [
        "00:00",
        "06:00",
        "06:00",
        "10:00",
        "17:05",
        "17:05",
        "22:00",
        "09:60",
        "x",
        " ",
    ],
    "units_produced": [-5, 0, 100, 100, 400],
    "quantity_ordered": [0, 100, 1000, 10**6],
    "downtime_minutes": [0, 30, 480, 900],
    "sample_size": [-1, 0, 2, 20, 200],
}

EDGE_CASE_TARGETS = [
    (1, "high", 15, 240),
    (2, " HIGH", 30, 5),
    (3, "critical", None, 60),
    (4, None, 1, 1),
    (None, "low", 240, 1440),
]

INVALID_TIMESTAMPS = [
    "",
    "n/a",
    "2025",
    "2025-01-03",
    "2025-02-30 10:00:00",
    "2025-01-03 24:00:00",
    "2025-01-03 10:00:60",
    "2025-1-3 10:00:00",
    " 2025-01-03 10:00:00",
    "2025-01-03 10:00:00\n",
    "2025-01-03 10:00:00.1234567",
    "2025-01-03 10:00:00+01:00",
    "0000-01-03 10:00:00",
]


class EdgeCasePlantGenerator:
    """Generate random low-cardinality data with frequent ties, boundary values and conflicts.

    The data includes nulls in any column, duplicate rows, duplicate ids with conflicting values
    and orphaned foreign keys. Every foreign key is skewed towards id 1.
    """

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def tables(self) -> dict[str, list[dict]]:
        sizes = dict(
            sensor_readings=2500, alerts=500, production_output=400, quality_checks=200
        )
        sizes |= dict(maintenance_logs=120, production_orders=14)
        exported = [name for name in RAW_TABLES if name not in API_ONLY_TABLES]
        tables = {name: self.rows(name, sizes.get(name, 7)) for name in exported}
        tables["api_payloads"] = self.payloads()
        targets = [
            dict(zip(ALERT_TARGETS.columns, target)) for target in EDGE_CASE_TARGETS
        ]
        roster = self.rows(TECHNICIAN_ROSTER.name, 60)
        return tables | dict(alert_targets=targets, technician_roster=roster)

    def rows(self, table: str, count: int) -> list[dict]:
        rows, types = [], TABLES[table].types
        for row_id in range(1, count + 1):
            for _ in range(2 if self.random.random() < 0.15 else 1):
                row = {name: self.value(name, dtype) for name, dtype in types.items()}
                row[TABLES[table].id_column] = row_id
                if table == "alerts":
                    row["resolved_at"] = row["triggered_at"] + self.handling_time()
                row = {
                    name: None if self.random.random() < 0.06 else v
                    for name, v in row.items()
                }
                rows += [row] * self.random.choice([1] * 8 + [2, 3])
        self.random.shuffle(rows)
        return rows

    def payloads(self) -> list[dict]:
        def make_body(*exclude: str) -> str:
            return body(
                **{
                    name: self.rows(name, 6)
                    for name in RAW_TABLES
                    if name not in exclude
                }
            )

        payload = make_body()
        mistyped = [
            {
                "reading_id": 7,
                "value": "overrange",
                "is_anomaly": 1,
                "unit": 5,
                "extra": {"a": []},
            },
            {"reading_id": "8", "sensor_id": 1.5, "machine_id": True, "value": 3},
            {"reading_id": 2**63, "Value": 1.0, "quality_score": [1]},
            {},
            *(None, 7, "text", []),
        ]
        unknown = {
            "Alerts": [{"a": 1}],
            "../up": [{}],
            "_x y": [{"b": None}],
            "nothing": [1, 2],
        }
        invalid = [
            None,
            "",
            "upstream down",
            "[]",
            '{"tables": []}',
            '{"error": "busy"}',
        ]
        invalid += [
            payload[:-9],
            payload + " trailing",
            payload + payload,
            f"[{payload}]",
        ]
        return responses(
            {
                datetime(2025, 4, 5, 0, 0, 6): [
                    make_body("operators", "defects"),
                    payload[:-1],
                    body(defects=[]),
                ],
                datetime(2025, 4, 2, 0, 0, 7): [
                    payload,
                    payload,
                    body(sensor_readings=mistyped),
                ],
                datetime(2025, 4, 3): [
                    *invalid,
                    body(alerts=[], sensors=None, shifts={"a": 1}),
                ],
                datetime(2025, 4, 4, 0, 0, 9): [
                    json.dumps(json.loads(payload), indent=2, ensure_ascii=False),
                    body(
                        machines=self.rows("machines", 9),
                        defects=self.rows("defects", 9),
                    ),
                    body(**unknown),
                ],
            }
        )

    def moment(self) -> datetime:
        choice = self.random.choice
        if self.random.random() < 0.04:
            boundary = choice(
                [datetime(2000, 1, 1), datetime(2020, 1, 1), datetime(2031, 1, 1)]
            )
            return boundary + choice([-1, 0, 120_000_000]) * timedelta(microseconds=1)
        day = datetime(2025, 1, 1) + timedelta(
            days=choice([-2, 0, 0, 1, 2, 4, 7, 8, 59, 66, 90])
        )
        minutes = 5 * self.random.randint(-14, 14) + choice([0, 0, 0, 360, 600, 1020])
        return day + timedelta(
            minutes=minutes, microseconds=choice([0] * 6 + [1, 500_000])
        )

    def handling_time(self) -> timedelta:
        return timedelta(
            seconds=self.random.choice([-60, 0, 0.7, 300, 600, 3600, 86400, 200_000])
        )

    def time_text(self) -> str:
        if self.random.random() < 0.05:
            return self.random.choice(INVALID_TIMESTAMPS)
        return self.moment().isoformat(self.random.choice(" T")) + self.random.choice(
            ["", "", "Z"]
        )

    def value(self, column: str, dtype: str) -> object:
        choice = self.random.choice
        randint = self.random.randint
        if column in COLUMN_VALUE_CHOICES:
            return choice(COLUMN_VALUE_CHOICES[column])
        if column == "timestamp":
            return self.time_text()
        if column == "value":
            return choice([-9999.0, 80.0] + [randint(16, 24) / 2 for _ in range(60)])
        if column.endswith("_id"):
            return choice([1, 1, 1, 2, 3, 4, randint(5, 14), 2**40])
        return {
            "bigint": lambda: choice([0, 0, 1, 5, 20]),
            "double": lambda: choice([0.0, -2.5, 1.25, 97.5, 120.0]),
            "string": lambda: choice(EDGE_CASE_STRINGS),
            "boolean": lambda: self.random.random() < 0.5,
            "date": self.day,
            "timestamp": self.moment,
        }[dtype]()

    def day(self) -> date:
        return self.moment().date()

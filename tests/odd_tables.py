"""Small synthetic test tables with edge cases and deliberately corrupt values.

Values are sampled from short lists to produce many ties, duplicates and conflicts. Each key column has one hot key.
"""

import json
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cardsift import schema
from cardsift.functions.clock import DAY, EXPORT_ORIGIN, HOUR

JUNE_START_SECONDS = 182 * DAY

AMOUNTS = [
    "5",
    "5.00",
    "0.5",
    "10",
    "10.004",
    "10.005",
    "99.995",
    "100",
    "1000",
    "1000.005",
    "2500.5",
    "-3.335",
    "0",
]
EDGE_CASE_AMOUNTS = [
    None,
    "",
    " ",
    " 12 ",
    ".5",
    "5.",
    "1e3",
    "+5",
    "-0",
    "-0.001",
    "1250e-2",
    "1d",
    "7f",
    "0x10",
    "1,000",
    "nan",
    "NA",
    "inf",
    "-Infinity",
    " +INF",
    "9999999999.994",
    "9999999999.995",
    "-3.2e14",
    "5\n",
    "\t5",
    "٥",
]
EDGE_CASE_STRINGS = [
    None,
    "",
    "NA",
    "unknown",
    "Unknown",
    " a",
    "A",
    "é" * 10,
    "𝔸" * 10,
    'x,"y"',
    "\\",
    "z" * 11,
    "z" * 101,
]
BOUNDARY_SECONDS = [
    0,
    1,
    599,
    600,
    1200,
    1801,
    HOUR,
    HOUR + 1,
    DAY,
    DAY + 1,
    31 * DAY - 1,
    31 * DAY,
    212 * DAY - 1,
]
EDGE_CASE_SECONDS = [None, -1, -600, -601, 212 * DAY, 1_520_000_000, 10**12, -(10**12)]


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> Path:
    """Write all seven tables to ``data_dir`` as Parquet files."""
    generator = _TableGenerator(Random(seed))
    for name in (
        "raw_transactions",
        "raw_identity",
        "fact_transactions",
        "transaction_feed",
        "payment_messages",
    ):
        pq.write_table(getattr(generator, name)(), data_dir / f"{name}.parquet")
    for name, table in zip(
        ("source_files", "source_lines"), generator.delivered_files()
    ):
        pq.write_table(table, data_dir / f"{name}.parquet")
    return data_dir


class _TableGenerator:
    def __init__(self, rng: Random):
        self.random = rng

    def mostly(self, common_values, edge_cases, edge_case_rate=0.1):
        return self.random.choice(
            edge_cases if self.random.random() < edge_case_rate else common_values
        )

    def payment(self, time_offsets=BOUNDARY_SECONDS) -> dict:
        return {
            "transactionid": self.mostly(range(150), [7], 0.2),
            "isfraud": self.mostly([0], [1], 0.3),
            "transactiondt": self.mostly(
                [*time_offsets, *[40 * DAY] * 6, self.random.randrange(212 * DAY)],
                EDGE_CASE_SECONDS,
            ),
            "transactionamt": self.mostly(AMOUNTS, EDGE_CASE_AMOUNTS, 0.2),
            "card1": self.mostly([None, *range(60)], [3], 0.4),
            **{
                name: self.mostly(["a", "a", "b", "credit"], EDGE_CASE_STRINGS)
                for name in schema.CATEGORIES
            },
        }

    def arrival(self) -> datetime:
        offset = timedelta(
            days=self.random.choice([-1, 0, 0, 1, 3]),
            hours=self.random.choice([0, 1, 23]),
        )
        return (
            datetime(2018, 6, 1, tzinfo=UTC)
            + offset
            + timedelta(microseconds=self.random.choice([0, 0, 1]))
        )

    def raw_transactions(self) -> pa.Table:
        edge_case_numbers = [None, float("nan"), float("inf"), -0.0, 1e9]
        rows = [
            self.payment()
            | {
                name: self.mostly([0.0, 0.25, 1.0, 7.0], edge_case_numbers, 0.3)
                for name in schema.NUMERIC_FEATURES
            }
            | {"v1": None, "v2": 0.1, "v3": self.random.random()}
            | {
                name: self.mostly("TF", EDGE_CASE_STRINGS, 0.4)
                for name in schema.MATCH_COLUMNS
            }
            for _ in range(700)
        ]
        table = pa.Table.from_pylist(rows + rows[:50] + rows[:1] * 100)
        return table.set_column(1, "isfraud", table["isfraud"].cast(pa.int16()))

    def raw_identity(self) -> pa.Table:
        rows = [
            {
                "transactionid": self.random.randrange(120, 170),
                "id_02": self.random.choice([None, *range(200)]),
                "devicetype": self.mostly(
                    ["mobile", "desktop"], EDGE_CASE_STRINGS, 0.3
                ),
                "deviceinfo": self.random.choice([*EDGE_CASE_STRINGS, "￿"]),
            }
            for _ in range(40)
        ]
        tied_rows = [row | {"transactionid": 7, "id_02": None} for row in rows]
        return pa.Table.from_pylist(rows + rows[:5] + tied_rows)

    def fact_transactions(self) -> pa.Table:
        amounts = [
            None,
            *map(
                Decimal,
                [
                    "0",
                    "0.01",
                    "0.02",
                    "-7.5",
                    "8",
                    "25",
                    "1000",
                    "1000.01",
                    "9999999999.99",
                ],
            ),
        ]
        rows_by_key = {}
        for _ in range(700):
            row = self.payment(
                [*BOUNDARY_SECONDS, JUNE_START_SECONDS, 0.5, 31 * DAY - 0.000001]
            )
            seconds = (
                row["transactiondt"] if abs(row["transactiondt"] or 0) < 10**10 else 0
            )
            row["transactiondt"] = EXPORT_ORIGIN + timedelta(seconds=seconds or 0)
            row["transactionamt"] = self.mostly(
                [Decimal(self.random.randrange(9000)) / 100], amounts, 0.25
            )
            rows_by_key[row["transactionid"], row["transactiondt"]] = row
        pre_epoch_time = datetime(1969, 12, 31, 23, tzinfo=UTC)
        pre_epoch_fraud = row | {
            "transactiondt": pre_epoch_time,
            "isfraud": 1,
            "transactionamt": None,
        }
        return pa.Table.from_pylist(
            [*rows_by_key.values(), pre_epoch_fraud],
            to_arrow_schema(schema.FACT_SCHEMA),
        )

    def feed_record(self) -> dict:
        record = self.payment(
            [
                JUNE_START_SECONDS + offset
                for offset in (0, 0, 599, 600, 1799, 1800, -DAY, DAY, -HOUR, 3 * DAY)
            ]
        )
        return record | self.mostly([{}], [{"transactionid": None}, {"isfraud": None}])

    def transaction_feed(self) -> pa.Table:
        rows = [self.feed_record() for _ in range(900)]
        feed_rows = [
            row | {"record_id": n, "received_at": self.arrival()}
            for n, row in enumerate(rows + rows[:200])
        ]
        return pa.Table.from_pylist(feed_rows, to_arrow_schema(schema.FEED_SCHEMA))

    def payment_messages(self) -> pa.Table:
        overrides = [
            {"TransactionID": "5"},
            {"TransactionID": 5.0},
            {"TransactionID": 2**63},
            {"isFraud": 40_000},
            {"isFraud": True},
            {"TransactionDT": [1]},
            {"TransactionAmt": 1.005},
            {"TransactionAmt": 1e20},
            {"TransactionAmt": 12},
            {"terminal": {"ProductCD": "x" * 50}},
            {"productcd": "x" * 50},
        ]
        templates = [
            " %s\n",
            "[%s]",
            "%s}",
            "%s{}",
            "%s,{}]",
            "%s trailing",
            "%.40s",
            "%.0s",
            "null%.0s",
        ]
        rows = []
        for n in range(300):
            record = self.feed_record()
            fields = {
                name: record[name.lower()]
                for name in schema.CORE_HEADERS
                if self.random.random() > 0.03
            }
            text = json.dumps(
                fields | self.mostly([{}], overrides, 0.3),
                indent=self.random.choice([None, 1]),
            )
            payload = self.mostly(
                [self.mostly(["%s"], templates, 0.2) % text], [None], 0.02
            )
            rows.append(
                {"message_id": n, "received_at": self.arrival(), "payload": payload}
            )
        return pa.Table.from_pylist(rows, to_arrow_schema(schema.MESSAGE_SCHEMA))

    def csv_line(self, values: list) -> str:
        texts = [
            "" if value is None else str(value).replace("\n", "") for value in values
        ]
        quote_all = self.random.random() < 0.2
        fields = (
            (
                '"' + text.replace('"', '""') + '"'
                if quote_all or set(text) & set(',"')
                else text
            )
            for text in texts
        )
        return self.mostly(["%s"], ["%s,", '%s"', '"a"b,%s', "%.25s"], 0.04) % ",".join(
            fields
        )

    def delivered_files(self) -> tuple[pa.Table, pa.Table]:
        core = list(schema.CORE_HEADERS)
        header_variants = [
            core[::-1],
            [*core, "card4", "memo"],
            core[:3] + core[-1:],
            core[1:],
            ["memo"],
            schema.CORE_COLUMNS,
        ]
        overrides = [
            {"transactionid": "7.9"},
            {"transactionid": " -1e2 "},
            {"transactionid": "x"},
            {"isfraud": "1.0"},
            {"isfraud": 40_000},
            {"isfraud": None},
            {"transactiondt": "0.1234567"},
            {"transactiondt": "2018-01-01"},
        ]
        lines = []
        for file_id in range(1, 70):
            header = self.mostly([core], header_variants, 0.5)
            records = [
                self.payment() | self.mostly([{}], overrides)
                for _ in range(self.random.randrange(8))
            ]
            csv_rows = [
                header,
                *([record.get(name.lower()) for name in header] for record in records),
            ]
            for index, text in enumerate(
                [self.random.choice([None, "", "  "]), *map(self.csv_line, csv_rows)]
            ):
                lines.append(
                    {"file_id": file_id, "line_no": 1 + 3000 * index, "line_text": text}
                )
        files = [
            {
                "file_id": n,
                "file_name": f"branch/{n}.csv",
                "received_at": self.arrival(),
            }
            for n in range(68)
        ]
        return (
            pa.Table.from_pylist(files, to_arrow_schema(schema.FILES_SCHEMA)),
            pa.Table.from_pylist(lines, to_arrow_schema(schema.LINES_SCHEMA)),
        )

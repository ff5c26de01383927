"""Generate small raw tables of edge cases: nulls, duplicates, ties, extremes, blank strings and malformed values.

All data is synthetic, including anything that resembles personal data, model replies or tracebacks.
Only row numbers and ingestion times are always populated. Values are low-cardinality, so keys collide often.
"""

from __future__ import annotations

import random
from collections.abc import Callable
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerlake.sources.tables import SCHEMAS

EDGE_CASE_STRINGS = [
    "",
    " ",
    "\t\n",
    "NULL",
    "UNKNOWN",
    'a "b", c\\',
    "line\r\nbreak",
    "é",
    "😀",
    "￮",
    " ",
    "#",
]
EDGE_CASE_STRINGS += [
    "\x00",
    '""',
    "\x0b7000000001\x0c",
    "1" + ",000" * 3000,
    "{" * 2000,
]
MERCHANT_IDS = ["M1", "M1", "M1", "M2", "M3", "M4", "m1", "M9", "TEST", "TEST_1", " M1"]
CUSTOMER_IDS = ["C0000001"] * 6 + [f"C{i:07d}" for i in range(2, 30)] + ["c0000001"]
NODE_TABLES = [
    "core.raw_payments",
    "CORE.RAW_PAYMENTS",
    "core.rpt_revenue",
    "a.raw_people",
    "a.rawxpeople",
]
NODE_TABLES += [f"a.int_{i}" for i in range(8)]
NODE_COLUMNS = ["merchant_id", "gmv", "email", "PHONE"]

STRING_VALUES_BY_COLUMN = {
    "merchant_id": MERCHANT_IDS,
    "outlet_id": MERCHANT_IDS,
    "customer_id": CUSTOMER_IDS,
    "user_id": CUSTOMER_IDS,
    "transaction_id": ["T0"] * 30 + [f"T{i}" for i in range(300)] + ["t0", "T0 "],
    "status": ["COMPLETED"] * 4
    + ["completed", "FAILED", "Failed", "failed", "PENDING", "REFUNDED", "COMPLETED "],
    "order_status": ["DELIVERED", "CANCELLED", "cancelled"],
    "payment_method": ["UPI", "upi", "CREDIT_CARD", "DEBIT_CARD", "WALLET"],
    "currency": ["INR", "INR", " INR", "inr", "USD", "GBP"],
    "payment_gateway": ["G1", "G2"],
    "gateway": ["G1", "G2"],
    "category": ["Dining", "dining", " Healthcare ", "Gadgets"],
    "city": ["Velmora", "VELMORA", "Oshkala"],
    "account_tier": ["GOLD", "gold", "BASIC"],
    "partner_ids": ["P1", "P2", "P3", "P4"],
    "merchant_name": [
        "Brixolo",
        " brixolo Inc",
        "KAVUNDI ",
        "Melvaro Tavrino",
        "The Quessel",
        "Corner Shop",
    ],
    "amount": [
        "10",
        "10.5",
        " 250.75 ",
        "0",
        "-0",
        "600000",
        "1000000.01",
        "9999999999999999.99",
        "007",
    ],
    "transaction_date": [
        "2024-03-01",
        "2024-03-02",
        " 2024-03-03 ",
        "2024-02-29",
        "2023-02-29",
        "2024/03/04",
    ]
    + ["2099-01-01", "2024-3-5", "2024-03-06\n", "1500-01-01", "2024-03-07 10:00"],
    "transaction_timestamp": [
        "2024-01-01 10:00:00",
        "2024/03/10 02:30",
        "2024/02/30 10:00",
        "2024/01/01 25:00",
    ]
    + [
        "05-01-2024",
        "31-02-2024",
        "01-01-2099",
        "2099-01-01",
        "2024-01-01",
        "#VALUE",
        "2024/1/1 1:00",
    ],
    "transaction_type": ["PURCHASE", "SUCCESS", "REFUND", "CHARGEBACK", "refund"],
    "full_name": ["Ada Example", "Ada Example ", "ada example"],
    "email": [
        "ada@example.com",
        " ada@example.com",
        "a@b@example.org",
        "ada@",
        "no-at-sign",
    ],
    "phone": ["+917000000001", "70000 00002", "12"],
    "pan_number": ["AAAAA0000A", "aaaaa0000a", "AA-00"],
    "aadhaar_number": ["0000 0000 0001", "000000000002"],
    "account_number": ["000000000003", "000000004"],
    "card_number": ["0000-0000-0000-0005", "0000000000000006"],
    "employment_type": ["FULL_TIME", "CONTRACT", "contract"],
    "review_cycle": ["2023-H1", "2023-H2"],
    "span_kind": ["LLM", "LLM", "TOOL", "llm"],
    "verdict": ["FRAUD", "LEGITIMATE", "INVESTIGATE", "fraud"],
    "reply": [
        '{"decision": "FRAUD", "reason": "caf\\u00e9 \\"x\\"", "confidence": 0.7}',
        '```json\n{"decision": "fraud", "confidence": 1, "more": {"decision": "LEGITIMATE"}}\n```',
        'Well. {"decision": "LEGITIMATE", "reason": 5, "confidence": "0.9"} Done.',
        '{"decision": "FRAUD", "confidence": 9.5e-1}',
        '{"decision": ["FRAUD"], "reason": null}',
        '{"decision": "FRAUD"} or {"decision": "LEGITIMATE"}',
        "{'decision': 'FRAUD'}",
        '{"decision": "FRAUD", "reason',
        '{"d\\u0065cision": "FRAUD", "confidence": 0.69999999999999999999}',
        '{"decision": "FRAUD", "other": [1 2]}',
        "} {",
        "{}",
        "😀" * 120,
    ],
    "run_status": ["SUCCESS", "success", "FAILED"],
    "error_text": [
        'Traceback (most recent call last):\n  File "a.py", line 1\n    load(x)\n    ^^^^\nKeyError: column null',
        'Traceback:\r\n  File "b.py", line 9\r\n\tload(x)\r\n\r\nKeyError: column null\r\n',
        "TimeoutError: deadline; NULL, empty",
        "x\n~~~\n" + "😀" * 90,
        "step()\nError: denied\n^^^",
    ],
    "source_table": NODE_TABLES,
    "target_table": NODE_TABLES,
    "source_column": NODE_COLUMNS,
    "target_column": NODE_COLUMNS,
    "transformation": ["direct", "sha256", "sha256", "SHA256"],
}
BAD_AMOUNTS = [
    None,
    "",
    " ",
    "-5",
    "1,234.50",
    "1,23,456",
    "1e3",
    "1.005",
    "\t7",
    "8\n",
    "12345678901234567",
]

DATES = [
    date(2024, 1, 1),
    date(2024, 1, 15),
    date(2024, 1, 16),
    date(2024, 2, 29),
    date(2023, 12, 31),
]
DATES += (
    [date(2099, 1, 1)]
    + [date(2024, 3, day) for day in (1, 2, 7, 8, 17, 18, 31)]
    + [date(2024, 4, 1)]
)
DATES += [date.min, date(1582, 10, 10), date.max]
ANCHOR_TIMES = [
    datetime(2023, 10, 1),
    datetime(2024, 2, 1),
    datetime(2024, 3, 1),
    datetime(2024, 3, 2),
]
ANCHOR_TIMES += [
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 30, 12),
    datetime(2024, 3, 31, 12),
]
ANCHOR_TIMES += [datetime(1970, 1, 1)]
OFFSETS = [
    timedelta(seconds=seconds)
    for seconds in (0, 0, -1e-6, 1e-6, -300, 59, 600, 600.000001, 1200, 6600)
]
MONEY_VALUES = (
    "0 0.01 -0.01 -250 0.25 100 101 101.01 200 1000 5000 50000 100000 100000.01".split()
)
VALUES_BY_TYPE = {
    DateType: DATES,
    TimestampNTZType: [
        anchor + offset for anchor in ANCHOR_TIMES for offset in OFFSETS
    ],
    DecimalType: [
        Decimal(amount)
        for amount in MONEY_VALUES * 4 + ["9999999999999999.99", "-9999999999999999.99"]
    ],
    DoubleType: [0.0, -0.0, 1.5, 4.25, 5.0, float("nan"), float("inf"), float("-inf")],
    IntegerType: [0, 1, 2, 3, 4, 5, -1, 2**31 - 1],
    LongType: [0, 1, 900, 998, 999, 1000, 1100, -1000, 2**63 - 1],
    BooleanType: [True, True, False],
}


class TableGenerator:
    """Generate random test tables deterministically from a seed."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def value(
        self, column_name: str, data_type: DataType, nullable: bool = True
    ) -> object:
        if nullable and self.random.random() < 0.1:
            return None
        if isinstance(data_type, ArrayType):
            return [
                self.value(column_name, data_type.elementType)
                for _ in range(self.random.randrange(5))
            ]
        if isinstance(data_type, StructType):
            return {
                field.name: self.value(field.name, field.dataType)
                for field in data_type
            }
        if isinstance(data_type, StringType):
            return self.random.choice(
                EDGE_CASE_STRINGS
                if self.random.random() < 0.1
                else STRING_VALUES_BY_COLUMN.get(column_name, ["A", "B"])
            )
        return self.random.choice(VALUES_BY_TYPE[type(data_type)])

    def rows(
        self,
        table: str,
        count: int,
        get_overrides: Callable[[int], dict],
        non_null_columns: str = "",
        copies: int = 0,
    ) -> list[dict]:
        schema = StructType.fromDDL(SCHEMAS[table])
        records = [
            {
                field.name: self.value(
                    field.name,
                    field.dataType,
                    field.name not in non_null_columns.split(),
                )
                for field in schema
            }
            | get_overrides(row_index)
            for row_index in range(count)
        ]
        records += self.random.choices(records, k=copies)
        self.random.shuffle(records)
        return records

    def arrival(self, row_index: int) -> dict:
        """Return overrides for a raw transaction. Every tenth row is ingested on a day clean enough for partner feeds."""
        if row_index % 10:
            return {"ingest_seq": row_index}
        clean_fields = {
            "transaction_id": f"T{max(row_index, 10)}",
            "merchant_id": self.random.choice(MERCHANT_IDS),
        }
        return {
            "ingest_seq": row_index,
            "ingestion_timestamp": datetime(2024, 2, 10),
            **clean_fields,
        }

    def line(self, row_index: int) -> dict:
        """Return overrides for a CSV line.

        Two days have high error rates, one has no files, and the rest are near the halt threshold.
        """
        day = self.random.choice([24, 25, 26, 28, 29, 30])
        sender = self.random.choice(["s1", "S1", "s2"])
        file_name = self.random.choice(
            ["am.csv", "PM.CSV", "extra.csv", "other.csv"][: 1 + day % 4]
        )
        metadata = {
            "line_id": row_index,
            "sender": sender,
            "source_file": f"{sender}/{day}/{file_name}",
        }
        metadata["landed_at"] = datetime(
            2024, 3, day, self.random.choice([0, 23]), 59, 59, 999_999
        )
        if self.random.random() < (0.5 if day in (25, 29) else 0.02):
            return {**metadata, "amount": self.random.choice(BAD_AMOUNTS)}
        return {
            **metadata,
            **{
                column_name: self.random.choice(STRING_VALUES_BY_COLUMN[column_name])
                for column_name in ("transaction_id", "amount")
            },
        }

    def tables(self) -> dict[str, list[dict]]:
        merchant_ids = ["M1", "M2", "M3", "M4", "M5", "m1", "TEST", ""]
        customer_ids = sorted(set(CUSTOMER_IDS))[:-4]

        def sample_nullable_id(upper_bound: int) -> int | None:
            return self.random.choice([None, *range(upper_bound)])

        return {
            "raw_transactions": self.rows(
                "raw_transactions", 900, self.arrival, "ingestion_timestamp"
            ),
            "csv_transactions": self.rows("csv_transactions", 600, self.line),
            "ledger_entries": self.rows(
                "ledger_entries", 400, lambda n: {"entry_no": n}, copies=30
            ),
            "settlements": self.rows(
                "settlements",
                700,
                lambda n: {"settlement_no": n},
                "gateway settlement_date",
                30,
            ),
            "merchants": self.rows(
                "merchants",
                len(merchant_ids),
                lambda n: {"merchant_id": merchant_ids[n]},
            ),
            "customers": self.rows(
                "customers",
                len(customer_ids),
                lambda n: {"customer_id": customer_ids[n]},
            ),
            "delivery_orders": self.rows(
                "delivery_orders",
                300,
                lambda n: {"change_no": n, "order_id": sample_nullable_id(150)},
                "loaded_at",
                30,
            ),
            "workforce": self.rows("workforce", 60, lambda n: {"emp_id": n}),
            "payroll": self.rows(
                "payroll",
                200,
                lambda n: {
                    "payroll_id": n // 3,
                    "emp_id": sample_nullable_id(70),
                    "loaded_at": ANCHOR_TIMES[n % 3] + self.random.choice(OFFSETS),
                },
                copies=20,
            ),
            "model_traces": self.rows(
                "model_traces", 400, lambda n: {"span_id": n}, "span_kind started_at"
            ),
            "job_runs": self.rows(
                "job_runs",
                400,
                lambda n: {"run_id": n},
                "job_name run_status started_at",
            ),
            "lineage_edges": self.rows(
                "lineage_edges", 200, lambda n: {}, "target_table target_column", 10
            ),
        }


def write_tables(folder: Path, seed: int = 7, empty: bool = False) -> str:
    """Write all raw tables to ``folder`` as Parquet, with zero rows if ``empty`` is set."""
    tables = TableGenerator(seed).tables() | {
        "events": [{"event_id": 1}, {"event_id": 1}]
    }
    for name, records in tables.items():
        schema = to_arrow_schema(
            StructType.fromDDL(SCHEMAS.get(name, "event_id bigint, ts timestamp_ntz"))
        )
        pq.write_table(
            pa.Table.from_pylist([] if empty else records, schema),
            folder / f"{name}.parquet",
        )
    return str(folder)

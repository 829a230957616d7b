"""Builders for small test input tables. All IDs, amounts and CSV lines are synthetic."""

import hashlib
import random
from collections.abc import Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cardsift.schema import (
    AMOUNT_FIELDS,
    CODE_FIELDS,
    FIELDS,
    FLAG_FIELDS,
    INPUT_FIELDS,
    TABLE_SCHEMAS,
)
from cardsift.sources.dictionary import CATEGORICAL

# IDs that differ only in case, whitespace or Unicode form, resemble null sentinels, or sort differently in UTF-16.
EDGE_CASE_IDS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "nan",
    "-1",
    "é",
    "e\u0301",
    "\uff5e",
    "\U0001f600",
    'q"\\',
    "店" * 4000,
]


def sha256_hex(text: object) -> str:
    return hashlib.sha256(str(text).encode()).hexdigest()


def make_transaction(**fields) -> dict:
    """Build a valid domestic purchase, with `fields` overriding or extending the defaults."""
    defaults = {
        name: sha256_hex(name) for name in ("txkey", "chid", "cano", "mchno", "acqic")
    }
    defaults |= dict.fromkeys(
        (*CODE_FIELDS, *FLAG_FIELDS, "locdt", "loctm", "iterm", "label"), 0
    )
    return defaults | dict.fromkeys(AMOUNT_FIELDS, 100.0) | {"csmcu": 70} | fields


def make_csv_line(labelled: bool = True, **fields) -> str:
    row = make_transaction(**fields)
    return ",".join(
        "" if row[name] is None else str(row[name])
        for name in (FIELDS if labelled else INPUT_FIELDS)
    )


def add_file(input_dir: Path, table_name: str, rows: Sequence[dict]) -> None:
    """Append `rows` to a table in `input_dir` as a new Parquet part file."""
    table_dir = input_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name])
    )
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def write_inputs(input_dir: Path, **tables: Sequence[dict]) -> str:
    """Write all input tables to `input_dir` and return its path. Omitted tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        add_file(input_dir, table_name, tables.get(table_name, []))
    return str(input_dir)


def _make_edge_case_transaction(rng: random.Random, txn_number: int) -> dict:
    def maybe_null(value, probability=0.1):
        return None if rng.random() < probability else value

    def generate_id(namespace, cardinality):
        return (
            rng.choice(EDGE_CASE_IDS)
            if rng.random() < 0.2
            else sha256_hex((namespace, rng.randrange(cardinality)))
        )

    row = make_transaction(
        txkey=sha256_hex(txn_number) if rng.random() < 0.9 else generate_id("txkey", 5),
        locdt=rng.randrange(3, 30),
        loctm=rng.choice(
            [
                0,
                917,
                30000,
                120000,
                200000,
                235959,
                235960,
                240000,
                rng.randrange(240000),
            ]
        ),
        chid=maybe_null(generate_id("chid", 300)),
        cano=generate_id("cano", 150),
        mchno=maybe_null(generate_id("mchno", 6)),
        acqic=maybe_null(generate_id("acqic", 4)),
        iterm=maybe_null(3),
        label=int(rng.random() < 0.2),
        **{
            name: maybe_null(rng.choice([-1, 0, 0, 0, 1, 2, 5, 70, 126]))
            for name in CODE_FIELDS
        },
        **{name: rng.randrange(2) for name in FLAG_FIELDS},
        **{
            name: maybe_null(
                rng.choice(
                    [0.0, -0.0, -12.5, 1e6, 3e6, rng.randrange(20), rng.uniform(0, 2e6)]
                )
            )
            for name in AMOUNT_FIELDS
        },
    )
    if rng.random() < 1 / 3:
        row |= {
            "cano": "pooled",
            "chid": rng.choice(["company", "company", None]),
            "locdt": 9,
            "loctm": 120000,
        }
    return row


def make_edge_case_csv_lines() -> list[dict]:
    header = ",".join(FIELDS)
    numbers = [
        "5.0",
        "5.5",
        "-0",
        "007",
        "5.",
        ".5",
        "+5",
        " 5",
        "1e3",
        "٣",
        "NaN",
        "5\u2028",
        "",
    ]
    numbers += [
        "2147483647",
        "2147483648",
        "-2147483648.00",
        "1.0000000000000000000001",
        "9" * 30,
    ]
    labelled = [
        header,
        "",
        header,
        "txkey",
        " ",
        ",,,",
        "," * 22,
        "x" * 40_000,
        make_csv_line(),
        make_csv_line(),
    ]
    labelled += [
        make_csv_line() + ",",
        make_csv_line(labelled=False),
        make_csv_line(cano=None, mcc="junk"),
        make_csv_line(mchno='"A b '),
    ]
    labelled += [
        make_csv_line(**{name: number})
        for number in numbers
        for name in ("locdt", "mcc", "conam")
    ]
    labelled += [make_csv_line(label=label) for label in ("-1", "-1.0", "", "1.0")]
    files = {
        "training_00000.csv": labelled,
        "public 1+1%.csv": [
            ",".join(INPUT_FIELDS),
            make_csv_line(labelled=False),
            make_csv_line(),
        ],
        "Training.csv": [make_csv_line(), make_csv_line(labelled=False)],
    }
    lines = [
        {"file_name": name, "line_text": text}
        for name, texts in files.items()
        for text in texts
    ]
    return [line | {"line_id": 3 * i - 50} for i, line in enumerate(lines)]


def make_edge_case_tables(seed: int = 0, n_rows: int = 600) -> dict[str, list[dict]]:
    """Build shuffled tables with nulls, ties, duplicates and skew (a third of the rows share a card and timestamp)."""
    rng = random.Random(seed)

    def make_export(size: int, first_txn_number: int) -> list[dict]:
        rows = [
            _make_edge_case_transaction(rng, first_txn_number + i) for i in range(size)
        ]
        rows += rng.choices(rows, k=size // 20)
        return [
            row | {"row_ord": row_ord}
            for row, row_ord in zip(rows, rng.sample(range(-size, 3 * size), len(rows)))
        ]

    labelled = make_export(n_rows, 0)
    unlabelled = make_export(n_rows // 4, n_rows)
    midnight = datetime(2025, 5, 3, tzinfo=timezone.utc)
    timestamps = [
        midnight + timedelta(hours=6 * step, seconds=-offset)
        for step in range(9)
        for offset in (0, 1)
    ]
    feed = [
        _make_edge_case_transaction(
            rng, rng.randrange(n_rows * 9 // 10, n_rows * 3 // 2)
        )
        | {"delivery_id": delivery_id, "received_at": rng.choice(timestamps)}
        | ({"label": None} if rng.random() < 0.5 else {})
        for delivery_id in rng.sample(range(n_rows), n_rows // 2)
    ]
    feed += rng.choices(feed, k=len(feed) // 10)
    rng.shuffle(feed)
    entries = [
        (name, CATEGORICAL)
        for name in (
            *CODE_FIELDS[:-1],
            "ecfg",
            "mcc",
            "label",
            "row_ord",
            "cano",
            "gone",
        )
    ]
    entries += [
        ("mcc", None),
        ("csmcu ", CATEGORICAL),
        ("ITERM", CATEGORICAL),
        ("loctm", CATEGORICAL + " "),
    ]
    entries += [(None, None)]
    return {
        "txn_labelled": labelled,
        "txn_unlabelled": unlabelled,
        "txn_feed": feed,
        "txn_csv_lines": rng.sample(
            make_edge_case_csv_lines(), len(make_edge_case_csv_lines())
        ),
        "field_dictionary": [
            {"column_name": name, "data_format": data_format}
            for name, data_format in entries
        ],
    }

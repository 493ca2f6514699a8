"""Test data builders. All rows, including the malformed ones, are synthetic."""

from __future__ import annotations

import csv
import io
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll import schemas
from tillroll.sources.sales_csv import EXPECTED_HEADER
from tillroll.sources.snapshot import TABLES


class PowerCut(Exception):
    """Simulates a crash of the process running a job."""


def make_raw_line(**overrides) -> dict:
    """Return a valid raw sales row with any overrides applied."""
    return {
        "order_id": "A-1",
        "order_date": "2024-01-08",
        "customer_id": "C-1",
        "product_name": "Kettle",
        "category": "Kitchen",
        "region": "North",
        "quantity": 2,
        "unit_price": 10.0,
        "discount_pct": 10,
        "revenue": 18.0,
        "payment_mode": "Card",
        "upload_id": 1,
        **overrides,
    }


def sale(day: str | None = "2024-01-08", **overrides) -> dict:
    """Return a valid cleaned sales row for the given day with any overrides applied."""
    order_date = date.fromisoformat(day) if day else None
    date_parts = {}
    if order_date:
        date_parts = {
            "year": order_date.year,
            "month": order_date.month,
            "day": order_date.day,
            "day_of_week": order_date.strftime("%A"),
            "is_weekend": order_date.weekday() >= 5,
        }
    return {
        **make_raw_line(order_date=order_date),
        **date_parts,
        "revenue_clean": 18.0,
        "revenue_mismatch": False,
        "processed_at": datetime(2024, 3, 10, 2, 30, 0, 123456),
        "job_version": "v1.0",
        **overrides,
    }


def create_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def create_df(spark: SparkSession, rows: list[dict], schema: StructType) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def create_raw_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return create_df(spark, rows, TABLES["raw_sales"])


def create_sales_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return create_df(spark, rows, schemas.ZONE)


def make_csv_line(**overrides) -> str:
    row = make_raw_line(**overrides)
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(
        row[name] for name in schemas.RAW_COLUMNS
    )
    return buffer.getvalue()


def write_landing_file(
    directory: Path, key: str, *lines: str, header: str = EXPECTED_HEADER
) -> None:
    file = directory / key
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_text("\n".join([header, *lines]) + "\n", encoding="utf-8")


def list_data_files(directory: Path | str) -> list[str]:
    """Return sorted relative file paths, skipping the hidden and metadata paths readers ignore."""
    directory = Path(str(directory).removeprefix("file:"))
    paths = (
        file.relative_to(directory) for file in directory.rglob("*") if file.is_file()
    )
    return sorted(
        str(path) for path in paths if not any(part[0] in "_." for part in path.parts)
    )


def write_snapshot(directory: Path, **tables: list[dict]) -> str:
    """Write a snapshot as Parquet files. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            directory / f"{name}.parquet",
        )
    return str(directory)


_EDGE_CASE_VALUES = {
    "order_id": [None, "", " ", "a-1", "A-" + "9" * 30],
    "customer_id": [
        None,
        "ANONYMOUS",
        "anonymous",
        "",
        " C-1",
        "c-1",
        "\U0001f600",
        "～",
    ],
    "product_name": [
        None,
        "",
        "  ",
        " Kettle ",
        "\tKettle",
        "KETTLE",
        'Pan, 12"',
        "é" * 120,
    ],
    "category": [None, "", " Kitchen", "kitchen", "Étage", "\U0001f600", "～"],
    "region": [
        None,
        "",
        "  ",
        " north ",
        "NORTH",
        "new-york",
        "l'ÎLE  d'or",
        "\tNorth",
        "ヴ" * 200,
    ],
    "quantity": [None, 0, -1, 70_000],
    "unit_price": [None, 0.0, -0.0, -999.0, 0.01, 0.05, 1.15, 99_999.99],
    "discount_pct": [None, -5, 50, 100, 110],
    "revenue": [None, 0.0, -0.01, 17.99, 18.01, 18.02],
    "payment_mode": [None, "", "card", "x" * 51],
}
_EDGE_CASE_DATES = [
    None,
    "",
    "2024-02-30",
    "2024-1-5",
    " 2024-01-05",
    "2024-01-05 10:00",
    "0000-01-01",
]


def _make_edge_case_line(rng: random.Random, day_offsets: range) -> dict:
    row = make_raw_line(
        order_id=f"A-{rng.randrange(150)}",
        order_date=date(2022, 11, 1) + timedelta(rng.choice(day_offsets)),
        customer_id=f"C-{int(60 * rng.random() ** 2)}",
        product_name=rng.choice(["Kettle", "Pan", "Lamp", "Hose", "Spade"]),
        category=rng.choice(["Kitchen", "Garden"]),
        region=rng.choice(["North", "North", "South"]),
        quantity=rng.randint(1, 3),
        unit_price=rng.choice([10.0, 10.0, 10.25, 9.99]),
        discount_pct=rng.choice([0, 10, 10, 15]),
    )
    for column, values in _EDGE_CASE_VALUES.items():
        if rng.random() < 0.15:
            row[column] = rng.choice(values)
    return row


def _add_skewed_duplicates(
    rng: random.Random, rows: list[dict], hot_row: dict
) -> list[dict]:
    """Duplicate random rows, then add skew by repeating `hot_row` to fill a third of the table."""
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rows += [hot_row] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _make_edge_case_raw_line(rng: random.Random, day_offsets: range) -> dict:
    row = _make_edge_case_line(rng, day_offsets)
    date_str = (
        rng.choice(_EDGE_CASE_DATES)
        if rng.random() < 0.1
        else row["order_date"].isoformat()
    )
    return {**row, "order_date": date_str, "upload_id": rng.randrange(14)}


def _make_edge_case_sale(rng: random.Random, day_offsets: range) -> dict:
    base_row = _make_edge_case_line(rng, day_offsets)
    order_date = base_row["order_date"]
    row = sale(order_date.isoformat(), **base_row, revenue_clean=base_row["revenue"])
    month = rng.choice([order_date.month, order_date.month, f"{order_date.month:02d}"])
    row["file_key"] = (
        f"sales/year={order_date.year}/month={month}/{rng.randrange(3)}.parquet"
    )
    row["processed_at"] += timedelta(days=rng.randrange(3))
    row["processed_at_ns"] = rng.choice([-1, -1000, 0, 999, 1710037800123456999])
    row["sale_key"] = rng.choice([-5, 2**33]) + rng.randrange(80)
    for (
        column
    ) in "order_date year month day day_of_week is_weekend processed_at".split():
        if rng.random() < 0.05:
            row[column] = None
    if row["processed_at"] is None:
        row["processed_at_ns"] = None
    return row


def _make_edge_case_file_lines(rng: random.Random, day_offsets: range) -> list[dict]:
    edge_case_lines = [
        "",
        "too,short",
        make_csv_line() + ",long",
        make_csv_line() + ",",
        "," * 10,
        "#" + make_csv_line(),
        EXPECTED_HEADER,
        EXPECTED_HEADER.upper(),
        make_csv_line(product_name="back\\slash\\"),
        make_csv_line(product_name='"', category='a,"",b'),
        make_csv_line(customer_id="?", quantity="?2")
        .replace("?2", '"2"')
        .replace("?", '""'),
        *(
            make_csv_line(quantity=text)
            for text in ("2.0", "2147483648", "007", "x", "٢")
        ),
        *(
            make_csv_line(unit_price=text)
            for text in ("1,249.50", "1d", "10.005", "-0", "n/a")
        ),
        make_csv_line(revenue="18.014"),
    ]

    def make_body() -> list[str]:
        lines = [
            make_csv_line(**_make_edge_case_raw_line(rng, day_offsets))
            for _ in range(25)
        ] + edge_case_lines
        return rng.sample(lines, len(lines))

    reordered_header = EXPECTED_HEADER.replace("category,region", "region,category")
    files = {
        "sales/year=2024/month=01/plain.csv": [
            EXPECTED_HEADER,
            *make_body(),
            *[make_csv_line()] * 200,
        ],
        "sales/year=2024/month=01/late start.csv": [
            "",
            "",
            EXPECTED_HEADER.upper(),
            *make_body(),
        ],
        "../_é [1]+50%:{x}.csv": [EXPECTED_HEADER, *make_body()],
        "sales/reordered.csv": [reordered_header, *make_body()],
        "sales/wider.csv": [EXPECTED_HEADER + ",Note,note,", *make_body()],
        "sales/twice.csv": [EXPECTED_HEADER + ",region", *make_body()],
        "sales/headless.csv": [make_csv_line(), *make_body()],
        "sales/header_only.csv": [EXPECTED_HEADER],
        "sales/refused_and_empty.csv": ["a,b"],
        "sales/blank.csv": ["", ""],
    }
    line_no_strides = {
        "sales/year=2024/month=01/late start.csv": 100_000,
        "sales/reordered.csv": 20_000,
    }
    rows = [
        {
            "file_key": key,
            "line_no": line_no * line_no_strides.get(key, 1),
            "line_text": text,
        }
        for key, texts in files.items()
        for line_no, text in enumerate(texts, start=1)
    ]
    return rng.sample(rows, len(rows))


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate small snapshot tables with many nulls, ties, duplicates, skewed keys and unusual text."""
    rng = random.Random(seed)
    history_days = range(0, 440, 7)
    overlap_days = range(364, 500, 14)
    warehouse_rows = [_make_edge_case_sale(rng, history_days) for _ in range(500)]
    zone_rows = [
        _make_edge_case_sale(rng, overlap_days) for _ in range(120)
    ] + rng.sample(warehouse_rows, 12)
    raw_rows = [_make_edge_case_raw_line(rng, overlap_days) for _ in range(400)]
    raw_rows += [
        {**row, "upload_id": rng.randrange(14)} for row in rng.choices(raw_rows, k=200)
    ]
    object_keys = [
        "sales/year=2024/month=01/a.csv",
        "sales/year=2023/month=9/b.csv",
        "manual/c.csv",
        "C",
    ]
    return {
        "raw_sales": _add_skewed_duplicates(rng, raw_rows, make_raw_line()),
        "uploads": [
            {
                "upload_id": upload_id,
                "object_key": rng.choice(object_keys),
                "uploaded_at": datetime(
                    2024, rng.choice([1, 3, 4]), 10, rng.choice([0, 2, 23])
                ),
            }
            for upload_id in range(1, 18)
        ],
        "csv_lines": _make_edge_case_file_lines(rng, overlap_days),
        "zone_sales": _add_skewed_duplicates(rng, zone_rows, zone_rows[0]),
        "warehouse_sales": _add_skewed_duplicates(
            rng, warehouse_rows, sale("2023-02-07")
        ),
        "fact_history": [
            row
            for row in _add_skewed_duplicates(
                rng, warehouse_rows[:60] + zone_rows[:60], warehouse_rows[0]
            )
            if row["order_id"] is not None and row["order_date"]
        ],
        "quarantine_backlog": [
            {**row, "quarantine_reason": rng.choice(["null_order_id", "", "a/b"])}
            for row in _add_skewed_duplicates(
                rng, raw_rows[:150], make_raw_line(order_id="new")
            )
        ],
    }

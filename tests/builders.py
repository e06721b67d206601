"""Builders for small synthetic input tables, with defaults for the fields that a test does not set."""

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from macropanel.catalog import GDP
from macropanel.schemas import OBSERVATIONS, RESPONSES, STORED_PANEL, Table

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(20,2)": pa.decimal128(20, 2),
    "decimal(10,2)": pa.decimal128(10, 2),
}


def day(offset: float) -> datetime:
    return datetime(2026, 5, 1, tzinfo=UTC) + timedelta(days=offset)


def cents(value: float | str | None) -> Decimal | None:
    return None if value is None else Decimal(str(value)).quantize(Decimal("0.01"))


def labels(country: str | None, indicator: str | None) -> dict:
    return {
        "country_code": country,
        "country_name": f"Land {country}",
        "indicator_code": indicator,
        "indicator_name": f"Measure {indicator}",
    }


def observation(year, value, run=1, country="IND", indicator=GDP, **columns) -> dict:
    return {
        "run_at": day(run),
        **labels(country, indicator),
        "year": year,
        "value": value,
        **columns,
    }


def stored(year, value, country="IND", indicator=GDP, **columns) -> dict:
    audit_columns = {"extracted_at": day(-100), "loaded_at": day(-200)}
    return {
        **labels(country, indicator),
        "year": year,
        "value": cents(value),
        **audit_columns,
        **columns,
    }


def stored_series(first_year: int, values: Iterable, **columns) -> list[dict]:
    return [
        stored(year, value, **columns) for year, value in enumerate(values, first_year)
    ]


def record(year, value, code="IND", measure=GDP, **fields) -> dict:
    return {
        "indicator": {"id": measure, "value": f"Measure {measure}"},
        "country": {"id": code[:2], "value": f"Land {code}"},
        "countryiso3code": code,
        "date": str(year),
        "value": value,
        **fields,
    }


def body(*records, pages=1) -> str:
    return json.dumps(
        [{"page": 1, "pages": pages, "per_page": 500, "total": len(records)}, records]
    )


def response(text, run=1, country="IND", indicator=GDP, **columns) -> dict:
    request = {
        "country_code": country,
        "indicator_code": indicator,
        "start_year": 2010,
        "end_year": 2023,
        "page": 1,
    }
    return {
        "run_at": day(run),
        **request,
        "elapsed_ms": 100,
        "status": 200,
        "error": None,
        "body": text,
        **columns,
    }


def with_arrival_metadata(table: Table, rows: Iterable[dict]) -> list[dict]:
    """Add sequence numbers and arrival timestamps to observations or responses in input order, unless already set."""
    timestamp_column = "fetched_at" if table is RESPONSES else "extracted_at"
    return [
        {
            table.key[0]: seq,
            timestamp_column: row["run_at"] + timedelta(seconds=seq),
            **row,
        }
        for seq, row in enumerate(rows, 1)
    ]


def as_arrow(table: Table, rows: Iterable[dict]) -> pa.Table:
    schema = pa.schema(
        {name: ARROW_TYPES[data_type] for name, data_type in table.columns.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, table: Table, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(as_arrow(table, rows))


def observations(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, OBSERVATIONS, with_arrival_metadata(OBSERVATIONS, rows))


def responses(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, RESPONSES, with_arrival_metadata(RESPONSES, rows))


def panel(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, STORED_PANEL, rows)


def write_data_dir(data_dir: Path, tables: Mapping[Table, list[dict]]) -> str:
    """Write each table as a Parquet file in ``data_dir`` and return the directory path."""
    for table, rows in tables.items():
        pq.write_table(as_arrow(table, rows), data_dir / f"{table.name}.parquet")
    return str(data_dir)


def write_landing_file(landing_dir: Path, table: Table, rows: Iterable[dict]) -> None:
    """Write the rows to a new Parquet file in the landing directory."""
    landing_dir.mkdir(exist_ok=True)
    pq.write_table(
        as_arrow(table, rows),
        landing_dir / f"delivery-{len(list(landing_dir.iterdir()))}.parquet",
    )


def collect_tuples(rows: DataFrame, *columns) -> list[tuple]:
    """Collect rows as tuples, preserving row order, with timestamps in UTC."""
    table = (rows.select(*columns) if columns else rows).toArrow()
    return list(zip(*[column.to_pylist() for column in table.columns]))


def sort_nulls_first(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in ascending order with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_sorted(rows: DataFrame, *columns) -> list[tuple]:
    return sort_nulls_first(collect_tuples(rows, *columns))

"""Helpers for comparing a Spark result with a DuckDB query over the same data directory."""

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from macropanel.schemas import (
    CONTINENTS,
    COUNTRIES,
    COUNTRY_RELOADS,
    INDICATORS,
    OBSERVATIONS,
    RESPONSES,
    STORED_PANEL,
)
from macropanel.sources.tables import table_path


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for table in (
            COUNTRIES,
            INDICATORS,
            CONTINENTS,
            RESPONSES,
            OBSERVATIONS,
            COUNTRY_RELOADS,
            STORED_PANEL,
        ):
            # Parquet statistics exclude NaN, so without can_have_nan DuckDB would assume there are no NaN values.
            source = (
                f"read_parquet('{table_path(data_dir, table)}', can_have_nan = true)"
            )
            conn.sql(f"CREATE VIEW {table.name} AS SELECT * FROM {source}")
        return conn.sql(query).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that columns, types and rows match, ignoring row order. Only floats are compared with a tolerance."""
    actual = _sorted(result_df.toArrow())
    expected = _sorted(run_sql(query, data_dir))
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        assert actual_col.type == expected_col.type or pa.types.is_list(
            actual_col.type
        ), f"{name}: {actual_col.type} is not {expected_col.type}"
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        else:
            mismatches = [
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if pair[0] != pair[1]
            ]
            assert (
                not mismatches
            ), f"{name}: {len(mismatches)} rows differ, such as {mismatches[:3]}"


def _sorted(table: pa.Table) -> pa.Table:
    sort_columns = [
        field.name
        for field in table.schema
        if not pa.types.is_floating(field.type) and not field.type.num_fields
    ]
    return table.sort_by([(name, "ascending") for name in sort_columns])

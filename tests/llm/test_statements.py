from collections import Counter

import duckdb
import pytest

from macropanel.llm.queries import benchmark_overlap, line_dedup
from macropanel.llm.statements import BENCHMARK_OVERLAP_SQL, LINE_DEDUP_SQL
from tests.llm.corpora import (
    ITEM_SCHEMA,
    make_edge_case_rows,
    make_unique_text,
    table,
    write_tables,
)


@pytest.fixture
def odd_dir(tmp_path):
    shared_footer_rows = [
        (doc_id, f"{make_unique_text(doc_id, 20)}\n {make_unique_text('footer', 12)}\r")
        for doc_id in range(6)
    ]
    benchmark_items = [
        (10, make_unique_text("footer", 11)),
        (9, make_unique_text(3, 4)),
        (9, make_unique_text(3, 4)),
        (None, "LINE"),
        (2, None),
        (3, ""),
    ]
    return write_tables(
        tmp_path,
        documents=table(make_edge_case_rows() + shared_footer_rows),
        benchmark=table(benchmark_items, ITEM_SCHEMA),
    )


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize(
    ("query", "statement"),
    [(line_dedup, LINE_DEDUP_SQL), (benchmark_overlap, BENCHMARK_OVERLAP_SQL)],
    ids=["line_dedup", "benchmark_overlap"],
)
def test_spark_query_matches_duckdb_sql(spark, request, query, statement, data):
    data_dir = request.getfixturevalue(data)
    conn = duckdb.connect()
    for name in ("documents", "benchmark"):
        conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    result = query(spark, data_dir)
    expected = conn.sql(statement)
    assert result.columns == expected.columns
    assert Counter(map(tuple, result.collect())) == Counter(expected.fetchall())

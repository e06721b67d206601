"""Builders for small synthetic test corpora."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
    ]
)
ITEM_SCHEMA = pa.schema([("item_id", pa.int64()), ("text", pa.string())])
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "id",
    "version",
    "words",
    "position",
    "form",
    "count",
    "copies",
    "kind",
    "_held0",
    "_HELD1",
    "a.b",
]


def make_unique_text(seed, n_words=100):
    """Generate deterministic random text that is unique to the seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def table(rows, schema=DOCUMENT_SCHEMA):
    """Build an Arrow table from tuples, filling omitted trailing columns with nulls."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark, rows, schema=DOCUMENT_SCHEMA):
    """Build a multi-partition DataFrame with extra columns that test for name collisions."""
    arrow_table = table(rows, schema)
    for name in CONFLICTING_COLUMNS:
        arrow_table = arrow_table.append_column(
            name, pa.array([name] * len(arrow_table), pa.string())
        )
    return spark.createDataFrame(arrow_table)


def preserves_extra_columns(rows):
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def write_tables(data_dir, **tables):
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


def make_edge_case_rows():
    """Return rows covering nulls in every column, empty, blank and very long texts, duplicates and one ID with two texts."""
    return [
        (9001, None, None, None),
        (9002, "", "en", None),
        (9003, " \n\t\r\n", None, "web"),
        (9004, make_unique_text("long", 60_000), "en", "web"),
        (9005, "x" * 200_000, "en", "web"),
        (9006, "Ünï😀code İ \x00 ǅ\nline", "de", "wëb"),
        (9007, make_unique_text("twice"), "en", "web"),
        (9007, make_unique_text("twice"), "en", "web"),
        (9008, make_unique_text("first text"), "en", "web"),
        (9008, make_unique_text("second text"), "en", "web"),
        (None, make_unique_text("no id"), "en", "web"),
        (None, make_unique_text("no id either"), "en", "web"),
    ]


def collect_by_doc_id(df, *columns):
    return {
        row["doc_id"]: tuple(row[name] for name in columns)
        for row in df.toArrow().to_pylist()
    }

from collections import Counter, defaultdict
from hashlib import sha256

from macropanel.llm.lines import drop_common_lines
from macropanel.llm.queries import line_dedup
from tests.llm.corpora import (
    collect_by_doc_id,
    make_df,
    preserves_extra_columns,
    make_edge_case_rows,
)


def reference_line_dedup(rows):
    def normalize(line):
        return line.strip(" \t\n\x0b\x0c\r").encode().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            x
            for x in lines
            if len(normalize(x)) < 40
            or len(doc_ids_by_line[normalize(x)]) < 5
            or doc_id == max(doc_ids_by_line[normalize(x)])
        ]
        yield doc_id, len(lines), len(lines) - len(retained_lines), "\n".join(
            retained_lines
        )


def test_line_dedup_matches_reference_on_sample(spark, sample, sample_dir):
    reference_rows = reference_line_dedup(
        [(row["doc_id"], row["text"]) for row in sample]
    )
    expected = {
        doc_id: (n_lines, n_dropped, sha256(text.encode()).hexdigest())
        for doc_id, n_lines, n_dropped, text in reference_rows
    }
    assert (
        collect_by_doc_id(
            line_dedup(spark, sample_dir), "n_lines", "n_dropped", "kept_sha256"
        )
        == expected
    )


def test_handles_threshold_boundaries_and_edge_case_rows(spark):
    min_length_line = "é" * 39 + "a"
    short_line = "b" * 39
    accented_line = "Ä" * 40
    rare_line = "c" * 40
    rows = [
        (
            doc_id,
            f"own {doc_id}\n{min_length_line}\n{short_line}\n{accented_line}\n{rare_line}\n{min_length_line}",
        )
        for doc_id in range(1, 5)
    ]
    rows += [
        (0, f"\t{'é' * 39}A \r\n{short_line}\n{accented_line.lower()}\n"),
        rows[0],
        (-1, min_length_line),
        *make_edge_case_rows(),
    ]
    result = drop_common_lines(make_df(spark, rows)).collect()
    assert Counter(
        (row.doc_id, row.n_lines, row.n_dropped, row.text) for row in result
    ) == Counter(reference_line_dedup(rows))
    assert {row.doc_id: row.n_dropped for row in result if row.n_dropped} == {
        -1: 1,
        0: 1,
        1: 2,
        2: 2,
        3: 2,
    }
    assert preserves_extra_columns(result)


def test_handles_document_with_many_common_lines(spark):
    line = "a line that is long enough to be dropped from a text"
    rows = [
        (0, "\n".join([line, "own"] * 50_000)),
        *[(doc_id, line) for doc_id in range(1, 5)],
    ]
    assert collect_by_doc_id(
        drop_common_lines(make_df(spark, rows)), "n_dropped", "text"
    )[0] == (50_000, "\n".join(["own"] * 50_000))


def test_handles_empty_input(spark):
    assert drop_common_lines(make_df(spark, [])).collect() == []

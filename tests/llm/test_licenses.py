import re

import pyarrow as pa
import pytest

from macropanel.llm.banding import compute_min_bands, choose_lsh_banding
from macropanel.llm.license_texts import LICENSE_GRANTS, build_default_templates
from macropanel.llm.licenses import find_licenses
from macropanel.llm.queries import license_scan
from tests.llm.corpora import (
    collect_by_doc_id,
    make_df,
    make_edge_case_rows,
    make_unique_text,
)

TEMPLATE_SCHEMA = pa.schema([("license", pa.string()), ("text", pa.string())])
SAMPLE_NOTICES = {
    "all rights reserved": "All-Rights-Reserved",
    "licensed under the apache license version 2 0": "Apache-2.0",
    "licensed under cc by nc 4 0": "CC-BY-NC-4.0",
    "licensed under the gnu general public license version 3": "GPL-3.0",
    "released under the mit license": "MIT",
}


def words(text):
    return re.findall(r"[^\W_]+", text.lower())


def shingles(text):
    return set(zip(words(text), words(text)[1:], words(text)[2:]))


def test_license_scan_matches_substring_search_on_sample(spark, sample, sample_dir):
    def expected_licenses(text):
        return (
            ",".join(
                name
                for notice, name in SAMPLE_NOTICES.items()
                if notice in " ".join(words(text))
            ),
        )

    assert collect_by_doc_id(license_scan(spark, sample_dir), "licenses") == {
        row["doc_id"]: expected_licenses(row["text"]) for row in sample
    }


def test_each_template_matches_only_its_own_license_at_every_offset(spark):
    templates = build_default_templates(spark)
    cases = [
        (name, text, offset)
        for name, text in templates.collect()
        for offset in range(4)
    ]
    rows = [
        (
            doc_id,
            f"{make_unique_text(doc_id, offset)} {text.upper()} {make_unique_text(-doc_id, doc_id % 3)}",
        )
        for doc_id, (_, text, offset) in enumerate(cases)
    ]
    expected = [
        (doc_id, name, offset, offset + len(words(text)), 1.0)
        for doc_id, (name, text, offset) in enumerate(cases)
    ]
    assert sorted(find_licenses(make_df(spark, rows), templates).collect()) == expected


def test_containment_is_exact_and_requires_contiguous_passage(spark):
    template = LICENSE_GRANTS["MIT"]
    edited = template.replace("obtaining", "getting").replace(" ", "\n * ")
    heavily_edited = edited.replace("hereby", "not").replace("associated", "other")
    fragmented = template.replace(" a copy ", f" a copy {make_unique_text(1)} ")
    rows = [
        (1, edited),
        (1, edited),
        (2, heavily_edited),
        (3, fragmented),
        (None, f"{make_unique_text(2, 30_000)} {template}"),
    ]
    templates = make_df(
        spark,
        [("MIT", template), ("MIT", template), ("short", "of this"), (None, None)],
        TEMPLATE_SCHEMA,
    )
    matches = find_licenses(
        make_df(spark, rows + make_edge_case_rows()), templates
    ).collect()
    containment = len(shingles(template) & shingles(edited)) / len(shingles(template))
    expected = [(0, 1, containment), (30_000, None, 1)]
    assert (
        sorted((row.start_word, row.doc_id, row.containment) for row in matches)
        == expected
    )


def test_reports_all_adjacent_notices(spark):
    text = "Licensed under the Apache License, Version 2.0. Licensed under the MIT License. All rights reserved."
    matches = find_licenses(
        make_df(spark, [(1, text)]), build_default_templates(spark)
    ).collect()
    assert sorted(row.license for row in matches) == [
        "All-Rights-Reserved",
        "Apache-2.0",
        "MIT",
    ]


def test_handles_empty_input(spark):
    assert (
        find_licenses(make_df(spark, []), make_df(spark, [], TEMPLATE_SCHEMA)).collect()
        == []
    )


@pytest.mark.parametrize(
    "similarity, recall, rows", [(1 / 7, 0.999, 1), (0.8, 0.9999, 6), (0.5, 0.9, 3)]
)
def test_computes_min_bands_for_target_recall(similarity, recall, rows):
    bands = compute_min_bands(similarity, recall, rows)
    miss_prob = 1 - similarity**rows
    assert miss_prob**bands <= 1 - recall < miss_prob ** (bands - 1)


def test_banding_maximizes_rows_per_band_within_hash_budget():
    assert choose_lsh_banding(0.8, 0.9999, 192) == (31, 6)
    with pytest.raises(ValueError, match="cannot reach"):
        choose_lsh_banding(0.1, 0.9999, 10)

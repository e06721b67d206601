"""All addresses and numbers in these tests are synthetic."""

import random
import re
from hashlib import sha256

import pyarrow as pa

from macropanel.llm.personal_data import BootstrapConfig, find_personal_data, redact
from macropanel.llm.queries import personal_data
from tests.llm.corpora import (
    collect_by_doc_id,
    make_df,
    preserves_extra_columns,
    make_edge_case_rows,
    table,
    write_tables,
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_luhn_valid(value):
    return (
        sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19 and is_luhn_valid(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_validated_spans(text):
    matches = [
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, (pattern, is_valid)) in enumerate(
            REFERENCE_PII_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [span for *_, span in sorted(matches)]


def test_validated_spans_match_reference_regexes(spark, sample, tmp_path):
    rng = random.Random(1)
    fragments = [*"a😀.@+- (_10", "256", "x.io", "1.2", "4111 1111 1111 1111", "+1 555"]
    texts = [row["text"] for row in sample] + [
        "".join(rng.choices(fragments, k=40)) for _ in range(500)
    ]
    texts += [
        None,
        "",
        "a@b.c_d@e.f",
        "0000000000255.1.1.1",
        "1.2.3.4.5.6.7.8",
        "999.1.1.1.1",
    ]
    texts += ["1.2.3.4@x.io", "+424242424242"]
    result = personal_data(
        spark, write_tables(tmp_path, documents=table(list(enumerate(texts))))
    )
    actual = collect_by_doc_id(
        result,
        *[f"n_{kind}" for kind in REFERENCE_PII_PATTERNS],
        "base_sha256",
        "spans",
    )
    for doc_id, text in enumerate(texts):
        *counts, digest, spans = actual[doc_id]
        expected = find_validated_spans(text)
        assert [
            span for span in spans.split(",") if span and not span.startswith("likely_")
        ] == expected, text
        assert counts == [
            sum(span.startswith(kind) for span in expected)
            for kind in REFERENCE_PII_PATTERNS
        ]
        assert digest == sha256(",".join(expected).encode()).hexdigest()


def test_bootstrapping_finds_unseen_identifiers_and_learns_new_patterns(spark):
    texts = [f"Please ring us on +44 20 7946 00{number:02}" for number in range(60)]
    texts += [
        f"{prefix} 555-01{number:02}"
        for number in range(12)
        for prefix in ("Do ring us on", "Night hotline:")
    ]
    texts += [f"Staff badge EMP-9000{number:02}" for number in range(10)]
    texts += [f"Order number 7000{number:02}" for number in range(30)]
    texts += ["Night hotline: 555-0199", "Spam says 123456"] + [
        "Spam says +1 202 555 0100"
    ] * 50
    seed_badges = spark.createDataFrame(
        pa.table({"kind": ["badge"] * 9, "value": [f"EMP-90000{n}" for n in range(9)]})
    )

    def collect_learned_identifiers(rounds):
        spans = find_personal_data(
            make_df(spark, list(enumerate(texts))),
            seed_badges,
            BootstrapConfig(rounds=rounds),
        )
        return {
            (row.kind, texts[row.doc_id][row.start : row.end])
            for row in spans.filter("learned").collect()
        }

    expected_first_round = {("phone", f"555-01{number:02}") for number in range(12)} | {
        ("badge", f"EMP-90000{n}") for n in range(10)
    }
    assert collect_learned_identifiers(rounds=1) == expected_first_round
    assert collect_learned_identifiers(rounds=3) == expected_first_round | {
        ("phone", "555-0199")
    }


def test_redacts_edge_case_rows(spark):
    cases = {
        "é😀 a@example.org, 10.0.0.1.": "é😀 [email], [ip].",
        "\ufeff+424242424242\ufeff ends": "\ufeff[phone]\ufeff ends",
        "1" * 100_000
        + " x "
        + "1." * 50_000
        + "999.": "1" * 100_000
        + " x "
        + "[ip]." * 12_500
        + "999.",
        "a" * 100_000 + " b@" + "c." * 50_000 + "d": "a" * 100_000 + " [email]",
    }
    rows = [
        *enumerate(cases),
        (0, next(iter(cases))),
        (None, next(iter(cases))),
        *make_edge_case_rows(),
    ]
    documents = make_df(spark, rows)
    result = redact(documents, find_personal_data(documents)).collect()
    assert sorted(row.text for row in result) == sorted(
        cases.get(row[1], row[1] or "") for row in rows
    )
    assert preserves_extra_columns(result)


def test_handles_empty_input(spark):
    assert find_personal_data(make_df(spark, [])).collect() == []

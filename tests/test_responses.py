"""Tests for response body parsing. The bodies are synthetic, and many are deliberately malformed."""

import math

from pyspark.sql import functions as F

from macropanel.catalog import GDP
from macropanel.sources import queries, response_files
from macropanel.sources.response_files import (
    write_response_bodies,
    raw_records,
    read_bodies,
    unreadable_bodies,
)
from macropanel.sources.responses import (
    explode_entries,
    select_malformed_records,
    select_observations,
    outcomes,
    materialize_parsed_responses,
    with_pages,
)
from tests.builders import body, record, response, responses, collect_sorted


def parse_bodies(spark, *bodies):
    return explode_entries(responses(spark, *map(response, bodies)))


def test_failure_type_is_first_matching_cause(spark):
    responses_df = responses(
        spark,
        response(body(), error="reset", status=500),
        response(body(), status=None),
        response(None, status=400),
        response(None),
        response(body(), status=399),
    )
    failures = [
        failure
        for _, failure in collect_sorted(
            outcomes(responses_df), "response_id", "failure"
        )
    ]
    assert failures == ["network", "network", "http", "body", None]


def test_body_must_be_single_valid_json_array(spark):
    truncated_body = body(record(2020, 1))[:-1]
    malformed_bodies = [
        "",
        " ",
        "<html>",
        "{}",
        "7",
        '"[]"',
        truncated_body,
        "[] []",
        "[],[]",
        "[]]",
        "[1,]",
        "['a']",
        "[NaN]",
        "[01]",
    ]
    assert set(
        collect_sorted(
            outcomes(responses(spark, *map(response, malformed_bodies))),
            "failure",
            "records",
        )
    ) == {("body", 0)}


def test_body_without_record_list_is_valid(spark):
    bodies = [
        "[]",
        " [ ]\n",
        '[{"message":[]}]',
        "[{},null]",
        "[{},[]]",
        '[{},{"value":1}]',
        '[{},"[1]"]',
    ]
    assert set(
        collect_sorted(
            outcomes(responses(spark, *map(response, bodies))), "failure", "records"
        )
    ) == {(None, 0)}


def test_non_integer_page_count_is_null(spark):
    responses_df = responses(
        spark, *[response(body(pages=pages)) for pages in (3, "3", 2.5, None, True)]
    )
    assert [
        pages
        for _, pages in collect_sorted(outcomes(responses_df), "response_id", "pages")
    ] == [3, None, None, None, None]


def test_preserves_record_positions_and_parses_quoted_numbers(spark):
    payload = body(
        record(2023, None),
        record(2022, 0),
        None,
        5,
        record(2021, "1.5"),
        record(2020, -2.5e-7),
    )
    assert collect_sorted(
        select_observations(parse_bodies(spark, payload)),
        "pos",
        "indicator_code",
        "year",
        "value",
    ) == [
        (1, GDP, 2022, 0.0),
        (4, GDP, 2021, 1.5),
        (5, GDP, 2020, -2.5e-7),
    ]


def test_parses_numbers_to_nearest_double(spark):
    literals = [
        "0.1234567890123456789012345",
        "1234567890" * 5,
        "4.9e-324",
        "1E+2",
        "1e999",
    ]
    bodies = [body(record(2020, "?")).replace('"?"', literal) for literal in literals]
    values = [
        value
        for _, value in collect_sorted(
            select_observations(parse_bodies(spark, *bodies)), "response_id", "value"
        )
    ]
    assert values == [float(literal) for literal in literals]


def test_parses_nan_string_as_nan(spark):
    [(value,)] = collect_sorted(
        select_observations(parse_bodies(spark, body(record(2020, "NaN")))), "value"
    )
    assert math.isnan(value)


def test_missing_iso3_code_falls_back_to_country_id_and_escapes_are_decoded(spark):
    name = 'Côte "d\'Or"\\\n𝔘'
    country = {"id": "CO", "value": name}
    payload = body(
        *[
            record(2020, 1, country=country, countryiso3code=code)
            for code in ("COT", "", None)
        ]
    )
    assert collect_sorted(
        select_observations(parse_bodies(spark, payload)),
        "pos",
        "country_code",
        "country_name",
    ) == [
        (0, "COT", name),
        (1, "CO", name),
        (2, "CO", name),
    ]


def test_malformed_record_reason_is_first_failed_check(spark):
    cases = [
        (record("2020Q1", "x", country=None, indicator=None), "no_country"),
        (record(2020, 1, country=["IN"]), "no_country"),
        (record("2020Q1", 1, indicator="GDP"), "no_indicator"),
        *[
            (record(2020, "x", date=date), "bad_date")
            for date in ("2020Q1", "2020\n", " 2020", "٢٠٢٠", None)
        ],
        *[
            (record(2020, value), "bad_value")
            for value in ("", "1,2", " 1", "1d", "nan", "Infinity", True, [1], {})
        ],
    ]
    malformed_df = select_malformed_records(
        parse_bodies(
            spark, body(*[entry for entry, _ in cases], record("2020Q1", None))
        )
    )
    assert collect_sorted(malformed_df, "pos", "reason") == list(
        enumerate(reason for _, reason in cases)
    )


def test_bodies_round_trip_through_text_files(spark, tmp_path):
    bodies = ['[\r\n{"a":"\\n"},\t[]]\n', "", "\ufeff<p>\x00\u2028𝔘</p>"]
    responses_df = responses(
        spark,
        *[response(payload, run) for run, payload in enumerate(bodies)],
        response("[]", status=500),
    )
    bodies_dir = tmp_path / "bodies"
    write_response_bodies(responses_df.union(responses_df), str(bodies_dir))
    landed_df = read_bodies(spark, str(bodies_dir))
    assert collect_sorted(landed_df, "response_id", "body") == list(
        enumerate(bodies, 1)
    )
    assert collect_sorted(unreadable_bodies(landed_df)) == [
        (2, bodies[1]),
        (3, bodies[2]),
    ]
    assert len(list(bodies_dir.glob("run=*"))) == 3


def test_accepts_duplicate_json_keys_with_default_session_config(spark):
    duplicate_keys_body = body(record(2020, 1)).replace(
        '"value": 1', '"unit": "", "unit": "", "value": 9, "value": 1'
    )
    assert collect_sorted(
        select_observations(parse_bodies(spark.newSession(), duplicate_keys_body)),
        "year",
        "value",
    ) == [(2020, 1.0)]


def test_reingesting_into_same_directory_returns_same_records(
    spark, awkward_dir, tmp_path
):
    first_df, second_df = (
        queries.ingest_response_files(spark, awkward_dir, str(tmp_path))
        for _ in range(2)
    )
    assert (
        collect_sorted(first_df, "response_id", "pos")
        == collect_sorted(second_df, "response_id", "pos")
        != []
    )


def test_landed_bodies_are_read_and_parsed_once_for_quarantine_and_records(
    spark, awkward_dir, tmp_path, monkeypatch, counted, capsys
):
    rows_read = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        response_files,
        "read_bodies",
        lambda *args: counted(read_bodies(*args), rows_read)[0],
    )
    records_df = queries.ingest_response_files(spark, awkward_dir, str(tmp_path))
    (landing_dir,) = (tmp_path / "bodies").iterdir()
    assert (
        records_df.count() > 0
        and rows_read.value == read_bodies(spark, str(landing_dir)).count()
    )
    records_df.explain()
    assert "parseJson" not in capsys.readouterr().out


def test_materializing_preserves_results_for_malformed_bodies_duplicate_or_null_ids_and_empty_input(
    spark,
):
    valid_body = body(
        record(2020, 1.5), record(2021, None), record("2021Q1", "n/a", country=None)
    )
    bodies = [
        valid_body,
        valid_body[:-9],
        valid_body + "]",
        body(),
        "[]",
        "[null, [null, 7]]",
        "{}",
        "",
        None,
    ]
    responses_df = responses(
        spark,
        *map(response, bodies),
        response(valid_body, status=500),
        response(valid_body, response_id=None),
    )
    for input_df in (responses_df.union(responses_df), responses_df.limit(0)):
        materialized_df = materialize_parsed_responses(input_df)
        for transform in (raw_records, unreadable_bodies, outcomes):
            assert transform(materialized_df).dtypes == transform(
                input_df
            ).dtypes and collect_sorted(transform(materialized_df)) == collect_sorted(
                transform(input_df)
            )


def test_with_pages_generates_full_range_for_large_page_count(spark):
    pages_df = with_pages(spark.range(1), 2, F.lit(120_001))
    assert collect_sorted(pages_df.agg(F.min("page"), F.max("page"), F.count("*"))) == [
        (2, 120_001, 120_000)
    ]

"""A small synthetic test dataset with many edge cases and deliberately malformed rows."""

import json
import math
from datetime import timedelta
from itertools import product
from random import Random

from macropanel.catalog import GDP, GROWTH, TRACKED_INDICATORS
from macropanel.schemas import (
    CONTINENTS,
    COUNTRIES,
    COUNTRY_RELOADS,
    INDICATORS,
    OBSERVATIONS,
    RESPONSES,
    STORED_PANEL,
    Table,
)
from tests.builders import (
    body,
    day,
    with_arrival_metadata,
    observation,
    record,
    response,
    stored,
)

# Includes codes that differ only in case or trailing space, and one with a non-BMP Unicode character.
COUNTRY_CODES = ["IND", "CHN", "USA", "ind", "AB", "AB ", "Ü𝔘1"]
INDICATOR_CODES = [*[code for code, _ in TRACKED_INDICATORS], "LOC.A", "loc.a"]
NAMES = ["Land IND", "LAND IND ", 'O\'Hara, "Isle" of', "Café", "Cafe\u0301", ""]
MALFORMED_BODIES = [
    None,
    "",
    "<html>busy</html>",
    '[{"pages":3},[{"value":1',
    '{"pages":2}',
    "[1] [2]",
    "null",
]
RECORDLESS_BODIES = [
    "[]",
    '[{"message":[]}]',
    '[{"pages":0},null]',
    '[{"pages":"2"},[]]',
    '[{"pages":2},{"value":1}]',
]


def generate_edge_case_tables(seed: int = 7) -> dict[Table, list[dict]]:
    rng = Random(seed)
    return {
        COUNTRIES: [
            {
                "country_code": code,
                "country_name": NAMES[pos % 3],
                "catalog_pos": 50 - 7 * pos,
            }
            for pos, code in enumerate(["IND", "CHN", "AB ", "Ü𝔘1", "ZZZ"])
        ],
        INDICATORS: [
            {
                "indicator_code": code,
                "indicator_name": f"Measure {code}",
                "catalog_pos": 3 * pos,
            }
            for pos, code in enumerate([*INDICATOR_CODES[:-1], "NO.DATA"])
        ],
        CONTINENTS: [
            {"country_code": code, "continent": continent}
            for code, continent in {
                "IND": "Asia",
                "CHN": "Asia",
                "AB ": "Europe",
                "ZZZ": "Africa",
            }.items()
        ],
        STORED_PANEL: _generate_panel(rng),
        OBSERVATIONS: _simulate_delivery(
            rng, OBSERVATIONS, _generate_observations(rng)
        ),
        RESPONSES: _simulate_delivery(rng, RESPONSES, _generate_responses(rng)),
        COUNTRY_RELOADS: _simulate_delivery(
            rng,
            OBSERVATIONS,
            [r for r in _generate_observations(rng) if r["run_at"] <= day(3)],
        ),
    }


def _sample_series(rng: Random, fraction: float) -> list[tuple[str, str]]:
    return [
        series
        for series in product(COUNTRY_CODES, INDICATOR_CODES)
        if rng.random() < fraction
    ]


def _simulate_delivery(rng: Random, table: Table, rows: list[dict]) -> list[dict]:
    """Add arrival metadata, duplicate some rows and shuffle the result."""
    rows = with_arrival_metadata(table, rows)
    rows += rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _generate_panel(rng: Random) -> list[dict]:
    rows = []
    for country, indicator in _sample_series(rng, 0.85):
        value = 4
        repeat_probability = rng.choice([0, 0, 0.9])
        for year in range(
            rng.choice([2000, 2008, 2019]), rng.choice([2020, 2024, 2025, 2025]) + 1
        ):
            if rng.random() >= repeat_probability:
                value = rng.choice(
                    [None, 0, -3, 2.5, 7000, *[rng.uniform(-2, 9) for _ in range(10)]]
                )
            stale_dimensions = {
                "period": rng.choice([None, "nan", "2020s"]),
                "continent": rng.choice([None, "Asia"]),
            }
            if rng.random() < 0.92:
                rows.append(
                    stored(
                        year,
                        value,
                        country,
                        indicator,
                        country_name=rng.choice(NAMES),
                        **stale_dimensions,
                    )
                )
    indicators_by_country = {
        "IND": ["M.3", "M.1"],
        "CHN": ["M.3", "M.2", "M.4"],
        "USA": ["M.5", "M.6"],
        "ind": ["M.7"],
    }
    for country, indicators in indicators_by_country.items():
        rows += [
            stored(year, year % 7, country, code)
            for code in indicators
            for year in range(2010, 2016)
        ]
    return [
        *rows,
        stored(2020, "999999999999999999.99", indicator="HUGE"),
        stored(2021, "0.01", indicator="HUGE"),
    ]


def _generate_raw_value(rng: Random) -> float | None:
    return rng.choice(
        [
            None,
            math.nan,
            0.0,
            -0.0,
            0.004,
            0.125,
            0.545,
            -5.0,
            2.5,
            2.5,
            rng.uniform(-9, 900),
        ]
    )


def _generate_observations(rng: Random) -> list[dict]:
    def make_valid_rows(
        run: int, fraction: float, years: range = range(2019, 2027)
    ) -> list[dict]:
        return [
            observation(
                year,
                _generate_raw_value(rng),
                run,
                *series,
                country_name=rng.choice(NAMES),
            )
            for series in _sample_series(rng, fraction)
            for year in rng.choices(years, k=7)
        ]

    def make_spike_rows(run: int) -> list[dict]:
        return [
            observation(2025, 0.01, run, "NEW", GDP),
            observation(2026, 5e16 + run * 1e9, run, "NEW", GDP),
        ]

    edge_cases_by_run = {
        1: make_spike_rows(1),
        3: [observation(1999, 1.0, 3)],
        4: [
            observation(None, 1.0, 4),
            observation(1990, 1.0, 4, None),
            observation(1990, 2.0, 4, None),
        ],
        5: [
            observation(2010, 1.0, 5, indicator=None),
            observation(2026, 1.0, 5, "XX", country_name=None),
        ],
        6: [
            observation(year, math.inf, 6, "LONG", "I" * 51, indicator_name="é" * 256)
            for year in (2010, 2011)
        ],
        7: [
            observation(2010, -1e18, 7),
            observation(2011, 1.0, 7),
            observation(2012, -math.inf, 7),
        ],
        # The invalid rows here are dropped before the run is validated.
        8: [
            observation(1999, None, 8),
            observation(1998, math.nan, 8),
            observation(1998, 1.0, 8),
            observation(2010, 1.0, 8),
            observation(2010, math.inf, 8, country_name=None),
        ],
        30: make_spike_rows(30),
    }
    rows = [
        *make_valid_rows(2, 0.6),
        *make_valid_rows(14, 0.6),
        *make_valid_rows(15, 0.4, range(2000, 2016)),
        *make_valid_rows(20, 0.5),
    ]
    for run, edge_cases in edge_cases_by_run.items():
        rows += [*make_valid_rows(run, 0.08), *edge_cases]
    return [*rows, observation(2020, None, 9), observation(2020, math.nan, 10)]


def _generate_responses(rng: Random) -> list[dict]:
    def make_valid_body(country: str, indicator: str, years: range) -> str:
        records = []
        for year in rng.choices(years, k=5):
            value = rng.choice(
                [None, "NaN", "1.5", "-2E2", 0, 1e-7, 0.125, 12, rng.uniform(-9, 900)]
            )
            iso3_code = rng.choice([country] * 8 + ["", None])
            country_field = {"id": country[:2], "value": rng.choice(NAMES)}
            records.append(
                record(
                    year,
                    value,
                    country,
                    indicator,
                    countryiso3code=iso3_code,
                    country=country_field,
                )
            )
        text = body(
            *records,
            *rng.choice([[], [], [None, {}, 7]]),
            pages=rng.choice([1, 1, 1, 2, 4]),
        )
        return (
            json.dumps(json.loads(text), indent=1, ensure_ascii=False)
            if rng.random() < 0.3
            else text
        )

    def simulate_request(run: int, series: tuple[str, str], years: range) -> dict:
        text = make_valid_body(*series, years)
        overrides = rng.choice(
            [
                *[{}] * 7,
                {"status": None, "error": "timed out", "body": None},
                {"error": "reset"},
                {"status": rng.choice([399, 400, 503, None])},
                {"body": rng.choice(MALFORMED_BODIES)},
                {"body": rng.choice(RECORDLESS_BODIES)},
            ]
        )
        row = response(
            text,
            run,
            *series,
            page=rng.choice([1, 1, 1, 2]),
            elapsed_ms=rng.randrange(9000),
        )
        delay = timedelta(minutes=rng.choice([0, 10, 60, 70, rng.uniform(0, 150)]))
        return {
            **row,
            "start_year": min(2010, years.start),
            "fetched_at": row["run_at"] + delay,
            **overrides,
        }

    recent_years = range(2020, 2027)
    runs = {
        1: (0.6, recent_years),
        2: (0.6, recent_years),
        3: (0.3, range(2000, 2016)),
    } | dict.fromkeys([4, 5, 6], (0.1, recent_years))
    rows = [
        simulate_request(run, series, years)
        for run, (fraction, years) in runs.items()
        for series in _sample_series(rng, fraction)
        for _ in range(rng.choice([1, 2, 4]))
    ]
    malformed_records = [
        record("2020Q1", 1),
        record("٢٠٢٠", 1),
        record(2020, "n/a"),
        record(2020, "1,204.5"),
        record(2020, True),
        record(2020, 1, country=None),
        record(2020, 1, indicator="no object"),
    ]
    return [
        *rows,
        response(body(record("2020Q1", None), record(2026, 3.5, measure=GROWTH)), 2),
        response(body(*malformed_records), 4),
        response(body(record(1999, 1)), 5),
        response(body(record(2001, 1, country={"id": "IN"}), record(2002, 1e18)), 6),
        *[response(None, 7, country, status=500) for country in COUNTRY_CODES],
    ]

"""Pure-Python reference implementation used to verify the Spark load job. Processes each run row by row."""

import math
from collections import defaultdict
from dataclasses import dataclass, field
from decimal import ROUND_HALF_UP, Decimal
from itertools import pairwise

from macropanel.catalog import GDP, GROWTH, POPULATION

TEXT_LIMITS = {
    "country_code": 3,
    "country_name": 100,
    "indicator_code": 50,
    "indicator_name": 255,
}
PERIOD_ENDS = {2010: "2000s", 2015: "2010-2015", 2020: "2015-2020", 2025: "2020s"}


def to_cents(value: float) -> float:
    return round(value * 100) / 100.0 if math.isfinite(value) else value


def to_decimal(value: float) -> Decimal:
    return Decimal(repr(value)).quantize(Decimal("0.01"), ROUND_HALF_UP)


def key_of(row: dict) -> tuple:
    return row["country_code"], row["indicator_code"], row["year"]


def fits(row: dict) -> bool:
    has_valid_strings = all(
        row[name] is not None and len(row[name]) <= limit
        for name, limit in TEXT_LIMITS.items()
    )
    return has_valid_strings and abs(row["value"]) < 1e18


@dataclass
class ReferenceTables:
    """``main`` maps keys to rows; the derived tables map keys to tuples of their non-key columns."""

    continents: dict[str, str]
    main: dict[tuple, dict]
    latest: dict[tuple, tuple] = field(default_factory=dict)
    changes: dict[tuple, tuple] = field(default_factory=dict)
    summary: dict[tuple, tuple] = field(default_factory=dict)
    report: dict[tuple, tuple] = field(default_factory=dict)

    def load(self, observations: list[dict]) -> None:
        for run_at in sorted({row["run_at"] for row in observations}):
            self._load_run(
                run_at,
                {row["seq"]: row for row in observations if row["run_at"] == run_at},
            )

    def _load_run(self, run_at, rows_by_seq: dict[int, dict]) -> None:
        extracted = [
            row for _, row in sorted(rows_by_seq.items()) if row["value"] is not None
        ]
        first_by_key = {key_of(row): row for row in reversed(extracted)}
        cleaned_rows = [
            {**row, "value": to_cents(row["value"])}
            for row in first_by_key.values()
            if not math.isnan(row["value"])
        ]
        inserted = matched = 0
        if not extracted:
            status = "empty"
        elif any(
            row["country_code"] is None or (row["year"] or 0) < 2000
            for row in cleaned_rows
        ):
            status = "invalid"
        elif not all(map(fits, cleaned_rows)):
            status = "unstorable"
        else:
            matched = sum(key_of(row) in self.main for row in cleaned_rows)
            inserted = len(cleaned_rows) - matched
            self._upsert_main(run_at, cleaned_rows)
            status = self._derive(run_at, sorted(cleaned_rows, key=key_of))
        self.report[run_at,] = (
            status,
            len(extracted),
            len(extracted) - len(first_by_key),
            len(cleaned_rows),
            inserted,
            matched,
        )

    def _upsert_main(self, run_at, cleaned_rows: list[dict]) -> None:
        for row in cleaned_rows:
            new_row = {
                **row,
                "decade": row["year"] // 10 * 10,
                "period": next(
                    (label for end, label in PERIOD_ENDS.items() if row["year"] <= end),
                    None,
                ),
                "continent": self.continents.get(row["country_code"]),
                "loaded_at": run_at,
            }
            target_row = self.main.get(key_of(row), new_row)
            self.main[key_of(row)] = {
                **target_row,
                "value": to_decimal(row["value"]),
                "extracted_at": row["extracted_at"],
            }

    def _derive(self, run_at, cleaned_rows: list[dict]) -> str:
        changes = {
            key_of(row): (
                to_decimal(row["value"]),
                to_decimal((row["value"] / base["value"] - 1) * 100),
            )
            for base, row in pairwise(cleaned_rows)
            if key_of(base)[:2] == key_of(row)[:2] and base["value"] != 0
        }
        if any(abs(change) >= 10**8 for _, change in changes.values()):
            return "facts_only"
        self.changes |= changes
        for series_key, row in {key_of(row)[:2]: row for row in cleaned_rows}.items():
            _upsert_if_changed(
                self.latest, series_key, (row["year"], to_decimal(row["value"])), run_at
            )
        self._summarise(run_at)
        return "loaded"

    def _summarise(self, run_at) -> None:
        latest_by_country = defaultdict(dict)
        for (country, indicator, _), row in sorted(self.main.items()):
            latest_by_country[country,][indicator] = row
        for country, rows in latest_by_country.items():
            gdp, population, growth = (
                rows.get(code, {}).get("value") for code in (GDP, POPULATION, GROWTH)
            )
            latest_name = max(
                (row["year"], row["country_name"]) for row in rows.values()
            )[1]
            name = self.summary.get(country, [latest_name])[0]
            rounded_population = (
                None
                if population is None
                else int(population.to_integral_value(ROUND_HALF_UP))
            )
            _upsert_if_changed(
                self.summary,
                country,
                (name, len(rows), gdp, rounded_population, growth),
                run_at,
            )


def _upsert_if_changed(table: dict, key: tuple, values: tuple, run_at) -> None:
    if table.get(key, ())[:-1] != values:
        table[key] = (*values, run_at)

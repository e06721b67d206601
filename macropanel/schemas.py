"""Schemas of the tables that the jobs read and write.

A *series* is a country and an indicator, a *key* is a series and a year, and a *run* is all rows
from one extraction, identified by ``run_at``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

SERIES_KEY = ["country_code", "indicator_code"]
PANEL_KEY = [*SERIES_KEY, "year"]
COUNTRY_YEAR_KEY = ["country_code", "year"]
RUN_SERIES_KEY = ["run_at", *SERIES_KEY]
RUN_PANEL_KEY = ["run_at", *PANEL_KEY]
PAGE_REQUEST_KEY = [*RUN_SERIES_KEY, "page"]

STORED_VALUE_TYPE = "decimal(20,2)"
STORED_PERCENT_TYPE = "decimal(10,2)"

# Storage limits: the maximum length of each string column, and the smallest magnitudes that overflow the decimal types.
TEXT_LIMITS = {
    "country_code": 3,
    "country_name": 100,
    "indicator_code": 50,
    "indicator_name": 255,
    "period": 20,
    "continent": 50,
}
VALUE_LIMIT = 1e18
PERCENT_LIMIT = 99_999_999.995


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, primary key, columns with their Spark SQL types, and non-key NOT NULL columns.

    Append-only tables don't need a key.
    """

    name: str
    key: Sequence[str]
    columns: Mapping[str, str]
    not_null: Sequence[str] = ()

    @property
    def payload(self) -> list[str]:
        return [name for name in self.columns if name not in self.key]

    @property
    def required(self) -> list[str]:
        return [*self.key, *self.not_null]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


SERIES_COLUMNS = {"country_code": "string", "indicator_code": "string"}
KEY_COLUMNS = {**SERIES_COLUMNS, "year": "int"}
NAMED_KEY_COLUMNS = {
    "country_code": "string",
    "country_name": "string",
    "indicator_code": "string",
    "indicator_name": "string",
    "year": "int",
}

# Input tables. Rows of RESPONSES or OBSERVATIONS that share a primary key are duplicates of the same record.

COUNTRIES = Table(
    "countries",
    ["country_code"],
    {"country_code": "string", "country_name": "string", "catalog_pos": "bigint"},
)
INDICATORS = Table(
    "indicators",
    ["indicator_code"],
    {"indicator_code": "string", "indicator_name": "string", "catalog_pos": "bigint"},
)
CONTINENTS = Table(
    "continent_map", ["country_code"], {"country_code": "string", "continent": "string"}
)
RESPONSES = Table(
    "api_responses",
    ["response_id"],
    {
        "response_id": "bigint",
        "run_at": "timestamp",
        **SERIES_COLUMNS,
        "start_year": "int",
        "end_year": "int",
        "page": "int",
        "fetched_at": "timestamp",
        "elapsed_ms": "int",
        "status": "int",
        "error": "string",
        "body": "string",
    },
)
OBSERVATIONS = Table(
    "observations",
    ["seq"],
    {
        "seq": "bigint",
        "run_at": "timestamp",
        **NAMED_KEY_COLUMNS,
        "value": "double",
        "extracted_at": "timestamp",
    },
)
COUNTRY_RELOADS = Table("country_reloads", OBSERVATIONS.key, OBSERVATIONS.columns)
STORED_PANEL = Table(
    "stored_panel",
    PANEL_KEY,
    {
        **NAMED_KEY_COLUMNS,
        "value": STORED_VALUE_TYPE,
        "decade": "int",
        "period": "string",
        "continent": "string",
        "extracted_at": "timestamp",
        "loaded_at": "timestamp",
    },
)

# The four target tables that a load maintains.

MAIN = Table(
    "economic_indicators",
    PANEL_KEY,
    STORED_PANEL.columns,
    not_null=["country_name", "indicator_name"],
)
LATEST = Table(
    "latest_indicators",
    SERIES_KEY,
    {
        **SERIES_COLUMNS,
        "latest_year": "int",
        "latest_value": STORED_VALUE_TYPE,
        "updated_at": "timestamp",
    },
)
YOY_CHANGES = Table(
    "yoy_changes",
    PANEL_KEY,
    {**KEY_COLUMNS, "value": STORED_VALUE_TYPE, "yoy_change": STORED_PERCENT_TYPE},
)
SUMMARY = Table(
    "country_summary",
    ["country_code"],
    {
        "country_code": "string",
        "country_name": "string",
        "total_indicators": "int",
        "latest_gdp": STORED_VALUE_TYPE,
        "latest_population": "bigint",
        "avg_gdp_growth": STORED_PERCENT_TYPE,
        "updated_at": "timestamp",
    },
)

# Tables derived from the full main table rather than from individual runs.

YEARLY_CHANGES = Table(
    "yearly_changes",
    PANEL_KEY,
    {
        **KEY_COLUMNS,
        "value": STORED_VALUE_TYPE,
        "base_year": "int",
        "yoy_change": "double",
    },
)
DECADE_AVERAGES = Table(
    "decade_averages",
    [*SERIES_KEY, "decade"],
    {**SERIES_COLUMNS, "decade": "int", "years": "int", "value": "double"},
)

# Per-run count of rows whose year-over-year change is undefined because the base is zero.
ZERO_BASES = Table(
    "zero_bases", ["run_at"], {"run_at": "timestamp", "zero_bases": "bigint"}
)

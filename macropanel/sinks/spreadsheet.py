"""Export the panel as wide-format CSV for spreadsheets: one row per series and one column per year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.catalog import TRACKED_YEARS
from macropanel.files import (
    list_names,
    write_text_atomically,
    read_text,
    generate_unique_path,
)
from macropanel.schemas import SERIES_KEY, STORED_VALUE_TYPE

_LABEL_COLUMNS = ["country_code", "country_name", "indicator_code", "indicator_name"]
# Escape quotes by doubling and preserve surrounding whitespace. Nulls are written as empty fields, empty strings as "".
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_series(
    panel: DataFrame, export_dir: str, years: tuple[int, int] = TRACKED_YEARS
) -> str:
    """Export each series that has a row in the year range and return the output path.

    Country and indicator names come from the series' latest year in that range. Each export is
    written to a numbered subdirectory and supersedes the previous one only once it is complete.
    """
    year_col = F.col("year")
    spark = panel.sparkSession
    name_aggs = [
        F.max_by(name, year_col).alias(name)
        for name in ("country_name", "indicator_name")
    ]
    year_columns = _year_columns(years)
    value_aggs = [
        F.max(F.when(year_col == year, F.col("value"))).alias(column)
        for year, column in year_columns.items()
    ]
    pivoted = (
        panel.filter(year_col.between(*years))
        .groupBy(*SERIES_KEY)
        .agg(*name_aggs, *value_aggs)
    )
    version = f"{len(list_names(spark, f'{export_dir}/complete')) + 1:06d}"
    output_path = generate_unique_path(export_dir, f"export-{version}")
    pivoted.select(*_LABEL_COLUMNS, *year_columns.values()).write.options(
        **_CSV_OPTIONS
    ).csv(output_path)
    write_text_atomically(
        spark,
        f"{export_dir}/complete",
        f"{version}.txt",
        output_path.rpartition("/")[2],
    )
    return output_path


def read_export(
    spark: SparkSession, export_dir: str, years: tuple[int, int] = TRACKED_YEARS
) -> DataFrame:
    """Read the latest completed export."""
    latest_export = read_text(
        spark,
        f"{export_dir}/complete/{list_names(spark, f'{export_dir}/complete')[-1]}",
    )
    columns = [
        *[f"{name} string" for name in _LABEL_COLUMNS],
        *[f"{name} {STORED_VALUE_TYPE}" for name in _year_columns(years).values()],
    ]
    reader = spark.read.schema(", ".join(columns)).options(
        **_CSV_OPTIONS, multiLine=True, lineSep="\n", mode="FAILFAST"
    )
    # Spark also reads quoted empty strings as null. Labels are never null, so restore the empty strings.
    return reader.csv(f"{export_dir}/{latest_export}").fillna("", _LABEL_COLUMNS)


def _year_columns(years: tuple[int, int]) -> dict[int, str]:
    return {year: f"y{year}" for year in range(years[0], years[1] + 1)}

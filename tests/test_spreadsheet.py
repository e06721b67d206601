import csv
from pathlib import Path

from macropanel.sinks.spreadsheet import export_series, read_export
from tests.builders import cents, panel, collect_sorted, stored

YEARS = (2020, 2021)
NAMES = [
    'Isle, "the" ',
    " two\nlines",
    "carriage\r\nreturn\r",
    "",
    "back\\slash\\",
    '"',
    '""',
]
NAMES += ["#Café 𝔘", "null", "\t"]


def test_text_and_decimals_round_trip_with_spark_and_python_csv_readers(
    spark, tmp_path
):
    large_decimal = "999999999999999999.99"
    rows = [stored(2021, large_decimal, name, country_name=name) for name in NAMES]
    export_dir = export_series(panel(spark, *rows), str(tmp_path), YEARS)
    spark_rows = collect_sorted(
        read_export(spark, str(tmp_path), YEARS),
        "country_code",
        "country_name",
        "y2020",
        "y2021",
    )
    assert spark_rows == [
        (name, name, None, cents(large_decimal)) for name in sorted(NAMES)
    ]

    csv_rows = []
    for file in Path(export_dir).glob("*.csv"):
        with file.open(encoding="utf-8", newline="") as csv_file:
            csv_rows += [
                (record["country_name"], record["y2020"], record["y2021"])
                for record in csv.DictReader(csv_file)
            ]
    assert sorted(csv_rows) == [(name, "", large_decimal) for name in sorted(NAMES)]


def test_export_overwrites_previous_export(spark, tmp_path):
    export_series(
        panel(spark, stored(2020, 1), stored(2020, 1, "USA")), str(tmp_path), YEARS
    )
    rows = [
        stored(2020, 2),
        stored(2021, None, country_name="Renamed"),
        stored(2022, 3),
        stored(2019, 1, "USA"),
    ]
    export_series(panel(spark, *rows), str(tmp_path), YEARS)
    assert collect_sorted(
        read_export(spark, str(tmp_path), YEARS), "country_name", "y2020", "y2021"
    ) == [("Renamed", 2, None)]

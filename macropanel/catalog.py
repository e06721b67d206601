"""Default countries, indicators and years to track, unless a job overrides them."""

from pyspark.sql import DataFrame, SparkSession

from macropanel.schemas import CONTINENTS, COUNTRIES, INDICATORS

# Inclusive range of years to fetch.
TRACKED_YEARS = (2010, 2023)

# Codes of the eight main indicators.
GDP = "NY.GDP.MKTP.CD"
GDP_PER_HEAD = "NY.GDP.PCAP.CD"
GROWTH = "NY.GDP.MKTP.KD.ZG"
POPULATION = "SP.POP.TOTL"
INFLATION = "FP.CPI.TOTL.ZG"
UNEMPLOYMENT = "SL.UEM.TOTL.ZS"
EXPORTS = "NE.EXP.GNFS.ZS"
IMPORTS = "NE.IMP.GNFS.ZS"

# Default indicator catalog in request order: code and name.
TRACKED_INDICATORS = [
    (GDP, "GDP (current US$)"),
    (GDP_PER_HEAD, "GDP per capita (current US$)"),
    (GROWTH, "GDP growth (annual %)"),
    (POPULATION, "Population, total"),
    (INFLATION, "Inflation, consumer prices (annual %)"),
    (UNEMPLOYMENT, "Unemployment, total (% of labor force)"),
    (EXPORTS, "Exports of goods and services (% of GDP)"),
    (IMPORTS, "Imports of goods and services (% of GDP)"),
]

# Default country catalog in request order: ISO code, name and continent.
TRACKED_COUNTRIES = [
    ("IND", "India", "Asia"),
    ("USA", "United States", "North America"),
    ("CHN", "China", "Asia"),
    ("GBR", "United Kingdom", "Europe"),
    ("JPN", "Japan", "Asia"),
    ("DEU", "Germany", "Europe"),
    ("BRA", "Brazil", "South America"),
]


def default_countries(spark: SparkSession) -> DataFrame:
    rows = [
        (code, name, pos) for pos, (code, name, _) in enumerate(TRACKED_COUNTRIES, 1)
    ]
    return spark.createDataFrame(rows, COUNTRIES.ddl)


def default_indicators(spark: SparkSession) -> DataFrame:
    rows = [(code, name, pos) for pos, (code, name) in enumerate(TRACKED_INDICATORS, 1)]
    return spark.createDataFrame(rows, INDICATORS.ddl)


def default_continents(spark: SparkSession) -> DataFrame:
    rows = [(code, continent) for code, _, continent in TRACKED_COUNTRIES]
    return spark.createDataFrame(rows, CONTINENTS.ddl)

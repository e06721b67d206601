"""One-year-ahead growth forecasts and recession risk, from models pooled across all countries."""

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macropanel.catalog import GROWTH
from macropanel.operators.lookup import lookup
from macropanel.operators.reshape import filter_indicator_values
from macropanel.operators.series import series_window, previous_year_value
from macropanel.schemas import COUNTRY_YEAR_KEY
from macropanel.scratch import checkpoint_rows

# Fraction of last year's world mean subtracted from a country's growth, because common shocks decay faster.
WORLD_DISCOUNT = 0.5
# Pseudo-count of average years added to each country's history, which shrinks estimates from short histories.
PRIOR_YEARS = 2
# Just enough regularisation to keep a fit defined when a feature is constant or perfectly separates the classes.
RIDGE_PENALTY = 1e-4
# Summation order during fitting is nondeterministic; rounding hides the floating-point noise.
ROUNDING_DIGITS = 8


def build_growth_features(panel: DataFrame) -> DataFrame:
    """Return the country-years with known current and ``previous`` growth, with ``features`` from earlier years only.

    The features are last year's growth minus a fraction of the world mean, and the
    country's mean excess growth over the world in all prior years.
    """
    growth = filter_indicator_values(panel, GROWTH).select(
        *COUNTRY_YEAR_KEY, F.col("value").alias("actual")
    )
    world_growth = checkpoint_rows(
        growth.groupBy("year").agg(F.avg("actual").alias("world"))
    )
    country_key = ["country_code"]
    history = series_window(country_key).rowsBetween(Window.unboundedPreceding, -1)
    previous = previous_year_value("actual", country_key).cast("double")
    momentum = previous - WORLD_DISCOUNT * previous_year_value("world", country_key)
    mean_excess = F.sum(F.col("actual") - F.col("world")).over(history).cast(
        "double"
    ) / (F.count("*").over(history) + PRIOR_YEARS)
    return checkpoint_rows(
        lookup(growth, world_growth, ["year"], "inner")
        .select(
            *COUNTRY_YEAR_KEY,
            "actual",
            previous.alias("previous"),
            F.array(momentum, mean_excess).alias("features")
        )
        .filter(F.col("previous").isNotNull())
        .withColumn("features", array_to_vector(F.col("features")))
    )


def growth_forecast(
    panel: DataFrame, model_path: str, last_training_year: int = 2020
) -> DataFrame:
    """Fit a linear regression on the training years, save it, and predict later years with the reloaded model.

    Falls back to last year's growth if the training set is empty.
    """
    train_df, test_df = _split_train_test(
        build_growth_features(panel), last_training_year
    )
    if train_df.isEmpty():
        scored_df = test_df.withColumn("prediction", F.col("previous"))
    else:
        model = _fit_and_reload(
            LinearRegression(labelCol="actual", regParam=RIDGE_PENALTY),
            train_df,
            model_path,
        )
        scored_df = model.transform(test_df)
    return scored_df.select(
        *COUNTRY_YEAR_KEY,
        "actual",
        F.round("prediction", ROUNDING_DIGITS).alias("predicted")
    )


def recession_risk(
    panel: DataFrame, model_path: str, last_training_year: int = 2020
) -> DataFrame:
    """Fit a logistic model of negative growth on the training years, save it, and reload it to score later years.

    Falls back to a probability of 0.5 if the training set is empty.
    """
    features_df = build_growth_features(panel).withColumn("shrank", F.col("actual") < 0)
    train_df, test_df = _split_train_test(
        features_df.withColumn("label", F.col("shrank").cast("double")),
        last_training_year,
    )
    if train_df.isEmpty():
        return test_df.select(
            *COUNTRY_YEAR_KEY, "shrank", F.lit(0.5).alias("probability")
        )
    model = _fit_and_reload(
        LogisticRegression(family="binomial", regParam=RIDGE_PENALTY),
        train_df,
        model_path,
    )
    probability = F.round(vector_to_array(F.col("probability"))[1], ROUNDING_DIGITS)
    return model.transform(test_df).select(
        *COUNTRY_YEAR_KEY, "shrank", probability.alias("probability")
    )


def _split_train_test(
    df: DataFrame, last_training_year: int
) -> tuple[DataFrame, DataFrame]:
    return df.filter(F.col("year") <= last_training_year), df.filter(
        F.col("year") > last_training_year
    )


def _fit_and_reload(estimator: Estimator, train_df: DataFrame, path: str) -> Model:
    model = estimator.fit(train_df)
    model.save(path)
    return type(model).load(path)

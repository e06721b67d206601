"""Robust linear regression with Huber loss, fitting all groups in the same passes over the data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel.catalog import GROWTH, UNEMPLOYMENT
from macropanel.functions.numbers import ratio
from macropanel.operators.cleaning import with_continent
from macropanel.operators.lookup import lookup
from macropanel.operators.picking import keep_first
from macropanel.operators.reshape import pivot_indicators
from macropanel.operators.series import previous_year_value
from macropanel.scratch import checkpoint_rows

# Weights of the outliers in the Hessian, one per candidate step in each iteration. 1 gives the iteratively
# reweighted least squares step, which always descends; 0 gives the Newton step, which ends on the exact minimum.
DAMPING_FACTORS = [1.0, 0.3, 0.1, 0.03, 0.01, 1e-3, 1e-5, 0.0]
GRADIENT_TOLERANCE = 1e-9
MAX_ITERATIONS = 100


def fit_unemployment_response(panel: DataFrame, continents: DataFrame) -> DataFrame:
    """Regress the yearly change in unemployment on growth for each continent."""
    change = F.col("unemployment") - previous_year_value(
        "unemployment", ["country_code"]
    )
    points = pivot_indicators(
        panel, {"growth": GROWTH, "unemployment": UNEMPLOYMENT}
    ).select(
        "country_code",
        F.col("growth").cast("double").alias("x"),
        change.cast("double").alias("y"),
    )
    return fit_huber_regression(
        with_continent(points.dropna(), continents), "continent"
    )


def fit_huber_regression(
    points: DataFrame, group_col: str, threshold: float = 0.5, min_points: int = 10
) -> DataFrame:
    """Regress ``y`` on ``x`` per group by minimising Huber loss: quadratic up to the threshold, linear beyond.

    Each iteration is one aggregation over the points that evaluates several candidate steps per group, so
    a group of any size is distributed across the cluster. Converged groups are skipped in later iterations.
    """
    # Wrapping the group key in a struct makes the join null-safe.
    points = checkpoint_rows(
        points.select(F.struct(group_col).alias("group"), "x", "y")
    )
    # Fit a + b*u, where u is the standardised x, starting from the least squares solution.
    x_stddev = F.stddev_pop("x")
    x_stats = F.struct(
        F.count("*").alias("points"),
        F.avg("x").alias("centre"),
        x_stddev.alias("spread"),
    )
    candidates = (
        points.groupBy("group")
        .agg(
            x_stats.alias("shape"),
            F.avg("y").alias("a"),
            ratio(F.covar_pop("x", "y"), x_stddev).alias("b"),
        )
        .filter((F.col("shape.points") >= min_points) & (F.col("shape.spread") > 0))
    )
    result_df = None
    for _ in range(MAX_ITERATIONS):
        best_df = checkpoint_rows(
            _select_best_candidates(points, candidates, threshold)
        )
        converged_df = best_df.filter("converged")
        unconverged_df = best_df.filter(~F.col("converged"))
        result_df = converged_df if result_df is None else result_df.union(converged_df)
        if unconverged_df.isEmpty():
            slope = F.col("b") / F.col("shape.spread")
            intercept = F.col("a") - slope * F.col("shape.centre")
            return result_df.select(
                "group.*",
                "shape.points",
                intercept.alias("intercept"),
                slope.alias("slope"),
            )
        candidates = _propose_newton_steps(unconverged_df)
    raise RuntimeError(f"the Huber fit did not converge in {MAX_ITERATIONS} passes")


def _select_best_candidates(
    points: DataFrame, candidates: DataFrame, threshold: float
) -> DataFrame:
    """Return each group's lowest-loss candidate, preferring converged ones, with its gradient and Hessian terms."""
    u = F.col("u")
    residual = F.col("residual")
    clipped_residual = F.col("pull")
    is_inlier = F.abs(residual) <= threshold
    scored_df = (
        lookup(points, checkpoint_rows(candidates), ["group"], "inner")
        .withColumn("u", (F.col("x") - F.col("shape.centre")) / F.col("shape.spread"))
        .withColumn("residual", F.col("y") - F.col("a") - F.col("b") * u)
        .withColumn(
            "pull",
            F.when(is_inlier, residual).otherwise(F.signum(residual) * threshold),
        )
        .groupBy(*candidates.columns)
        .agg(
            F.avg(clipped_residual * (residual - clipped_residual / 2)).alias("loss"),
            F.avg(clipped_residual).alias("pull_a"),
            F.avg(clipped_residual * u).alias("pull_b"),
            _weighted_moments(is_inlier.cast("double")).alias("inliers"),
            _weighted_moments(
                F.when(is_inlier, 0.0).otherwise(ratio(clipped_residual, residual))
            ).alias("outliers"),
        )
        .withColumn(
            "converged", F.hypot("pull_a", "pull_b") <= GRADIENT_TOLERANCE * threshold
        )
    )
    return keep_first(
        scored_df, ["group"], F.struct(~F.col("converged"), "loss", "a", "b")
    )


def _propose_newton_steps(fits: DataFrame) -> DataFrame:
    """Take one damped Newton step from each fit for every damping factor whose 2x2 system is solvable."""
    aa, ab, bb = (
        F.col("inliers")[power] + F.col("damping") * F.col("outliers")[power]
        for power in range(3)
    )
    determinant = aa * bb - ab * ab
    neg_grad_a = F.col("pull_a")
    neg_grad_b = F.col("pull_b")
    return (
        fits.withColumn("damping", F.explode(F.lit(DAMPING_FACTORS)))
        .filter((determinant > 1e-14 * aa * bb) | (F.col("damping") == 1))
        .select(
            "group",
            "shape",
            (F.col("a") + (bb * neg_grad_a - ab * neg_grad_b) / determinant).alias("a"),
            (F.col("b") + (aa * neg_grad_b - ab * neg_grad_a) / determinant).alias("b"),
        )
        .distinct()
    )


def _weighted_moments(weight: Column) -> Column:
    return F.array(
        F.avg(weight),
        F.avg(weight * F.col("u")),
        F.avg(weight * F.col("u") * F.col("u")),
    )

"""Tests that validate the models against NumPy reference implementations or on held-out data."""

import math
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from macropanel.catalog import GDP, GDP_PER_HEAD, GROWTH, INFLATION, UNEMPLOYMENT
from macropanel.models import (
    anomalies,
    cycles,
    effects,
    forecast,
    huber,
    imputation,
    peers,
    typology,
)
from macropanel.operators.groups import MAX_GROUP_ROWS_CONF
from macropanel.schemas import COUNTRY_YEAR_KEY, PANEL_KEY, SERIES_KEY
from macropanel.sources.tables import read_continents, read_panel
from tests.builders import (
    collect_tuples,
    observation,
    observations,
    panel,
    collect_sorted,
    stored,
    stored_series,
)


@pytest.fixture(params=["sf0.1", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return awkward_dir if request.param == "awkward" else f"{data_root}/{request.param}"


@pytest.fixture
def any_panel(spark, data_dir):
    return read_panel(spark, data_dir)


@pytest.fixture
def large_panel(spark, data_root):
    return read_panel(spark, f"{data_root}/sf0.1")


def local(rows, *index):
    """Collect a Spark DataFrame to pandas, casting decimal columns to double."""
    double_columns = {
        name: F.col(name).cast("double")
        for name, dtype in rows.dtypes
        if dtype.startswith("decimal")
    }
    pdf = rows.withColumns(double_columns).toArrow().to_pandas()
    return pdf.set_index(list(index)).sort_index() if index else pdf


def values(rows, *indicators):
    return local(
        rows.where(F.col("indicator_code").isin(*indicators))
        .select(*PANEL_KEY, "value")
        .dropna()
    )


def to_wide_table(rows, *indicators):
    wide_pdf = values(rows, *indicators).pivot(
        index=COUNTRY_YEAR_KEY, columns="indicator_code", values="value"
    )
    return wide_pdf[list(indicators)]


def standardise(pdf):
    return (pdf - pdf.mean()) / pdf.std(ddof=0)


def rms(errors):
    return math.sqrt(np.mean(np.square(errors)))


def perturb_values(rows, condition):
    return rows.withColumn(
        "value",
        F.when(condition, F.col("value") + 50)
        .otherwise(F.col("value"))
        .cast("decimal(20,2)"),
    )


def test_fixed_effects_match_dummy_variable_least_squares(any_panel):
    indicators = (GROWTH, INFLATION, UNEMPLOYMENT)
    result = local(effects.fit_country_year_effects(any_panel), *PANEL_KEY)
    observed = values(any_panel, *indicators)
    assert len(result) == len(observed)
    for _, group in observed.join(result, on=PANEL_KEY).groupby("indicator_code"):
        dummies = pd.get_dummies(group[COUNTRY_YEAR_KEY].astype(str)).to_numpy(float)
        fitted = dummies @ np.linalg.lstsq(dummies, group.value, rcond=1e-10)[0]
        assert_allclose(
            group[["fitted", "residual"]],
            np.c_[fitted, group.value - fitted],
            atol=1e-7,
        )


def test_fixed_effects_handle_countries_with_disjoint_years(spark):
    df = panel(
        spark,
        *stored_series(2000, [1, 2], country="A", indicator=GROWTH),
        *stored_series(2000, [3, 8], country="B", indicator=GROWTH),
        *stored_series(2010, [5, 50], country="C", indicator=GROWTH),
    )
    result = local(effects.fit_country_year_effects(df), *PANEL_KEY)
    assert_allclose(result.residual, [1, -1, -1, 1, 0, 0], atol=1e-9)


def assert_huber_minimum(x, y, intercept, slope):
    """Assert that the Huber loss gradient is zero, which implies a global minimum because the loss is convex."""
    clipped_residuals = np.clip(y - intercept - slope * x, -0.5, 0.5)
    assert_allclose(
        [
            clipped_residuals.mean(),
            (clipped_residuals * (x - x.mean())).mean() / x.std(),
        ],
        0,
        atol=1e-8,
    )


def test_unemployment_regression_minimises_huber_loss(spark, data_dir, any_panel):
    continents_df = read_continents(spark, data_dir)
    wide_pdf = to_wide_table(any_panel, GROWTH, UNEMPLOYMENT)
    lagged_unemployment = wide_pdf[UNEMPLOYMENT].rename(
        lambda year: year + 1, level="year"
    )
    points = (
        pd.DataFrame(
            {"x": wide_pdf[GROWTH], "y": wide_pdf[UNEMPLOYMENT] - lagged_unemployment}
        )
        .dropna()
        .reset_index()
    )
    groups = dict(
        list(
            points.groupby(
                points.country_code.map(dict(collect_tuples(continents_df))).fillna(
                    "none"
                )
            )
        )
    )
    fits = collect_tuples(
        huber.fit_unemployment_response(any_panel, continents_df).fillna("none")
    )
    assert {fit[0]: fit[1] for fit in fits} == {
        name: len(group) for name, group in groups.items() if len(group) >= 10
    }
    for continent, _, intercept, slope in fits:
        assert_huber_minimum(groups[continent].x, groups[continent].y, intercept, slope)


def test_huber_regression_converges_when_nearly_all_points_are_outliers(spark):
    rng = np.random.default_rng(2)
    groups = [
        pd.DataFrame(
            {
                "x": spread * rng.standard_cauchy(size),
                "y": noise * rng.standard_cauchy(size),
            }
        ).round(2)
        for size, spread, noise in product([10, 11, 60], [1, 1e4], [0, 0.3, 30, 1e5])
    ]
    groups.append(pd.DataFrame({"x": [0.0, 1.0] * 6, "y": [-9.0, -9.0, 9.0, 9.0] * 3}))
    ineligible_groups = [pd.DataFrame({"x": 0.1, "y": np.arange(12.0)}), groups[0][:9]]
    points = pd.concat(
        [
            group.assign(name=name)
            for name, group in enumerate(groups + ineligible_groups)
        ]
    )
    fits = collect_sorted(
        huber.fit_huber_regression(spark.createDataFrame(points), "name")
    )
    assert [fit[0] for fit in fits] == list(range(len(groups)))
    for group, (_, _, intercept, slope) in zip(groups, fits):
        assert_huber_minimum(group.x, group.y, intercept, slope)


def test_output_gap_satisfies_hp_filter_first_order_conditions(any_panel):
    gdp = values(any_panel, GDP).query("value > 0").sort_values(COUNTRY_YEAR_KEY)
    gdp["stretch"] = (gdp.groupby("country_code").year.diff() != 1).cumsum()
    gdp = gdp[gdp.groupby("stretch").year.transform("size") >= 5]
    result = local(cycles.compute_output_gap(any_panel), *COUNTRY_YEAR_KEY)
    assert len(result) == len(gdp) > 0
    for _, segment in gdp.join(result, on=COUNTRY_YEAR_KEY).groupby("stretch"):
        trend = np.log(segment.trend_gdp)
        assert_allclose(
            segment.gap_pct, 100 * (np.log(segment.value) - trend), atol=1e-8
        )
        assert_allclose(
            segment.gap_pct / 100,
            100 * np.convolve(np.diff(trend, 2), [1, -2, 1]),
            atol=1e-8,
        )


def split_growth_train_test(rows):
    growth = to_wide_table(rows, GROWTH)[GROWTH]
    samples = pd.DataFrame(
        {
            "actual": growth,
            "previous": growth.rename(lambda year: year + 1, level="year"),
        }
    ).dropna()
    return samples.query("year <= 2020"), samples.query("year > 2020")


def test_growth_forecast_beats_ar1_baseline(large_panel, tmp_path):
    train, test = split_growth_train_test(large_panel)
    result = local(
        forecast.growth_forecast(large_panel, str(tmp_path / "model")),
        *COUNTRY_YEAR_KEY,
    )
    assert result.actual.to_dict() == test.actual.to_dict()
    baseline = np.polyval(np.polyfit(train.previous, train.actual, 1), test.previous)
    assert rms(result.predicted - result.actual) <= rms(baseline - test.actual)


def test_recession_risk_has_auc_comparable_to_lagged_growth_and_beats_base_rate(
    large_panel, tmp_path
):
    train, test = split_growth_train_test(large_panel)
    result = local(
        forecast.recession_risk(large_panel, str(tmp_path / "model")), *COUNTRY_YEAR_KEY
    )
    is_recession = test.actual < 0

    def compute_auc(scores):
        return (scores.rank()[is_recession].mean() - (is_recession.sum() + 1) / 2) / (
            ~is_recession
        ).sum()

    assert result.shrank.to_dict() == is_recession.to_dict()
    assert compute_auc(result.probability) >= compute_auc(-test.previous) - 0.03
    assert rms(result.probability - is_recession) < rms(
        (train.actual < 0).mean() - is_recession
    )


@pytest.mark.parametrize("model", [forecast.growth_forecast, forecast.recession_risk])
def test_forecast_has_no_leakage_from_target_year(spark, awkward_dir, tmp_path, model):
    df = read_panel(spark, awkward_dir)
    forecasts = [
        collect_sorted(
            model(input_df, str(tmp_path / name))
            .where("year = 2021")
            .drop("actual", "shrank")
        )
        for name, input_df in {
            "plain": df,
            "other": perturb_values(df, F.col("year") >= 2021).repartition(3),
        }.items()
    ]
    assert forecasts[0] == forecasts[1] != []


@pytest.mark.parametrize(
    ("first_year", "expected"), [(2020, [4.0, 4.0, 1.0]), (2019, [4.0, 4.0])]
)
def test_forecasts_handle_zero_or_one_training_sample(
    spark, tmp_path, first_year, expected
):
    df = panel(spark, *stored_series(first_year, [4, 4, 1, -2], indicator=GROWTH))
    assert (
        list(
            local(
                forecast.growth_forecast(df, str(tmp_path / "growth")), "year"
            ).predicted
        )
        == expected
    )
    assert (
        local(forecast.recession_risk(df, str(tmp_path / "risk")))
        .probability.between(0, 1)
        .all()
    )


def split_holdout(rows):
    observed = values(rows, *imputation.IMPUTED_INDICATORS)
    is_holdout = (
        observed.year + observed.country_code.map(lambda code: sum(map(ord, code)))
    ) % 10 == 0
    return observed[~is_holdout], observed[is_holdout]


def test_imputation_fills_all_missing_years_without_holdout_leakage(spark, any_panel):
    train, holdout = split_holdout(any_panel)
    train_keys = set(train[PANEL_KEY].itertuples(index=False, name=None))
    missing_keys = {
        (*key[:2], year) for key in train_keys for year in range(2010, 2024)
    } - train_keys
    result = local(imputation.impute_with_holdout(any_panel), *PANEL_KEY)
    assert list(result.index) == sorted(missing_keys)
    assert_allclose(
        result.actual, holdout.set_index(PANEL_KEY).value.reindex(result.index)
    )
    assert np.isfinite(result.estimate).all()
    without_holdout_df = any_panel.join(
        spark.createDataFrame(holdout[PANEL_KEY]), PANEL_KEY, "left_anti"
    )
    assert_allclose(
        local(imputation.impute_with_holdout(without_holdout_df), *PANEL_KEY).estimate,
        result.estimate,
        atol=1e-7,
    )


def test_imputation_beats_series_mean_baseline(large_panel):
    means = split_holdout(large_panel)[0].groupby(SERIES_KEY).value.mean()
    holdout_results = (
        local(imputation.impute_with_holdout(large_panel))
        .dropna()
        .join(means, on=SERIES_KEY)
    )
    for _, group in holdout_results.groupby("indicator_code"):
        assert rms(group.estimate - group.actual) <= 0.85 * rms(
            group.value - group.actual
        )


def test_countries_are_assigned_to_nearest_cluster_centre(any_panel, store):
    wide_pdf = to_wide_table(
        any_panel.where("year >= 2010"), *typology.CLUSTER_FEATURES.values()
    )
    wide_pdf[GDP_PER_HEAD] = np.log(
        wide_pdf[GDP_PER_HEAD].where(wide_pdf[GDP_PER_HEAD] > 0)
    )
    features = standardise(wide_pdf.groupby("country_code").mean().dropna())
    result = local(typology.cluster_countries(any_panel, store), "country_code")
    centres = features.groupby(result.cluster).mean()
    distances = np.linalg.norm(
        features.to_numpy()[:, None] - centres.to_numpy(), axis=2
    )

    assert list(result.index) == list(features.index)
    assert list(centres.index) == list(range(min(5, len(features))))
    assert_allclose(result.distance, distances.min(axis=1), atol=1e-6)
    assert (result.distance**2).sum() <= 0.6 * features.size
    assert_allclose(
        local(store.read(typology.CLUSTER_CENTRES), "cluster")[
            list(typology.CLUSTER_FEATURES)
        ],
        centres,
        atol=1e-6,
    )
    repartitioned_result = local(
        typology.cluster_countries(any_panel.repartition(3), store), "country_code"
    )
    assert repartitioned_result.cluster.equals(result.cluster)


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_cluster_count_matches_distinct_feature_vectors_despite_duplicates(
    spark, store, kinds
):
    growth_rates = [0] * 60 + list(range(kinds))
    rows = [
        stored(2020, rate if indicator == GROWTH else 0.1, f"C{i}", indicator)
        for i, rate in enumerate(growth_rates)
        for indicator in typology.CLUSTER_FEATURES.values()
    ]
    result = local(typology.cluster_countries(panel(spark, *rows), store))
    assert sorted(set(result.cluster)) == list(range(kinds))
    assert_allclose(result.distance, 0, atol=1e-9)


def test_principal_components_match_svd(any_panel, store):
    features = standardise(
        to_wide_table(any_panel, *typology.PCA_FEATURES.values()).dropna()
    )
    _, singular_values, axes = np.linalg.svd(features, full_matrices=False)
    axes *= np.sign([[axis[np.abs(axis).argmax()]] for axis in axes])
    assert_allclose(
        local(
            typology.compute_principal_components(any_panel, store), *COUNTRY_YEAR_KEY
        ),
        features @ axes[:2].T,
        atol=1e-7,
    )
    loadings = local(store.read(typology.COMPONENT_LOADINGS), "component")
    # With few rows, the trailing components have zero variance, so their directions are undefined.
    rank = np.linalg.matrix_rank(features)
    assert_allclose(
        loadings[:rank],
        np.c_[singular_values**2 / (singular_values**2).sum(), axes][:rank],
        atol=1e-7,
    )
    assert_allclose(loadings.variance_share[rank:], 0, atol=1e-7)


def assert_near_neighbours(neighbours, points, k):
    distances = pd.DataFrame(
        np.linalg.norm(points.values[:, None] - points.values, axis=2),
        points.index,
        points.index,
    )
    k = min(k, len(points) - 1)
    assert sorted((point_id, rank) for point_id, _, rank, _ in neighbours) == sorted(
        product(points.index, range(1, k + 1))
    )
    assert len(
        {
            (point_id, neighbour_id)
            for point_id, neighbour_id, _, _ in neighbours
            if point_id != neighbour_id
        }
    ) == len(neighbours)
    assert_allclose(
        [row[3] for row in neighbours],
        [distances.at[row[0], row[1]] for row in neighbours],
        atol=1e-9,
    )
    kth_distances = dict(zip(points.index, np.sort(distances, axis=1)[:, k]))
    assert (
        np.mean(
            [
                distance <= kth_distances[point_id] + 1e-9
                for point_id, _, _, distance in neighbours
            ]
        )
        >= 0.9
    )


@pytest.mark.parametrize("size", ["sf0.001", "sf0.1"])
def test_peer_search_has_high_recall(spark, data_root, size):
    df = read_panel(spark, f"{data_root}/{size}")
    histories = (
        to_wide_table(df, GROWTH)[GROWTH]
        .unstack()
        .reindex(columns=range(2010, 2024))
        .dropna()
    )
    assert_near_neighbours(collect_tuples(peers.find_peer_countries(df)), histories, 5)


def test_neighbour_search_handles_duplicate_points_and_extreme_outliers(spark):
    rng = np.random.default_rng(4)
    vectors = np.r_[
        rng.normal(size=(600, 14)), np.ones((300, 14)), 1e9 + rng.normal(size=(100, 14))
    ]
    points = pd.DataFrame(vectors, index=[f"P{i}" for i in range(len(vectors))])
    df = spark.createDataFrame(
        list(zip(points.index, vectors.tolist())), "id string, vector array<double>"
    )
    assert_near_neighbours(
        collect_tuples(peers.find_nearest_neighbours(df, 5).neighbours), points, 5
    )


def test_comparisons_per_point_scale_sublinearly(spark):
    def measure_comparisons_per_point(size):
        vectors = np.random.default_rng(size).normal(size=(size, 14))
        df = spark.createDataFrame(
            pa.table({"id": list(map(str, range(size))), "vector": vectors.tolist()})
        )
        search = peers.find_nearest_neighbours(df, 5)
        neighbours = local(
            search.neighbours.where("int(id) < 500").withColumn(
                "id", F.col("id").cast("int")
            ),
            "id",
            "place",
        )
        kth_distances = [
            np.sort(np.linalg.norm(vectors - vector, axis=1))[5]
            for vector in vectors[:500]
        ]
        assert (
            np.mean(neighbours.distance.values <= np.repeat(kth_distances, 5) + 1e-9)
            >= 0.9
        )
        return search.comparisons / size

    assert measure_comparisons_per_point(10_000) < 2.5 * measure_comparisons_per_point(
        1_000
    )


def test_unit_errors_are_flagged_and_valid_values_are_not(spark, large_panel, store):
    ground_truth = (
        values(large_panel, GDP, GDP_PER_HEAD, UNEMPLOYMENT)
        .query("year == 2022 and value > 1")
        .sort_values(PANEL_KEY)
    )
    # Inject synthetic unit errors by multiplying every tenth value by 1000.
    error_mask = np.arange(len(ground_truth)) % 10 == 0
    incoming_rows = [
        observation(
            2022,
            row.value * (1000 if has_error else 1),
            1,
            row.country_code,
            row.indicator_code,
        )
        for row, has_error in zip(ground_truth.itertuples(), error_mask)
    ]
    history_df = large_panel.where("year < 2022")
    scores = local(
        anomalies.score_anomalies(
            observations(spark, *incoming_rows), history_df, store
        ),
        "seq",
    )
    assert scores.needs_review[error_mask].mean() >= 0.95
    assert scores.needs_review[~error_mask].mean() <= 0.02


def test_shock_shared_by_peers_scores_lower_than_isolated_shock(spark, store):
    rng = np.random.default_rng(6)
    countries = [f"C{i}" for i in range(20)]
    shocks = dict(zip(range(2000, 2020), [*rng.normal(0, 2, 19), 0]))
    history_rows = [
        stored(year, rng.normal(shocks[year], 0.2), code, GROWTH)
        for code in countries
        for year in shocks
    ]
    isolated_rows = [
        observation(2020, -6.0 if code == "C0" else 0.0, 1, code, GROWTH)
        for code in countries
    ]
    shared_rows = [observation(2020, -6.0, 2, code, GROWTH) for code in countries]
    non_finite_rows = [
        observation(2020, math.nan, 3, "C0", GROWTH),
        observation(None, math.inf, 4, "C0", GROWTH),
    ]
    scores_df = anomalies.score_anomalies(
        observations(spark, *isolated_rows, *shared_rows, *non_finite_rows),
        panel(spark, *history_rows),
        store,
    )
    isolated_score, shared_score, nan_score, inf_score = local(
        scores_df.where("country_code = 'C0'"), "run_at"
    ).score
    assert (
        isolated_score > 3 * shared_score
        and math.isnan(nan_score)
        and inf_score == math.inf
    )


def test_anomaly_scoring_combines_observations_and_history_with_one_shuffle_and_one_write(
    spark, store, monkeypatch, shuffles
):
    original_staged = anomalies.staged
    shuffle_counts = []

    def spy_staged(rows):
        shuffle_counts.append(shuffles(rows))
        return original_staged(rows)

    monkeypatch.setattr(anomalies, "staged", spy_staged)
    history_df = panel(spark, *stored_series(2010, [10, 20, None, 40, 50]))
    incoming_df = observations(
        spark, *[observation(2012, 30.0, seq=1)] * 2, observation(None, 30.0)
    )
    scores_df = anomalies.score_anomalies(incoming_df, history_df, store)
    assert shuffle_counts == [1]
    (_, basis, expected), (_, null_year_basis, _) = collect_sorted(
        scores_df, "seq", "basis", "expected"
    )
    assert (basis, expected, null_year_basis) == ("history", 30.0, "indicator")


def test_anomaly_scores_are_unchanged_when_series_and_peer_groups_exceed_size_limit(
    spark, store, configure
):
    rng = np.random.default_rng(7)
    series_keys = [
        *[(f"C{i}", "A.0") for i in range(4)],
        ("C0", "A.1"),
        ("C0", "A.2"),
        ("C1", "A.1"),
    ]
    history_df = panel(
        spark,
        *[
            stored(year, rng.normal(), *key)
            for key in series_keys
            for year in range(2010, 2019)
        ],
    )
    incoming_rows = [
        observation(year, rng.normal(), 1, *key)
        for key in series_keys
        for year in (2018, 2019, None)
    ]
    hot_key_rows = [
        observation(2018, rng.normal(), 1, *series_keys[0], seq=seq)
        for seq in range(100, 130)
    ]
    incoming_df = observations(spark, *incoming_rows, *hot_key_rows, *hot_key_rows[:3])
    expected = local(anomalies.score_anomalies(incoming_df, history_df, store), "seq")
    configure(MAX_GROUP_ROWS_CONF, "20")
    pd.testing.assert_frame_equal(
        local(anomalies.score_anomalies(incoming_df, history_df, store), "seq"),
        expected,
        rtol=1e-9,
    )
    assert len(expected) == len(incoming_rows) + len(hot_key_rows)

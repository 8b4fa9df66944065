"""Tests for the models, using NumPy reference solutions or accuracy on holdout days."""

from datetime import date
from itertools import product
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hazelake.feeds import POLLUTANTS
from hazelake.models import factors, levels, prediction, rhythms, surface
from hazelake.queries import with_shared_relations
from hazelake.sources.bronze import read_aqi_readings, read_weather
from tests.building import hours_from, place, reading
from tests.comparing import assert_same_rows, run_sql, select, sorted_tuples


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_map_is_balanced(filled_df, data_dir):
    measured = select(
        data_dir,
        "SELECT year, month, cell_row, cell_col, avg(aqi) AS aqi FROM indexed_air GROUP BY ALL",
    )
    expected = []
    for month, group in measured.groupby(["year", "month"]):
        observed = dict(zip(zip(group.cell_row, group.cell_col), group.aqi))
        offsets = list(product(range(-2, 3), repeat=2))
        cells = sorted(
            {(row + dr, col + dc) for row, col in observed for dr, dc in offsets}
        )
        index = {cell: i for i, cell in enumerate(cells)}
        matrix = np.eye(len(cells))
        for row, col in set(cells) - set(observed):
            neighbours = [
                (row - 1, col),
                (row + 1, col),
                (row, col - 1),
                (row, col + 1),
            ]
            neighbour_indices = [
                index[neighbour] for neighbour in neighbours if neighbour in index
            ]
            matrix[index[row, col], neighbour_indices] = -1 / len(neighbour_indices)
        values = np.linalg.solve(matrix, [observed.get(cell, 0) for cell in cells])
        expected += [
            (
                *month,
                *cell,
                cell in observed,
                pytest.approx(value, abs=surface.TOLERANCE),
            )
            for cell, value in zip(cells, values)
        ]
    assert sorted_tuples(filled_df) == expected


def test_map_interpolation_matches_direct_solution(spark, data_dir):
    assert_map_is_balanced(surface.map_fill(spark, data_dir), data_dir)


def test_interpolation_converges_when_small_tiles_need_multiple_passes(spark, inputs):
    rng = Random(2)
    degrees = [step * 1.25 for step in range(-2, 3)]
    sites = [place("S", "C", *coords) for coords in product(degrees, repeat=2)]
    inputs.readings(
        *(reading("2024-01-01T00:00", site, aqi=rng.uniform(0, 400)) for site in sites)
    )
    filled_df = surface.interpolate_map(
        read_aqi_readings(spark, inputs.folder), tile_side=12
    )
    assert_map_is_balanced(filled_df, inputs.folder)


def assert_baselines_are_least_squares(spark, data_dir):
    daily = select(
        data_dir,
        "SELECT state, capital, date, avg(aqi) AS aqi FROM indexed_air GROUP BY ALL",
    )
    by_location = [daily.state, daily.capital]
    dummies = pd.get_dummies(daily.date).astype(float)
    centred = [
        data - data.groupby(by_location).transform("mean")
        for data in (dummies, daily.aqi)
    ]
    daily["own"] = daily.aqi - dummies @ np.linalg.lstsq(*centred, rcond=1e-9)[0]
    expected = daily.groupby(["state", "capital"]).agg(
        {"aqi": ["size", "mean"], "own": "mean"}
    )
    actual = sorted_tuples(levels.location_baselines(spark, data_dir))
    assert [row[:2] for row in actual] == list(expected.index)
    np.testing.assert_allclose([row[2:] for row in actual], expected, atol=1e-4)


def test_baselines_match_least_squares_fit(spark, data_dir):
    assert_baselines_are_least_squares(spark, data_dir)


def test_baselines_handle_locations_with_little_or_no_date_overlap(spark, inputs):
    rng = Random(4)
    spans = [*((day, day + 1) for day in range(1, 9)), (20, 21), (21, 22), (28,)]
    inputs.readings(
        *(
            reading(
                f"2024-01-{day:02}T00:00", place(f"S{i}", "C"), aqi=rng.uniform(0, 300)
            )
            for i, days in enumerate(spans)
            for day in days
        )
    )
    assert_baselines_are_least_squares(spark, inputs.folder)


def test_weather_regression_matches_ridge_solution(spark, data_dir):
    examples = select(
        data_dir,
        """SELECT capital, aqi, 1.0 AS one, wind, rain, temp
        FROM (SELECT state, capital, date, avg(aqi) AS aqi FROM valid_air GROUP BY ALL)
        JOIN (
            SELECT state, capital, date, avg(wind_speed_kmph) AS wind,
                avg(precipitation_mm) AS rain, avg(max_temp_c) AS temp
            FROM valid_weather GROUP BY ALL
        ) USING (state, capital, date)""",
    ).dropna()
    expected = []
    for capital, group in examples.groupby("capital"):
        if len(group) >= 10:
            x = group[["one", "wind", "rain", "temp"]].to_numpy(float)
            y = group.aqi.to_numpy()
            coefficients = np.linalg.solve(x.T @ x + np.diag([0, 1, 1, 1]), x.T @ y)
            stats = (*coefficients, np.sqrt(np.mean((x @ coefficients - y) ** 2)))
            expected.append(
                (capital, len(group), *(pytest.approx(n, abs=1e-7) for n in stats))
            )
    assert expected
    assert sorted_tuples(factors.weather_regression(spark, data_dir)) == expected


def test_components_are_eigenvectors_of_the_correlation_matrix(spark, data_dir):
    complete = select(
        data_dir, f"SELECT {', '.join(POLLUTANTS)} FROM bronze_air"
    ).dropna()
    eigenvectors, eigenvalues, _ = np.linalg.svd(complete.corr())
    actual = factors.pollutant_components(spark, data_dir).toPandas()
    assert len(actual) == 18
    for index in range(3):
        rows = (
            actual[actual.component == index + 1]
            .set_index("measure")
            .loc[list(POLLUTANTS)]
        )
        eigenvector = eigenvectors[:, index] * np.sign(
            max(eigenvectors[:, index], key=abs)
        )
        np.testing.assert_allclose(rows.loading, eigenvector, atol=1e-8)
        np.testing.assert_allclose(
            rows.explained_share, eigenvalues[index] / 6, atol=1e-10
        )


def test_constant_pollutant_yields_no_components(spark, inputs):
    rows = [
        reading(None, **dict.fromkeys(POLLUTANTS, value) | {"co": 0.1})
        for value in (1, 2, 4)
    ]
    assert factors.pollutant_components(spark, inputs.readings(*rows).folder).isEmpty()


def clustering_cost(clustered):
    """Assert convergence and return the ratio of within-cluster to total sum of squares."""
    profiles = np.stack(clustered.profile)
    labels = clustered.cluster.to_numpy()
    assert set(labels) == set(range(min(4, len(np.unique(profiles, axis=0)))))
    centroids = np.array(
        [profiles[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_dist = distances[np.arange(len(profiles)), labels]
    np.testing.assert_allclose(clustered.distance, assigned_dist, atol=1e-9)
    assert (assigned_dist <= distances.min(axis=1) + 0.01).all()
    return (assigned_dist**2).sum() / max(
        ((profiles - profiles.mean(axis=0)) ** 2).sum(), 1e-12
    )


def test_hourly_profile_clustering_converges(spark, data_dir):
    expected = select(
        data_dir,
        """SELECT state, capital, list(mean ORDER BY hour) AS means
        FROM (SELECT state, capital, hour(timestamp) AS hour, avg(pm25) AS mean FROM valid_air
            GROUP BY ALL)
        WHERE mean > 0 GROUP BY ALL HAVING count(*) = 24 ORDER BY ALL""",
    )
    actual = (
        rhythms.daily_rhythm_clusters(spark, data_dir)
        .orderBy("state", "capital")
        .toPandas()
    )
    assert actual[["state", "capital"]].equals(expected[["state", "capital"]])
    np.testing.assert_allclose(
        np.stack(actual.profile), [m / m.mean() for m in expected.means]
    )
    clustering_cost(actual)


def cluster(spark, profiles):
    rows = [(str(i), "C", profile.tolist()) for i, profile in enumerate(profiles)]
    df = spark.createDataFrame(
        rows, "state string, capital string, profile array<double>"
    )
    return rhythms.cluster_profiles(df).toPandas()


def test_clustering_finds_global_optimum_for_small_input(spark):
    profiles = np.random.default_rng(6).uniform(0.5, 1.5, (7, 24))

    def cost(labels):
        groups = (profiles[np.array(labels) == label] for label in set(labels))
        return sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups)

    min_cost = min(cost((0, *labels)) for labels in product(range(4), repeat=6))
    assert clustering_cost(cluster(spark, profiles)) == pytest.approx(
        min_cost / cost([0] * 7)
    )


def test_clustering_isolates_rare_outlier_profiles(spark):
    rng = np.random.default_rng(8)
    centroids = rng.uniform(0.5, 1.5, (4, 24))
    centroids[3, 0] = 24
    noise = rng.normal(0, 0.05, (5003, 24))
    profiles = np.repeat(centroids, [3000, 1500, 500, 3], axis=0) + noise
    actual = cluster(spark, profiles)
    clustering_cost(actual)
    assert sorted(actual.cluster.value_counts()) == [3, 500, 1500, 3000]


@pytest.mark.parametrize("copies", [[5], [5, 3], [4000, 1, 1, 1]])
def test_up_to_k_distinct_profiles_get_separate_clusters(spark, copies):
    profiles = np.random.default_rng(3).uniform(0.5, 1.5, (len(copies), 24))
    profiles[-1] = profiles[0] + 1e-5 * (len(copies) > 1)
    assert clustering_cost(cluster(spark, np.repeat(profiles, copies, axis=0))) < 1e-9


def test_forecast_beats_persistence_baseline(spark, medium_dir):
    forecast_df = prediction.next_day_aqi_forecast(spark, medium_dir)
    labelled = forecast_df.toPandas().dropna(subset="actual_aqi")
    errors = labelled[["predicted_aqi", "previous_aqi"]].sub(
        labelled.actual_aqi, axis=0
    )
    model_rmse, baseline_rmse = np.sqrt((errors**2).mean())
    assert len(labelled) >= 500
    assert model_rmse <= 0.92 * baseline_rmse


def test_alert_risk_meets_auc_and_brier_score_baselines(spark, medium_dir):
    scored = prediction.next_day_alert_risk(spark, medium_dir).dropna().toPandas()

    def roc_auc(score):
        positives = score[scored.alerted].to_numpy()
        negatives = score[~scored.alerted].to_numpy()
        return (np.sign(positives[:, None] - negatives).mean() + 1) / 2

    assert scored.alerted.sum() >= 20
    assert roc_auc(scored.probability) >= roc_auc(scored.previous_peak)
    assert (
        (scored.probability - scored.alerted) ** 2
    ).mean() <= 0.9 * scored.alerted.var(ddof=0)


def test_forecasts_cover_every_day_with_previous_day_aqi(spark, data_dir):
    sql = """WITH days AS (
            SELECT state, capital, date, avg(aqi) AS mean, max(aqi) AS peak
            FROM indexed_air GROUP BY ALL
        )
        SELECT p.state, p.capital, p.date + 1 AS date, p.mean AS previous_aqi, n.mean AS actual_aqi,
            p.peak AS previous_peak, n.peak > 300 AS alerted
        FROM days p
        LEFT JOIN days n ON n.state = p.state AND n.capital = p.capital AND n.date = p.date + 1
        WHERE p.date + 1 >= DATE '2024-02-15'"""
    joined_df = prediction.next_day_aqi_forecast(spark, data_dir).join(
        prediction.next_day_alert_risk(spark, data_dir),
        ["state", "capital", "date"],
        "full",
    )
    valid_df = joined_df.where(
        "abs(predicted_aqi) < 1e6 AND probability BETWEEN 0 AND 1"
    )
    expected = run_sql(data_dir, with_shared_relations(sql))
    assert_same_rows(valid_df.drop("predicted_aqi", "probability"), expected)


@pytest.mark.parametrize(
    ("forecast", "column"),
    [
        (prediction.forecast_index, "predicted_aqi"),
        (prediction.forecast_alerts, "probability"),
    ],
)
def test_forecast_has_no_lookahead_leakage(spark, medium_dir, forecast, column):
    cutoff = prediction.DEFAULT_HOLDOUT
    feeds = [read_aqi_readings(spark, medium_dir), read_weather(spark, medium_dir)]
    history = [df.where(F.col("date") < cutoff) for df in feeds]
    full_data_df, history_only_df = (
        forecast(prediction.build_daily_features(*tables))
        .where(F.col("date") == cutoff)
        .select("state", "capital", column)
        for tables in (feeds, history)
    )
    assert not history_only_df.isEmpty()
    assert_same_rows(full_data_df, history_only_df)


def test_aqi_imputation_beats_mean_baseline_on_holdout(spark, medium_dir):
    complete = select(
        medium_dir,
        f"SELECT date, aqi FROM valid_air WHERE {' + '.join(POLLUTANTS)} IS NOT NULL",
    )
    training = complete[
        complete.aqi.notna() & (complete.date < prediction.DEFAULT_HOLDOUT)
    ]
    imputed = prediction.aqi_imputation(spark, medium_dir).drop("timestamp").toPandas()
    assert len(imputed) == len(complete) - len(training)
    assert imputed.aqi.isna().sum() == complete.aqi.isna().sum() > 0
    assert np.isfinite(imputed.estimated_aqi).all()
    baseline_mae = (imputed.aqi - training.aqi.mean()).abs().mean()
    assert (imputed.aqi - imputed.estimated_aqi).abs().mean() <= 0.3 * baseline_mae


@pytest.mark.parametrize("holdout", [date(2024, 1, 1), date(2024, 2, 8)])
def test_models_handle_empty_or_constant_training_data(spark, inputs, holdout):
    folder = inputs.readings(
        *map(reading, hours_from("2024-01-01T00:00", 40 * 24))
    ).folder
    forecast = prediction.next_day_aqi_forecast(spark, folder, holdout).toPandas()
    np.testing.assert_allclose(forecast.predicted_aqi, 10)
    risk = prediction.next_day_alert_risk(spark, folder, holdout).toPandas()
    assert risk.probability.between(0, 0.5).all()
    imputed = (
        prediction.aqi_imputation(spark, folder, holdout)
        .select("estimated_aqi")
        .toPandas()
    )
    np.testing.assert_allclose(imputed.estimated_aqi, 10)


@pytest.mark.parametrize("examples", [8, 29])
def test_imputation_learns_from_few_examples(spark, inputs, examples):
    rng = Random(examples)
    times = hours_from("2024-01-01T00:00", examples) + hours_from(
        "2024-02-15T00:00", 600
    )
    features = [{name: rng.uniform(5, 100) for name in POLLUTANTS} for _ in times]
    targets = np.array([2 * row["no2"] + row["o3"] for row in features])
    inputs.readings(
        *(reading(t, aqi=aqi, **row) for t, aqi, row in zip(times, targets, features))
    )
    scored = prediction.aqi_imputation(spark, inputs.folder).toPandas()
    baseline_mae = abs(scored.aqi - targets[:examples].mean()).mean()
    assert abs(scored.aqi - scored.estimated_aqi).mean() <= 0.35 * baseline_mae


def test_forecasts_learn_from_two_weeks_of_history(spark, inputs):
    days = hours_from("2024-02-01T12:00", 24 * 28)[::24]
    inputs.readings(
        *(reading(day, aqi=400.0 if n % 2 else 100.0) for n, day in enumerate(days))
    )
    forecasts = (
        prediction.next_day_aqi_forecast(spark, inputs.folder).dropna().toPandas()
    )
    assert abs(forecasts.predicted_aqi - forecasts.actual_aqi).max() < 30
    risks = prediction.next_day_alert_risk(spark, inputs.folder).dropna().toPandas()
    assert ((risks.probability > 0.5) == risks.alerted).all()

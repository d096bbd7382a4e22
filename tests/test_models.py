"""Tests for model accuracy on held-out rows and for data leakage."""

import math
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, pmod, when, xxhash64

from tests.builders import reading, readings, rows
from tests.compare import assert_matches_sql, close
from vanelog.models.anomalies import score_anomalies
from vanelog.models.forecast import forecast_temperature, predict_rain
from vanelog.models.imputation import impute_temperature
from vanelog.models.regimes import weather_regimes
from vanelog.operators.merge import ConflictPolicy, drop_null_keys
from vanelog.plans.upsert import merge_into
from vanelog.queries import weather
from vanelog.sources.snapshot import Snapshot

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def history(spark, medium_export):
    return drop_null_keys(Snapshot(spark, medium_export).readings())


def test_imputation_halves_error_of_secondary_sensor_baseline(
    spark, medium_export, history
):
    result_pdf = (
        weather.impute_temperature(spark, medium_export)
        .join(history, ["station", "dt"])
        .toPandas()
    )
    test_pdf = result_pdf.dropna(subset="actual")
    assert (
        len(test_pdf) >= 500
        and (test_pdf.dt.dt.day % 5 == 0).all()
        and result_pdf.estimate.notna().all()
    )
    assert (test_pdf.estimate - test_pdf.actual).abs().median() <= (
        test_pdf.tempb_avg_f - test_pdf.actual
    ).abs().median() / 2


def test_imputation_ignores_outliers_and_held_out_rows_and_handles_unseen_stations():
    def make_reading(minute, actual, station="wx_a"):
        return reading(
            f"2024-03-01 10:{minute:02}", station, temps_avg_f=actual, tempb_avg_f=50.0
        )

    train_rows = [make_reading(minute, 52.0) for minute in range(10)] + [
        make_reading(10, 120.0)
    ]
    test_rows = [
        make_reading(20, math.nan),
        make_reading(20, math.nan),
        make_reading(21, 490.0),
        make_reading(22, None, "wx_new"),
        make_reading(59, 52.3),
    ]
    result_df = impute_temperature(
        readings(*train_rows, *test_rows), held_out=F.minute("dt") == 59
    )
    assert rows(result_df, "actual", "estimate") == [(None, 52)] * 3 + [(52.3, 52)]


def test_temperature_forecast_beats_persistence_baseline(spark, medium_export):
    pdf = weather.forecast_next_hour_temperature(spark, medium_export).toPandas()
    assert len(pdf) >= 100
    assert (pdf.forecast - pdf.actual).abs().median() < 0.8 * (
        pdf.previous - pdf.actual
    ).abs().median()


def test_rain_forecast_brier_score_beats_best_constant_baseline(spark, medium_export):
    pdf = weather.predict_rain_next_hour(spark, medium_export).toPandas()
    labels = pdf.rained.astype(float)
    assert pdf.probability.between(0, 1).all() and 30 <= labels.sum() <= len(pdf) - 30
    assert ((pdf.probability - labels) ** 2).mean() <= 0.8 * labels.var(ddof=0)


@pytest.mark.parametrize(
    ("model", "output"),
    [(forecast_temperature, "forecast"), (predict_rain, "probability")],
)
def test_forecast_has_no_target_leakage(history, model, output):
    target_hour = history.agg(F.max("dt")).first()[0].replace(
        minute=0, second=0, microsecond=0
    ) - timedelta(hours=10)
    is_future = expr(f"dt >= '{target_hour}'")
    columns = ("temps_avg_f", "rain_inc_in", "hum_avg_pct", "lux_avg_lx")
    perturbed_df = history.withColumns(
        {name: when(is_future, 1).otherwise(col(name)) for name in columns}
    )

    def predict_by_station(df):
        return dict(
            rows(model(df).where(f"target_hour = '{target_hour}'"), "station", output)
        )

    expected = predict_by_station(history)
    actual = predict_by_station(perturbed_df)
    assert expected and all(
        close(value, actual[station]) for station, value in expected.items()
    )


def test_forecasts_handle_little_or_no_training_data():
    def make_records(day):
        return [
            reading(f"2024-03-{day} {hour}:00", temps_avg_f=50.0, rain_inc_in=0.0)
            for hour in (10, 11)
        ]

    for df, max_prob in (
        (readings(*make_records(20)), 0.5),
        (readings(*make_records(10), *make_records(20)), 0.1),
    ):
        assert rows(forecast_temperature(df), "forecast") == [(50,)]
        assert 0 <= predict_rain(df).first().probability <= max_prob


def test_regimes_explain_at_least_half_of_variance(spark, medium_export):
    pdf = weather.weather_regimes(spark, medium_export).toPandas()
    features = pdf[["temperature", "humidity", "wind_speed", "lux"]]
    scaled = (features - features.mean()) / features.std(ddof=0)
    within_cluster_sse = (
        ((scaled - scaled.groupby(pdf.regime).transform("mean")) ** 2).sum().sum()
    )
    assert set(pdf.regime) == set(range(6)) and within_cluster_sse <= scaled.size / 2


def test_constant_features_produce_single_regime():
    features = {
        "temps_avg_f": 0.1,
        "hum_avg_pct": 50.0,
        "vel_avg_mph": 0.0,
        "lux_avg_lx": 0,
    }
    df = readings(
        *(reading(f"2024-03-01 1{hour}:00", **features) for hour in range(3)),
        reading("2024-03-02"),
    )
    assert rows(weather_regimes(df), "regime") == [(0,)] * 3


def test_detects_injected_anomalies_within_valid_range(history):
    hash_bucket = pmod(xxhash64("station", "dt"), 100)
    has_temp_fault = (hash_bucket == 0) & col("tempb_avg_f").isNotNull()
    has_pressure_fault = hash_bucket == 1
    faulty_df = history.where(
        "temps_avg_f BETWEEN 0 AND 100 AND pres_avg_pa > 0"
    ).withColumns(
        {
            "planted": when(has_temp_fault, "sensor_gap").when(
                has_pressure_fault, "pressure"
            ),
            "temps_avg_f": col("temps_avg_f") + when(has_temp_fault, 12).otherwise(0),
            "pres_avg_pa": col("pres_avg_pa")
            - when(has_pressure_fault, 9000).otherwise(0),
        }
    )
    pdf = (
        score_anomalies(faulty_df)
        .join(faulty_df.select("station", "dt", "planted"), ["station", "dt"])
        .toPandas()
    )
    injected = pdf[pdf.planted.notna()]
    unmodified = pdf[pdf.planted.isna()]
    assert (
        len(injected) > 100
        and (injected.anomalous & (injected.signal == injected.planted)).mean() > 0.95
    )
    assert unmodified.anomalous.mean() < 0.03


def test_reading_without_valid_values_scores_zero():
    df = readings(
        reading("2024-03-01", temps_avg_f=490.0),
        reading("2024-03-02", hum_avg_pct=50.0),
    )
    assert rows(score_anomalies(df), "signal", "score", "anomalous") == [
        (None, 0, False),
        ("humidity", 0, False),
    ]


@pytest.mark.parametrize(
    ("query", "output", "statement"),
    [
        (weather.impute_temperature, "estimate", weather.ROWS_TO_IMPUTE_SQL),
        (
            weather.forecast_next_hour_temperature,
            "forecast",
            weather.TEMPERATURE_TARGETS_SQL,
        ),
        (weather.predict_rain_next_hour, "probability", weather.RAIN_TARGETS_SQL),
        (weather.weather_regimes, "regime", weather.COMPLETE_HOURS_SQL),
    ],
    ids=["imputation", "temperature", "rain", "regimes"],
)
def test_edge_case_data_yields_expected_rows_with_finite_outputs(
    spark, awkward_export, query, output, statement
):
    result_df = query(spark, awkward_export)
    assert_matches_sql(result_df.drop(output), statement, awkward_export)
    assert {math.isfinite(value) for (value,) in rows(result_df, output)} == {True}


def test_edge_case_data_yields_one_finite_score_per_key(spark, awkward_export):
    result_df = weather.score_reading_anomalies(spark, awkward_export)
    keys_df = (
        drop_null_keys(Snapshot(spark, awkward_export).readings())
        .select("station", "dt")
        .distinct()
    )
    assert rows(result_df, "station", "dt") == rows(keys_df)
    assert all(math.isfinite(score) for (score,) in rows(result_df, "score"))


def test_predict_rain_works_after_table_load_in_same_session(table):
    records = (
        reading(f"2024-03-01 {hour:02}:00", rain_inc_in=0.1 * (hour // 6 % 2))
        for hour in range(24)
    )
    merge_into(
        table,
        table.spark.createDataFrame(readings(*records).toArrow(), table.schema),
        ConflictPolicy.NEWEST_WINS,
    )
    probs = [
        prob
        for _, prob in rows(
            predict_rain(table.read(), holdout_hours=8), "target_hour", "probability"
        )
    ]
    assert [prob > 0.5 for prob in probs] == [False] * 3 + [True] * 5

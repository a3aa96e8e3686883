"""Tests that models beat their baselines on held-out data without target leakage."""

import os
from functools import partial
from zoneinfo import ZoneInfo

import numpy as np
import pytest
from pyspark.sql import functions as F

from storepulse import schemas
from storepulse.models import downtime, store_setup, temperature
from storepulse.operators.business_hours import normalize_business_hours
from storepulse.operators.polls import store_timeline
from storepulse.queries import predictions
from storepulse.queries.defaults import POLL_TRAINING_END, WEATHER_TRAINING_END
from storepulse.session import run_concurrently
from storepulse.sources.tables import read_store_tables, read_table
from tests.building import (
    LARGE_DATA_SETTINGS,
    assert_rows,
    at,
    settings,
    table,
    collect_tuples,
)


@pytest.fixture(scope="module")
def tables(spark, sample_dir):
    return read_store_tables(spark, sample_dir)


@pytest.fixture(scope="module")
def past(tables):
    train_df = store_timeline(tables.polls).where(
        F.col("timestamp_utc") < at(POLL_TRAINING_END)
    )
    return train_df.withColumn("down", (~F.col("is_active")).cast("int"))


def mean_squared_error(y_true, y_pred):
    return ((y_true - y_pred) ** 2).mean()


def test_poll_predictions_beat_base_rate_baseline(spark, sample_dir, past):
    pdf = predictions.predict_poll_inactive(spark, sample_dir).toArrow().to_pandas()
    y_true = pdf.is_inactive.astype(float)
    baseline = past.agg(F.avg("down")).first()[0]
    assert pdf.p_inactive.between(0, 1).all()
    assert mean_squared_error(y_true, pdf.p_inactive) < 0.4 * mean_squared_error(
        y_true, baseline
    )


def test_downtime_forecast_beats_mean_baseline(spark, sample_dir, past):
    pdf = predictions.forecast_hourly_downtime(spark, sample_dir).toArrow().to_pandas()
    assert len(pdf) == 72 * past.select("store_id").distinct().count()
    assert pdf.forecast_share.between(0, 1).all()
    hourly_df = past.groupBy("store_id", F.window("timestamp_utc", "1 hour")).avg(
        "down"
    )
    baseline = hourly_df.agg(F.avg("avg(down)")).first()[0]
    y_true = pdf.actual_share
    assert mean_squared_error(y_true, pdf.forecast_share) < 0.5 * mean_squared_error(
        y_true, baseline
    )


def test_future_statuses_do_not_leak_into_predictions(spark):
    def predict(last_status):
        history = [(1, "inactive", at("2023-01-22", hours=hour)) for hour in range(25)]
        latest_polls = [
            (store_id, last_status, at("2023-01-23 01:00")) for store_id in (1, 2)
        ]
        polls_df = table(spark, schemas.POLLS, history + latest_polls)
        per_poll_df = downtime.predict_poll_inactive(polls_df, "2023-01-23").drop(
            "is_inactive"
        )
        hourly_df = downtime.forecast_hourly_downtime(polls_df, "2023-01-23").drop(
            "actual_share"
        )
        return sorted(collect_tuples(per_poll_df)), sorted(collect_tuples(hourly_df))

    poll_predictions, hourly_forecasts = predict("active")
    assert (len(poll_predictions), len(hourly_forecasts)) == (3, 72)
    assert (poll_predictions, hourly_forecasts) == predict("inactive")


def test_clusters_are_compact_and_converged(spark, sample_dir, tables):
    clusters_df = predictions.cluster_downtime_profiles(spark, sample_dir)
    profiles_df = downtime.build_downtime_profiles(tables.polls, tables.zones).drop(
        "polls"
    )
    pdf = clusters_df.join(profiles_df, "store_id").toArrow().to_pandas()
    points = np.stack(pdf.profile)
    centroids = {
        cluster: points[pdf.cluster == cluster].mean(axis=0)
        for cluster in set(pdf.cluster)
    }
    assigned_dist = np.linalg.norm(
        points - np.stack([centroids[c] for c in pdf.cluster]), axis=1
    )
    nearest_dist = np.min(
        [np.linalg.norm(points - c, axis=1) for c in centroids.values()], axis=0
    )

    assert set(centroids) <= set(range(6))
    np.testing.assert_allclose(pdf.distance, assigned_dist, atol=1e-9)
    assert (assigned_dist <= nearest_dist + 1e-9).mean() >= 0.98
    assert (assigned_dist**2).sum() < 0.45 * ((points - points.mean(axis=0)) ** 2).sum()


def test_model_results_are_unchanged_under_large_data_settings(spark, awkward_dir):
    polls_df, hours_df, zones_df = read_store_tables(spark, awkward_dir)

    def run_models():
        profiles_df = downtime.build_downtime_profiles(polls_df, zones_df)
        inferred_df = store_setup.infer_store_timezone(polls_df, hours_df, zones_df)
        return sorted(collect_tuples(profiles_df)), sorted(collect_tuples(inferred_df))

    expected = run_models()
    with settings(spark, LARGE_DATA_SETTINGS):
        assert run_models() == expected


def test_inferred_timezones_beat_majority_class_baseline(spark, sample_dir):
    pdf = predictions.infer_store_timezone(spark, sample_dir).toArrow().to_pandas()
    labeled_pdf = pdf.dropna(subset="listed_zone")
    assert set(pdf.predicted_zone) <= set(labeled_pdf.listed_zone)
    baseline_accuracy = labeled_pdf.listed_zone.value_counts(normalize=True).max()
    assert (
        labeled_pdf.predicted_zone == labeled_pdf.listed_zone
    ).mean() > baseline_accuracy + 0.15


def test_timezone_inference_excludes_own_label(spark):
    # Every store is up from 09:00 to 17:00 UTC, which are its business hours in London.
    polls = [
        (
            store_id,
            "active" if 9 <= hour % 24 < 17 else "inactive",
            at("2023-01-09 00:30", hours=hour),
        )
        for store_id in range(4)
        for hour in range(100)
    ]
    hours = [
        (store_id, day, "09:00:00", "17:00:00")
        for store_id in range(4)
        for day in range(7)
    ]
    london, tokyo = "Europe/London", "Asia/Tokyo"
    inferred_df = store_setup.infer_store_timezone(
        table(spark, schemas.POLLS, polls),
        table(spark, schemas.BUSINESS_HOURS, hours),
        table(spark, schemas.ZONES, [(0, london), (1, tokyo)]),
    )
    expected = [
        (0, london, tokyo),
        (1, tokyo, london),
        (2, None, london),
        (3, None, london),
    ]
    assert_rows(inferred_df, expected)


def test_inferred_timezone_is_unaffected_by_removing_or_changing_own_label(
    spark, sample_dir
):
    store_ids = [476116054554, 819885464683, 788887796360]
    small_tables = read_store_tables(
        spark, os.path.join(os.path.dirname(sample_dir), "sf0.001")
    )
    polls_df, hours_df, zones_df = (
        df.where(F.col("store_id").isin(store_ids)) for df in small_tables
    )

    def predict(labels_df):
        inferred_df = store_setup.infer_store_timezone(polls_df, hours_df, labels_df)
        return dict(collect_tuples(inferred_df.drop("listed_zone")))

    leave_one_out_dfs = [
        zones_df.where(F.col("store_id") != store_id) for store_id in store_ids
    ]
    relabeled_dfs = [
        other_zones_df.union(
            table(spark, schemas.ZONES, [(store_id, "Asia/Kathmandu")])
        )
        for store_id, other_zones_df in zip(store_ids, leave_one_out_dfs, strict=True)
    ]
    runs = (
        partial(predict, df) for df in (zones_df, *leave_one_out_dfs, *relabeled_dfs)
    )
    baseline, *perturbed_results = run_concurrently(spark, *runs)
    for store_id, perturbed in zip(2 * store_ids, perturbed_results, strict=True):
        assert perturbed[store_id] == baseline[store_id]


def test_timezone_inference_distinguishes_zones_differing_only_in_dst(spark):
    zone_names = ["America/Denver", "America/Phoenix", "America/Los_Angeles"] * 2 + [
        "America/Boise"
    ]
    timestamps = [at("2022-10-30 00:30", hours=hour) for hour in range(14 * 24)]
    polls = [
        (
            store_id,
            "active" if 9 <= timestamp.astimezone(zone).hour < 17 else "inactive",
            timestamp,
        )
        for store_id, zone in enumerate(map(ZoneInfo, zone_names))
        for timestamp in timestamps
    ]
    hours = [
        (store_id, day, "09:00:00", "17:00:00")
        for store_id in range(7)
        for day in range(7)
    ]
    inferred_df = store_setup.infer_store_timezone(
        table(spark, schemas.POLLS, polls),
        table(spark, schemas.BUSINESS_HOURS, hours),
        table(spark, schemas.ZONES, enumerate(zone_names)),
    )
    assert_rows(
        inferred_df.drop("listed_zone"), enumerate([*zone_names[:-1], "America/Denver"])
    )


def open_hours(hours_df):
    return {
        (store_id, day, hour)
        for store_id, day, start, end in collect_tuples(
            normalize_business_hours(hours_df)
        )
        for hour in range(24)
        if start <= hour * 3600 + 1800 < end
    }


def test_inferred_business_hours_beat_constant_baseline_on_held_out_stores(tables):
    is_held_out = F.pmod(F.xxhash64("store_id"), 3) == 0
    train_df = tables.hours.where(~is_held_out)
    inferred = open_hours(
        store_setup.infer_business_hours(tables.polls, train_df, tables.zones)
    )
    assert not {store_id for store_id, _, _ in inferred} & {
        s for (s,) in collect_tuples(train_df.select("store_id"))
    }

    actual = open_hours(
        tables.hours.where(is_held_out).join(tables.polls, "store_id", "left_semi")
    )
    store_ids = {store_id for store_id, _, _ in actual}
    errors = len({hour for hour in inferred if hour[0] in store_ids} ^ actual)
    baseline_errors = min(len(actual), len(store_ids) * 168 - len(actual))
    assert errors < 0.5 * baseline_errors


def test_temperature_estimates_beat_mean_baseline(spark, sample_dir):
    observations_df = read_table(spark, sample_dir, "observations")
    train_df = observations_df.where(F.col("observed_at") < at(WEATHER_TRAINING_END))
    baseline = train_df.agg(F.avg("temperature")).first()[0]
    pdf = predictions.estimate_temperature(spark, sample_dir).toArrow().to_pandas()
    mae = (pdf.temperature - pdf.estimated_temperature).abs().mean()
    assert mae < 0.3 * (pdf.temperature - baseline).abs().mean()


@pytest.mark.parametrize(
    ("history", "expected"), [([], 0), ([8.0], 8), ([7.0, 9.0, None], 8)]
)
def test_estimates_temperature_with_little_or_no_training_data(
    spark, history, expected
):
    rows = [(n, 1.0, 2.0, at("2023-01-20"), value) for n, value in enumerate(history)]
    rows.append((99, 1e300, -170.0, at("2023-01-26"), None))
    observations_df = table(spark, schemas.OBSERVATIONS, rows)
    assert_rows(
        temperature.estimate_temperature(observations_df, "2023-01-25"),
        [(99, None, expected)],
    )

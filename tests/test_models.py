"""Tests for model accuracy on held-out data and for data leakage into training."""

import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from casewright import FolderTables
from casewright.models import queries
from casewright.models.storage import fit_trends
from casewright.settings import DEFAULT_MONTH
from tests.helpers import (
    GIB,
    assert_rows_equal,
    assert_dataframes_equal,
    at,
    collect_rows,
    make_records,
)


@pytest.fixture(params=["sf0.01", "sf0.1"])
def tables(spark, sample_data, request):
    return FolderTables(spark, sample_data / request.param)


def test_forecast_beats_last_value_baseline(spark, tables):
    result = queries.storage_forecast(spark, tables).toPandas()
    assert np.isfinite(result.forecast_gb).all() and (result.forecast_gb >= 0).all()
    with_actuals = result[result.actual_gb > 0]

    def compute_mape(column):
        return (with_actuals[column] / with_actuals.actual_gb - 1).abs().mean()

    assert compute_mape("forecast_gb") <= 0.9 * compute_mape("last_gb")


def test_forecast_ignores_spikes_and_future_samples(spark, tables_with):
    def weeks_ago(count):
        return at("06-01") - timedelta(weeks=count)

    growing = [(1, weeks_ago(age), (100 - 7 * age) * GIB) for age in range(1, 10)]
    spiking = [
        (2, weeks_ago(age), (50 if age == 1 else 5) * GIB) for age in range(1, 10)
    ]
    shrinking = [(3, weeks_ago(9), 9 * GIB), (3, weeks_ago(8), GIB)]
    edge_cases = [
        (4, weeks_ago(1), 2 * GIB),
        (4, at("06-01"), 99 * GIB),
        (5, weeks_ago(1), None),
    ]
    samples = make_records(
        "workspace_id ts billable_bytes", *growing, *spiking, *shrinking, *edge_cases
    )
    forecast_df = queries.storage_forecast(spark, tables_with(storage_stats=samples))
    expected = [(1, 93, None, 126.5), (2, 50, None, 5), (3, 1, None, 0), (4, 2, 99, 2)]
    assert_rows_equal(
        forecast_df.withColumn("forecast_gb", F.round("forecast_gb", 3)), "*", expected
    )


def test_trend_is_fitted_on_full_history(spark, tables_with):
    sizes = [
        (at("06-01") - timedelta(weeks=age), min(800 - 7 * age, 700))
        for age in range(1, 60)
    ]
    samples = make_records(
        "ts billable_bytes", *[(ts, size * GIB) for ts, size in sizes]
    )
    trend_df = fit_trends(
        tables_with(storage_stats=samples)["storage_stats"], DEFAULT_MONTH
    )
    assert_rows_equal(trend_df, "gb_per_day last_gb", [(1, 700)])


def test_responsiveness_model_meets_auc_threshold(spark, tables):
    result = queries.responsiveness_model(spark, tables).toPandas()
    assert (
        len(result) == tables["case_documents"].count()
        and result.score.between(0, 1).all()
    )
    held_out = result[result.fold == "test"]
    positive = held_out.responsive.astype(bool)
    u_statistic = (
        held_out.score.rank()[positive].sum()
        - positive.sum() * (positive.sum() + 1) / 2
    )
    assert u_statistic / (positive.sum() * (~positive).sum()) >= 0.8


def test_scores_depend_only_on_term_texts_and_training_labels(spark, tables_with):
    responsive, not_responsive = [1], [2]

    def score_documents(held_out_choices):
        names = {1: "responsive ", 2: "Not Responsive"}, {
            3: "Fraud",
            4: "fraud ",
            5: "lunch",
        }
        choices = {
            1: responsive,
            2: not_responsive,
            3: responsive + not_responsive,
            4: None,
            5: held_out_choices,
            6: [],
        }
        links = [(1, 3), (2, 5), (3, 3), (3, 3), (3, 4), (4, 4), (5, 5), (6, 99)]
        tables = tables_with(
            case_artifacts=make_records(
                "artifact_id artifact_name", *names[0].items(), kind="choice"
            )
            + make_records("artifact_id artifact_name", *names[1].items(), kind="term"),
            case_documents=make_records("artifact_id choice_ids", *choices.items()),
            term_links=make_records("doc_id term_id", *links, report_id=1),
        )
        return queries.responsiveness_model(spark, tables).orderBy("artifact_id")

    result = score_documents(responsive)
    unlabelled = (None, "unlabelled")
    expected = [
        (True, "train"),
        (False, "train"),
        unlabelled,
        unlabelled,
        (True, "test"),
        unlabelled,
    ]
    assert collect_rows(result, "responsive fold") == expected
    scores = dict(collect_rows(result, "artifact_id score"))
    assert scores[1] == scores[3] == scores[4] > scores[6] > scores[2] == scores[5]
    assert (
        dict(collect_rows(score_documents(not_responsive), "artifact_id score"))
        == scores
    )


def test_page_estimates_beat_mean_baseline_on_held_out_data(spark, tables):
    result = queries.imaging_page_estimate(spark, tables).toPandas()
    assert (
        np.isfinite(result.predicted_pages).all()
        and (result.predicted_pages >= 1).all()
    )
    held_out = result[result.fold == "test"]
    log_actual = np.log(held_out.image_count)
    assert (
        (np.log(held_out.predicted_pages) - log_actual) ** 2
    ).mean() <= 0.75 * log_actual.var(ddof=0)


def test_page_estimates_ignore_held_out_counts_and_non_native_files(spark, tables_with):
    def estimate_pages(held_out_pages):
        pages = {1: 1, 2: 10, 3: 100, 4: 0, 5: held_out_pages, 6: None, 7: None}
        tables = tables_with(
            case_documents=make_records("artifact_id image_count", *pages.items()),
            case_files=make_records(
                "doc_id file_type size_bytes file_name",
                *[(doc_id, 0, 1000 * 10**doc_id, "a.PDF") for doc_id in (1, 2, 3)],
                *[(5, 0, 60_000, "a.pdf"), (5, 0, 40_000, None), (5, 1, 999, "a.tif")],
                *[(6, 0, None, "a.pdf"), (7, 0, 100_000, "a.unseen")],
            ),
        )
        return queries.imaging_page_estimate(spark, tables).drop("image_count")

    result = estimate_pages(3)
    rows_by_id = {row.artifact_id: row for row in result.collect()}
    assert [rows_by_id[doc_id].fold for doc_id in (1, 4, 5)] == [
        "train",
        "unlabelled",
        "test",
    ]
    assert [rows_by_id[doc_id].native_bytes for doc_id in (4, 5, 6)] == [
        None,
        100_000,
        None,
    ]
    assert all(
        math.isclose(rows_by_id[doc_id].predicted_pages, 10) for doc_id in (5, 7)
    )
    assert_dataframes_equal(estimate_pages(3000), result)


def test_detects_injected_reviewer_anomalies(spark, tables_with):
    def make_events(user, day, count=10, hour=10, action=1):
        start = at(f"05-{day:02} {hour:02}:00")
        return [
            (user, start + timedelta(seconds=second), action) for second in range(count)
        ]

    events = [
        event
        for day in range(1, 15)
        for user in (1, 2, 3)
        for event in make_events(user, day)
    ]
    events += [
        event
        for day in range(1, 7)
        for event in make_events(4, day, count=400, hour=23)
    ]
    events += (
        make_events(1, 20, count=400)
        + make_events(2, 21, hour=23)
        + make_events(3, 22, count=30, action=4)
    )
    events += make_events(9, 23, count=900)
    audit = make_records(
        "audit_id user_id ts action_code",
        *[(i, *event) for i, event in enumerate(events)],
    )
    users = make_records("user_id enabled", (1, True), (2, False), (3, True), (4, True))
    tables = tables_with(audit_records=audit + audit[:10] * 50, platform_users=users)
    ranked_df = queries.unusual_reviewer_days(spark, tables).orderBy("rank")
    assert collect_rows(
        ranked_df, "rank user_id activity_day reason account_status"
    ) == [
        (1, 9, date(2024, 5, 23), "volume", "unknown"),
        (2, 1, date(2024, 5, 20), "volume", "enabled"),
        (3, 2, date(2024, 5, 21), "odd_hours", "disabled"),
        (4, 3, date(2024, 5, 22), "edits", "enabled"),
    ]

"""Tests for model accuracy on holdout data and for data leakage from the holdout period."""

import math
import random
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from movemart.plain_sql import load_plain_sql
from movemart.plans.models.anomalies import AMOUNT_COLUMNS, transaction_anomalies
from movemart.plans.models.forecast import market_demand_forecast
from movemart.plans.models.hours import (
    billable_hours_model,
    build_line_features,
    predict_hours,
)
from movemart.plans.models.review_yield import anomaly_review_yield
from movemart.plans.models.risk import (
    build_booking_features,
    cancellation_risk,
    damage_claim_risk,
    score_risk,
)
from movemart.plans.models.segments import FEATURE_COLUMNS, account_segments
from movemart.plans.models.training import load_model
from movemart.sources.bronze import Bronze
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.messy_tables import generate_messy_tables
from tests.tables import make_claim, line, order, slot, transaction

HOLDOUT_START_TS = datetime(2024, 7, 1)
HOLDOUT_FILTER = "created_ts >= '2024-07-01'"


def is_held_out(row: dict, column: str = "created_ts") -> bool:
    return row[column] is not None and row[column] >= HOLDOUT_START_TS


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize(
    ("job", "outcome", "least_area", "largest_bias"),
    [
        (cancellation_risk, "cancelled", 0.70, 0.04),
        (damage_claim_risk, "had_claim", 0.66, 0.03),
    ],
)
def test_risk_model_meets_holdout_thresholds_and_reproduces_scores_after_reload(
    spark, sample_data, output_dir, job, outcome, least_area, largest_bias
):
    predictions = job(spark, sample_data("0.1"), output_dir).toPandas().dropna()
    labels = predictions[outcome].astype(bool)
    assert len(predictions) >= 2000
    assert area_under_roc(labels, predictions.risk) >= least_area
    assert abs(predictions.risk.mean() - labels.mean()) <= largest_bias

    bronze = Bronze.at(spark, sample_data("0.1"))
    model = load_model(spark, output_dir, job.__name__)
    rescored_df = score_risk(model, build_booking_features(bronze, bronze.orders))
    reloaded_scores = dict(collect_sorted_rows(rescored_df, "order_sfid", "risk"))
    assert list(predictions.order_sfid.map(reloaded_scores)) == pytest.approx(
        list(predictions.risk)
    )


def test_risk_scores_ignore_holdout_labels_and_post_booking_lines(
    spark, spark_at_scale, tables
):
    rows = generate_messy_tables(seed=3)
    holdout_ids = [row["order_sfid"] for row in rows["orders"] if is_held_out(row)]
    future_ts = datetime(2025, 1, 1)
    future_lines = [
        line(f"late-{sfid}", sfid, workers=9, created_ts=future_ts)
        for sfid in holdout_ids
    ]
    relabeled_orders = [
        row | {"order_status": "CANCELLED"} if is_held_out(row) else row
        for row in rows["orders"]
    ]
    cases = rows["cases"] + [make_claim(f"claim-{sfid}", sfid) for sfid in holdout_ids]
    overrides_by_job = {
        cancellation_risk: {"orders": relabeled_orders},
        damage_claim_risk: {"cases": cases},
    }
    for job, overrides in overrides_by_job.items():
        scores = dict(
            collect_sorted_rows(job(spark, tables(**rows)), "order_sfid", "risk")
        )
        modified_dir = tables(
            **rows | overrides | {"lines": rows["lines"] + future_lines}
        )
        modified_scores = dict(
            collect_sorted_rows(job(spark_at_scale, modified_dir), "order_sfid", "risk")
        )
        assert modified_scores == pytest.approx(scores)
        assert scores and all(0 < score < 1 for score in scores.values())


def test_hours_model_has_lower_mae_than_estimated_duration(
    spark, sample_data, output_dir
):
    predictions = billable_hours_model(spark, sample_data("0.1"), output_dir)
    billed_lines = predictions.where("billable_duration > 0").toPandas()
    estimates = billed_lines[["predicted_duration", "estimated_duration"]]
    errors = estimates.sub(billed_lines.billable_duration, axis=0)
    assert (
        errors.predicted_duration.abs().mean()
        <= 0.8 * errors.estimated_duration.abs().mean()
    )

    lines = Bronze.at(spark, sample_data("0.1")).lines.where(HOLDOUT_FILTER)
    rescored_df = predict_hours(
        load_model(spark, output_dir, "billable_hours"), build_line_features(lines)
    )
    assert_same_rows(collect_sorted_rows(rescored_df), collect_sorted_rows(predictions))


def test_hours_model_ignores_holdout_labels(spark, tables):
    lines = generate_messy_tables(seed=3)["lines"]
    relabeled_lines = [
        row | {"billable_duration": 99} if is_held_out(row) else row for row in lines
    ]
    before, after = (
        {
            row[0]: row[3]
            for row in collect_sorted_rows(
                billable_hours_model(spark, tables(lines=rows))
            )
        }
        for rows in (lines, relabeled_lines)
    )
    lines_with_workers = [row for row in lines if (row["workers"] or 0) > 0]
    eligible_lines = [
        row
        for row in lines_with_workers
        if is_held_out(row) and row["estimated_duration"]
    ]
    assert set(before) == {row["order_product_sfid"] for row in eligible_lines}
    assert after == pytest.approx(before)
    assert all(0 < hours < math.inf for hours in before.values())


def test_segments_are_five_compact_clusters_ordered_by_amount_paid(spark, sample_data):
    accounts = account_segments(spark, sample_data("0.1")).toPandas()
    log_features = np.log1p(accounts[list(FEATURE_COLUMNS)])
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(accounts.segment).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert centroids.paid.idxmin() == 0 and centroids.paid.idxmax() == 4
    assert (distances.argmin(axis=1) == accounts.segment).mean() >= 0.9
    assert (
        distances[accounts.index, accounts.segment].sum()
        <= 0.5 * (points.to_numpy() ** 2).sum()
    )


def test_segment_features_match_plain_sql(spark_at_scale, messy_data):
    expected = run_sql(messy_data, load_plain_sql("account_traits"))
    features = collect_sorted_rows(
        account_segments(spark_at_scale, messy_data), "account_sfid", *FEATURE_COLUMNS
    )
    assert_same_rows(features, expected.fetchall())


def test_identical_accounts_share_a_segment(spark, tables):
    data_dir = tables(orders=[order(sfid, account_sfid=sfid) for sfid in "abc"])
    assert (
        collect_sorted_rows(account_segments(spark, data_dir), "segment") == [(0,)] * 3
    )


def test_segmentation_handles_fewer_distinct_points_than_clusters(spark, tables):
    data_dir = tables(
        orders=[order(sfid, account_sfid=sfid) for sfid in "ab"],
        transactions=[transaction("t", 50, order_uuid="code-a")],
    )
    assert collect_sorted_rows(
        account_segments(spark, data_dir), "account_sfid", "segment"
    ) == [("a", 1), ("b", 0)]


def test_forecast_outperforms_last_week_baseline(spark, sample_data):
    forecast = market_demand_forecast(spark, sample_data("0.1")).toPandas()
    squared_errors = (
        forecast[["forecast_workers", "baseline_workers"]].sub(
            forecast.actual_workers, axis=0
        )
        ** 2
    )
    assert forecast.actual_workers.sum() >= 2000
    assert (
        squared_errors.forecast_workers.sum()
        <= 0.8 * squared_errors.baseline_workers.sum()
    )


def test_forecast_reports_holdout_demand_without_training_on_it(spark, tables):
    def make_demand_line(
        sfid: str, day: datetime, workers: int, market: str = "AAA", **columns
    ) -> dict:
        return line(
            sfid,
            "a",
            start_market_code=market,
            start_ts=day,
            workers=workers,
            **columns,
        )

    tuesday = datetime(2024, 6, 25, 23, 59)
    train = [make_demand_line("1", tuesday, 3)] * 2 + [
        make_demand_line("2", tuesday, 5, order_product_status="REMOVED")
    ]
    holdout = [
        make_demand_line("3", HOLDOUT_START_TS, 7),
        make_demand_line("4", HOLDOUT_START_TS, 9, market="NEW"),
    ]
    without_holdout = collect_sorted_rows(
        market_demand_forecast(spark, tables(lines=train))
    )
    with_holdout = collect_sorted_rows(
        market_demand_forecast(spark, tables(lines=train + holdout))
    )
    assert [row[4] for row in with_holdout] == [row[4] for row in without_holdout]
    assert [row[2] for row in with_holdout] == [7] + [0] * 27
    assert [row[3] for row in with_holdout] == [0, 3, 0, 0, 0, 0, 0] * 4
    assert all(row[4] >= 0 for row in with_holdout)


def test_injected_anomalies_rank_first(spark_at_scale, tables):
    # Synthetic data with two outliers: a refund of about 3x the charge and an overpaid crew.
    rng = random.Random(6)
    ids = [f"{n:03d}" for n in range(300)]
    transactions = []
    for sfid in ids:
        price = rng.choice([400, 500, 600])
        pay = 9000 if sfid == "007" else price * rng.choice([0.25, 0.5])
        transactions.append(
            transaction(f"charge-{sfid}", price, order_uuid=f"code-{sfid}")
        )
        transactions.append(transaction(f"pay-{sfid}", pay, job_slot_sfid=sfid))
    transactions += [
        transaction("refund", -1500, order_uuid="code-123", description="Refund")
    ] * 2
    data_dir = tables(
        orders=[order(sfid) for sfid in ids],
        lines=[line(sfid, sfid) for sfid in ids],
        slots=[slot(sfid, sfid) for sfid in ids],
        transactions=transactions,
    )
    anomalies = (
        transaction_anomalies(spark_at_scale, data_dir)
        .toPandas()
        .set_index("order_sfid")
    )
    assert sorted(anomalies.anomaly_rank) == list(range(1, 301))
    assert set(anomalies.nsmallest(2, "anomaly_rank").index) == {"007", "123"}
    assert list(anomalies.main_signal[["007", "123"]]) == ["pay_share", "refund_share"]
    assert anomalies.refunded["123"] == 1500


def test_worker_pay_deduplicates_rows_but_keeps_distinct_payouts_of_equal_amount(
    spark, tables
):
    payouts = [
        transaction(sfid, 30, job_slot_sfid=sfid[0])
        for sfid in ("s1", "s2", "t1", "t2")
    ]
    pending = transaction("u", 7, job_slot_sfid="s", processed_ts=None)
    data_dir = tables(
        orders=[order("a"), order("a"), order("b")],
        lines=[line("1", "a")] * 2,
        slots=[slot("s", "1"), slot("t", "1")] * 2,
        transactions=[*payouts, *payouts, pending],
    )
    anomalies = transaction_anomalies(spark, data_dir)
    assert collect_sorted_rows(anomalies, "order_sfid", "worker_pay") == [
        ("a", 120.0),
        ("b", 0.0),
    ]


def test_review_yield_uses_latest_non_null_verdict_per_confirmation_number(
    spark, tables
):
    verdicts = [
        ("a", True),
        ("a", False),
        ("b", True),
        ("c", False),
        ("d", True),
        ("d", None),
    ]
    data_dir = tables(
        orders=[order(sfid) for sfid in "abcde"],
        transactions=[
            transaction("odd", -9, order_uuid="code-d", description="Refund")
        ],
        finance_reviews=[
            {
                "finance_review_id": n,
                "confirmation_number": f"MV-{sfid}",
                "is_wrong": is_wrong,
            }
            for n, (sfid, is_wrong) in enumerate([*verdicts, ("unknown", True)])
        ],
    )
    assert collect_sorted_rows(anomaly_review_yield(spark, data_dir, bands=4)) == [
        (1, 1, 1, 1, 0.5),
        (2, 1, 0, 0, 0.5),
        (3, 1, 1, 1, 1),
        (4, 1, 0, 0, 1),
    ]


def test_review_yield_ranks_overpaid_crew_in_top_band(spark, tables):
    pay = {"a": 10, "b": 10, "c": 10, "d": 900}
    charges = [
        transaction(f"charge-{sfid}", 100, order_uuid=f"code-{sfid}") for sfid in pay
    ]
    data_dir = tables(
        orders=[order(sfid) for sfid in pay],
        lines=[line(sfid, sfid) for sfid in pay],
        slots=[slot(sfid, sfid) for sfid in pay],
        transactions=charges
        + [transaction(sfid, pay[sfid], job_slot_sfid=sfid) for sfid in pay],
        finance_reviews=[
            {
                "finance_review_id": n,
                "confirmation_number": f"MV-{sfid}",
                "is_wrong": sfid == "d",
            }
            for n, sfid in enumerate(pay)
        ],
    )
    actual = collect_sorted_rows(anomaly_review_yield(spark, data_dir, bands=2))
    assert actual == [(1, 2, 1, 0.5, 1), (2, 2, 0, 0, 1)]


def test_review_yield_bands_are_exact_at_scale(spark_at_scale, tables):
    # Synthetic data: every tenth crew is overpaid, and finance also flags the last order as wrong.
    pay = {f"{n:03d}": 900 if n % 10 == 0 else 10 for n in range(200)}
    flagged_ids = {sfid for sfid in pay if pay[sfid] == 900} | {"199"}
    charges = [
        transaction(f"charge-{sfid}", 100, order_uuid=f"code-{sfid}") for sfid in pay
    ]
    reviews = [
        {
            "finance_review_id": n,
            "confirmation_number": f"MV-{sfid}",
            "is_wrong": sfid in flagged_ids,
        }
        for n, sfid in enumerate(pay)
    ]
    data_dir = tables(
        orders=[order(sfid) for sfid in pay],
        lines=[line(sfid, sfid) for sfid in pay],
        slots=[slot(sfid, sfid) for sfid in pay],
        transactions=charges
        + [transaction(sfid, pay[sfid], job_slot_sfid=sfid) for sfid in pay],
        finance_reviews=[
            *reviews,
            *reviews,
            {"finance_review_id": 200, "is_wrong": True},
        ],
    )
    assert collect_sorted_rows(anomaly_review_yield(spark_at_scale, data_dir)) == [
        (1, 20, 20, 1, 20 / 21),
        *((band, 20, 0, 0, 20 / 21) for band in range(2, 10)),
        (10, 20, 1, 1 / 20, 1),
    ]


def test_anomaly_amounts_match_plain_sql_on_sample_data(spark, sample_data):
    data_dir = sample_data("0.01")
    amounts = collect_sorted_rows(
        transaction_anomalies(spark, data_dir),
        "order_sfid",
        "order_status",
        *AMOUNT_COLUMNS,
    )
    assert_same_rows(
        amounts, run_sql(data_dir, load_plain_sql("money_per_order")).fetchall()
    )


def test_review_yield_covers_all_reviewed_confirmation_numbers_in_sample_data(
    spark, sample_data
):
    data_dir = sample_data("0.01")
    reviewed_count_sql = """SELECT count(DISTINCT confirmation_number)
        FROM bronze_finance_review JOIN bronze_order USING (confirmation_number)
        WHERE is_wrong IS NOT NULL"""
    bands = anomaly_review_yield(spark, data_dir).toPandas().sort_values("band")
    assert list(bands.band) == list(range(1, 11))
    assert [(bands.checked.sum(),)] == run_sql(data_dir, reviewed_count_sql).fetchall()
    assert list(bands.share_found) == list(bands.wrong.cumsum() / bands.wrong.sum())


def test_anomaly_scores_match_brute_force(spark_at_scale, messy_data):
    def round_half_up(value: float) -> float:
        return math.copysign(math.floor(abs(value) + 0.5), value)

    order_amounts = run_sql(messy_data, load_plain_sql("money_per_order")).fetchall()
    signals_by_status = {}
    for sfid, status, charged, *other_amounts in order_amounts:
        turnover = sum(map(abs, (charged, *other_amounts))) or 1
        log_charge = math.copysign(10 * math.log1p(abs(charged)), charged)
        peer_group = signals_by_status.setdefault(
            status if status in ("COMPLETED", "CANCELLED") else None, {}
        )
        peer_group[sfid] = [
            round_half_up(log_charge),
            *(round_half_up(100 * (amount / turnover)) for amount in other_amounts),
        ]
    expected = {}
    for peer_group in signals_by_status.values():
        peer_signals = np.array(list(peer_group.values()))
        for sfid, signals in peer_group.items():
            tail_probs = np.minimum(
                (peer_signals <= signals).mean(axis=0),
                (peer_signals >= signals).mean(axis=0),
            )
            expected[sfid] = -np.log(tail_probs).sum()

    anomalies = transaction_anomalies(spark_at_scale, messy_data)
    assert_same_rows(
        collect_sorted_rows(anomalies, "order_sfid", "order_status", *AMOUNT_COLUMNS),
        order_amounts,
    )
    assert dict(
        collect_sorted_rows(anomalies, "order_sfid", "anomaly_score")
    ) == pytest.approx(expected)


@pytest.mark.parametrize(
    "job",
    [
        cancellation_risk,
        damage_claim_risk,
        billable_hours_model,
        account_segments,
        market_demand_forecast,
        transaction_anomalies,
        anomaly_review_yield,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_data, job):
    assert collect_sorted_rows(job(spark, empty_data)) == []

"""Validate sketches, samples and the market ranking against exact results."""

import bisect
import math
from collections import Counter, defaultdict

import pytest

from movemart.plain_sql import load_plain_sql
from movemart.plans.analytics.estimates import (
    approx_active_accounts,
    approx_heavy_keys,
    approx_shift_quantiles,
    order_audit_sample,
)
from movemart.plans.analytics.graphs import market_flow_rank
from tests.compare import assert_matches_sql, collect_sorted_rows, run_sql
from tests.tables import order


@pytest.fixture(params=["sample", "messy_at_scale", "empty"])
def inputs(request, spark, spark_at_scale, sample_data, messy_data, empty_data):
    return {
        "sample": (spark, sample_data("0.1")),
        "messy_at_scale": (spark_at_scale, messy_data),
        "empty": (spark, empty_data),
    }[request.param]


def test_active_account_estimates_are_within_five_percent(inputs):
    exact_rows = run_sql(inputs[1], load_plain_sql("exact_active_accounts")).fetchall()
    estimates = {
        row[:3]: row[3] for row in collect_sorted_rows(approx_active_accounts(*inputs))
    }
    assert estimates == pytest.approx({row[:3]: row[3] for row in exact_rows}, rel=0.05)


def test_shift_quantile_rank_error_is_within_one_percent(inputs):
    exact_rows = run_sql(inputs[1], load_plain_sql("sorted_shift_lengths")).fetchall()
    estimates = {
        row[:2]: row[2:] for row in collect_sorted_rows(approx_shift_quantiles(*inputs))
    }
    assert len(estimates) == len(exact_rows)
    for product, market, minutes in exact_rows:
        shift_count, *quantiles = estimates[product, market]
        assert shift_count == len(minutes)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = minutes.index(value) + 1
            max_rank = bisect.bisect_right(minutes, value)
            tolerance = 0.01 * shift_count + 1
            assert (
                min_rank - tolerance
                <= probability * shift_count
                <= max_rank + tolerance
            )


def test_heavy_keys_are_exact_among_many_infrequent_keys(spark, sample_data):
    data_dir = sample_data("0.1")
    assert_matches_sql(
        approx_heavy_keys(spark, data_dir), "approx_heavy_keys", data_dir
    )


def test_market_flow_rank_converges_to_stationary_distribution(inputs):
    lanes = (
        run_sql(inputs[1], load_plain_sql("market_lanes"))
        .select("#1, #2, trips")
        .fetchall()
    )
    markets = {
        code: stats for code, *stats in collect_sorted_rows(market_flow_rank(*inputs))
    }
    assert set(markets) == {code for lane in lanes for code in lane[:2]}
    outbound_trips = Counter()
    inbound_trips = Counter()
    contributions = defaultdict(float)
    for src, dst, trips in lanes:
        outbound_trips[src] += trips
        inbound_trips[dst] += trips
        contributions[dst] += 0.85 * markets[src][2] * trips / markets[src][0]
    teleport_mass = 1 - sum(contributions.values())
    for code, actual in markets.items():
        share = contributions[code] + teleport_mass / len(markets)
        assert actual == pytest.approx(
            [outbound_trips[code], inbound_trips[code], share], abs=1e-11
        )


def test_audit_sample_selects_one_in_fifty_per_stratum(inputs):
    strata = run_sql(inputs[1], load_plain_sql("order_strata")).fetchall()
    sample = collect_sorted_rows(order_audit_sample(*inputs))
    assert len({row[0] for row in sample}) == len(sample)
    for status, has_partner, ids in strata:
        stratum_sample = [row for row in sample if row[1:3] == (status, has_partner)]
        assert len(stratum_sample) == math.ceil(len(ids) / 50)
        assert {row[0] for row in stratum_sample} <= set(ids)
        assert {row[3:] for row in stratum_sample} == {
            (len(ids), len(ids) / len(stratum_sample))
        }


def test_audit_sample_is_uniform_and_ignores_row_order_and_duplicates(
    spark, spark_at_scale, tables
):
    orders = [order(f"{n:05d}") for n in range(20_000)]
    sample = collect_sorted_rows(order_audit_sample(spark, tables(orders=orders)))
    rerun_df = order_audit_sample(
        spark_at_scale, tables(orders=orders[::-1] + orders[:900])
    )
    assert collect_sorted_rows(rerun_df) == sample
    assert 0.4 < sum(row[0] < "10000" for row in sample) / len(sample) < 0.6

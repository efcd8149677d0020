from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal
from itertools import product
from math import lgamma, log

import numpy as np
import pytest

from tests.support.results import rows_of
from tests.support.tables import read_rows
from tollbook.functions.beta import central_interval, log_gamma
from tollbook.plans.learning.observed_risk import reprice_observed_risk
from tollbook.plans.pricing.run import price_payments
from tollbook.sources.inputs import open_inputs
from tollbook.sources.releases import Release
from tollbook.sources.tables import create_literal_table, read_table

CUTOFF = datetime(2024, 3, 10, 2, 30)


def test_beta_approximations_are_within_documented_tolerance(spark):
    shapes = list(product([0.5, 1.0, 2.0, 30.0, 1e5], repeat=2))
    df = create_literal_table(spark, {"a": "DOUBLE", "b": "DOUBLE"}, shapes)
    rows = df.selectExpr(
        "a", "b", log_gamma("a"), *central_interval("a", "b", 0.9)
    ).collect()
    for a, b, log_gamma_a, low, high in rows:
        assert log_gamma_a == pytest.approx(lgamma(a), abs=1e-6)
        draws = np.random.default_rng(0).beta(a, b, 400_000)
        min_tail, max_tail = (0.047, 0.053) if min(a, b) >= 2 else (0.044, 0.056)
        assert (
            min_tail < (draws < low).mean() < max_tail
            and min_tail < (draws > high).mean() < max_tail
        )


def test_counts_losses_and_surcharges_match_python_reference(strained_spark, awkward):
    result = reprice_observed_risk(strained_spark, awkward, cutoff=CUTOFF).collect()
    account_ids = {
        a["account_id"]
        for a in read_rows(awkward, "accounts")
        if a["created_at"] < CUTOFF
    }
    disputes_by_payment = defaultdict(list)
    counts = defaultdict(Counter)
    cost = 0
    amount = 0
    for dispute in read_rows(awkward, "payment_disputes"):
        disputes_by_payment[dispute["payment_id"]].append(dispute)
    for row in read_rows(awkward, "payments"):
        if (
            row["status"] != "succeeded"
            or row["is_deleted"]
            or row["account_id"] not in account_ids
        ):
            continue
        disputes, is_past = (
            disputes_by_payment[row["payment_id"]],
            row["created_at"] < CUTOFF,
        )
        is_disputed = any(
            not is_past or dispute["opened_at"] < CUTOFF for dispute in disputes
        )
        counts[row["account_id"]].update(
            {(is_past, False): 1, (is_past, True): is_disputed}
        )
        amount += row["amount"] * (is_past and is_disputed)
        for dispute in disputes * (is_past and is_disputed):
            cost += (dispute["dispute_fee"] or 0) * (dispute["opened_at"] < CUTOFF)
            if (
                dispute["status"] == "lost"
                and (dispute["resolved_at"] or dispute["opened_at"]) < CUTOFF
            ):
                cost += max(
                    dispute["disputed_amount"] - (dispute["recovered_amount"] or 0), 0
                )

    assert (
        sorted(row.account_id for row in result) == sorted(account_ids)
        and cost > 0 < amount
    )
    for row in result:
        assert row[1:5] == tuple(
            counts[row.account_id][key] for key in product([1, 0], [0, 1])
        )
        assert 0 <= row.rate_low < row.dispute_rate < row.rate_high <= 1
        assert row.expected_loss_rate == pytest.approx(
            row.dispute_rate * float(cost / amount)
        )
        nearest = min(
            ["0", ".0015", ".004"], key=lambda s: abs(float(s) - row.expected_loss_rate)
        )
        assert row.proposed_surcharge_rate == Decimal(nearest)


def test_data_at_or_after_cutoff_does_not_leak_into_model(spark, awkward):
    time_columns = {"accounts": "created_at", "payments": "created_at"}
    time_columns |= {
        "payment_disputes": "opened_at",
        "account_risk_profiles": "assessed_at",
    }
    past_tables = {
        table: read_table(spark, awkward, table).where(
            f"{column} < TIMESTAMP_NTZ '{CUTOFF}'"
        )
        for table, column in time_columns.items()
    }
    full_rates, past_rates = (
        rows_of(
            reprice_observed_risk(spark, source, cutoff=CUTOFF),
            "account_id",
            "dispute_rate",
        )
        for source in (awkward, past_tables)
    )
    assert dict(full_rates) == pytest.approx(dict(past_rates))


def test_model_recovers_true_rates_and_pricing_applies_surcharges(spark, book, output):
    rng = np.random.default_rng(3)
    segment_rates = {"saas": 0.02, "travel": 0.1}
    accounts = [{"business_segment": segment} for segment in 200 * list(segment_rates)]
    means = np.array(
        [segment_rates[account["business_segment"]] for account in accounts]
    )
    true_rates = rng.beta(4, 4 * (1 - means) / means)
    account_indices = np.repeat(
        np.arange(len(true_rates)), rng.integers(0, 150, len(true_rates))
    )
    disputed_indices = np.flatnonzero(
        rng.random(len(account_indices)) < true_rates[account_indices]
    )
    source = book(
        accounts=accounts,
        payments=[{"account_id": i + 1, "amount": "100"} for i in account_indices],
        payment_disputes=[
            {"payment_id": i + 1, "dispute_fee": "3"} for i in disputed_indices
        ],
        account_risk_profiles=[
            {"account_id": n, "risk_surcharge_rate": "0.5"} for n in (2, 999)
        ],
        payment_attempts=[{"account_id": 2}],
        subscriptions=[{"account_id": 2}],
        tariff_payment_conditions=[{}],
        payment_system_volume_tiers=[{}],
    )
    result = (
        reprice_observed_risk(spark, source, output).orderBy("account_id").toPandas()
    )

    assert (
        0.84
        < ((result.rate_low <= true_rates) & (true_rates <= result.rate_high)).mean()
        < 0.96
    )
    raw_rates = (result.past_disputed / result.past_payments).fillna(0)
    mse = [
        ((estimate - true_rates) ** 2).mean()
        for estimate in (result.dispute_rate, raw_rates, means)
    ]
    assert mse[0] < 0.7 * min(mse[1:])
    model = Release(spark, output)["dispute_model"].where("accounts > 1").collect()
    assert {row.business_segment: row.peer_rate for row in model} == pytest.approx(
        segment_rates, 0.15
    )
    assert all(2.5 < row.prior_cases < 6.5 and row.cost_ratio == 0.03 for row in model)

    # Recompute the posterior mean for the first merchant.
    [(peer_rate, prior_cases)] = [
        row[3:5] for row in model if row.business_segment == "saas"
    ]
    posterior_mean = (prior_cases + result.past_disputed[0]) / (
        prior_cases / peer_rate + result.past_payments[0]
    )
    assert result.dispute_rate[0] == pytest.approx(posterior_mean)

    assert set(result.proposed_surcharge_rate) == set(
        map(Decimal, ["0", ".0015", ".004"])
    )
    repriced = open_inputs(spark, [output, source])
    surcharge = result.proposed_surcharge_rate[1]
    profiles = rows_of(
        repriced["account_risk_profiles"], "account_id", "risk_surcharge_rate"
    )
    assert profiles == [(2, surcharge), (999, Decimal("0.5"))]
    assert rows_of(price_payments(spark, repriced), "client_fee_rate") == [(surcharge,)]


def test_observed_history_predicts_disputes_better_than_signup_level(
    spark, sample_root, output
):
    result = reprice_observed_risk(spark, str(sample_root / "sf0.1"), output).collect()
    losses = dict(
        rows_of(
            Release(spark, output)["dispute_model_quality"], "predictor", "log_loss"
        )
    )
    loss = -sum(
        d * log(p) + (n - d) * log(1 - p) for n, d, p in (row[3:6] for row in result)
    )
    assert losses["observed_record"] == pytest.approx(
        loss / sum(row[3] for row in result)
    )
    assert losses["observed_record"] < 0.99 * losses["sign_up_level"]

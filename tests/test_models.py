"""Tests that the predictive models do not leak held-out data into training."""

import math
import random
from collections import Counter
from datetime import date, timedelta

import pytest

from equilake.models.revenue import forecast_quarter_revenue
from equilake.models.sector import SMOOTHING, held_out_accuracy, predict_sector
from tests.support import assert_rows, make_df

MEMBERS_SCHEMA = "symbol string, sector string, cik long"
REVENUES_SCHEMA = (
    "ticker string, fin_type string, start_date string, end_date string, filed string,"
    " accession_number string, val double"
)


def run_sector_prediction(spark, concepts_by_ticker, constituents):
    rows = [
        (ticker, concept)
        for ticker, concepts in concepts_by_ticker.items()
        for concept in concepts
    ]
    facts_df = make_df(spark, "ticker string, fin_type string", rows * 2)
    return predict_sector(facts_df, make_df(spark, MEMBERS_SCHEMA, constituents))


def test_predictions_match_leave_one_company_out_model(spark):
    rng = random.Random(1)
    concepts = {
        f"T{n}": rng.sample("abcdefghijkl", rng.randrange(1, 7)) for n in range(40)
    }
    sectors = {ticker: rng.choice(["X", "Y", "Z", None]) for ticker in concepts}
    ciks = {ticker: rng.choice([None, rng.randrange(8)]) for ticker in concepts}
    company_keys = {
        ticker: ticker if cik is None else cik for ticker, cik in ciks.items()
    }

    def predict_held_out(ticker):
        train_tickers = [
            other for other in concepts if company_keys[other] != company_keys[ticker]
        ]

        def score(sector):
            members = [other for other in train_tickers if sectors[other] == sector]
            counts = Counter(
                concept for member in members for concept in concepts[member]
            )
            total = counts.total() + 12 * SMOOTHING
            return len(members) * math.prod(
                (counts[c] + SMOOTHING) / total for c in concepts[ticker]
            )

        return max("XYZ", key=score)

    constituents = [(ticker, sectors[ticker], ciks[ticker]) for ticker in concepts]
    expected = [
        (ticker, sectors[ticker], predict_held_out(ticker)) for ticker in concepts
    ]
    assert_rows(run_sector_prediction(spark, concepts, constituents), expected)


def test_prediction_is_null_for_only_labelled_company(spark):
    concepts = {"A": "x", "A.B": "x", "OUTSIDER": "y"}
    predictions_df = run_sector_prediction(
        spark, concepts, [("A", "Power", 1), ("A.B", "Power", 1)]
    )
    null_predictions = [("A", "Power", None), ("A.B", "Power", None)]
    assert_rows(predictions_df, [*null_predictions, ("OUTSIDER", None, "Power")])
    assert_rows(held_out_accuracy(predictions_df), [(2, 0.0)])


def run_revenue_forecast(spark, multiplier_fn=lambda company, quarter: 1):
    """Forecast revenue for companies with 12 quarters of seasonal, steadily growing revenue."""
    rows = []
    for company in range(20):
        for quarter in range(12):
            start = date(2020, 1, 1) + timedelta(91 * quarter)
            end = str(start + timedelta(90))
            revenue = (1 + company / 500) ** quarter * (10 + (company + quarter) % 4)
            revenue *= multiplier_fn(company, quarter)
            rows.append((str(company), "Revenues", str(start), end, end, "1", revenue))
    return sorted(
        forecast_quarter_revenue(make_df(spark, REVENUES_SCHEMA, rows)).collect()
    )


def test_forecast_is_robust_to_historical_unit_errors(spark):
    for row in run_revenue_forecast(
        spark, lambda company, quarter: 1000 if company == quarter < 11 else 1
    ):
        assert row.forecast_revenues == pytest.approx(row.actual_revenues, rel=0.02)


def test_forecast_has_no_target_leakage(spark):
    baseline = run_revenue_forecast(spark)
    perturbed = run_revenue_forecast(
        spark, lambda company, quarter: 1.5 if quarter == 11 else 1
    )
    assert [row.forecast_revenues for row in perturbed] == pytest.approx(
        [row.forecast_revenues for row in baseline]
    )


def test_sector_model_supports_many_classes(spark):
    concepts = {f"T{n}": [f"own{n // 2}", "common"] for n in range(1200)}
    constituents = [(f"T{n}", f"S{n // 2}", n) for n in range(1200)]
    assert_rows(
        held_out_accuracy(run_sector_prediction(spark, concepts, constituents)),
        [(1200, 1.0)],
    )

"""Boundary-value tests for each rule, using synthetic data and hand-calculated expected results."""

from datetime import date, datetime, timedelta

import pytest

from tests.expectations import JOBS
from tests.support import assert_rows, write_data_folder

NAN, INF = float("nan"), float("inf")


def day(offset):
    """Return the date `offset` days after 2021-01-01."""
    return date(2021, 1, 1) + timedelta(offset)


def text(offset):
    return None if offset is None else day(offset).isoformat()


def key(offset):
    return day(offset).strftime("%Y%m%d")


def fact(ticker, start, end, val, filed=900, concept="Revenues", filing="1"):
    dates = {"start_date": text(start), "end_date": text(end), "filed": text(filed)}
    return {
        "ticker": ticker,
        "fin_type": concept,
        "val": val,
        "accession_number": filing,
    } | dates


def prices(ticker, *closes, first=0):
    return [
        {"ticker": ticker, "year_month_day": key(offset), "adj_close": close}
        for offset, close in enumerate(closes, first)
    ]


def sent(rows, first_update_id, fetched_at):
    return [
        row | {"update_id": n, "fetched_at": fetched_at}
        for n, row in enumerate(rows, first_update_id)
    ]


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: JOBS[job](spark, write_data_folder(tmp_path, **tables))


def test_quarters_span_80_to_100_days_and_prefer_reported_over_derived_values(run):
    facts = [fact(f"R{days}", 0, days, 1.0) for days in (79, 80, 100, 101)]
    for days in (79, 80, 100, 101):
        facts += [fact(f"D{days}", 0, 200, 5.0), fact(f"D{days}", 0, 200 + days, 12.0)]
    facts += [
        fact("BOTH", 0, 200, 5.0),
        fact("BOTH", 0, 290, 12.0),
        fact("BOTH", 195, 290, 9.0),
    ]
    facts += [
        fact("TIE", 0, 90, 9.0, filed=899, filing="3"),
        fact("TIE", 0, 90, 8.0, filing="1"),
    ]
    facts += [fact("TIE", 0, 90, val, filing="2") for val in (2.0, 3.0, NAN, None)]
    assert_rows(
        run("discrete_quarters", company_facts=facts).drop("fin_type"),
        [
            ("R80", day(80), day(0), 1.0, False),
            ("R100", day(100), day(0), 1.0, False),
            ("D80", day(280), day(201), 7.0, True),
            ("D100", day(300), day(201), 7.0, True),
            ("BOTH", day(290), day(195), 9.0, False),
            ("TIE", day(90), day(0), 3.0, False),
        ],
    )


def test_ttm_equals_annual_plus_current_ytd_minus_prior_ytd(run):
    facts = [fact(f"Y{days}", 0, days, 1.0) for days in (349, 350, 380, 381)]
    ytd_periods = {
        "P80": (365, 445),
        "P79": (365, 444),
        "P290": (365, 655),
        "P291": (365, 656),
    }
    for ticker, (start, end) in (ytd_periods | {"GAP": (366, 456)}).items():
        facts += [fact(ticker, 0, 364, 100.0), fact(ticker, start, end, 30.0)]
        facts += [fact(ticker, 0, end - 365, 20.0)]
    facts += [fact("OTHER", 0, 364, 1.0, concept="CostOfRevenue")]
    assert_rows(
        run("trailing_twelve_months", company_facts=facts).drop("fin_type"),
        [
            ("Y350", day(350), 1.0, True),
            ("Y380", day(380), 1.0, True),
            *[(ticker, day(364), 100.0, True) for ticker in (*ytd_periods, "GAP")],
            ("P80", day(445), 110.0, False),
            ("P290", day(655), 110.0, False),
        ],
    )


def test_yoy_growth_matches_comparable_periods_350_to_380_days_apart(run):
    facts = []
    for gap_days in (349, 350, 380, 381):
        facts += [
            fact(f"G{gap_days}", None, 0, -4.0),
            fact(f"G{gap_days}", None, gap_days, -1.0),
        ]
    for extra_days in (10, 11):
        facts += [
            fact(f"L{extra_days}", 0, 90, 0.0),
            fact(f"L{extra_days}", 365 - extra_days, 455, 3.0),
        ]
    facts += [fact("MIXED", None, 90, 1.0), fact("MIXED", 455, 455, 2.0)]
    facts += [
        fact("LATEST", None, end, val) for end, val in ((0, 1.0), (5, 2.0), (365, 3.0))
    ]
    result_df = run("fact_growth_year_on_year", company_facts=facts)
    assert_rows(
        result_df.select("ticker", "prior_end_date", "growth"),
        [
            *[(ticker, day(0), 0.75) for ticker in ("G350", "G380")],
            ("L10", day(90), None),
            ("LATEST", day(5), 0.5),
        ],
    )


def test_amendment_links_to_latest_original_filed_on_or_before_it(run):
    def make_filing(accession_number, form, filed, report_offset=0):
        dates = {"filing_date": text(filed), "report_date": text(report_offset)}
        return {
            "ticker": "A",
            "accession_number": accession_number,
            "form": form,
        } | dates

    filings = [
        make_filing("1", "10-K", 10),
        make_filing("2", "10-K", 20),
        make_filing("3", "10-K", 20),
    ]
    filings += [
        make_filing("4", "10-K", 21),
        make_filing("5", "10-K/A", 20),
        make_filing("6", "10-K/A", 19),
    ]
    filings += [
        make_filing("7", "10-K/A", 9),
        make_filing("8", "10-Q/A", 30),
        make_filing("9", "8-K/A", 30, None),
    ]
    facts = [fact("A", None, 0, 1.0, filing="3"), fact("A", None, 0, 2.0, filing="5")]
    facts += [
        fact("A", 0, 9, val, filing=n)
        for n, val in (("3", 7.0), ("5", 7.0), ("5", 6.0))
    ]
    facts += [fact("A", 0, 8, 1.0, filing="3"), fact("A", 0, 8, INF, filing="5")]
    assert_rows(
        run("amendment_links", company_filings=filings, company_facts=facts).drop(
            "ticker", "form"
        ),
        [
            ("5", "3", 0, 1),
            ("6", "1", 9, 0),
            ("7", None, None, None),
            ("8", None, None, None),
        ],
    )


def test_max_drawdown_keeps_earliest_tie_and_recovers_when_close_equals_peak(run):
    rows = prices("TWICE", 8.0, 8.0, 4.0, 7.0, 8.0, 4.0) + prices(
        "SUNK", 2.0, 4.0, 0.0, 1.0, 3.9
    )
    rows += (
        prices("RISING", 1.0, 1.0, 2.0)
        + prices("RISING", 0.5, first=2)
        + prices("NONE", NAN)
    )
    assert_rows(
        run("max_drawdowns", stock_prices=rows),
        [
            ("TWICE", 0.5, day(0), day(2), day(4)),
            ("SUNK", 0.75, day(1), day(3), None),
            ("RISING", 0.0, None, None, None),
        ],
    )


def test_backtest_ranks_by_earnings_filed_before_month_start(run):
    # Day offsets 30 and 31 are January 31 and February 1.
    earnings = {
        "A": 3.0,
        "B": -1.0,
        "C": 2.0,
        "D": 2.0,
        "E": 5.0,
        "F": 4.0,
        "LATE": 0.0,
    }
    facts = [
        fact(ticker, -365, 0, val, 30 + (ticker == "LATE"), "EarningsPerShare")
        for ticker, val in earnings.items()
    ]
    rows = [
        row
        for n, t in enumerate(earnings, 1)
        for row in prices(t, 10.0, 10.0 + n, first=30)
    ]
    expected = [(1, 2, 0.25), (2, 1, 0.4), (3, 1, 0.1), (4, 1, 0.6), (5, 1, 0.5)]
    result_df = run("earnings_yield_backtest", company_facts=facts, stock_prices=rows)
    assert_rows(result_df, [(day(31), *row) for row in expected])


def test_revision_history_adds_version_only_when_price_changes(run):
    fetch_times = [datetime(2024, 1, n) for n in (1, 2, 9, 4, 5, 6)]
    updates = [
        sent(prices("A", close), n, fetched_at)[0]
        for n, (close, fetched_at) in enumerate(
            zip([2.0, NAN, NAN, None, None, 2.0], fetch_times)
        )
    ]
    stored_rows = prices("A", 1.0) + prices("A", 2.0, 5.0)
    result_df = run(
        "price_revision_history",
        stock_prices=stored_rows,
        price_updates=updates[::-1] * 2,
    )
    assert_rows(
        result_df.drop("ticker", "year_month_day"),
        [
            (1, 2.0, None, None, fetch_times[1]),
            (2, NAN, 1, fetch_times[1], fetch_times[3]),
            (3, None, 3, fetch_times[3], fetch_times[5]),
            (4, 2.0, 5, fetch_times[5], None),
        ],
    )


def test_spike_requires_over_fivefold_difference_from_both_adjacent_prices(run):
    rows = prices("AT", 1.0, 5.0, 1.0) + prices("OVER", 1.0, 5.1, 1.0)
    rows += prices("AT DIP", 5.0, 1.0, 5.0) + prices("DIP", 5.0, 0.9, 5.0)
    rows += prices("ENDS", 99.0, 1.0, 1.0, 99.0) + prices("ONE SIDE", 1.0, 9.0, 2.0)
    rows += prices("BAD", None, INF, 0.0, 3.0) + prices("BAD", 2.0, first=3) * 2
    rows += [{"ticker": "BAD", "year_month_day": "20210229", "adj_close": None}]
    assert_rows(
        run("validate_stock_prices", stock_prices=rows).drop("year_month_day"),
        [
            ("OVER", 5.1, "spike"),
            ("DIP", 0.9, "spike"),
            *[("BAD", price, "no_price") for price in (None, INF)],
            ("BAD", 0.0, "not_positive"),
            *[("BAD", 2.0, "conflict")] * 2,
            ("BAD", None, "bad_day"),
        ],
    )


def test_point_in_time_prices_include_versions_fetched_at_or_before_cutoff(run):
    cutoff = datetime(2024, 2, 15, 20)
    after_cutoff = cutoff + timedelta(microseconds=1)
    updates = sent(prices("A", 2.0, 2.0) + prices("NEW", 1.0), 1, after_cutoff)
    updates += sent(prices("A", None, 2.0), 11, cutoff)
    stored_rows = prices("A", 1.0, 1.0, 1.0) + prices("A", NAN, first=2)
    assert_rows(
        run("prices_as_known_at", stock_prices=stored_rows, price_updates=updates).drop(
            "ticker"
        ),
        [
            (key(0), None, 3, 11, cutoff),
            (key(1), 1.0, 1, None, None),
            (key(2), NAN, 1, None, None),
        ],
    )


def test_readjustment_requires_20_resent_days_and_scales_prices_before_fetch_date(run):
    stored_rows = prices("SPLIT", *[8.0] * 23) + prices("FEW", *[8.0] * 23)
    fetched_at = datetime(2021, 1, 23, 12)
    updates = sent(
        prices("SPLIT", *[4.0] * 20, first=1) + prices("FEW", *[4.0] * 19),
        1,
        fetched_at,
    )
    result_df = run(
        "readjusted_prices", stock_prices=stored_rows, price_updates=updates
    )
    assert_rows(
        result_df.groupBy("ticker", "factor", "basis", "adj_close").count(),
        [
            ("SPLIT", 0.5, "resent", 4.0, 20),
            ("SPLIT", 0.5, "scaled", 4.0, 2),
            ("SPLIT", 0.5, "unchanged", 8.0, 1),
            ("FEW", None, "unchanged", 8.0, 23),
        ],
    )


def test_detects_stale_and_missing_means_after_naive_upsert(run):
    stored_rows = prices("A", 1.0, 3.0) + prices("SAME", 2.0) + prices("UNTOUCHED", 2.0)
    updates = sent(
        prices("A", 5.0, first=2) + prices("SAME", 2.000001), 1, datetime(2024, 1, 1)
    )
    assert_rows(
        run("stale_price_means", stock_prices=stored_rows, price_updates=updates),
        [("A", "Q1-2021", 3.0, 3, 0, 3), ("A", "Month1-2021", 3.0, 3, 1, 2)],
    )


def test_earnings_drift_starts_from_last_close_before_first_filing(run):
    def make_eps_facts(ticker, prior_filed=100):
        quarters = [
            (0, 90, 1.0, prior_filed),
            (365, 455, 2.0, 460),
            (365, 455, -9.0, 470),
        ]
        return [fact(ticker, *quarter, "EarningsPerShare") for quarter in quarters]

    closes = [10.0, 99.0, 11.0, *[1.0] * 59, 22.0]
    facts = (
        make_eps_facts("A")
        + make_eps_facts("SHORT")
        + make_eps_facts("UNKNOWN", prior_filed=461)
    )
    rows = prices("A", *closes, first=459) + prices("SHORT", *closes[:-1], first=459)
    rows += prices("UNKNOWN", *closes, first=459)
    result_df = run("earnings_surprise_drift", company_facts=facts, stock_prices=rows)
    assert_rows(result_df, [(date(2022, 4, 1), 1, 1, 0.1, 1.0)])

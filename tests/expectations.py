"""Check job results against reference SQL, or by brute force where SQL can't express them."""

import importlib
import importlib.util
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from equilake.analytics.closes_sql import CLOSES
from equilake.analytics.periods_sql import FACTS, LATEST_FIRST
from equilake.catalog import jobs
from equilake.sources.derived_sql import real_date
from tests.support import assert_matches_sql, assert_rows

JOBS = jobs()
# Minimum number of companies needed to check a model's accuracy.
MIN_SAMPLE_SIZE = 500


def get_reference_sql(job_name: str) -> str | None:
    module_name = f"{JOBS[job_name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job_name.upper(), None)


def assert_job_result(job_name: str, result: DataFrame, db) -> None:
    """Assert that `result` is the expected output of `job_name` for the tables in `db`."""
    reference_sql = get_reference_sql(job_name)
    if reference_sql:
        assert_matches_sql(result, db, reference_sql)
    else:
        _CUSTOM_CHECKS[job_name](result, db)


def _query_to_pandas(db, sql: str) -> pd.DataFrame:
    relation = db.sql(sql)
    return pd.DataFrame(relation.fetchall(), columns=relation.columns)


def _check_approx_concept_quantiles(result, db):
    groups = db.sql(f"""
        SELECT fin_type, year({real_date("end_date")}) AS end_year, list(val) FROM company_facts
        WHERE isfinite(val) AND end_year IS NOT NULL GROUP BY ALL
    """)
    values_by_key = {
        (concept, year): np.array(vals) for concept, year, vals in groups.fetchall()
    }
    rows = result.collect()
    assert sorted(row[:2] for row in rows) == sorted(values_by_key)
    for row in rows:
        values = values_by_key[row[:2]]
        estimates = row[5:]
        assert row[2:5] == (len(values), values.min(), values.max())
        assert list(estimates) == sorted(estimates)
        for quantile, estimate in zip(
            (0.05, 0.25, 0.5, 0.75, 0.95), estimates, strict=True
        ):
            assert estimate in values
            assert (values < estimate).sum() <= (quantile + 0.01) * len(values) + 1
            assert (values <= estimate).sum() >= (quantile - 0.01) * len(values) - 1


def _check_approx_concept_reach(result, db):
    groups = db.sql(f"""
        SELECT fin_type, label, count(*), count(DISTINCT ticker), count(DISTINCT accession_number)
        FROM (SELECT *, unnest([filed[:4], 'all']) AS label FROM company_facts)
        WHERE {real_date("filed")} IS NOT NULL GROUP BY ALL
    """)
    expected = sorted(groups.fetchall())
    actual = sorted(result.collect())
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    for column in (3, 4):
        exact_counts = np.array([row[column] for row in expected])
        estimates = np.array([row[column] for row in actual])
        error = np.abs(estimates - exact_counts)
        assert (estimates >= 1).all()
        assert (error <= np.maximum(0.15 * exact_counts, 3)).all()
        assert (error <= np.maximum(0.05 * exact_counts, 2)).sum() >= 0.95 * len(
            exact_counts
        )


def _check_market_value_model(result, db):
    observations = _query_to_pandas(
        db,
        f"""
        WITH {FACTS}, {CLOSES}
        SELECT ticker, end_date, sector, ln(quarter_mean_close * shares_outstanding) AS y,
               ln(revenues) AS x1, ln(assets) AS x2
        FROM wide JOIN quarter_means USING (ticker) JOIN constituents ON symbol = ticker
        WHERE revenues > 0 AND assets > 0 AND shares_outstanding > 0 AND sector IS NOT NULL
          AND quarter_start = date_trunc('quarter', end_date)
        """,
    )
    expected = []
    for _, rows in observations.groupby("sector"):
        design_matrix = np.column_stack([np.ones(len(rows)), rows.x1, rows.x2])
        fitted = design_matrix @ np.linalg.lstsq(design_matrix, rows.y, rcond=1e-12)[0]
        expected += zip(
            rows.ticker, rows.end_date, rows.sector, rows.y, fitted.tolist()
        )
    assert_rows(result, expected)


def _check_return_factors(result, db):
    returns = _query_to_pandas(db, f"WITH {CLOSES} FROM plausible_returns")
    if returns.empty:
        assert result.isEmpty()
        return
    pivoted = returns.pivot(index="ticker", columns="trade_date", values="daily_return")
    centered = pivoted.sub(pivoted.mean(axis=1), axis=0).fillna(0).to_numpy()
    factors = result.toPandas()
    weights = factors.pivot(
        index="trade_date", columns="factor_no", values="day_weight"
    )
    variance_shares = factors.groupby("factor_no").variance_share.first().to_numpy()
    num_factors = min(5, np.linalg.matrix_rank(centered))
    sum_of_squares = (centered**2).sum()

    assert list(weights.index) == list(pivoted.columns)
    assert list(weights.columns) == list(range(1, num_factors + 1))
    np.testing.assert_allclose(weights.T @ weights, np.eye(num_factors), atol=1e-9)
    np.testing.assert_allclose(
        variance_shares,
        ((centered @ weights.to_numpy()) ** 2).sum(axis=0) / sum_of_squares,
    )
    np.testing.assert_allclose(
        variance_shares, np.linalg.svdvals(centered)[:num_factors] ** 2 / sum_of_squares
    )


def _check_cluster_companies(result, db):
    rank_exprs = ", ".join(
        f"(rank() OVER (ORDER BY {ratio}) - 1) / count(*) OVER () AS {name}_rank"
        for name, ratio in (
            ("margin", "net_income / revenues"),
            ("intensity", "assets / revenues"),
            ("leverage", "liabilities / assets"),
        )
    )
    features_sql = f"""
        WITH {FACTS} SELECT ticker, end_date, {rank_exprs}
        FROM (
            FROM wide WHERE revenues > 0 AND assets > 0 AND net_income + liabilities IS NOT NULL
            QUALIFY end_date = max(end_date) OVER (PARTITION BY ticker)
        )
    """
    assert_matches_sql(result.drop("cluster_no"), db, features_sql)
    clusters = defaultdict(list)
    for row in result.collect():
        clusters[row.cluster_no].append(row[2:5])
    points = [point for cluster in clusters.values() for point in cluster]
    assert sorted(clusters) == list(range(min(8, len(set(points)))))
    if len(points) >= MIN_SAMPLE_SIZE:
        inertia = sum(
            np.var(cluster, axis=0).sum() * len(cluster)
            for cluster in clusters.values()
        )
        assert inertia <= 0.22 * np.var(points, axis=0).sum() * len(points)


def _check_forecast_quarter_revenue(result, db):
    latest_quarter_sql = f"""
        WITH {FACTS},
        quarters AS (
            FROM dated
            WHERE fin_type = 'Revenues' AND val > 0 AND end_date - start_date BETWEEN 80 AND 100
            QUALIFY row_number() OVER (PARTITION BY ticker, end_date ORDER BY {LATEST_FIRST}) = 1
        )
        SELECT ticker, end_date, val AS actual_revenues, lag(val) OVER w AS previous_revenues
        FROM quarters WINDOW w AS (PARTITION BY ticker ORDER BY end_date)
        QUALIFY row_number() OVER w >= 6 AND lead(val) OVER w IS NULL
    """
    assert_matches_sql(result.drop("forecast_revenues"), db, latest_quarter_sql)
    rows = result.toPandas()
    assert (np.isfinite(rows.forecast_revenues) & (rows.forecast_revenues > 0)).all()
    if len(rows) >= MIN_SAMPLE_SIZE:
        model_error, naive_error = (
            (forecast / rows.actual_revenues - 1).abs().median()
            for forecast in (rows.forecast_revenues, rows.previous_revenues)
        )
        assert model_error <= 0.7 * naive_error


def _check_predict_sector(result, db):
    labels_sql = """
        SELECT DISTINCT ticker, sector AS known_sector
        FROM company_facts LEFT JOIN constituents ON symbol = ticker
    """
    assert_matches_sql(result.drop("predicted_sector"), db, labels_sql)
    rows = result.toPandas()
    labelled = rows.dropna(subset="known_sector")
    assert rows.predicted_sector.isin(labelled.known_sector).all()
    if len(labelled) >= MIN_SAMPLE_SIZE:
        assert (labelled.predicted_sector == labelled.known_sector).mean() >= 0.7


def _check_sector_accuracy(result, db):
    label_counts_sql = """
        SELECT sector AS known_sector, count(*) AS labelled FROM constituents
        WHERE sector IS NOT NULL AND symbol IN (SELECT ticker FROM company_facts)
        GROUP BY ROLLUP (sector) HAVING labelled > 0
    """
    assert_matches_sql(result.drop("accuracy"), db, label_counts_sql)
    correct_counts = {
        row.known_sector: round(row.labelled * row.accuracy) for row in result.collect()
    }
    assert correct_counts.pop(None, 0) == sum(correct_counts.values())


_CUSTOM_CHECKS = {
    "approx_concept_quantiles": _check_approx_concept_quantiles,
    "approx_concept_reach": _check_approx_concept_reach,
    "cluster_companies": _check_cluster_companies,
    "forecast_quarter_revenue": _check_forecast_quarter_revenue,
    "market_value_model": _check_market_value_model,
    "predict_sector": _check_predict_sector,
    "return_factors": _check_return_factors,
    "sector_accuracy": _check_sector_accuracy,
}

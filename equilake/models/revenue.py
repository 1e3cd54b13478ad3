"""Forecast a company's next quarterly revenue from its earlier quarters.

Several seasonal estimates are computed in log space, such as the prior-year quarter plus median
growth. Estimates far from the company's recent median are treated as unit errors and excluded; the
median of the rest is the baseline forecast (`anchor`). A linear regression pooled across all
companies then learns how far to adjust the baseline towards each estimate.
"""

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    exp,
    floor,
    get,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    log,
    row_number,
    size,
    struct,
    transform,
    unix_date,
    when,
)

from equilake.analytics.periods import (
    CONCEPTS,
    VERSION_ORDER_COLUMNS,
    QUARTER_DAYS,
    YEAR_DAYS,
    valid_facts,
    period_days,
)
from equilake.session import materialize
from equilake.sources.data_folder import DataDir, DataFolder

_MIN_QUARTERS = 6
_RECENT_QUARTERS = 8
# Outlier thresholds: maximum log distance from the recent median and the baseline, respectively.
_MAX_LEVEL_GAP = math.log(10)
_MAX_DISTANCE = math.log(2)
# Clip log forecasts so that exp() neither overflows nor underflows to zero.
_MAX_LOG = 700.0


def forecast_quarter_revenue(facts: DataFrame) -> DataFrame:
    """Return the actual, previous and forecast revenue for each company's latest quarter.

    The latest quarters are held out from training and features to avoid data leakage.
    """
    quarters = materialize(_with_features(_get_quarterly_revenues(facts)))
    test_df = quarters.filter(col("is_latest") & (col("quarter_no") >= _MIN_QUARTERS))
    train_df = (
        quarters.filter(~col("is_latest") & col("has_growth"))
        .select("features", (log("val") - col("anchor")).alias("label"))
        .filter(F.abs("label") <= _MAX_DISTANCE)
    )
    log_forecast = col("anchor") + _fit_correction(train_df)
    clipped = least(greatest(log_forecast, lit(-_MAX_LOG)), lit(_MAX_LOG))
    return test_df.select(
        "ticker",
        "end_date",
        col("val").alias("actual_revenues"),
        "previous_revenues",
        exp(clipped).alias("forecast_revenues"),
    )


def _get_quarterly_revenues(facts: DataFrame) -> DataFrame:
    revenues = facts.filter(
        (col("fin_type") == CONCEPTS["revenues"]) & (col("val") > 0)
    )
    return (
        valid_facts(revenues)
        .filter(period_days().between(*QUARTER_DAYS))
        .groupBy("ticker", "end_date")
        .agg(F.max(struct(*VERSION_ORDER_COLUMNS))["val"].alias("val"))
    )


def _median(values: Column) -> Column:
    """Return the median of an array's non-null values."""
    ordered = array_sort(array_compact(values))
    midpoint = (size(ordered) - 1) / 2
    low, high = (
        get(ordered, round_fn(midpoint).cast("int")) for round_fn in (floor, ceil)
    )
    return (low + high) / 2


def _with_features(quarters: DataFrame) -> DataFrame:
    """Add features derived only from earlier quarters. Assumes at most one row per ticker and date."""
    window = Window.partitionBy("ticker").orderBy(unix_date("end_date"))
    log_revenue = log("val")

    def lag_years(years: int) -> Column:
        min_days, max_days = (days + 365 * (years - 1) for days in YEAR_DAYS)
        return last(log_revenue).over(window.rangeBetween(-max_days, -min_days))

    def collect_recent(value: Column) -> Column:
        return collect_list(value).over(window.rowsBetween(-_RECENT_QUARTERS, -1))

    def null_if_outlier(estimate: Column) -> Column:
        return when(F.abs(estimate - col("usual_level")) <= _MAX_LEVEL_GAP, estimate)

    def get_baseline_offset(estimate: Column) -> Column:
        offset = estimate - col("anchor")
        return when(F.abs(offset) <= _MAX_DISTANCE, offset).otherwise(0.0)

    median_growth = coalesce("usual_growth", lit(0.0))
    seasonal = array(
        *[lag_years(years) + years * median_growth for years in (1, 2, 3)],
        lag_years(1) + lag("growth").over(window),
    )
    baseline = coalesce(_median(transform("seasonal", null_if_outlier)), "usual_level")
    estimates = array_append("seasonal", log("previous_revenues"))
    return (
        quarters.withColumn("growth", log_revenue - lag_years(1))
        .withColumns(
            {
                "levels": collect_recent(log_revenue),
                "growths": collect_recent(col("growth")),
            }
        )
        .withColumn("usual_level", _median(col("levels")))
        .withColumn("usual_growth", _median(col("growths")))
        .withColumns(
            {"seasonal": seasonal, "previous_revenues": lag("val").over(window)}
        )
        .withColumn("anchor", baseline)
        .select(
            *quarters.columns,
            "previous_revenues",
            "anchor",
            transform(estimates, get_baseline_offset).alias("features"),
            col("usual_growth").isNotNull().alias("has_growth"),
            row_number().over(window).alias("quarter_no"),
            lead("val").over(window).isNull().alias("is_latest"),
        )
    )


def _fit_correction(train_df: DataFrame) -> Column:
    """Fit the baseline's residuals and return the correction as an expression over `features`."""
    if train_df.filter(col("label") != 0).isEmpty():
        return lit(0.0)
    regression = LinearRegression(solver="normal", regParam=1e-4)
    model = regression.fit(
        train_df.withColumn("features", array_to_vector(col("features")))
    )
    terms = [
        col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    ]
    return sum(terms, lit(model.intercept))


def run_forecast_quarter_revenue(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Produce an out-of-sample forecast of each company's latest quarterly revenue."""
    return forecast_quarter_revenue(DataFolder(spark, data_dir).facts)

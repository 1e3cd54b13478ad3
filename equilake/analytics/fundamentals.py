"""Company fundamentals over time: latest values, restatements, discrete quarters and growth."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_list,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    explode,
    floor,
    lit,
    struct,
    unix_date,
    when,
    xxhash64,
)

from equilake.analytics.periods import (
    PERIOD,
    QUARTER_DAYS,
    YEAR_DAYS,
    YEARLY_ITEMS,
    current_values,
    valid_facts,
    period_days,
    pivot_statements,
)
from equilake.functions.numbers import (
    divide_if_positive,
    relative_change,
    has_multiple_values,
)
from equilake.operators.columns import evaluate_once
from equilake.operators.keyed import null_safe_join, last_per_key
from equilake.operators.ordering import with_position
from equilake.session import materialize, materialize_large
from equilake.sources.data_folder import DataDir, DataFolder

_TRAILING_CONCEPTS = ("Revenues", "NetIncome", "OperatingCashFlow")
_PART_YEAR_DAYS = (80, 290)
# Two periods are comparable if their lengths differ by no more than this many days.
_LENGTH_TOLERANCE = 10
_DAYS_PER_QUARTER = 91


def latest_fact_values(facts: DataFrame) -> DataFrame:
    """Return the latest value and report count per company, concept and period."""
    latest = current_values(
        valid_facts(facts),
        F.min("filed").alias("first_filed"),
        count_distinct("accession_number").alias("report_count"),
    )
    return latest.select(
        *PERIOD, "val", "accession_number", "filed", "first_filed", "report_count"
    )


def fact_restatements(facts: DataFrame) -> DataFrame:
    """Return reported values that differ from the previous filing's value for the same period.

    Duplicate periods within a filing are deduplicated by keeping the maximum value.
    """
    # Restatements are rare, so prefilter with a pass over few columns and sort only periods whose
    # values differ. A hash collision only adds a false positive, which is filtered out later.
    hashed = facts.withColumn("period_hash", xxhash64(*PERIOD))
    change_flags = hashed.groupBy("period_hash").agg(
        has_multiple_values(col("val")).alias("differs")
    )
    reports = (
        valid_facts(
            null_safe_join(
                hashed, change_flags.filter("differs"), ["period_hash"], "left_semi"
            )
        )
        .groupBy(*PERIOD, "accession_number")
        .agg(F.min("filed").alias("filed"), F.max("val").alias("val"))
    )
    ordered = with_position(
        reports,
        PERIOD,
        ["filed", "accession_number"],
        neighbours=["accession_number", "val"],
    )
    return ordered.filter(col("val") != col("previous.val")).select(
        *reports.columns,
        col("previous.accession_number").alias("previous_accession"),
        col("previous.val").alias("previous_val"),
        relative_change(col("val"), col("previous.val")).alias("relative_change"),
    )


def annual_statements(facts: DataFrame) -> DataFrame:
    """Return key line items, net margin, ROE and leverage per company and fiscal year."""
    statements = pivot_statements(
        facts, [*YEARLY_ITEMS, "assets", "liabilities", "equity"]
    )
    return statements.filter(coalesce(*YEARLY_ITEMS).isNotNull()).withColumns(
        {
            "net_margin": divide_if_positive(col("net_income"), col("revenues")),
            "return_on_equity": divide_if_positive(col("net_income"), col("equity")),
            "leverage": divide_if_positive(col("liabilities"), col("assets")),
        }
    )


def _prior_period_window(lookback_days: tuple[int, int], *keys: str) -> WindowSpec:
    """Return a window of periods ending `lookback_days` earlier, per ticker, concept and `keys`."""
    min_days, max_days = lookback_days
    window = Window.partitionBy("ticker", "fin_type", *keys).orderBy(
        unix_date("end_date")
    )
    return window.rangeBetween(-max_days, -min_days)


def discrete_quarters(facts: DataFrame) -> DataFrame:
    """Return quarterly values for every concept, including those derived from cumulative periods.

    A quarter is derived by subtracting two periods that share a start date and end a quarter apart,
    which is how Q4 is obtained. Reported quarters take precedence over derived ones.
    """
    periods = current_values(valid_facts(facts).filter(period_days() >= 0))
    prior = F.max(struct("end_date", "val")).over(
        _prior_period_window(QUARTER_DAYS, "start_date")
    )
    is_reported = col("is_reported")
    quarters = (
        periods.withColumn("shorter", prior)
        .withColumn("is_reported", period_days().between(*QUARTER_DAYS))
        .filter(is_reported | col("shorter").isNotNull())
        .select(
            *PERIOD,
            "is_reported",
            when(is_reported, col("start_date"))
            .otherwise(date_add("shorter.end_date", 1))
            .alias("quarter_start"),
            when(is_reported, col("val"))
            .otherwise(col("val") - col("shorter.val"))
            .alias("val"),
        )
    )
    deduplicated = last_per_key(
        quarters,
        ["ticker", "fin_type", "end_date"],
        ["is_reported", "quarter_start", "start_date"],
    )
    return deduplicated.select(
        "ticker",
        "fin_type",
        col("end_date").alias("quarter_end"),
        "quarter_start",
        "val",
        (~is_reported).alias("is_derived"),
    )


def trailing_twelve_months(facts: DataFrame) -> DataFrame:
    """Compute TTM revenue, net income and operating cash flow at each period end.

    For interim periods, TTM is the last full fiscal year plus the current year to date, minus the
    prior year to date.
    """
    flows = valid_facts(facts.filter(col("fin_type").isin(*_TRAILING_CONCEPTS)))
    periods = materialize(
        current_values(flows.filter(period_days().between(0, YEAR_DAYS[1]))).select(
            *PERIOD, "val"
        )
    )
    keys = ["ticker", "fin_type"]
    full_years = periods.filter(period_days().between(*YEAR_DAYS))
    interim_periods = (
        periods.filter(period_days().between(*_PART_YEAR_DAYS))
        .withColumn("year_end", date_sub("start_date", 1))
        .join(
            full_years.toDF(*keys, "year_start", "year_end", "year_val"),
            [*keys, "year_end"],
        )
        .join(
            periods.toDF(*keys, "year_start", "part_end", "part_val"),
            [*keys, "year_start"],
        )
        .filter(datediff("end_date", "part_end").between(*YEAR_DAYS))
    )

    def select_ttm(df: DataFrame, ttm_value: Column, is_full_year: bool) -> DataFrame:
        full_year_flag = lit(is_full_year).alias("is_full_year")
        return df.select(*keys, "end_date", ttm_value.alias("ttm_val"), full_year_flag)

    candidates = select_ttm(full_years, col("val"), True).union(
        select_ttm(
            interim_periods, col("year_val") + col("val") - col("part_val"), False
        )
    )
    return last_per_key(candidates, [*keys, "end_date"], ["is_full_year", "ttm_val"])


def fact_growth_year_on_year(facts: DataFrame) -> DataFrame:
    """Compute each period's growth over the prior-year period of comparable length.

    Periods are bucketed by length, rounded to the nearest number of quarters, and compared only
    within a bucket. A period near a boundary is also a candidate prior in the adjacent bucket.
    """

    def get_bucket(offset_days: int) -> Column:
        return floor((period_days() + offset_days) / _DAYS_PER_QUARTER + 0.5)

    def is_comparable(prior: Column) -> Column:
        length_diff = F.abs(
            datediff(prior["end_date"], prior["start_date"]) - period_days()
        )
        return col("start_date").isNull() | (length_diff <= _LENGTH_TOLERANCE)

    buckets = array_distinct(
        array(get_bucket(-_LENGTH_TOLERANCE), get_bucket(_LENGTH_TOLERANCE))
    )
    prior_periods = collect_list(struct("end_date", "start_date", "val"))
    periods = (
        current_values(valid_facts(facts))
        .withColumn("band", explode(buckets))
        .withColumn(
            "priors", prior_periods.over(_prior_period_window(YEAR_DAYS, "band"))
        )
        .filter(col("band").eqNullSafe(get_bucket(0)))
    )
    return materialize_large(
        evaluate_once(periods, prior=array_max(F.filter("priors", is_comparable)))
        .filter(col("prior").isNotNull())
        .select(
            *PERIOD,
            "val",
            col("prior.end_date").alias("prior_end_date"),
            col("prior.val").alias("prior_val"),
            relative_change(col("val"), col("prior.val")).alias("growth"),
        )
    )


def run_latest_fact_values(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Deduplicate facts to the latest value for each company, concept and period."""
    return latest_fact_values(DataFolder(spark, data_dir).facts)


def run_fact_restatements(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the values restated by a later filing."""
    return fact_restatements(DataFolder(spark, data_dir).facts)


def run_annual_statements(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Pivot each company's facts into annual statements with key ratios."""
    return annual_statements(DataFolder(spark, data_dir).facts)


def run_discrete_quarters(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Convert cumulative values into discrete quarters."""
    return discrete_quarters(DataFolder(spark, data_dir).facts)


def run_trailing_twelve_months(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute trailing twelve-month totals for the main flow concepts at each period end."""
    return trailing_twelve_months(DataFolder(spark, data_dir).facts)


def run_fact_growth_year_on_year(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute year-over-year growth for each reported value."""
    return fact_growth_year_on_year(DataFolder(spark, data_dir).facts)

"""Load jobs: parse landed responses and reference lists into warehouse tables.

A ticker with an invalid payload never fails a load. It is skipped, with the reason recorded in
`load_log`. Each append is committed with its log entries, so an interrupted load is safe to rerun.
"""

from collections.abc import Iterable
from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, when

from equilake.functions.dates import utc_timestamp_literal
from equilake.jobs.intake import LOAD_LOG, OUTCOME_USED, Intake
from equilake.operators.columns import empty_frame
from equilake.operators.keyed import union_all
from equilake.plans.bookmarks import (
    anti_join_on_ticker,
    filing_bookmarks,
    filing_ranges,
    ranges_without_prices,
    distinct_tickers,
)
from equilake.plans.fetches import FILING_BATCH_SIZE, Period, members_to_load
from equilake.quality.holdings import summarize_holdings
from equilake.schemas import (
    CONSTITUENTS,
    FACTS,
    FILINGS,
    PRICES,
    TICKER_DIRECTORY,
    VERSIONS,
    TableSpec,
    columns,
)
from equilake.session import materialize, new_scratch_path
from equilake.sources.data_folder import DataDir, DataFolder
from equilake.sources.derived import (
    with_chart_means,
    with_fact_columns,
    with_filing_columns,
)
from equilake.sources.downloads import land_responses
from equilake.sources.reference_lists import (
    LISTED_ORDER,
    get_ticker_ciks,
    directory_from_json,
    parse_index_members,
)
from equilake.sources.responses import (
    CHART_FEED,
    FACTS_FEED,
    FEEDS,
    SUBMISSIONS_FEED,
    Feed,
    fact_rows,
    filing_rows,
    explode_quotes,
)
from equilake.sources.warehouse import Warehouse

Tickers = DataFrame | Iterable[str]

EXAMPLE_CUTOFF = datetime(2024, 3, 30, 6, tzinfo=UTC)
EXAMPLE_PERIOD = Period.of_days(date(2022, 2, 15), date(2023, 8, 15))
EXAMPLE_LOOKBACK = Period.lookback(years=2, until=datetime(2024, 3, 28, tzinfo=UTC))

_ROWS_ADDED_SCHEMA = columns(table_name="string", ticker="string", rows_added="long")
_FILING_DATE_COLUMNS = ("ticker", "report_date", "filing_date")


def _build_price_rows(charts: DataFrame) -> DataFrame:
    """Explode charts into quotes, filter to the filing range or period if given, and add means."""
    quotes = explode_quotes(charts)
    if "first_day" in quotes.columns:
        quotes = quotes.filter(
            col("trade_date").between(col("first_day"), col("last_day"))
        )
    if "period_from" in quotes.columns:
        quotes = quotes.filter(
            col("seconds").between(col("period_from"), col("period_to"))
        )
    return with_chart_means(quotes)


# Maps each feed to its target table and the transform from payloads to table rows.
_FEED_TARGETS = {
    FACTS_FEED: (FACTS, lambda payloads: with_fact_columns(fact_rows(payloads))),
    SUBMISSIONS_FEED: (
        FILINGS,
        lambda payloads: with_filing_columns(filing_rows(payloads)),
    ),
    CHART_FEED: (PRICES, _build_price_rows),
}


class Loader:
    """Loads raw data from `landing` into `warehouse`.

    Tickers are passed as strings or as a DataFrame with a `ticker` column. `batch_size` is the
    number of tickers parsed and written per task; it never affects results, and by default is
    derived from the response sizes. Methods that append return row counts as a DataFrame with
    columns `table_name`, `ticker` and `rows_added`.
    """

    def __init__(
        self, warehouse: Warehouse, landing: DataFolder, batch_size: int | None = None
    ) -> None:
        self.warehouse = warehouse
        self.landing = landing
        self.batch_size = batch_size

    def load_tickers(
        self, tickers: Tickers | None = None, reference_lists_loaded: bool = False
    ) -> DataFrame:
        """Load the given index members (default: all) that have no filings, then backfill prices.

        A member is loaded only if both its facts and filings responses are valid.
        """
        if not reference_lists_loaded:
            self.load_constituents()
            self.load_ticker_directory()
        read_table = self.warehouse.read
        requested = None if tickers is None else self._frame_of(tickers)
        pending = members_to_load(
            read_table(CONSTITUENTS), read_table(FILINGS), requested
        )
        # A member with an empty filings list stays pending, but its facts must not be reloaded.
        had_facts = read_table(LOAD_LOG).filter(
            (col("feed") == FACTS_FEED.name) & (col("outcome") == OUTCOME_USED)
        )
        return self._load_members(pending, had_facts)

    def load_new_members(self) -> DataFrame:
        """Load stored index members that have neither facts nor filings, then backfill prices.

        Run this after every fetch to retry previously skipped members.
        """
        read_table = self.warehouse.read
        pending = anti_join_on_ticker(
            members_to_load(read_table(CONSTITUENTS), read_table(FILINGS)),
            read_table(FACTS),
        )
        return self._load_members(pending, had_facts=pending.limit(0))

    def load_prices(
        self, period: Period | None = None, tickers: Tickers | None = None
    ) -> DataFrame:
        """Append prices for `period` (default: the standard lookback), even if already stored."""
        period = period or Period.lookback()
        requested = (
            None if tickers is None else distinct_tickers(self._frame_of(tickers))
        )
        charts = Intake.of(self.landing, CHART_FEED, requested)
        bounds = {
            "period_from": lit(period.first_second),
            "period_to": lit(period.last_second),
        }
        return self._append(replace(charts, picks=charts.picks.withColumns(bounds)))

    def load_missing_prices(self) -> DataFrame:
        """Backfill prices over the filing date range of each ticker with filings but no prices."""
        filings = self.warehouse.table(FILINGS).read_columns(_FILING_DATE_COLUMNS)
        tickers_with_prices = self.warehouse.table(PRICES).read_columns(["ticker"])
        return self._append_prices(ranges_without_prices(filings, tickers_with_prices))

    def resume(self) -> DataFrame:
        """Backfill tickers that have filings but are missing facts, prices or both."""
        read_table = self.warehouse.read
        missing_facts = anti_join_on_ticker(
            distinct_tickers(read_table(FILINGS)), read_table(FACTS)
        )
        added_counts = self._append(Intake.of(self.landing, FACTS_FEED, missing_facts))
        return added_counts.unionByName(self.load_missing_prices())

    def find_companies(self, tickers: Tickers) -> DataFrame:
        """Look up each ticker's `cik` (null if unmatched), loading the directory if needed."""
        if not self.warehouse.table(TICKER_DIRECTORY).exists():
            self.load_ticker_directory(files=None)
        ticker_ciks = get_ticker_ciks(self.warehouse.read(TICKER_DIRECTORY))
        companies = distinct_tickers(self._frame_of(tickers)).join(
            ticker_ciks, "ticker", "left"
        )
        return materialize(companies.select("ticker", "cik"))

    def append_tickers(self, tickers: Tickers) -> DataFrame:
        """Append facts, filings and prices for any listed tickers, even if already loaded.

        Facts and filings are matched by CIK, so a company's share classes use the same responses.
        Passing a DataFrame with one `cik` per ticker overrides the directory lookup.
        """
        companies = self._frame_of(tickers)
        if "cik" not in companies.columns:
            companies = self.find_companies(companies)
        companies = companies.select("ticker", col("cik").cast("long"))
        added_counts = self._append(
            Intake.of(self.landing, FACTS_FEED, companies, by="cik"),
            Intake.of(self.landing, SUBMISSIONS_FEED, companies, by="cik"),
        )
        matched = companies.filter(col("cik").isNotNull())
        ranges = filing_ranges(self.warehouse.read(FILINGS)).join(
            matched, "ticker", "left_semi"
        )
        return added_counts.unionByName(self._append_prices(ranges))

    def append_feed(self, feed: Feed, tickers: Tickers | None = None) -> DataFrame:
        """Append the feed's latest valid response in full for each given ticker (default: all)."""
        requested = (
            None if tickers is None else distinct_tickers(self._frame_of(tickers))
        )
        return self._append(Intake.of(self.landing, feed, requested))

    def load_constituents(self, files: int = 1) -> None:
        """Overwrite the constituents table with the rows of the landed index pages."""
        members = parse_index_members(self.landing.read("reference_files"))
        self.warehouse.table(CONSTITUENTS).overwrite(members, files)

    def load_ticker_directory(self, files: int | None = 1) -> None:
        """Overwrite the ticker directory with the entries of the landed JSON lists."""
        directory = directory_from_json(self.landing.read("reference_files"))
        self.warehouse.table(TICKER_DIRECTORY).overwrite(directory, files)

    def _load_members(self, pending: DataFrame, had_facts: DataFrame) -> DataFrame:
        pending = materialize(distinct_tickers(pending))
        facts = Intake.of(self.landing, FACTS_FEED, pending)
        filings = Intake.of(self.landing, SUBMISSIONS_FEED, pending)
        added_counts = self._append(
            facts.limited_to(anti_join_on_ticker(filings.usable, had_facts)),
            filings.limited_to(facts.usable),
        )
        return added_counts.unionByName(self.load_missing_prices())

    def _append_prices(self, ranges: DataFrame) -> DataFrame:
        valid_ranges = ranges.filter(col("first_day").isNotNull())
        return self._append(Intake.of(self.landing, CHART_FEED, valid_ranges))

    def _append(self, *intakes: Intake) -> DataFrame:
        staged_appends = []
        counts = [empty_frame(self.warehouse.spark, _ROWS_ADDED_SCHEMA)]
        for intake in intakes:
            if intake.usable_count == 0:
                continue
            spec, to_rows = _FEED_TARGETS[intake.feed]
            table = self.warehouse.table(spec)
            staged = table.stage_append(
                to_rows(intake.payloads(self.batch_size)), grouped=True
            )
            staged_appends.append(staged)
            staged_df = table.scan_columns(staged.path, ["ticker"])
            counts.append(_row_counts(staged_df, spec, "rows_added"))
        added_counts = materialize(union_all(*counts))
        log_df = union_all(*[intake.log_entries() for intake in intakes]).hint(
            "rebalance"
        )
        self.warehouse.publish(
            *staged_appends, self.warehouse.table(LOAD_LOG).stage_append(log_df)
        )
        return added_counts

    def _frame_of(self, tickers: Tickers) -> DataFrame:
        if isinstance(tickers, DataFrame):
            return tickers
        symbols = [tickers] if isinstance(tickers, str) else tickers
        return self.warehouse.spark.createDataFrame(
            [(s,) for s in symbols], "ticker string"
        )


def _row_counts(df: DataFrame, spec: TableSpec, count_col: str) -> DataFrame:
    counts = df.groupBy("ticker").agg(count("*").alias(count_col))
    return counts.select(lit(spec.name).alias("table_name"), "ticker", count_col)


def _with_added_row_counts(
    tickers: DataFrame, added_counts: DataFrame, **tables: TableSpec
) -> DataFrame:
    """Add one column per keyword argument with each ticker's count of rows added to that table."""

    def sum_rows_added(spec: TableSpec) -> Column:
        return F.sum(when(col("table_name") == spec.name, col("rows_added")))

    pivoted = added_counts.groupBy("ticker").agg(
        *[sum_rows_added(s).alias(n) for n, s in tables.items()]
    )
    return tickers.join(pivoted, "ticker", "left").fillna(0, list(tables))


def _create_initial_loader(spark: SparkSession, data_dir: DataDir) -> Loader:
    return Loader(Warehouse.scratch(spark), DataFolder(spark, data_dir))


def _create_incremental_loader(
    spark: SparkSession, data_dir: DataDir, batch_size: int | None = None
) -> Loader:
    data = DataFolder(spark, data_dir)
    return Loader(Warehouse.scratch(spark, archive=data), data, batch_size)


def run_load_requested_tickers(
    spark: SparkSession,
    data_dir: DataDir,
    tickers: Tickers | None = None,
    reference_lists_loaded: bool = True,
    batch_size: int = FILING_BATCH_SIZE,
) -> DataFrame:
    """Load the requested index members and all missing prices; count rows by table and ticker.

    `tickers` defaults to the tickers in the `load_requests` table.
    """
    loader = _create_incremental_loader(spark, data_dir, batch_size)
    requested = loader.landing.read("load_requests") if tickers is None else tickers
    initial_counts = [
        _row_counts(loader.warehouse.read(spec), spec, "rows_before")
        for spec in (FACTS, FILINGS, PRICES)
    ]
    added_counts = loader.load_tickers(requested, reference_lists_loaded)
    return (
        union_all(*initial_counts)
        .join(added_counts, ["table_name", "ticker"], "full")
        .fillna(0)
    )


def run_load_full_index(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Load all index members into an empty warehouse, and return a load summary per member."""
    loader = _create_initial_loader(spark, data_dir)
    added_counts = loader.load_tickers()
    read_table = loader.warehouse.read
    filings_loaded = (col("feed") == SUBMISSIONS_FEED.name) & (
        col("outcome") == OUTCOME_USED
    )
    members = (
        read_table(LOAD_LOG)
        .groupBy("ticker")
        .agg(bool_or(filings_loaded).alias("loaded"))
    )
    report = _with_added_row_counts(
        members, added_counts, fact_rows=FACTS, filing_rows=FILINGS, price_rows=PRICES
    )
    filings = loader.warehouse.table(FILINGS).read_columns(_FILING_DATE_COLUMNS)
    bookmarks = filing_bookmarks(filings).select("ticker", "min_time", "max_time")
    return report.join(bookmarks, "ticker", "left")


def run_load_constituents(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Write the constituents table from the landed index pages, and return it."""
    loader = _create_initial_loader(spark, data_dir)
    loader.load_constituents()
    return loader.warehouse.read(CONSTITUENTS)


def run_load_ticker_directory(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Write the ticker directory from the landed JSON lists, and return it."""
    loader = _create_initial_loader(spark, data_dir)
    loader.load_ticker_directory()
    return loader.warehouse.read(TICKER_DIRECTORY).drop(*LISTED_ORDER)


def run_load_company_facts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Flatten each ticker's latest valid facts document into a new table, and return it."""
    loader = _create_initial_loader(spark, data_dir)
    loader.append_feed(FACTS_FEED)
    return loader.warehouse.read(FACTS).drop(*VERSIONS)


def run_load_filings(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Flatten each ticker's latest valid submissions document into a new table, and return it."""
    loader = _create_initial_loader(spark, data_dir)
    loader.append_feed(SUBMISSIONS_FEED)
    return loader.warehouse.read(FILINGS).drop("cik", *VERSIONS)


def run_load_stock_prices(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Flatten each ticker's latest valid chart into a new price table, and return it."""
    loader = _create_initial_loader(spark, data_dir)
    loader.append_feed(CHART_FEED)
    return loader.warehouse.read(PRICES).drop(*VERSIONS)


def run_load_prices_for_period(
    spark: SparkSession,
    data_dir: DataDir,
    period: Period = EXAMPLE_PERIOD,
    lookback: Period = EXAMPLE_LOOKBACK,
) -> DataFrame:
    """Load prices for a date range and a lookback into separate tables, and return their union."""

    def load_period(basis: str, time_range: Period) -> DataFrame:
        loader = _create_initial_loader(spark, data_dir)
        loader.load_prices(time_range)
        return loader.warehouse.read(PRICES).select(lit(basis).alias("basis"), "*")

    return union_all(
        load_period("period", period), load_period("lookback", lookback)
    ).drop(*VERSIONS)


def run_load_in_cycles(
    spark: SparkSession, data_dir: DataDir, cutoff: datetime = EXAMPLE_CUTOFF
) -> DataFrame:
    """Land and load in two cycles: responses fetched before `cutoff`, then all responses.

    Return a summary of the warehouse contents after each cycle.
    """
    data = DataFolder(spark, data_dir)
    landing = new_scratch_path(spark)
    warehouse, reports = Warehouse.scratch(spark), []
    warehouse.table(CONSTITUENTS).overwrite(
        data.as_warehouse(CONSTITUENTS).read(CONSTITUENTS)
    )
    for cycle_no, is_fetched in enumerate(
        [col("fetched_at") < utc_timestamp_literal(cutoff), lit(True)], 1
    ):
        for feed in FEEDS:
            land_responses(
                data.read(feed.table).filter(is_fetched), landing, feed.table
            )
        Loader(warehouse, DataFolder(spark, landing)).load_new_members()
        summary = summarize_holdings(warehouse).drop("mean_adj_close")
        reports.append(
            materialize(summary.select(lit(cycle_no).alias("cycle_no"), "*"))
        )
    return union_all(*reports)


def run_load_missing_prices(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Backfill prices for tickers that have filings but no prices; return the new rows."""
    loader = _create_incremental_loader(spark, data_dir)
    loader.load_missing_prices()
    without_archive = Warehouse(spark, loader.warehouse.root)
    return without_archive.read(PRICES).drop(*VERSIONS)


def run_append_tickers_on_demand(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Append all data for the requested tickers, index members or not; return added row counts."""
    loader = _create_incremental_loader(spark, data_dir)
    companies = loader.find_companies(loader.landing.read("load_requests"))
    added_counts = loader.append_tickers(companies)
    return _with_added_row_counts(
        companies,
        added_counts,
        facts_added=FACTS,
        filings_added=FILINGS,
        prices_added=PRICES,
    )


def run_resume_stopped_load(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Backfill partially loaded tickers, and report the missing data and rows added for each."""
    loader = _create_incremental_loader(spark, data_dir)
    tickers = distinct_tickers(loader.warehouse.read(FILINGS))
    for flag, spec in (("lacked_facts", FACTS), ("lacked_prices", PRICES)):
        existing = distinct_tickers(loader.warehouse.read(spec)).withColumn(
            flag, lit(False)
        )
        tickers = tickers.join(existing, "ticker", "left").fillna({flag: True})
    incomplete = tickers.filter(col("lacked_facts") | col("lacked_prices"))

    report = _with_added_row_counts(
        incomplete, loader.resume(), facts_added=FACTS, prices_added=PRICES
    )
    has_facts = ~col("lacked_facts") | (col("facts_added") > 0)
    has_prices = ~col("lacked_prices") | (col("prices_added") > 0)
    return report.withColumn("complete", has_facts & has_prices)


def run_facts_all_units(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Flatten the facts documents for all units, including fiscal year and frame but not labels."""
    payloads = Intake.of(DataFolder(spark, data_dir), FACTS_FEED).payloads()
    return with_fact_columns(fact_rows(payloads, all_units=True)).select(
        "ticker",
        "fin_type",
        "unit_name",
        "first_unit",
        "start_date",
        "end_date",
        "val",
        "accession_number",
        "fy",
        "fp",
        "form",
        "filed",
        "frame",
        "month_window",
    )

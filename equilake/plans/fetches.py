"""Fetch planning: the tickers, CIKs and time ranges that the fetcher should request."""

import math
from dataclasses import dataclass
from datetime import UTC, date, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    format_string,
    lit,
    replace,
    struct,
    url_encode,
    when,
)

from equilake.functions.dates import (
    SECONDS_PER_DAY,
    epoch_seconds,
    to_utc,
    midnight_epoch_seconds,
)
from equilake.functions.identifiers import padded_cik, prefixed_cik
from equilake.operators.keyed import null_safe_join, union_all
from equilake.operators.ordering import with_position
from equilake.plans.bookmarks import (
    anti_join_on_ticker,
    filing_ranges,
    distinct_tickers,
)
from equilake.schemas import CONSTITUENTS, FACTS, FILINGS, PRICES
from equilake.session import materialize
from equilake.sources.data_folder import DataDir, DataFolder
from equilake.sources.derived import filing_day
from equilake.sources.reference_lists import (
    get_ticker_ciks,
    directory_from_csv,
    directory_from_json,
)
from equilake.sources.responses import CHART_FEED, FACTS_FEED, SUBMISSIONS_FEED, Feed

FILING_BATCH_SIZE = 16
PRICE_BATCH_SIZE = 6
# Default price lookback, unless filings or the caller set the range. Each year counts as 366 days.
LOOKBACK_YEARS = 24
_SECONDS_PER_YEAR = 366 * SECONDS_PER_DAY

# Public URLs of the three feeds, as `format_string` templates.
_FACTS_URL = "https://data.sec.gov/api/xbrl/companyfacts/%s.json"
_SUBMISSIONS_URL = "https://data.sec.gov/submissions/%s.json"
_CHART_URL = "https://query2.finance.yahoo.com/v8/finance/chart/%s?period1=%d&period2=%d&interval=%s"
# Public URLs of the two reference lists, keyed by kind.
_LIST_URLS = {
    "index_html": "https://en.wikipedia.org/wiki/List_of_S%26P_500_companies",
    "tickers_json": "https://www.sec.gov/files/company_tickers.json",
}


@dataclass(frozen=True)
class Period:
    """An inclusive time range in epoch seconds."""

    first_second: int
    last_second: int

    def __post_init__(self) -> None:
        if self.last_second < self.first_second:
            raise ValueError("A period can't end before it starts.")

    @classmethod
    def of_days(cls, first: date, last: date) -> "Period":
        """Create a period covering the full UTC days from `first` through `last`."""
        start = datetime.combine(first, time.min, UTC)
        end = datetime.combine(last, time.max, UTC)
        return cls(int(start.timestamp()), int(end.replace(microsecond=0).timestamp()))

    @classmethod
    def lookback(
        cls, years: int = LOOKBACK_YEARS, until: datetime | None = None
    ) -> "Period":
        """Create a period of `years` 366-day years ending at `until` (default: now)."""
        end = to_utc(until or datetime.now(UTC)).timestamp()
        return cls(math.ceil(end) - years * _SECONDS_PER_YEAR, math.floor(end))


def with_batch_number(df: DataFrame, key: str, batch_size: int) -> DataFrame:
    """Add a 1-based `batch_no`, batching rows in `key` order. `key` must be unique."""
    if batch_size < 1:
        raise ValueError("The batch size must be at least 1.")
    batch_no = floor(col("position") / batch_size) + 1
    return with_position(df, [], [key]).select(*df.columns, batch_no.alias("batch_no"))


def members_to_load(
    constituents: DataFrame, filings: DataFrame, requests: DataFrame | None = None
) -> DataFrame:
    """Return `ticker` and `cik` of constituents without filings, limited to `requests` if given."""
    members = constituents.select(col("symbol").alias("ticker"), "cik")
    if requests is not None:
        members = members.join(distinct_tickers(requests), "ticker", "left_semi")
    return anti_join_on_ticker(members, filings)


def load_plan_batches(
    constituents: DataFrame,
    filings: DataFrame,
    requests: DataFrame | None = None,
    batch_size: int = FILING_BATCH_SIZE,
) -> DataFrame:
    """Return the constituents to fetch next, with zero-padded CIKs, batched in symbol order."""
    members = members_to_load(constituents, filings, requests).select(
        col("ticker").alias("symbol"), padded_cik(col("cik")).alias("cik_padded")
    )
    return with_batch_number(members, "symbol", batch_size)


def price_fetch_plan(
    filings: DataFrame,
    prices: DataFrame,
    requests: DataFrame,
    batch_size: int = PRICE_BATCH_SIZE,
    lookback_years: int = LOOKBACK_YEARS,
) -> DataFrame:
    """Return the fetch period in epoch seconds and the batch for each ticker without prices.

    The period is the ticker's filing date range (`basis` 'bookmark'). A requested ticker without
    one falls back to the `lookback_years` ending at its latest request (`basis` 'lookback').
    """
    ranges = filing_ranges(filings).filter(col("first_day").isNotNull())
    latest_requests = (
        requests.filter(col("ticker").isNotNull())
        .groupBy("ticker")
        .agg(epoch_seconds(F.max("requested_at")).alias("asked_at"))
    )
    lookback_start = col("asked_at") - lookback_years * _SECONDS_PER_YEAR
    periods = ranges.join(latest_requests, "ticker", "full").select(
        "ticker",
        when(col("first_day").isNotNull(), "bookmark")
        .otherwise("lookback")
        .alias("basis"),
        coalesce(midnight_epoch_seconds(col("first_day")), lookback_start).alias(
            "period_from"
        ),
        coalesce(midnight_epoch_seconds(col("last_day")), "asked_at").alias(
            "period_to"
        ),
    )
    return with_batch_number(anti_join_on_ticker(periods, prices), "ticker", batch_size)


def fetch_requests(
    requests: DataFrame,
    directory: DataFrame,
    constituents: DataFrame,
    facts: DataFrame,
    filings: DataFrame,
    prices: DataFrame,
    interval: str = "1d",
) -> DataFrame:
    """Return `feed`, `ticker`, `batch_no` and `url` for each document that upcoming loads need.

    Requested tickers without filings need facts and submissions, tickers with filings but no facts
    need facts, and tickers without prices need a chart. Only tickers found in the filings, index
    or directory are included, since loads ignore all others. A reference list is requested when it
    is empty. A company without a valid CIK can't be requested from the SEC and gets a null `url`.
    """
    ciks = materialize(_resolve_company_ciks(constituents, directory, filings))
    new_tickers = anti_join_on_ticker(
        ciks.join(distinct_tickers(requests), "ticker", "left_semi"), filings
    )
    missing_facts = anti_join_on_ticker(
        ciks.join(distinct_tickers(filings), "ticker", "left_semi"), facts
    )
    price_plan = price_fetch_plan(
        filings.filter("ticker != ''"),
        prices,
        null_safe_join(requests, ciks, ["ticker"], "left_semi"),
    )

    def build_feed_requests(plan: DataFrame, feed: Feed, url: Column) -> DataFrame:
        return plan.select(
            lit(feed.name).alias("feed"), "ticker", "batch_no", url.alias("url")
        )

    def build_sec_requests(
        companies: DataFrame, feed: Feed, url_template: str
    ) -> DataFrame:
        cik = prefixed_cik(col("cik"))
        url = when(cik.isNotNull(), format_string(url_template, cik))
        return build_feed_requests(
            with_batch_number(companies, "ticker", FILING_BATCH_SIZE), feed, url
        )

    def build_request_if_empty(df: DataFrame, kind: str) -> DataFrame:
        row_if_empty = df.limit(1).groupBy().count().filter("count = 0")
        return row_if_empty.select(
            lit(kind).alias("feed"), lit(_LIST_URLS[kind]).alias("url")
        )

    path_segment = replace(url_encode("ticker"), lit("+"), lit("%20"))
    chart_url = format_string(
        _CHART_URL, path_segment, "period_from", "period_to", lit(interval)
    )
    return union_all(
        build_sec_requests(new_tickers.union(missing_facts), FACTS_FEED, _FACTS_URL),
        build_sec_requests(new_tickers, SUBMISSIONS_FEED, _SUBMISSIONS_URL),
        build_feed_requests(price_plan, CHART_FEED, chart_url),
        build_request_if_empty(constituents, "index_html"),
        build_request_if_empty(directory, "tickers_json"),
    )


def _resolve_company_ciks(
    members: DataFrame, directory: DataFrame, filings: DataFrame
) -> DataFrame:
    """Resolve each ticker's `cik`, preferring the index, then the directory, then its latest filing."""
    candidates = union_all(
        members.select(
            col("symbol").alias("ticker"), col("cik").cast("long").alias("own")
        ),
        get_ticker_ciks(directory).select("ticker", col("cik").alias("listed")),
        filings.select(
            "ticker", struct(filing_day().alias("day"), "cik").alias("filed")
        ),
    )
    cik = coalesce(F.min("own"), F.min("listed"), F.max("filed")["cik"])
    return candidates.filter("ticker != ''").groupBy("ticker").agg(cik.alias("cik"))


def look_up_ciks(requests: DataFrame, directory: DataFrame) -> DataFrame:
    """Look up each requested ticker's raw, zero-padded and prefixed CIK, null if not listed."""
    ciks = get_ticker_ciks(directory.filter(col("ticker") != ""))
    return (
        distinct_tickers(requests)
        .join(ciks, "ticker", "left")
        .select(
            "ticker",
            "cik",
            padded_cik(col("cik")).alias("cik_padded"),
            prefixed_cik(col("cik")).alias("cik_prefixed"),
            "title",
        )
    )


def run_load_plan_batches(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Plan the next load: requested constituents that aren't loaded yet, in batches of 16."""
    data = DataFolder(spark, data_dir)
    filings = data.read_if_any(FILINGS.name)
    return load_plan_batches(data.constituents, filings, data.read("load_requests"))


def run_price_fetch_plan(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Plan price requests for tickers with no prices, in batches of 6."""
    data = DataFolder(spark, data_dir)
    return price_fetch_plan(
        data.filings, data.read_if_any(PRICES.name), data.read("load_requests")
    )


def run_fetch_requests(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the URLs that the fetcher must download before the next load."""
    data = DataFolder(spark, data_dir)
    tables = [
        data.read_if_any(spec.name) for spec in (CONSTITUENTS, FACTS, FILINGS, PRICES)
    ]
    directory = directory_from_json(data.read_if_any("reference_files"))
    return fetch_requests(data.read_if_any("load_requests"), directory, *tables)


def run_cik_lookup_from_csv(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Look up the requested tickers' CIKs in the CSV exports of the ticker directory."""
    data = DataFolder(spark, data_dir)
    directory = directory_from_csv(data.read("reference_files"))
    return look_up_ciks(data.read("load_requests"), directory)

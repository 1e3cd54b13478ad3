"""The command line: `python -m equilake --help`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from equilake.catalog import jobs
from equilake.jobs import cleanup, explore, merge, refresh, reorganize
from equilake.jobs.load import Loader
from equilake.operators.keyed import union_all
from equilake.plans.fetches import FILING_BATCH_SIZE, LOOKBACK_YEARS, Period
from equilake.quality.company_numbers import get_listed_ciks
from equilake.schemas import FACTS, FILINGS, PRICES
from equilake.session import build_session
from equilake.sources.data_folder import DataFolder
from equilake.sources.downloads import land_downloads
from equilake.sources.warehouse import Warehouse
from equilake.streaming import monitors, tables

# Each stream's start function, followed by the input tables that it reads.
STREAMS = {
    "prices": (tables.stream_prices, "price_updates"),
    "filings": (tables.stream_filings, "filing_updates"),
    "facts": (tables.stream_facts, "fact_updates"),
    "charts": (tables.stream_charts, "chart_responses"),
    "bookmarks": (tables.stream_bookmarks, "filing_updates"),
    "latest-facts": (tables.stream_latest_facts, "fact_updates"),
    "restatements": (monitors.stream_restatement_alerts, "fact_updates"),
    "linked-facts": (
        monitors.stream_facts_with_filings,
        "fact_updates",
        "filing_updates",
    ),
    "filing-lag": (monitors.stream_filing_lag, "filing_updates"),
    "price-moves": (monitors.stream_price_move_alerts, "price_updates"),
}


class _Commands:
    """The subcommands that need Spark; each one's docstring is its help text."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace) -> None:
        self.spark = spark
        self.options = options

    @property
    def data(self) -> DataFolder:
        return DataFolder(self.spark, self.options.data)

    @property
    def archive(self) -> DataFolder | None:
        return (
            DataFolder(self.spark, self.options.archive)
            if self.options.archive
            else None
        )

    @property
    def warehouse(self) -> Warehouse:
        root = self.options.warehouse
        buckets = self.options.buckets
        return Warehouse(self.spark, root, archive=self.archive, buckets=buckets)

    @property
    def stored(self) -> Warehouse:
        return Warehouse.open(self.spark, self.options.warehouse, self.archive)

    def run(self) -> DataFrame:
        """run one of the listed jobs on a data folder, a warehouse or both"""
        options = self.options
        if not (options.data or options.warehouse):
            raise SystemExit("Give --data, --warehouse or both.")
        stored = self.stored if options.warehouse else None
        inputs = DataFolder(self.spark, options.data or options.warehouse, stored)
        return jobs()[options.job](self.spark, inputs)

    def land(self) -> None:
        """add the new files of a folder of downloaded documents to a data folder"""
        land_downloads(self.spark, self.options.downloads, self.options.data)

    def load(self) -> DataFrame:
        """load the given index members, or all, and every missing price history"""
        loader = Loader(self.warehouse, self.data, self.options.batch_size)
        tickers = self.options.tickers or None
        return loader.load_tickers(tickers, self.options.reference_lists_loaded)

    def append(self) -> DataFrame:
        """append all data of any listed tickers, even if they are loaded already"""
        return Loader(self.warehouse, self.data).append_tickers(self.options.tickers)

    def prices(self) -> DataFrame:
        """append the prices of a span of days or of a look-back, for some tickers or all"""
        days = self.options.days
        years = self.options.years
        period = Period.of_days(*days) if days else Period.lookback(years)
        return Loader(self.warehouse, self.data).load_prices(
            period, self.options.tickers or None
        )

    def cik(self) -> DataFrame:
        """look up a ticker's company number in the stored directory"""
        return get_listed_ciks(self.stored, self.options.ticker)

    def resume(self) -> DataFrame:
        """complete the tickers that have filings but lack facts or prices"""
        return Loader(self.warehouse, self.data).resume()

    def refresh(self) -> DataFrame:
        """upsert the newest landed submissions and facts documents"""
        reports = {
            FILINGS.name: refresh.refresh_filings(self.warehouse, self.data),
            FACTS.name: refresh.refresh_facts(self.warehouse, self.data),
        }
        return union_all(
            *[
                rows.select(lit(name).alias("table_name"), "*")
                for name, rows in reports.items()
            ]
        )

    def merge(self) -> None:
        """merge the three update feeds, keeping price means true"""
        merge.update_warehouse(self.warehouse, *map(self.data.read, merge.UPDATE_FEEDS))

    def rename(self) -> DataFrame:
        """move renamed companies to their new tickers; run it before merge"""
        return reorganize.apply_ticker_renames(
            self.warehouse, self.data.read("filing_updates")
        )

    def quarantine(self) -> DataFrame:
        """quarantine and list the unusable responses"""
        return cleanup.quarantine_invalid_responses(self.warehouse, self.data)

    def compact(self) -> DataFrame:
        """rewrite facts, filings and prices without doubled rows"""
        return cleanup.compact(self.warehouse)

    def tidy(self) -> None:
        """unite the small files that appends and upserts have left, changing no row"""
        for spec in (FACTS, FILINGS, PRICES):
            self.warehouse.table(spec).merge_small_files()

    def stream(self) -> None:
        """run a stream until it has caught up, or for good with --every"""
        start, *feeds = STREAMS[self.options.stream]
        streams = [self.data.stream(feed) for feed in feeds]
        start(self.warehouse, *streams, every=self.options.every).awaitTermination()

    def sql(self) -> DataFrame:
        """answer SQL over views of the five tables"""
        explore.register_views(self.stored, camel_case=self.options.camel_case)
        return explore.sql(self.spark, self.options.text)


def _build_parser() -> argparse.ArgumentParser:
    data = argparse.ArgumentParser(add_help=False)
    data.add_argument("--data", required=True, help="folder of input tables")
    store = argparse.ArgumentParser(add_help=False)
    store.add_argument("--warehouse", required=True, help="folder of the stored tables")
    store.add_argument("--archive", help="folder with the tables of earlier loads")
    store.add_argument(
        "--buckets", type=int, help="give new tables this many ticker buckets"
    )
    result = argparse.ArgumentParser(add_help=False)
    result.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    result.add_argument("--rows", type=int, default=20, help="rows to show otherwise")

    parser = argparse.ArgumentParser(prog="equilake")
    commands = parser.add_subparsers(dest="command", required=True)

    def add(
        method: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        return commands.add_parser(
            method.__name__, help=method.__doc__, parents=parents
        )

    commands.add_parser("list", help="list the ready-made jobs")
    run = add(_Commands.run, result)
    run.add_argument("job", choices=jobs(), metavar="JOB")
    run.add_argument("--data", help="folder of input tables")
    run.add_argument("--warehouse", help="read the stored tables from this warehouse")
    run.add_argument(
        "--archive", help="folder with the tables of the warehouse's earlier loads"
    )
    add(_Commands.land, data).add_argument("downloads")
    load = add(_Commands.load, data, store, result)
    load.add_argument("tickers", nargs="*")
    load.add_argument("--reference-lists-loaded", action="store_true")
    load.add_argument("--batch-size", type=int, default=FILING_BATCH_SIZE)
    add(_Commands.append, data, store, result).add_argument("tickers", nargs="+")
    prices = add(_Commands.prices, data, store, result)
    prices.add_argument("tickers", nargs="*")
    period = prices.add_mutually_exclusive_group()
    period.add_argument(
        "--days", nargs=2, type=date.fromisoformat, metavar=("FIRST", "LAST")
    )
    period.add_argument(
        "--years", type=int, default=LOOKBACK_YEARS, help="look back from now"
    )
    add(_Commands.cik, store, result).add_argument("ticker")
    for method in (
        _Commands.resume,
        _Commands.refresh,
        _Commands.rename,
        _Commands.quarantine,
    ):
        add(method, data, store, result)
    add(_Commands.merge, data, store)
    add(_Commands.compact, store, result)
    add(_Commands.tidy, store)
    stream = add(_Commands.stream, data, store)
    stream.add_argument("stream", choices=STREAMS)
    stream.add_argument(
        "--every", help='how often to look for new files, such as "1 minute"'
    )
    sql = add(_Commands.sql, store, result)
    sql.add_argument("text")
    sql.add_argument(
        "--camel-case", action="store_true", help="use the camel-case names"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    if options.command == "list":
        for name, job in jobs().items():
            print(f"{name:32} {inspect.getdoc(job).splitlines()[0]}")
        return

    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    result = getattr(_Commands(spark, options), options.command)()
    if result is None:
        return
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)

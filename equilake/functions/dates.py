"""Strict date parsing and date key helpers, all independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    date_from_unix_date,
    datediff,
    floor,
    hour,
    lit,
    minute,
    month,
    quarter,
    replace,
    second,
    unix_date,
    when,
    year,
)

SECONDS_PER_DAY = 86_400

_ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_ISO_TIME = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}"
# 0001-01-01 and 9999-12-31, in days since the epoch.
_FIRST_DAY, _LAST_DAY = -719_162, 2_932_896


def real_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd string, returning null if the format or date is invalid."""
    return when(text.rlike(rf"\A{_ISO_DATE}\z"), text.try_cast("date"))


def parse_date_key(key: Column) -> Column:
    """Parse a strict yyyyMMdd date key, returning null if the format or date is invalid."""
    iso_date = concat_ws("-", key.substr(1, 4), key.substr(5, 2), key.substr(7, 2))
    return when(key.rlike(r"\A(?!0000)[0-9]{8}\z"), iso_date.try_cast("date"))


def to_date_key(date_col: Column) -> Column:
    """Format a date as a yyyyMMdd string, the join key format of the warehouse tables."""
    return replace(date_col.cast("string"), lit("-"))


def coalesce_date_key(*cols: Column) -> Column:
    """Return the date key of the first valid date string in `cols`, or null if there is none."""
    return coalesce(
        *[when(real_date(col).isNotNull(), to_date_key(col)) for col in cols]
    )


def parse_utc_timestamp(text: Column) -> Column:
    """Parse a strict yyyy-MM-ddTHH:mm:ss.SSSZ string as timestamp_ntz, or null if invalid."""
    matches_format = text.rlike(rf"\A{_ISO_DATE}T{_ISO_TIME}Z\z")
    return when(matches_format, text.substr(1, 23).try_cast("timestamp_ntz"))


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def utc_timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a literal comparable with the tables' UTC timestamp_ntz columns."""
    return lit(to_utc(dt).replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def month_window(start: Column, end: Column) -> Column:
    """Count full 30-day periods between two dates: 0 if negative, null if either date is null."""
    days = datediff(end, start)
    return when(days < 0, 0).otherwise(floor(days / 30)).cast("int")


def quarter_label(date_col: Column) -> Column:
    """Format a date as a quarter label, e.g. Q1-2021."""
    return concat(lit("Q"), quarter(date_col), lit("-"), year(date_col))


def month_label(date_col: Column) -> Column:
    """Format a date as a month label, e.g. Month1-2021."""
    return concat(lit("Month"), month(date_col), lit("-"), year(date_col))


def utc_day(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date, returning null outside the years 1 to 9999."""
    days = floor(seconds / SECONDS_PER_DAY)
    return when(
        days.between(_FIRST_DAY, _LAST_DAY), date_from_unix_date(days.try_cast("int"))
    )


def midnight_epoch_seconds(date_col: Column) -> Column:
    """Convert a date to epoch seconds at midnight UTC."""
    return unix_date(date_col).cast("long") * SECONDS_PER_DAY


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a UTC timestamp_ntz to epoch seconds, rounding down."""
    second_of_day = hour(timestamp) * 3600 + minute(timestamp) * 60 + second(timestamp)
    return midnight_epoch_seconds(timestamp.cast("date")) + second_of_day


def register_date_key_formatter(
    spark: SparkSession, name: str = "format_date_key"
) -> None:
    """Register a UDF that formats yyyyMMdd as yyyy-MM-dd. It is SQL, so Catalyst inlines it."""
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(day_key STRING) RETURNS STRING
        RETURN concat(substr(day_key, 1, 4), '-', substr(day_key, 5, 2), '-', substr(day_key, 7))
    """)

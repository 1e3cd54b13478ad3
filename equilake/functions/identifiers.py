"""Column expressions for SEC Central Index Keys (CIKs) and filing URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    greatest,
    length,
    lit,
    lpad,
    regexp_replace,
    replace,
    when,
)

# Width of a zero-padded CIK, and the base URL of the SEC EDGAR filing archive.
CIK_DIGITS = 10
ARCHIVE_URL = "https://www.sec.gov/Archives/edgar/data/"


def padded_cik(cik: Column) -> Column:
    """Zero-pad a CIK to ten digits, returning null unless it is one to ten ASCII digits."""
    cik_str = cik.cast("string")
    return when(
        cik_str.rlike(rf"\A[0-9]{{1,{CIK_DIGITS}}}\z"), lpad(cik_str, CIK_DIGITS, "0")
    )


def prefixed_cik(cik: Column) -> Column:
    """Format a CIK for API requests, e.g. 'CIK0000000042'. The input may already be prefixed."""
    return concat(
        lit("CIK"), padded_cik(regexp_replace(cik.cast("string"), r"\ACIK", ""))
    )


def filing_url(cik: Column, accession_number: Column, document: Column) -> Column:
    """Build a filing document URL, or null if any input is null. Long CIKs are not truncated."""
    cik_str = cik.cast("string")
    return concat(
        lit(ARCHIVE_URL),
        lpad(cik_str, greatest(length(cik_str), lit(CIK_DIGITS)), "0"),
        lit("/"),
        replace(accession_number, lit("-")),
        lit("/"),
        document,
    )

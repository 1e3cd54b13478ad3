"""Edge-case tests for column expressions, using literal inputs."""

from datetime import date

import pytest
from pyspark.sql.functions import col, date_add, lit, when

from equilake.functions import dates, documents, identifiers, numbers
from equilake.functions.html_tables import clean_column_name, read_first_table


@pytest.fixture
def expect(spark):
    """Return a helper asserting that a column function maps each key of `cases` to its value."""

    def check(column_fn, cases, data_type="string"):
        df = spark.createDataFrame([(value,) for value in cases], f"value {data_type}")
        results = [row[0] for row in df.select(column_fn(col("value"))).collect()]
        assert dict(zip(cases, results)) == cases

    return check


def test_real_date_accepts_only_valid_iso_dates(expect):
    invalid_dates = [
        "2023-02-29",
        "2024-2-29",
        "2024-02",
        "2024-02-29T00",
        "2024-02-29\n",
    ]
    invalid_dates += [
        " 2024-02-29",
        "0000-01-01",
        "29/02/2024",
        "20240229",
        "n/a",
        "",
        None,
    ]
    expect(
        dates.real_date,
        {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid_dates),
    )


def test_date_keys_round_trip(expect):
    valid_cases = {key: key for key in ("20240229", "00010101", "15821010", "99991231")}
    invalid_cases = dict.fromkeys(
        ["20230229", "2024229", "202402290", "2024022 ", "", None]
    )
    expect(
        lambda key: dates.to_date_key(dates.parse_date_key(key)),
        valid_cases | invalid_cases,
    )


def test_month_window_counts_complete_30_day_periods(expect):
    start = lit(date(2021, 1, 1))
    cases = {0: 0, 29: 0, 89: 2, 90: 3, 364: 12, -1: 0, -400: 0, None: None}
    expect(lambda days: dates.month_window(start, date_add(start, days)), cases, "int")


def test_epoch_seconds_convert_to_utc_date(expect):
    cases = {
        0: date(1970, 1, 1),
        86_399: date(1970, 1, 1),
        -1: date(1969, 12, 31),
        2**62: None,
    }
    expect(dates.utc_day, cases, "long")


def test_utc_timestamps_are_parsed_strictly_and_floored_to_seconds(expect):
    cases = {
        "1970-01-02T00:00:01.999Z": 86_401,
        "1969-12-31T23:59:59.500Z": -1,
        # This time falls in a DST gap in the test session's time zone.
        "2023-09-24T02:30:00.000Z": 1_695_522_600,
        "2024-01-01T24:00:00.000Z": None,
        "2024-01-01T00:00:00Z": None,
    }
    expect(lambda text: dates.epoch_seconds(dates.parse_utc_timestamp(text)), cases)


def test_ciks_are_zero_padded_but_never_truncated(expect):
    invalid_cases = dict.fromkeys(["12345678901", "-1", "4 2", "４２", "", None])
    expect(
        identifiers.padded_cik,
        {"42": "0000000042", "1234567890": "1234567890"} | invalid_cases,
    )
    expect(
        identifiers.prefixed_cik,
        {"42": "CIK0000000042", "CIK42": "CIK0000000042"} | invalid_cases,
    )


def test_filing_url(expect):
    base = identifiers.ARCHIVE_URL
    cases = {
        7: f"{base}0000000007/123/a.htm",
        10**10: f"{base}{10**10}/123/a.htm",
        None: None,
    }
    expect(
        lambda cik: identifiers.filing_url(cik, lit("1-2-3"), lit("a.htm")),
        cases,
        "long",
    )


def test_undefined_arithmetic_returns_null(expect):
    finite_cases = {
        1e308: True,
        float("inf"): False,
        float("-inf"): False,
        float("nan"): False,
    }
    expect(numbers.is_finite, finite_cases | {None: False}, "double")
    change_cases = {-2.0: 1.5, 2.0: -0.5, 0.0: None}
    expect(
        lambda previous: numbers.relative_change(lit(1.0), previous),
        change_cases,
        "double",
    )


# Synthetic malformed documents that a lenient parser would accept.
MALFORMED_JSON = [
    '{"a": 1} x',
    '{"a": 1}}',
    '{"a": 1}]',
    '{"a": 1},{"a": 2}',
    "{'a': 1}",
    '{"a": 1,}',
]
MALFORMED_JSON += [
    '{"a": NaN}',
    '{"a": 1, "b": "\t"}',
    '{"a": 1, "b": [',
    "404 not found",
    "",
    None,
]
# Injection attempts that try to close the wrapper the parser adds around the document.
MALFORMED_JSON += [
    '{"a": 1}],"x":[1',
    '1,"end of document"]',
    '{"a": 1},{}]',
    '{"a": 1},{"x":[',
]


def test_json_parsing_validates_entire_document(expect):
    cases = {' {"b": [{}], "a": 1}\n': 1.0, "{}": None, '[{"a": 1}]': None}
    expect(
        lambda text: documents.parse_json(text, "struct<a: double>")["a"],
        cases | dict.fromkeys(MALFORMED_JSON),
    )
    valid_cases = dict.fromkeys(
        [*cases, "7", "null", '"text"', '{"a": 1, "a": 2}'], True
    )
    expect(
        documents.is_well_formed_json,
        valid_cases | dict.fromkeys(MALFORMED_JSON, False),
    )


def test_csv_fields_preserve_quotes_commas_and_newlines(expect):
    def parse_second_field(text):
        record = documents.parse_csv_record(
            documents.split_csv_records(text)[0], "a string, b string"
        )
        return when(record["misfit"].isNull(), record["b"]).otherwise("misfit")

    cases = {
        '1,"x, ""y"""\r\n2,z': 'x, "y"',
        '1,"x\r\ny"\n': "x\r\ny",
        '1,5" disk\n2,3" disk': '5" disk',
        "1, x\\ ": " x\\ ",
        f'1,"{"x" * 200_000}"': "x" * 200_000,
        '1,""': None,
        "1": "misfit",
        "1,2,": "misfit",
    }
    expect(parse_second_field, cases)


def test_column_names_are_cleaned(expect):
    expect(clean_column_name, {" GICS Sub-Industry ": "GICS_Sub_Industry"})


@pytest.mark.parametrize(
    ("page", "rows"),
    [
        (None, []),
        ("<p>Back soon.</p>", []),
        ("<TABLE><TR><TH>h<TR><TD>a<TD><TR><TD>cut o", [["h"], ["a", None], ["cut o"]]),
        (
            "<table><tr><td> a\r\n <b>&amp;lt;</b>&#233;&nbsp;</td></tr>",
            [["a &lt;é\xa0"]],
        ),
        ('<table><tr><td><a title="1>0">a</a><!-- <td>b --></td>stray</tr>', [["a"]]),
        ("<![odd]><table><tr><td>a</table><table><tr><td>b</table>", [["a"]]),
        (
            "<table><tr><td>a<table><tr><td>b</td></tr></table><td>c</table>",
            [["ab", "c"]],
        ),
        (
            "<table><tr><th>h<tr></tr><tr><th>a<td>b<tfoot><tr><th>h</table>",
            [["h"], ["a", "b"]],
        ),
    ],
)
def test_first_html_table(page, rows):
    assert read_first_table(page) == rows

"""A small, hostile set of input tables, made up for the tests from a fixed seed.

Values come from short lists, so that ties, repeated keys and the edges of every date range occur
often. Some payloads are corrupted on purpose.
"""

import csv
import html
import io
import json
import random
from datetime import UTC, date, datetime, timedelta

NAN, INF = float("nan"), float("inf")
LOADED_TICKERS = [
    "ZUVORA",
    "A",
    "a",
    " A ",
    "",
    "007",
    "7",
    "A/B=%41",
    "BRÜ",
    "\U0001d400",
    "Ａ",
]
UNLOADED_TICKERS = ["NEW", "NEW.B", "0042", "BRÜ", "x*{y}"]
TICKERS = LOADED_TICKERS + UNLOADED_TICKERS
DURATION_CONCEPTS = [
    "Revenues",
    "NetIncome",
    "EarningsPerShare",
    "OperatingCashFlow",
    "revenues",
]
INSTANT_CONCEPTS = ["Assets", "Liabilities", "Equity", "SharesOutstanding"]
INVALID_ISO_DATES = [None, "", "n/a", "2022-02-30", "2022-3-31", "2022-03-31 "]
INVALID_ISO_DATES += ["2022-03-31\n", "２０２２-03-31"]
INVALID_COMPACT_DATES = [
    "",
    "20220230",
    "2022031",
    " 20220301",
    "20220301\n",
    "2022-03-01",
    "+2022031",
]
FORMS = [
    "10-K",
    "10-Q",
    "10-K/A",
    "10-Q/A",
    "10-K/A/A",
    "8-K",
    "8-K",
    "10-k",
    "/A",
    "",
    None,
]
ITEM_CODES = ["2.02,9.01", " 2.10 , 2.1,,2.1", "\t5.02", ",", "", None]
TIMESTAMPS = [
    "2024-01-02T03:04:05.999Z",
    "2024-01-01T24:00:00.000Z",
    "2024-02-30T00:00:00.000Z",
]
TIMESTAMPS += [
    "2024-01-02T03:04:05Z",
    "2023-09-24T02:30:00.000Z",
    "2024-05-01T00:00:00.000Z",
    "",
    None,
]
MALFORMED_BODIES = [
    None,
    "",
    " \r\n\t",
    "<html>",
    "404 not found",
    '{"message": "no"}',
    "[1]",
    "null",
    "7",
]


class _EdgeCaseGenerator(random.Random):
    def mostly(self, default, edge_cases, edge_case_rate=0.06):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def value(self):
        typical_value = self.choice([1.0, 2.0, 3.0, 5.0, 8.5, 200.0, 300.0])
        return self.mostly(
            typical_value, [None, NAN, INF, -INF, 0.0, -0.0, -4.0, 1e6], 0.15
        )

    def accession(self):
        return f"00-{self.randrange(14)}"

    def cik(self, ticker):
        return self.mostly(TICKERS.index(ticker) // 2, [12345678901, -5], 0.004)

    def day(self):
        return date(2021, 1, 1) + timedelta(
            self.choice([0, 30, 31, 59, 91, 180, 365, 396, 424])
        )

    def moment(self):
        start = self.choice([datetime(2024, 1, 3, 3, 4, 5), datetime(2024, 4, 5, 12)])
        hours = self.choice([0, 20, 48, 49])
        microseconds = self.choice([0, 1, 1_000_000])
        return start + timedelta(hours=hours, microseconds=microseconds)

    def fact(self, tickers):
        concept = self.choice(DURATION_CONCEPTS + INSTANT_CONCEPTS)
        start = date(self.choice([2019, 2020, 2021, 2022]), 1, 1)
        boundary_durations = [
            -3,
            0,
            79,
            80,
            100,
            101,
            131,
            141,
            290,
            291,
            349,
            350,
            380,
            381,
        ]
        typical_duration = self.choice([89, 180, 272, 364 + (start.year == 2020)])
        end = start + timedelta(self.mostly(typical_duration, boundary_durations, 0.25))
        start = self.mostly(start, [end - timedelta(90), start + timedelta(10)], 0.25)
        return {
            "ticker": self.choice(tickers),
            "fin_type": concept,
            "fact_label": self.mostly(concept, [None, "", "Ａ", "\U0001d400"], 0.02),
            "description": self.mostly(None, ["first", "second"], 0.002),
            "start_date": self.mostly(
                str(start) if concept in DURATION_CONCEPTS else None, INVALID_ISO_DATES
            ),
            "end_date": self.mostly(str(end), INVALID_ISO_DATES),
            "val": self.value(),
            "accession_number": self.accession(),
            "fp": self.choice(["FY", None]),
            "form": self.choice(FORMS),
            "filed": self.mostly(str(self.day()), INVALID_ISO_DATES),
        }

    def filing(self, tickers):
        ticker = self.choice(tickers)
        period_end = self.mostly("2020-12-31", ["2021-03-31", "2022-09-30"], 0.1)
        return {
            "accession_number": self.mostly(
                self.accession(), [f"9-{self.random():.2f}"], 0.4
            ),
            "ticker": ticker,
            "cik": self.cik(ticker),
            "filing_date": self.mostly(
                str(self.day()), INVALID_ISO_DATES, 1 if ticker == "7" else 0.1
            ),
            "report_date": self.mostly(
                period_end, INVALID_ISO_DATES, 1 if ticker == "7" else 0.2
            ),
            "acceptance_date_time": self.choice(TIMESTAMPS),
            "act": self.choice(["34", "", None]),
            "form": self.choice(FORMS),
            "file_number": "1",
            "film_number": None,
            "item_codes": self.choice(ITEM_CODES),
            "size_bytes": self.choice([None, 2**40]),
            "is_xbrl": self.choice([None, 0, 1]),
            "is_inline_xbrl": 0,
            "primary_document": self.mostly("a b.htm", [None, ""], 0.2),
            "primary_doc_description": None,
        }

    def price(self, ticker, day, close):
        return {
            "ticker": ticker,
            "year_month_day": self.mostly(f"{day:%Y%m%d}", INVALID_COMPACT_DATES, 0.02),
            "adj_close": self.mostly(close, [None, NAN, INF, 0.0, -1.0]),
        }

    def prices(self):
        market_returns = [self.gauss(0, 0.02) for _ in range(640)]
        for ticker_index, ticker in enumerate(LOADED_TICKERS[:-2]):
            close = 10.1
            for offset, market_return in enumerate(market_returns):
                day = date(2021, 1, 1) + timedelta(offset)
                if ticker != "a":
                    close = round(
                        close
                        * (1 + market_return + self.gauss(0, 0.004 * ticker_index)),
                        2,
                    )
                is_halted = 0 <= offset - 40 * ticker_index < 8 * ticker_index
                if day.weekday() < 5 and not is_halted:
                    anomalies = (
                        [close]
                        if ticker == "a"
                        else [close * 100, close / 100, close + 0.01]
                    )
                    for _ in range(self.mostly(1, [0, 2, 3])):
                        yield self.price(
                            ticker, day, self.mostly(close, anomalies, 0.03)
                        )

    def price_updates(self, stored_rows):
        for _ in range(500):
            day = date(2022, 9, 20) + timedelta(self.randrange(20))
            close = self.choice([9.0, 10.0, 10.0, 11.0, 11.1])
            yield self.price(self.choice(TICKERS[:13]), day, close)
        for ticker, factor in {"A": 0.5, "007": 0.99, "": 1.0, "7": 2.0}.items():
            for row in [
                r for r in stored_rows if r["ticker"] == ticker and r["adj_close"]
            ][:40]:
                price = row["adj_close"] * factor
                yield row | {"adj_close": price, "fetched_at": datetime(2024, 2, 1)}

    def feed(self, rows):
        """Assign update IDs to the rows, duplicate some, and randomize the arrival order."""
        updates = [
            {"update_id": update_id, "fetched_at": self.moment()} | row
            for update_id, row in enumerate(rows)
        ]
        updates += self.sample(updates, len(updates) // 8)
        return self.sample(updates, len(updates))

    def facts_document(self, ticker, stored_rows):
        ticker_facts = [fact for fact in stored_rows if fact["ticker"] == ticker][:40]
        concepts = {"NoUnits": {}, "NullUnits": {"units": None}, "Null": None}
        concepts["EmptyFirstUnit"] = {"units": {"USD": [], "EUR": [{"val": 1}]}}
        for fact in (
            ticker_facts + ticker_facts[:5] + [self.fact([ticker]) for _ in range(30)]
        ):
            entry = {
                "start": fact["start_date"],
                "end": fact["end_date"],
                "val": self.choice([1, 2.0, 3e0, None]),
                "accn": self.mostly(fact["accession_number"], [None]),
                "fy": 2021,
                "filed": fact["filed"],
            }
            concept = concepts.setdefault(
                fact["fin_type"], {"label": 'a "b"', "units": {}}
            )
            entries = concept["units"].setdefault(self.mostly("USD", ["EUR"], 0.3), [])
            entries.append({k: v for k, v in entry.items() if self.random() > 0.03})
        return {
            "facts": {
                "dei": {"x": {}},
                "us-gaap": self.mostly(concepts, [{}, None], 0.15),
            }
        }

    def submissions_document(self, ticker, stored_rows):
        json_keys = "accessionNumber filingDate reportDate acceptanceDateTime act form fileNumber"
        json_keys += " filmNumber items size isXBRL isInlineXBRL primaryDocument primaryDocDescription"
        filings = [f for f in stored_rows if f["ticker"] == ticker]
        filings += [self.filing([ticker]) for _ in range(6)]
        filings.append(filings[0] | {"accession_number": None})
        fields = [name for name in filings[0] if name not in ("ticker", "cik")]
        filings = self.mostly(filings, [[]], 0.1)
        recent = {
            key: [f[name] for f in filings]
            for key, name in zip(json_keys.split(), fields)
        }
        recent["size"] = self.mostly(recent["size"], [None, [1]], 0.1)
        return {"filings": {"recent": recent}}

    def chart_document(self, ticker, stored_rows):
        midnight = int(datetime(2020, 12, 31, tzinfo=UTC).timestamp())
        day_offsets = [
            self.choice([0, 1, 31, 90, 91, 425, 638, 639]) for _ in range(25)
        ]
        timestamps = [
            midnight + 86400 * day + self.choice([-1, 0, 50000]) for day in day_offsets
        ] + [None, -1]
        closes = [self.choice([None, 0, -1.5, 10, 12.25]) for _ in timestamps]
        quotes = {
            "adjclose": [{"adjclose": self.mostly(closes, [closes[1:], None], 0.15)}]
        }
        charts = [{"timestamp": timestamps, "indicators": quotes}]
        return {"chart": {"result": self.mostly(charts, [[], None])}}

    def responses(self, make_document, stored_rows=()):
        for response_id in self.sample(range(60), 60):
            ticker = self.choice(TICKERS)
            body = json.dumps(make_document(ticker, stored_rows))
            corrupted = [
                body[:-1],
                body + "}",
                body + body,
                f"{body},{body}",
                f"[{body}]",
            ]
            yield {
                "response_id": response_id,
                "ticker": ticker,
                "cik": self.cik(ticker),
                "fetched_at": self.moment(),
                "http_status": self.choice([200, 500, None]),
                "payload": self.mostly(
                    f" {body}\n", MALFORMED_BODIES + corrupted * 2, 0.4
                ),
            }

    def member(self, symbol):
        return {
            "symbol": symbol,
            "security_name": self.mostly('"B" & Sons, Inc.', [None, "Other"], 0.2),
            "sector": self.mostly(self.choice(["Power", "Unknown"]), [None, ""], 0.15),
            "sub_industry": self.mostly(self.choice(["Grid", "Wind"]), [None], 0.15),
            "headquarters_location": "Here",
            "date_added": self.choice(["2001", None]),
            "cik": self.mostly(self.cik(symbol), [None, 12345678901, -1], 0.25),
            "founded": None,
        }

    def reference_files(self):
        files = [
            (kind, body)
            for kind in ("index_html", "tickers_csv")
            for body in MALFORMED_BODIES
        ]
        files += [
            ("tickers_json", body)
            for body in (None, "", "{}", '{"0": {"cik_str": 1}} x')
        ]
        for _ in range(4):
            tickers = self.choices(TICKERS, k=9)
            rows = [
                "".join(
                    f"<td> <b>{html.escape(str(v or ''))}</b>\n</td>"
                    for v in constituent.values()
                )
                for constituent in map(self.member, tickers)
            ]
            header = (
                "Symbol|Security|GICS Sector|GICS Sub-Industry|Headquarters Location"
            )
            header = "".join(
                f"<th>{h}</th>" for h in f"{header}|Date added|CIK|Founded".split("|")
            )
            table_body = "".join(
                f"<tr>{row}</tr>" for row in [header, *rows, "<td>SHORT</td>"]
            )
            files += [
                ("index_html", f"<table>{table_body}</table>" * 2),
                ("Index_HTML", table_body),
            ]

            titles = ["", 'say "hi", twice', "two\nlines", "two\r\nlines", " #pad\\ "]
            entries = [
                {
                    "cik_str": self.member(t)["cik"],
                    "ticker": t,
                    "title": self.choice(titles),
                }
                for t in tickers
            ]
            files.append(("tickers_json", json.dumps(dict(enumerate([*entries, {}])))))
            csv_buffer = io.StringIO()
            csv.writer(
                csv_buffer, lineterminator=self.choice(["\n", "\r\n"])
            ).writerows(
                [
                    entries[0].keys(),
                    [1, "A"],
                    [1, "A", "B", ""],
                    *[e.values() for e in entries],
                ]
            )
            files.append(("tickers_csv", csv_buffer.getvalue()))
        for file_id, (kind, body) in zip(self.sample(range(99), len(files)), files):
            yield {
                "file_id": file_id,
                "kind": kind,
                "fetched_at": self.moment(),
                "payload": body,
            }


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Return generated rows for every input table, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    facts = [generator.fact(LOADED_TICKERS[:-1] + ["NEW"]) for _ in range(6000)]
    facts += generator.sample(facts, 300) + [
        f | {"val": generator.value()} for f in generator.sample(facts, 300)
    ]
    filings = [generator.filing(LOADED_TICKERS) for _ in range(260)]
    filings += generator.sample(filings, 20)
    prices = list(generator.prices())
    fact_updates = [generator.fact(TICKERS) for _ in range(300)]
    fact_updates += [
        f | {"val": generator.value()} for f in generator.choices(facts[:150], k=300)
    ]
    requested_tickers = [*TICKERS[2:], "NEW", "new", "UNLISTED", None]
    return {
        "company_facts": facts,
        "company_filings": filings,
        "stock_prices": prices,
        "constituents": [generator.member(symbol) for symbol in TICKERS[:-1]],
        "fact_updates": generator.feed(fact_updates),
        "filing_updates": generator.feed(
            [generator.filing(TICKERS) for _ in range(80)]
        ),
        "price_updates": generator.feed(list(generator.price_updates(prices))),
        "facts_responses": list(generator.responses(generator.facts_document, facts)),
        "submission_responses": list(
            generator.responses(generator.submissions_document, filings)
        ),
        "chart_responses": list(generator.responses(generator.chart_document)),
        "reference_files": list(generator.reference_files()),
        "load_requests": [
            {
                "request_id": request_id,
                "ticker": ticker,
                "requested_at": generator.moment(),
            }
            for request_id, ticker in enumerate(requested_tickers)
        ],
    }

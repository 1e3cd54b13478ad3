import random
import re

import pytest
from pyspark.sql.functions import col, lit

from equilake.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    UrlModel,
    train_url_model,
    with_verdicts,
)
from tests.support import assert_rows, get_final_plan, make_df

RULES = [
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(ALLOW, "a.net", "/"),
    Rule(BLOCK, "net", "/es"),
]
BLOCK_ALL_MODEL = UrlModel([0.0], 5.0)


def labelled(spark, seed, count):
    """Generate synthetic URLs, labelled blocked for "casino" in the host or "torrent" in the path."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        host_suffix = "".join(rng.choices("abcdefghijklmnop", k=6))
        host, path = rng.choices(["casino", "news", "torrent"], k=2)
        url = f"http://{host}{host_suffix}.example/{path}/{rng.randrange(999)}"
        rows.append((url, host == "casino" or path == "torrent"))
    return make_df(
        spark, "url string, blocked boolean", [*rows, (None, False), ("x", None)]
    )


def test_parses_urls_and_applies_longest_matching_rule(spark):
    long_path = "/" + "é" * 200_000
    cases = [
        ("https://WWW.Example.COM/en/A?b/c#d", "www.example.com", "/en/A", RULES[2]),
        ("http://m.example.com/en/#x?y", "m.example.com", "/en/", RULES[1]),
        ("http://example.com/EN/", "example.com", "/EN/", RULES[0]),
        ("http://notexample.com/en/", "notexample.com", "/en/", RULES[0]),
        ("http://example.com?q=/en/", "example.com", "", None),
        ("http://example.com:80/en/", "example.com:80", "/en/", None),
        ("a?b://É.com/x\ny://z", "É.com", "/x\ny://z", RULES[0]),
        *[("http://a.net/es", "a.net", "/es", RULES[4])] * 2,
        (f"http://com{long_path}", "com", long_path, RULES[0]),
        *[(url, "", "", None) for url in (None, "", "example.com/en/", "://")],
    ]
    pages = make_df(spark, "url string", [case[:1] for case in cases])
    pages = pages.withColumns(
        {name: lit(0) for name in ("host", "rule", "score", "a.b")}
    )
    expected = [
        (*parts, str(rule) if rule else None, rule.verdict if rule else BLOCK)
        for *parts, rule in cases
    ]
    classified_df = with_verdicts(pages, BLOCK_ALL_MODEL, RULES)
    assert_rows(
        classified_df.select("url", "host", "path", "rule", "verdict"), expected
    )
    assert with_verdicts(pages.limit(0), BLOCK_ALL_MODEL).collect() == []


def test_classifies_unseen_urls_without_python_udf_or_shuffle(spark, tmp_path):
    model = train_url_model(labelled(spark, seed=1, count=400))
    labelled(spark, seed=2, count=300).write.parquet(str(tmp_path / "urls"))
    classified_df = with_verdicts(
        spark.read.parquet(str(tmp_path / "urls")).dropna(), model
    )
    assert (
        classified_df.filter((col("verdict") == BLOCK) != col("blocked")).count() <= 3
    )
    assert not re.search("Python|Arrow|Exchange", get_final_plan(classified_df))


@pytest.mark.parametrize(
    ("labels", "verdict"), [([], ALLOW), ([False], ALLOW), ([True], BLOCK)]
)
def test_training_on_fewer_than_two_labels(spark, labels, verdict):
    examples = make_df(
        spark, "url string, blocked boolean", [("a://b", x) for x in labels]
    )
    classified_df = with_verdicts(
        make_df(spark, "url string", [("c://d",)]), train_url_model(examples)
    )
    assert classified_df.first().verdict == verdict

"""Allow or block URLs using explicit rules, falling back to a classifier when no rule matches.

The classifier is a logistic regression on hashed character n-grams of the host and path. Parsing,
rule matching and scoring use built-in column expressions, so they run in a single pass in the JVM.
"""

import json
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    exp,
    from_json,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    transform,
    translate,
    when,
)

ALLOW, BLOCK = "allow", "block"
FEATURES = 1 << 15

_GRAM_LENGTHS = (3, 4, 5)
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a path prefix on a lowercase host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW} or {BLOCK}, not {self.verdict}.")

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression weights for hashed n-grams. Model size does not grow with the data."""

    weights: Sequence[float]
    intercept: float

    def block_probability(self, host: Column, path: Column) -> Column:
        # Catalyst folds this into one array constant; a literal per weight would bloat the plan.
        weights = from_json(lit(json.dumps(list(self.weights))), "array<double>")
        logit = aggregate(
            _extract_ngram_ids(host, path),
            lit(float(self.intercept)),
            lambda acc, term: acc + weights[pmod(F.hash(term), lit(len(self.weights)))],
        )
        return 1 / (1 + exp(-logit))


def extract_host(url: Column) -> Column:
    """Extract the host following the first `://`, up to `/`, `?` or `#`, and lowercase A-Z.

    Returns an empty string if there is no host.
    """
    host = regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path up to `?` or `#`, or return an empty string if the URL has no `://`."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


def _extract_ngram_ids(host: Column, path: Column) -> Column:
    """Hash the character n-grams of the dot-padded host and the lowercased path."""

    def hash_ngrams(text: Column, component: str) -> Column:
        ngrams = [
            regexp_extract_all(text, lit(f"(?s)(?=(.{{{n}}}))")) for n in _GRAM_LENGTHS
        ]
        return transform(concat(*ngrams), lambda ngram: F.hash(lit(component), ngram))

    padded_host = concat(lit("."), host, lit("."))
    return concat(hash_ngrams(padded_host, "host"), hash_ngrams(lower(path), "path"))


def train_url_model(labelled_urls: DataFrame, regularization: float = 1e-3) -> UrlModel:
    """Train the classifier on `url` and the boolean label `blocked`, ignoring null labels.

    If only one class is present, the model always predicts it. With no labels, it allows every URL.
    """
    url = col("url")
    examples = labelled_urls.filter(col("blocked").isNotNull()).select(
        _extract_ngram_ids(extract_host(url), extract_path(url)).alias("terms"),
        col("blocked").cast("boolean").cast("double").alias("label"),
    )
    min_label, max_label = examples.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return UrlModel([0.0], 20.0 if max_label else -20.0)
    # For integer terms, HashingTF gives the same feature index as pmod(hash(term)) in scoring.
    hashing_tf = HashingTF(numFeatures=FEATURES, inputCol="terms", outputCol="features")
    estimator = LogisticRegression(
        regParam=regularization, standardization=False, tol=1e-4
    )
    model = estimator.fit(hashing_tf.transform(examples))
    return UrlModel(
        [round(float(w), 6) for w in model.coefficients.toArray()], model.intercept
    )


def with_verdicts(
    pages: DataFrame, model: UrlModel, rules: Sequence[Rule] = ()
) -> DataFrame:
    """Classify each `url`, adding `host`, `path`, `score`, the matching `rule` and `verdict`.

    The longest matching rule takes precedence, with ties resolved in favor of block rules. If no
    rule matches, `rule` is null and the URL is blocked when its score is at least 0.5. Null URLs
    and URLs without `://` get an empty host and path. Each row is classified independently,
    regardless of length or duplicates. Existing columns with the output names are overwritten;
    all other columns are preserved.
    """
    parsed = pages.withColumns(
        {"host": extract_host(col("url")), "path": extract_path(col("url"))}
    )
    host, path = col("host"), col("path")
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(str(rule)), rule.verdict != BLOCK)
    )
    score = model.block_probability(host, path)
    rule_names = [when(rule.fits(host, path), str(rule)) for rule in sorted_rules]
    verdicts = [when(rule.fits(host, path), rule.verdict) for rule in sorted_rules]
    return parsed.withColumn("score", score).withColumns(
        {
            "rule": coalesce(*rule_names, lit(None).cast("string")),
            "verdict": coalesce(
                *verdicts, when(col("score") >= 0.5, BLOCK), lit(ALLOW)
            ),
        }
    )

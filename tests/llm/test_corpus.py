from collections import Counter

from equilake.llm.corpus import collect_labelled_sample
from tests.llm.corpora import random_text
from tests.support import make_df


def sample_of(spark, rows, max_bytes):
    examples = make_df(spark, "label string, text string", rows)
    return collect_labelled_sample(examples, max_bytes).to_pylist()


def test_heavily_duplicated_text_does_not_change_sample(spark):
    rows = [("ab"[n % 2], random_text(n, 40)) for n in range(400)]
    baseline = sample_of(spark, rows, 50_000)
    assert 90 < len(baseline) < 110
    assert sample_of(spark, rows + rows[:1] * 5000, 50_000) == baseline


def test_samples_label_even_if_every_text_exceeds_its_byte_budget(spark):
    long_texts = [(f"long {n % 3}", random_text(n, 50_000)) for n in range(6)]
    sample = sample_of(
        spark, [*long_texts, ("short", "one"), ("short", None), (None, "two")], 4000
    )
    label_counts = Counter(row["label"] for row in sample)
    assert label_counts == {"long 0": 1, "long 1": 1, "long 2": 1, "short": 2}

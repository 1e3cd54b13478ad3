import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from equilake.llm import jaccard_join
from equilake.llm.corpus import read_table
from equilake.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    link_counts,
    near_duplicate_groups,
    run_jaccard_join,
    similar_pairs,
)
from equilake.llm.jaccard_join_sql import JACCARD_JOIN
from equilake.llm.prefix_filter import BOTH, Tile
from equilake.llm.substring_dedup_sql import WORD_PATTERN
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    connect_duckdb_with_documents,
    replace_words,
    random_text,
)
from tests.support import LARGE_INPUT_CONF, assert_matches_sql, assert_rows, settings


def shingles(text, length):
    words = re.findall(WORD_PATTERN.encode(), (text or "").encode().lower())
    starts = range(max(len(words) - length + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + length]) for start in starts)


def find_similar_pairs(sets_by_id, threshold):
    for (left_id, a), (right_id, b) in combinations(sorted(sets_by_id.items()), 2):
        if a and len(a & b) >= threshold * len(a | b):
            yield left_id, right_id, len(a & b) / len(a | b)


def brute_force_clusters(rows, config):
    sets_by_id = {doc_id: shingles(text, config.shingle_words) for doc_id, text in rows}
    component = {doc_id: doc_id for doc_id in sets_by_id}
    sets_by_non_null_id = {
        doc_id: shingle_set
        for doc_id, shingle_set in sets_by_id.items()
        if doc_id is not None
    }
    for left_id, right_id, _ in find_similar_pairs(sets_by_non_null_id, config.ratio):
        min_root, max_root = sorted([component[left_id], component[right_id]])
        component = {
            doc_id: min_root if root == max_root else root
            for doc_id, root in component.items()
        }
    return [(doc_id, len(sets_by_id[doc_id]), component[doc_id]) for doc_id, _ in rows]


def make_near_duplicate_chains(count):
    """Generate texts by lightly editing earlier ones, so similar pairs form chains with no hub."""
    rng = random.Random(5)
    texts = [random_text(n, 70) for n in (50, 51)]
    while len(texts) < count:
        positions = rng.sample(range(70), rng.choice([0, 1, 1, 2]))
        texts.append(replace_words(rng.choice(texts), positions, "x"))
    rng.shuffle(texts)
    return list(enumerate(texts, 100))


def test_sample_data_matches_reference_sql(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    connection = connect_duckdb_with_documents(read_table(spark, data_dir, "documents"))
    assert_matches_sql(run_jaccard_join(spark, data_dir), connection, JACCARD_JOIN)


def test_handles_edge_case_rows_and_similarity_threshold_boundary(spark):
    at_threshold = random_text(20, 12).split()
    below_threshold = random_text(21, 11).split()
    pairs = [
        " ".join(words)
        for words in (
            at_threshold,
            at_threshold[:-1],
            below_threshold,
            below_threshold[:-1],
        )
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate([*pairs, "a b", "A\tB", "b a", "a b c", "É", "é"], 20),
    ]
    config = SimilarityConfig(3, 0.9)
    expected = brute_force_clusters(rows, config)
    assert {(21, 9, 20), (23, 8, 23), (25, 1, 24), (2, 0, 2), (None, 48, None)} <= set(
        expected
    )
    assert_rows(near_duplicate_groups(documents(spark, rows), config), expected)


@pytest.mark.parametrize(
    ("rows", "similarity"),
    [
        (make_near_duplicate_chains(300), SimilarityConfig(3, 0.9)),
        (
            [(n, random_text(n, 5 + n % 9, vocabulary=22)) for n in range(300)],
            SimilarityConfig(1, 0.7),
        ),
    ],
    ids=["drifting copies", "only frequent words"],
)
def test_groups_split_into_many_chunks_match_brute_force(
    spark, monkeypatch, rows, similarity
):
    monkeypatch.setattr(jaccard_join, "CHUNK_SHINGLES", 8 << 10)
    with settings(spark, LARGE_INPUT_CONF):
        result = near_duplicate_groups(documents(spark, rows), similarity)
        assert_rows(result, brute_force_clusters(rows, similarity))


def test_returns_all_similar_pairs_of_distinct_shingle_sets(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "CHUNK_SHINGLES", 16 << 10)
    rows = make_near_duplicate_chains(150)
    first_id_by_set = {}
    duplicate_pairs = [
        (first_id_by_set.setdefault(shingles(text, 5), n), n, 1.0) for n, text in rows
    ]
    edges = find_similar_pairs(
        {n: shingle_set for shingle_set, n in first_id_by_set.items()}, Fraction(4, 5)
    )
    expected = [*edges, *(row for row in duplicate_pairs if row[0] != row[1])]
    assert_rows(similar_pairs(documents(spark, rows)), expected)


def test_link_counts_include_exact_and_near_duplicates(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "CHUNK_SHINGLES", 16 << 10)
    rows = [
        *EDGE_CASE_ROWS,
        *make_near_duplicate_chains(150),
        *[(n, random_text(50, 70)) for n in range(1000, 1080)],
    ]
    doc_sets = [
        (n, frozenset() if n is None else shingles(text, 5)) for n, text in rows
    ]
    edges = find_similar_pairs(
        {i: shingle_set for i, (_, shingle_set) in enumerate(doc_sets)}, Fraction(4, 5)
    )
    degrees = Counter(i for edge in edges for i in edge[:2])
    expected = [
        (
            n,
            (
                min(m for m, other_set in doc_sets if other_set == shingle_set)
                if shingle_set
                else n
            ),
            degrees[i],
        )
        for i, (n, shingle_set) in enumerate(doc_sets)
    ]
    with settings(spark, LARGE_INPUT_CONF):
        assert_rows(link_counts(documents(spark, rows)), expected)


def test_extra_token_orderings_prune_candidates_sharing_one_rare_token():
    token_sets = [
        np.array([0, *range(100 * n, 100 * n + 50)], np.uint64) for n in range(1, 40)
    ]

    def count_candidates(num_orderings):
        tile = Tile(
            token_sets, [BOTH] * len(token_sets), Fraction(9, 10), num_orderings
        )
        return sum(bitmap.bit_count() for bitmap in tile.candidates)

    assert count_candidates(1) == 39 * 38 // 2 and count_candidates(3) < 10


def test_dedup_keeps_one_row_per_group(spark):
    docs = documents(
        spark, [*EDGE_CASE_ROWS, (9, replace_words(random_text(1, 60), [59], "x"))]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_rows(
        deduplicated_df.select("doc_id"),
        [(n,) for n in (1, 2, 3, 4, 6, 7, -8, None, 2**63 - 1)],
    )


def test_drops_near_duplicate_that_shares_id_with_retained_row(spark):
    expected = [(1, random_text(1, 60)), (2, random_text(2, 60))]
    docs = documents(
        spark, [*expected, (2, replace_words(random_text(1, 60), [59], "x"))]
    )
    assert_rows(drop_near_duplicates(docs).select("doc_id", "text"), expected)


@pytest.mark.parametrize("join", [near_duplicate_groups, similar_pairs, link_counts])
def test_empty_input_returns_no_rows(spark, join):
    assert join(documents(spark, [])).collect() == []

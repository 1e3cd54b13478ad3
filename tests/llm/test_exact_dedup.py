from collections import Counter
from unittest import mock

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from equilake.llm import exact_dedup
from equilake.llm.corpus import read_table
from equilake.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    run_exact_dedup,
)
from equilake.llm.exact_dedup_sql import EXACT_DEDUP
from equilake.llm.quotient_filter import CountingQuotientFilter
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    connect_duckdb_with_documents,
    random_text,
)
from tests.support import LARGE_INPUT_CONF, assert_matches_sql, assert_rows, settings


@given(
    st.sampled_from([0, 1, 6, 17, 60]),
    st.lists(st.lists(st.integers(0, 2**60)), min_size=1),
)
def test_quotient_filters_of_any_size_merge_losslessly(bits, partitions):
    def build_round_tripped_filter(values):
        distinct, counts = np.unique(
            np.array(values, np.int64) % 2**bits, return_counts=True
        )
        quotient_filter = CountingQuotientFilter.build(distinct, 200 * counts, bits)
        return CountingQuotientFilter.from_bytes(quotient_filter.to_bytes())

    fingerprints, counts = CountingQuotientFilter.merge(
        list(map(build_round_tripped_filter, partitions))
    ).entries()
    expected = Counter(
        value % 2**bits for partition in partitions for value in partition
    )
    assert list(zip(fingerprints, counts / 200)) == sorted(expected.items())


def test_sample_data_matches_reference_sql(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    connection = connect_duckdb_with_documents(read_table(spark, data_dir, "documents"))
    assert_matches_sql(run_exact_dedup(spark, data_dir), connection, EXACT_DEDUP)


@pytest.mark.parametrize(("bits", "session"), [(48, {}), (4, LARGE_INPUT_CONF)])
def test_handles_edge_case_rows_skew_and_fingerprint_collisions(spark, bits, session):
    rows = [*EDGE_CASE_ROWS, (20, "é"), (21, "É"), (4, "another text under a used id")]
    rows += [(n, random_text(n, 5) if n % 3 else "Hot text") for n in range(100, 700)]
    docs = documents(spark, rows)
    with settings(spark, session):
        assert_matches_sql(
            find_exact_duplicates(docs, bits),
            connect_duckdb_with_documents(docs),
            EXACT_DEDUP,
        )


def test_dedup_keeps_max_id_and_one_copy_of_identical_rows(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_rows(
        deduplicated_df.select("doc_id"),
        [(n,) for n in (2, 3, 5, 6, 7, -8, None, 2**63 - 1)],
    )


@pytest.mark.parametrize("session", [{}, LARGE_INPUT_CONF])
def test_drops_duplicate_that_shares_id_with_retained_row(spark, session):
    expected = [(None, "no id"), (1, "used id"), (9, "copy")]
    with settings(spark, session):
        result = drop_exact_duplicates(
            documents(spark, [*expected, (None, "Copy"), (1, "copy"), expected[1]])
        )
        assert_rows(result.select("doc_id", "text"), expected)


def test_skips_byte_comparison_for_unique_texts_sharing_id_with_duplicate(spark):
    duplicates = [(None, "Copy"), (1, "copy")]
    docs = documents(
        spark, [*duplicates, *[(n % 2 or None, random_text(n, 5)) for n in range(300)]]
    )
    with mock.patch.object(
        exact_dedup, "_compare_bytes", wraps=exact_dedup._compare_bytes
    ) as spy:
        assert_matches_sql(
            find_exact_duplicates(docs),
            connect_duckdb_with_documents(docs),
            EXACT_DEDUP,
        )
    assert_rows(spy.call_args.args[0].select("doc_id", "text"), duplicates)


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []

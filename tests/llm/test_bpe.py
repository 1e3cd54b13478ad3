from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from equilake.llm.bpe import (
    Vocabulary,
    run_bpe_round_trip,
    with_decoded_text,
    with_token_ids,
)
from equilake.llm.corpus import tokenizer_file
from equilake.llm.words import WordCache
from tests.llm.corpora import EDGE_CASE_ROWS, documents, read_sample_rows
from tests.support import assert_rows, get_final_plan, make_df

EDGE_CASE_FRAGMENTS = [
    *"'strevmld aA1.=\n\t\u00a0\u2003\x1c\x85é漢🙂½",
    "'ll",
    "  ",
    "====",
    "<|endoftext|>",
]
text_strategy = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=30
).map("".join)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(tokenizer_file("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(tokenizer_file("byte_bpe_50k.json")))


def encode_with_reference(tokenizer, text):
    return np.array(
        tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4"
    ).tobytes()


@settings(max_examples=300, deadline=None)
@given(st.lists(text_strategy, max_size=8))
def test_encoding_matches_reference_and_round_trips(vocabulary, library, batch):
    ids = vocabulary.encoder()(pa.array(batch, pa.string()))
    assert ids.to_pylist() == [encode_with_reference(library, text) for text in batch]
    assert vocabulary.decode(ids).to_pylist() == batch


def test_repeated_pairs_merge_left_to_right(vocabulary, library):
    batch = [
        unit * n
        for unit in ("a", "=", " ", "0", "ab", "\n", "é")
        for n in (*range(40), 9999)
    ]
    assert vocabulary.encoder()(pa.array(batch)).to_pylist() == [
        encode_with_reference(library, t) for t in batch
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 255) | st.integers(0, 50_300)))
def test_decoding_matches_reference(vocabulary, library, ids):
    decoded = vocabulary.decode(pa.array([np.array(ids, "<u4").tobytes()]))
    assert decoded.to_pylist() == [library.decode(ids, skip_special_tokens=False)]


@pytest.mark.parametrize(("capacity", "computed"), [(1000, "abc"), (0, "abcb")])
def test_word_cache_avoids_recomputation_within_capacity(capacity, computed):
    cache_misses = []
    cache = WordCache(
        lambda words: cache_misses.extend(words.to_pylist()) or words.cast("binary"),
        capacity,
    )
    assert cache.look_up(pa.array(["a", "b"])).to_pylist() == [b"a", b"b"]
    assert cache.look_up(pa.array(["c", "b"])).to_pylist() == [b"c", b"b"]
    assert "".join(cache_misses) == computed


def test_sample_data_matches_reference(spark, sample_data, library):
    def build_expected_row(row):
        ids = encode_with_reference(library, row["text"])
        text = row["text"].encode()
        return (
            row["doc_id"],
            len(ids) // 4,
            sha256(ids).hexdigest(),
            sha256(text).hexdigest(),
        )

    data_dir = sample_data / "sf0.01"
    result = run_bpe_round_trip(spark, data_dir)
    assert_rows(result, map(build_expected_row, read_sample_rows(data_dir)))
    assert get_final_plan(result).count("apply(") == 1


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_handles_edge_case_rows_and_empty_input(spark, vocabulary, library, rows):
    result = with_decoded_text(
        with_token_ids(documents(spark, rows), vocabulary), vocabulary
    )
    expected = [
        (n, ids := encode_with_reference(library, t), len(ids) // 4, t or "", "size")
        for n, t in rows
    ]
    assert_rows(result.select("doc_id", "ids", "n_tokens", "decoded", "size"), expected)


def test_handles_invalid_utf8_and_null_token_ids(spark, vocabulary):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    invalid_df = spark.sql("SELECT CAST(X'61FF62' AS string) AS text")
    encoded = with_token_ids(invalid_df, vocabulary).select("ids")
    decoded = with_decoded_text(
        encoded.union(make_df(spark, "ids binary", [(None,)])), vocabulary
    )
    assert_rows(decoded.select("decoded"), [("a\ufffdb",), ("",)])


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(tokenizer_file("word_bpe_49k.json"))

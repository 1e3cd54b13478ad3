"""Byte-level BPE encoding and decoding of a corpus.

Each task splits its texts into pre-tokens and merges only those not yet cached for its partition,
in one batch, using the index in `pair_index`. No shuffle is needed. Token ids are stored as binary
strings of little-endian uint32 values, which `np.frombuffer(ids, "<u4")` reads without a copy.
"""

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit, sha2
from tokenizers import pre_tokenizers

from equilake.llm.arrays import concat_rows, pack, unpack
from equilake.llm.corpus import (
    ArrayFunction,
    batch_udf,
    read_documents,
    tokenizer_file,
    sanitize_text,
    with_struct_fields,
)
from equilake.llm.pair_index import MergeRules
from equilake.llm.words import WordCache, classify_bytes

_OTHER, _LETTER, _DIGIT, _SPACE = range(4)
# Suffixes that form a single pre-token with a preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# The vocabulary maps these bytes to their own code points, and all others to U+0100 onwards.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class Vocabulary:
    """A byte-level BPE tokenizer, loaded from a `tokenizers` JSON file."""

    def __init__(self, path: Path | str) -> None:
        config = json.loads(Path(path).read_text("utf-8"))
        _validate_byte_level_bpe(config)
        vocab = config["model"]["vocab"]
        unprintable = [byte for byte in range(0x100) if byte not in _PRINTABLE_BYTES]
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
        char_to_byte |= {
            chr(0x100 + index): byte for index, byte in enumerate(unprintable)
        }
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {
            id_: bytes(map(char_to_byte.get, t))
            for t, id_ in vocab.items()
            if t not in added_tokens
        }
        id_to_bytes |= {id_: token.encode() for token, id_ in added_tokens.items()}
        pairs = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        rules = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]

        self._merges = MergeRules(np.array(rules, np.int32).reshape(-1, 3))
        self._byte_ids = np.array(
            [vocab[c] for c in sorted(char_to_byte, key=char_to_byte.get)], np.int32
        )
        self._spellings = pa.array(
            [id_to_bytes.get(id_, b"") for id_ in range(max(id_to_bytes) + 2)]
        )
        self._added = sorted(added_tokens, key=len, reverse=True)
        self._added_ids = pa.array(
            [added_tokens[t].to_bytes(4, "little") for t in self._added], "binary"
        )

    def encoder(self) -> ArrayFunction:
        """Return a function that encodes texts to token ids, caching merged pre-tokens."""
        cache = WordCache(self._merge)

        def encode_texts(texts: pa.Array) -> pa.Array:
            data, text_offsets = unpack(texts)
            pretoken_offsets = self._cuts(data, text_offsets)
            pretokens = (
                pack(data, pretoken_offsets).view(pa.string()).dictionary_encode()
            )
            ids = cache.look_up(pretokens.dictionary).take(pretokens.indices)
            return concat_rows(ids, np.searchsorted(pretoken_offsets, text_offsets))

        return encode_texts

    def decode(self, ids: pa.Array) -> pa.Array:
        tokens, offsets = unpack(ids, "<u4")
        token_bytes = self._spellings.take(np.minimum(tokens, len(self._spellings) - 1))
        texts = concat_rows(token_bytes, offsets).to_numpy(zero_copy_only=False)
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _merge(self, pretokens: pa.Array) -> pa.Array:
        data, offsets = unpack(pretokens)
        tokens, offsets = self._merges.apply(self._byte_ids[data], offsets)
        added_ids = self._added_ids.take(
            pc.index_in(pretokens, pa.array(self._added, pa.string()))
        )
        return pc.coalesce(added_ids, pack(tokens.astype("<u4"), offsets))

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return pre-token offsets. An added token is one pre-token and splits its text in two."""
        pattern = re.compile("|".join(map(re.escape, self._added)).encode() or b"(?!)")
        text_spans = zip(text_offsets[:-1].tolist(), text_offsets[1:].tolist())
        added_spans = [
            match.span()
            for span in text_spans
            for match in pattern.finditer(data.data, *span)
        ]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = is_boundary[np.array(added_spans, np.int64)] = True
        is_start = _pretoken_starts(data, is_boundary)
        for start, end in added_spans:
            is_start[start + 1 : end] = False
        return np.flatnonzero(is_start)


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type", "BPE"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported.")


def _pretoken_starts(data: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
    """Return a mask of pre-token starts under the byte-level split pattern, given text boundaries.

    A pre-token is a contraction, or a run of letters, digits, whitespace or other characters. The
    last whitespace character before another run is split off, and joins that run if it is a space.
    """
    pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)

    # Character classes vary by Unicode version, so probe `tokenizers` for each character's class.
    def classify_char(char: str) -> int:
        for char_class, example in (_LETTER, "a"), (_DIGIT, "1"), (_SPACE, "\t"):
            if len(pre_tokenizer.pre_tokenize_str(example + char)) == 1:
                return char_class
        return _OTHER

    char_classes = classify_bytes(data, classify_char)
    is_start = is_boundary.copy()
    is_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    last_space = np.flatnonzero(
        (char_classes == _SPACE) & is_start[1:] & ~is_boundary[1:]
    )
    is_start[last_space + 1] = data[last_space] != ord(" ")
    while (is_continuation_byte := data[last_space] & 0xC0 == 0x80).any():
        last_space -= is_continuation_byte
    is_start[last_space] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        positions = apostrophes
        for offset, byte in enumerate(suffix, 1):
            positions = positions[~is_boundary[positions + offset]]
            positions = positions[data[positions + offset] == byte]
        is_start[positions + 1], is_start[positions + 1 + len(suffix)] = False, True
    return is_start


def with_token_ids(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `ids` and `n_tokens` for each untruncated `text`, matching the `tokenizers` library.

    No special tokens are inserted, but any that appear in the text get their ids. A null or empty
    text has no ids. Each row is encoded independently, regardless of length or duplicates. Existing
    `ids` and `n_tokens` columns are replaced, and all other columns are preserved.
    """
    encode_udf = batch_udf(docs.sparkSession, vocabulary.encoder(), "binary")
    return docs.withColumn("ids", encode_udf(sanitize_text())).withColumn(
        "n_tokens", _token_count()
    )


def _token_count() -> Column:
    return expr("octet_length(ids) DIV 4")


def with_decoded_text(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace `decoded`, the text decoded from `ids`, including special tokens.

    Null ids decode to an empty string, unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    decode_udf = batch_udf(encoded_df.sparkSession, vocabulary.decode, "string")
    return encoded_df.withColumn("decoded", decode_udf(coalesce("ids", lit(b""))))


def round_trip(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each row's `doc_id`, `n_tokens`, SHA-256 of its ids and decoded text, and `ids`."""
    vocabulary = Vocabulary(tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    encode = vocabulary.encoder()

    # Use a single UDF, as separate encode and decode columns would each need a Python worker.
    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = encode(texts)
        return pa.StructArray.from_arrays(
            [ids, vocabulary.decode(ids)], ["ids", "decoded"]
        )

    round_trip_udf = batch_udf(
        docs.sparkSession, encode_and_decode, "struct<ids: binary, decoded: string>"
    )
    return with_struct_fields(
        docs, round_trip_udf(sanitize_text()), "ids", "decoded"
    ).select(
        "doc_id",
        _token_count().alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def run_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests of both results."""
    return round_trip(read_documents(spark, data_dir), tokenizer_dir).drop("ids")

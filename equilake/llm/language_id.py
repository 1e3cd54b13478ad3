"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's features are its hashed affixes and character n-grams, and its membership in each
language's frequent-word lexicon. Training data has one language label per document, so runs of
words from different documents are spliced into code-switched sequences to learn the transitions.
"""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, size, struct

from equilake.llm.arrays import (
    lengths_to_offsets,
    owners,
    split_by_bytes,
    concat_ranges,
    row_sums,
    run_offsets,
    unpack,
)
from equilake.llm.chain import ChainPosterior
from equilake.llm.corpus import (
    batch_udf,
    in_fold,
    collect_labelled_sample,
    read_documents,
    sanitize_text,
    with_struct_fields,
)
from equilake.llm.words import (
    Words,
    character_positions,
    spelling_features,
    split_words,
)

UNDETERMINED = "und"
SAMPLE_BYTES = 4 << 20

_FEATURE_BITS = 18
_GRAMS, _AFFIXES = (1, 2, 3), (1, 2, 3, 4)
_LEXICON_WORDS = 500
_SEQUENCE_WORDS = 32
_SEQUENCES_PER_STEP = 64
_MEAN_RUN_WORDS = 12
_LEARNING_RATE = 0.2
_RESULT_SCHEMA = """struct<lang_pred: string, score: double,
                    lang_spans: array<struct<lang: string, start: long, end: long>>>"""


@dataclass(frozen=True)
class LanguageModel:
    """CRF model for language identification.

    `weights` has one row per hashed feature, followed by one row per language lexicon.
    `listed` is a boolean matrix marking the languages in which each `lexicon` word is frequent.
    """

    languages: list[str]
    lexicon: pa.StringArray
    listed: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def features(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature ids (rows of `weights`) of each lowercase word, with offsets."""
        feature_ids, offsets = spelling_features(words, _FEATURE_BITS, _GRAMS, _AFFIXES)
        lexicon_ids = pc.index_in(words, self.lexicon).fill_null(-1).to_numpy()
        known_word_ids = np.flatnonzero(lexicon_ids >= 0)
        match_indices, language_ids = np.nonzero(
            self.listed[lexicon_ids[known_word_ids]]
        )
        feature_ids = np.insert(
            feature_ids,
            offsets[known_word_ids[match_indices]],
            (1 << _FEATURE_BITS) + language_ids,
        )
        return feature_ids, offsets + np.searchsorted(
            known_word_ids[match_indices], np.arange(len(offsets))
        )

    def label(self, texts: pa.Array) -> pa.StructArray:
        words = split_words(texts, _is_letter_or_mark)
        marginals = ChainPosterior(
            self._scores(words), words.offsets, self.transitions
        ).marginals()
        expected_counts = row_sums(marginals.astype(np.float64), words.offsets)
        has_letter = np.asarray(pc.match_substring_regex(words.vocabulary, r"\pL"))
        is_identifiable = row_sums(has_letter[words.codes], words.offsets)
        label_names = pa.array([*self.languages, UNDETERMINED])
        result = {
            "lang_pred": label_names.take(
                np.where(
                    is_identifiable,
                    expected_counts.argmax(axis=1),
                    len(label_names) - 1,
                )
            ),
            "score": is_identifiable
            * expected_counts.max(axis=1)
            / np.maximum(expected_counts.sum(axis=1), 1),
            "lang_spans": _build_language_spans(
                texts, words, marginals.argmax(axis=1), label_names
            ),
        }
        return pa.record_batch(result).to_struct_array()

    def _scores(self, words: Words) -> np.ndarray:
        scores = []
        for batch in split_by_bytes(pc.utf8_lower(words.vocabulary), 1 << 15):
            feature_ids, offsets = self.features(batch)
            scores.append(row_sums(self.weights.take(feature_ids, axis=0), offsets))
        return np.concatenate(scores).take(words.codes, axis=0)


def _is_letter_or_mark(character: str) -> bool:
    return unicodedata.category(character)[0] in "LM"


def _build_language_spans(
    texts: pa.Array, words: Words, labels: np.ndarray, label_names: pa.Array
) -> pa.ListArray:
    text_indices = owners(words.offsets)
    span_offsets = run_offsets(text_indices * len(label_names) + labels)
    first_word = span_offsets[:-1]
    last_word = span_offsets[1:] - 1
    data, text_offsets = unpack(texts)
    byte_positions = np.stack(
        [
            text_offsets[text_indices[first_word]],
            words.starts[first_word],
            words.ends[last_word],
        ]
    )
    text_start, start, end = character_positions(data, byte_positions)
    spans = {
        "lang": label_names.take(labels[first_word]),
        "start": start - text_start,
        "end": end - text_start,
    }
    offsets = np.searchsorted(first_word, words.offsets).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.record_batch(spans).to_struct_array())


def train_language_model(
    docs: DataFrame, sample_bytes: int = SAMPLE_BYTES, steps: int = 200, seed: int = 0
) -> LanguageModel | None:
    """Train a model on up to roughly `sample_bytes` of `text` from rows with a `lang` label.

    Return None if no labelled text contains a word.
    """
    examples = docs.select("text", col("lang").cast("string").alias("label"))
    sample = collect_labelled_sample(examples, sample_bytes)
    words = split_words(pc.utf8_lower(sample["text"]), _is_letter_or_mark)
    if not len(words.codes):
        return None
    has_words = words.counts > 0
    languages, text_labels = np.unique(
        sample["label"].to_numpy()[has_words], return_inverse=True
    )
    labels = np.repeat(text_labels, words.counts[has_words])
    model = _init_model(languages.tolist(), words, labels)

    rng = np.random.default_rng(seed)
    parameters = model.weights, model.transitions
    adagrad_accumulators = [np.ones_like(param) for param in parameters]
    for _ in range(steps):
        batch_positions = _sample_code_switched_positions(len(labels), rng)
        gradients = _compute_gradients(
            model,
            words.vocabulary,
            words.codes[batch_positions],
            labels[batch_positions],
        )
        for param, accumulator, (rows, gradient) in zip(
            parameters, adagrad_accumulators, gradients
        ):
            accumulator[rows] += gradient**2
            param[rows] -= _LEARNING_RATE * gradient / np.sqrt(accumulator[rows])
    return model


def _init_model(
    languages: list[str], words: Words, labels: np.ndarray
) -> LanguageModel:
    num_languages = len(languages)
    in_lexicon = np.zeros((len(words.vocabulary), num_languages), bool)
    for language_id in range(num_languages):
        word_counts = np.bincount(words.codes[labels == language_id])
        top_word_ids = np.argsort(-word_counts, kind="stable")[:_LEXICON_WORDS]
        in_lexicon[top_word_ids, language_id] = word_counts[top_word_ids] > 1
    lexicon_word_ids = np.flatnonzero(in_lexicon.any(axis=1))
    weights = np.zeros(
        ((1 << _FEATURE_BITS) + num_languages, num_languages), np.float32
    )
    transitions = np.zeros((num_languages, num_languages), np.float32)
    lexicon = words.vocabulary.take(lexicon_word_ids)
    return LanguageModel(
        languages, lexicon, in_lexicon[lexicon_word_ids], weights, transitions
    )


def _sample_code_switched_positions(
    num_words: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample the word positions for one training step, as runs with random starts and lengths."""
    batch_size = _SEQUENCE_WORDS * _SEQUENCES_PER_STEP
    run_lengths = rng.geometric(1 / _MEAN_RUN_WORDS, batch_size)
    return (
        concat_ranges(rng.integers(num_words, size=batch_size), run_lengths)[
            :batch_size
        ]
        % num_words
    )


def _compute_gradients(
    model: LanguageModel, vocabulary: pa.Array, word_ids: np.ndarray, labels: np.ndarray
) -> list[tuple[np.ndarray | slice, np.ndarray]]:
    """Return gradients (expected minus observed counts) for active weight rows and transitions."""
    unique_word_ids, inverse = np.unique(word_ids, return_inverse=True)
    feature_ids, offsets = model.features(vocabulary.take(unique_word_ids))
    sequence_offsets = lengths_to_offsets(np.full(_SEQUENCES_PER_STEP, _SEQUENCE_WORDS))
    posterior = ChainPosterior(
        row_sums(model.weights[feature_ids], offsets)[inverse],
        sequence_offsets,
        model.transitions,
    )

    errors = posterior.marginals()
    errors[np.arange(len(labels)), labels] -= 1
    word_gradients = np.zeros((len(unique_word_ids), errors.shape[1]), np.float32)
    np.add.at(word_gradients, inverse, errors)
    order = np.argsort(feature_ids)
    feature_offsets = run_offsets(feature_ids[order])
    feature_gradients = row_sums(
        word_gradients[owners(offsets)[order]], feature_offsets
    )

    transition_gradients = posterior.expected_transitions()
    sequence_labels = labels.reshape(-1, _SEQUENCE_WORDS)
    np.subtract.at(
        transition_gradients, (sequence_labels[:, :-1], sequence_labels[:, 1:]), 1
    )
    return [
        (feature_ids[order[feature_offsets[:-1]]], feature_gradients),
        (slice(None), transition_gradients),
    ]


def with_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add `lang_pred`, `score` and `lang_spans`, treating each `text` as a single CRF sequence.

    The prediction is the language with the largest expected fraction of the words, and the score is
    that fraction; ties are broken alphabetically. A span is a run of words with the same most likely
    language, given as zero-based, end-exclusive character offsets. A text that is null or has no
    letters gets `und` with score 0, as does every text if `model` is None. Rows are scored
    independently. Existing columns are preserved, except those replaced by the new ones.
    """
    if model is None:
        result = struct(lit(UNDETERMINED), lit(0.0), array()).cast(_RESULT_SCHEMA)
    else:
        batch_bytes = (24 << 20) // max(len(model.languages), 4)
        result = batch_udf(docs.sparkSession, model.label, _RESULT_SCHEMA, batch_bytes)(
            sanitize_text()
        )
    return with_struct_fields(docs, result, "lang_pred", "score", "lang_spans")


def run_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on three quarters of the documents and predict the language of every document."""
    docs = read_documents(spark, data_dir).withColumn("held_out", in_fold(2, folds=4))
    predictions = with_language(docs, train_language_model(docs.filter("NOT held_out")))
    n_spans = size("lang_spans").alias("n_spans")
    return predictions.select("doc_id", "held_out", "lang_pred", "score", n_spans)

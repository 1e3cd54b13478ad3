"""Score texts for toxicity with a bidirectional recurrent network over overlapping windows.

Each word is represented by a word embedding and a sum of character n-gram embeddings, which
generalizes to inflected and unseen spellings. A text's score is the maximum over its windows, so a
single insult in a long text is not diluted. Labels are per text, so training uses each text's
highest-scoring window and reselects it after every epoch.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, pmod, when, xxhash64

from equilake.llm.arrays import (
    lengths_to_offsets,
    owners,
    split_by_bytes,
    concat_ranges,
    row_sums,
    rolling_hashes,
    mix_hashes,
    sorted_distinct,
)
from equilake.llm.corpus import (
    batch_udf,
    in_fold,
    collect_labelled_sample,
    prepare_lookup_join,
    read_documents,
    read_table,
    sanitize_text,
)
from equilake.llm.recurrent import Adam, Network, sigmoid
from equilake.llm.words import Words, spelling_features, split_words

THRESHOLD = 0.5
SAMPLE_BYTES, SAMPLE_LABELS = 16 << 20, 30_000
WINDOW_WORDS, STRIDE_WORDS = 32, 24

_WIDTH, _HIDDEN = 8, 12
_GRAMS, _GRAM_BITS = (3, 4, 5), 21
# Only the most predictive and the most frequent words and n-grams get an embedding.
_TELLING_FEATURES = 10_000
_FREQUENT_FEATURES = 500
_BATCH_WINDOWS, _STEPS_PER_EPOCH = 64, 100
_NETWORK_RATE = 0.01
_VECTOR_RATE = 0.3
_WORD_DROPOUT = 0.2
_WINDOW_BATCH_SIZE = 512


@dataclass(frozen=True)
class _Windows:
    """Overlapping word windows covering every text; `offsets` delimit each text's windows."""

    words: Words
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: Words) -> "_Windows":
        last_start = np.maximum(words.counts - WINDOW_WORDS, 0)
        counts = (-(-last_start // STRIDE_WORDS) + 1) * (words.counts > 0)
        text_idx = owners(lengths_to_offsets(counts))
        starts = np.minimum(
            concat_ranges(0, counts) * STRIDE_WORDS, last_start[text_idx]
        )
        lengths = np.minimum(words.counts[text_idx], WINDOW_WORDS)
        return cls(
            words, words.offsets[text_idx] + starts, lengths, lengths_to_offsets(counts)
        )

    def batch(
        self, window_idx: np.ndarray | slice
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct word IDs, tokens and attention mask for the selected windows.

        Tokens and mask have shape (step, window). Tokens index the distinct word IDs, and short
        windows are padded with the next unused index.
        """
        steps = np.arange(WINDOW_WORDS)[:, None]
        mask = steps < self.lengths[window_idx]
        positions = (self.starts[window_idx] + steps)[mask]
        encoded = pa.array(self.words.codes[positions]).dictionary_encode()
        tokens = np.full(mask.shape, len(encoded.dictionary))
        tokens[mask] = encoded.indices
        return encoded.dictionary.to_numpy(), tokens, mask

    def worst(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of each text's highest-scoring window, skipping texts without words."""
        order = np.lexsort([scores, owners(self.offsets)])
        return order[self.offsets[1:][self.words.counts > 0] - 1]


@dataclass(frozen=True)
class ToxicityModel:
    """A recurrent network and its embedding tables.

    `gram_rows` maps each hashed n-gram to a row of `gram_vectors`, or -1 if it has no embedding.
    """

    network: Network
    known_words: pa.StringArray
    word_vectors: np.ndarray
    gram_rows: np.ndarray
    gram_vectors: np.ndarray

    def score(self, texts: pa.Array) -> pa.Array:
        windows = _Windows.of(_tokenize(texts))
        logits = self.window_logits(windows, _Inputs(self, windows.words.vocabulary))
        scores = np.zeros(len(texts))
        scores[windows.words.counts > 0] = sigmoid(
            logits[windows.worst(logits)].astype(float)
        )
        return pa.array(scores)

    def window_logits(self, windows: _Windows, inputs: "_Inputs") -> np.ndarray:
        embeddings = inputs.vectors(np.arange(len(windows.words.vocabulary)))
        logits = np.empty(len(windows.starts), np.float32)
        for start in range(0, len(logits), _WINDOW_BATCH_SIZE):
            batch_slice = slice(start, start + _WINDOW_BATCH_SIZE)
            word_ids, tokens, mask = windows.batch(batch_slice)
            batch_embeddings = embeddings.take(np.append(word_ids, -1), axis=0)
            logits[batch_slice] = self.network.logits(batch_embeddings, tokens, mask)
        return logits


class _Inputs:
    """Maps each vocabulary entry to its word and n-gram embeddings in a model."""

    def __init__(self, model: ToxicityModel, vocabulary: pa.StringArray) -> None:
        word_rows = pc.index_in(vocabulary, model.known_words).fill_null(-1).to_numpy()
        rows, counts = [], []
        for chunk in split_by_bytes(vocabulary, 1 << 16):
            ngrams, offsets = spelling_features(chunk, _GRAM_BITS, _GRAMS)
            ngram_rows = model.gram_rows.take(ngrams)
            # Deduplicate n-grams within each word to keep the input bounded for very long words.
            pairs = sorted_distinct(
                (owners(offsets) << 16 | ngram_rows)[ngram_rows >= 0]
            )
            rows.append(pairs.astype(np.int16))
            counts.append(np.bincount(pairs >> 16, minlength=len(chunk)))
        self._parts = [
            (
                model.word_vectors,
                word_rows[word_rows >= 0],
                lengths_to_offsets(word_rows >= 0),
                1.0,
            ),
            (
                model.gram_vectors,
                np.concatenate(rows),
                lengths_to_offsets(np.concatenate(counts)),
                0.25,
            ),
        ]

    def vectors(self, word_ids: np.ndarray) -> np.ndarray:
        """Return one embedding per word ID, followed by a zero row for padding."""
        result = np.zeros((len(word_ids) + 1, 2, _WIDTH), np.float32)
        for start in range(0, len(word_ids), 1 << 14):
            chunk = word_ids[start : start + (1 << 14)]
            out = result[start:]
            for table_idx, (table, rows, offsets, weight) in enumerate(self._parts):
                counts = offsets[chunk + 1] - offsets[chunk]
                embeddings = table.take(
                    rows[concat_ranges(offsets[chunk], counts)], axis=0
                )
                out[: len(chunk), table_idx] = weight * row_sums(
                    embeddings, lengths_to_offsets(counts)
                )
        return result.reshape(len(result), -1)

    def descend(self, word_ids: np.ndarray, updates: np.ndarray) -> None:
        """Apply a gradient descent step to the model's embedding tables in place.

        `updates` holds the scaled gradients and has the same shape as `vectors(word_ids)`.
        """
        for (table, rows, offsets, weight), update in zip(
            self._parts, np.hsplit(updates[:-1], 2)
        ):
            counts = offsets[word_ids + 1] - offsets[word_ids]
            target_rows = rows[concat_ranges(offsets[word_ids], counts)]
            np.subtract.at(
                table, target_rows, np.repeat(weight * update, counts, axis=0)
            )


def _tokenize(texts: pa.Array) -> Words:
    # Keep symbols that replace letters in obfuscated spellings.
    return split_words(
        pc.utf8_lower(texts), lambda char: char.isalnum() or char in "@$*"
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_bytes: int = SAMPLE_BYTES,
    epochs: int = 4,
) -> ToxicityModel | None:
    """Train a model on up to roughly `sample_bytes` of whole texts, class-balanced if possible.

    `labels` has columns `doc_id` and `toxic` (0, 1 or null for unknown). Each class is downsampled
    to at most roughly `SAMPLE_LABELS` rows so that the label join does not shuffle the texts.
    Returns None unless both classes have at least one text containing words.
    """
    valid_labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).alias("label")
    ).dropna()
    num_toxic, num_clean = valid_labels.agg(
        count_if("label"), count_if(~col("label"))
    ).first()
    class_size = when(col("label"), num_toxic).otherwise(num_clean)
    sampled_labels = valid_labels.filter(
        pmod(xxhash64("doc_id"), class_size + 1) < SAMPLE_LABELS
    ).distinct()
    examples = docs.select("doc_id", "text").join(
        prepare_lookup_join(sampled_labels), "doc_id"
    )
    return fit(collect_labelled_sample(examples, sample_bytes), epochs)


def fit(sample: pa.Table, epochs: int, seed: int = 0) -> ToxicityModel | None:
    """Train a model on a table with a `text` column and a boolean `label` column."""
    sample = _drop_near_duplicates(sample)
    labels = sample["label"].to_numpy()
    if labels.all() or not labels.any():
        return None
    rng = np.random.default_rng(seed)
    windows = _Windows.of(_tokenize(sample["text"]))
    model = _init_model(windows.words, labels, rng)
    inputs = _Inputs(model, windows.words.vocabulary)
    optimizer = Adam(model.network.parameters)
    window_labels = labels[owners(windows.offsets)]

    for epoch in range(epochs):
        scores = (
            model.window_logits(windows, inputs)
            if epoch
            else _compute_initial_scores(windows, inputs)
        )
        # Every window of a non-toxic text is a valid negative example.
        negative_idx = rng.choice(np.flatnonzero(~window_labels), len(labels) // 2)
        train_idx = np.concatenate([windows.worst(scores), negative_idx])
        decay = 1 - epoch / epochs
        for window_idx in rng.choice(train_idx, (_STEPS_PER_EPOCH, _BATCH_WINDOWS)):
            word_ids, tokens, mask = windows.batch(window_idx)
            dropout_mask = np.ones((len(word_ids) + 1, 2 * _WIDTH), np.float32)
            dropout_mask[rng.random(len(dropout_mask)) < _WORD_DROPOUT, :_WIDTH] = 0
            embeddings = dropout_mask * inputs.vectors(word_ids)
            batch_labels = window_labels[window_idx]
            gradients, d_embeddings = model.network.gradients(
                embeddings, tokens, mask, batch_labels
            )
            optimizer.step(gradients, decay * _NETWORK_RATE)
            inputs.descend(word_ids, decay * _VECTOR_RATE * dropout_mask * d_embeddings)
    return model


def _drop_near_duplicates(sample: pa.Table) -> pa.Table:
    """Deduplicate texts by label and MinHash, and drop texts without words.

    Many near-duplicates of a toxic text would bias all of its words toward the toxic class.
    """
    words = _tokenize(sample["text"])
    shingle_hashes = rolling_hashes(
        np.append(words.digests()[0][words.codes], np.zeros(3, np.uint64)), 4
    )
    rows = np.flatnonzero(words.counts)
    keep_mask = np.ones(len(rows), bool)
    for seed in range(3):
        minhashes = np.minimum.reduceat(
            mix_hashes(shingle_hashes, seed), words.offsets[rows]
        )
        first_idx = np.unique(
            minhashes + sample["label"].to_numpy()[rows], return_index=True
        )[1]
        keep_mask &= np.isin(np.arange(len(rows)), first_idx)
    return sample.take(rows[keep_mask])


def _init_model(
    words: Words, labels: np.ndarray, rng: np.random.Generator
) -> ToxicityModel:
    vocab_size = len(words.vocabulary)
    text_idx, word_ids = np.divmod(
        sorted_distinct(owners(words.offsets) * vocab_size + words.codes), vocab_size
    )
    word_counts = np.bincount(
        labels[text_idx] * vocab_size + word_ids, minlength=2 * vocab_size
    ).reshape(2, vocab_size)
    ngram_counts = np.zeros((2, 1 << _GRAM_BITS), np.int32)
    start = 0
    for chunk in split_by_bytes(words.vocabulary, 1 << 16):
        ngrams, offsets = spelling_features(chunk, _GRAM_BITS, _GRAMS)
        for totals, counts in zip(ngram_counts, word_counts):
            np.add.at(totals, ngrams, counts[start + owners(offsets)].astype(np.int32))
        start += len(chunk)

    selected_words, word_embeddings = _init_embeddings(word_counts, rng)
    selected_ngrams, ngram_embeddings = _init_embeddings(ngram_counts, rng)
    ngram_rows = np.full(1 << _GRAM_BITS, -1, np.int16)
    ngram_rows[selected_ngrams] = np.arange(len(selected_ngrams))
    network = Network(2 * _WIDTH, _HIDDEN, rng)
    return ToxicityModel(
        network,
        words.vocabulary.take(selected_words),
        word_embeddings,
        ngram_rows,
        ngram_embeddings,
    )


def _init_embeddings(
    counts: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Select features by their per-class counts and initialize an embedding for each.

    The first dimension holds a toxicity prior, based on how far the lower bound of a wide Wilson
    interval exceeds the base rate. This lets the model learn from just a few dozen toxic texts.
    """
    feature_ids = np.flatnonzero(counts.any(axis=0))
    num_clean, num_toxic = counts[:, feature_ids].astype(float)
    total, z = num_clean + num_toxic, 3
    lower_bound = (
        num_toxic + z * z / 2 - z * np.sqrt(num_clean * num_toxic / total + z * z / 4)
    ) / (total + z * z)
    base_rate = num_toxic.sum() / total.sum()
    priors = np.maximum(lower_bound - base_rate, 0) / (1 - base_rate)
    predictive_idx = np.argsort(-priors, kind="stable")[:_TELLING_FEATURES]
    frequent_idx = np.argsort(-total, kind="stable")[:_FREQUENT_FEATURES]
    selected_idx = np.union1d(predictive_idx[priors[predictive_idx] > 0], frequent_idx)
    embeddings = rng.normal(0, 0.02, (len(selected_idx), _WIDTH)).astype(np.float32)
    embeddings[:, 0] = 3 * (priors[selected_idx] / max(priors.max(), 0.1)) ** 2
    return feature_ids[selected_idx], embeddings


def _compute_initial_scores(windows: _Windows, inputs: _Inputs) -> np.ndarray:
    """Score windows before training, emphasizing the words with the highest toxicity priors."""
    embeddings = inputs.vectors(np.arange(len(windows.words.vocabulary)))
    word_scores = (embeddings[:, 0] + embeddings[:, _WIDTH]).astype(float) ** 4
    prefix_sums = np.append(0, np.cumsum(word_scores[windows.words.codes]))
    return prefix_sums[windows.starts + windows.lengths] - prefix_sums[windows.starts]


def _score_column(spark: SparkSession, model: ToxicityModel | None) -> Column:
    return (
        lit(0.0)
        if model is None
        else batch_udf(spark, model.score, "double")(sanitize_text())
    )


def with_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Add a toxicity `score` in [0, 1] and `predicted`, which is 1 if `score >= THRESHOLD`.

    The score is 0 if `text` is null or has no words, or if `model` is None. Each row is scored
    independently on its full text, regardless of length or duplicates. Existing `score` and
    `predicted` columns are overwritten; all other columns are preserved.
    """
    scored = docs.withColumn("score", _score_column(docs.sparkSession, model))
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Filter out rows that `with_toxicity` would predict as toxic, leaving the rest unchanged."""
    return docs.filter(_score_column(docs.sparkSession, model) < THRESHOLD)


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model with one of five folds held out, then score all documents."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(0, folds=5)
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = with_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")

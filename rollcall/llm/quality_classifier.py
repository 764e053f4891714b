"""A quality classifier based on supervised subword embeddings.

Words, word bigrams and character n-grams are hashed into one embedding table. A document is
represented by its mean embedding, which a softmax layer converts into label probabilities
(Joulin et al., "Bag of Tricks for Efficient Text Classification", 2016). The model is fitted by
stochastic gradient descent on a bounded sample, and scores every text without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from rollcall.llm.arrays import (
    WordIndex,
    lengths_to_offsets,
    hash_windows,
    concat_ranges,
    mix64,
    sum_segments,
    iter_text_slices,
)
from rollcall.llm.sampling import sample_labelled_documents

CHARACTER_ORDERS = (2, 3, 4)
KEEP_THRESHOLD = 0.7

# Reserved embedding rows that hashed features never map to.
_END_OF_TEXT, _REPEATED_WORD = 0, 1
_RESERVED_ROWS = 2

FeatureBag = tuple[np.ndarray, np.ndarray]


class SubwordFeatures:
    """Hashed feature IDs (embedding table rows) for a batch of texts.

    Word features are computed once per distinct word. Each occurrence adds a feature for the bigram
    it ends, and every text has an end-of-text token, the only feature of an empty text. All bigrams
    of a repeated word share one ID, so repetition is detected even for out-of-vocabulary words.
    """

    def __init__(self, texts: pa.LargeBinaryArray, table_rows: int):
        self._table_rows = table_rows
        words = WordIndex.of(texts)
        self._places = words.places
        self._bounds = words.bounds
        word_hashes = words.hashes()
        self._word_rows, self._word_bounds = self._rows_of_words(
            words.vocabulary, word_hashes
        )

        token_hashes = word_hashes[words.places]
        prev_hashes = np.roll(token_hashes, 1)
        prev_hashes[words.bounds[:-1][np.diff(words.bounds) > 0]] = 0
        bigram_hashes = hash_windows(np.stack([prev_hashes, token_hashes], axis=1), 2)[
            :, 0
        ]
        self._pair_rows = np.where(
            prev_hashes == token_hashes, _REPEATED_WORD, self._row_of(bigram_hashes)
        )

    def averages(self, table: np.ndarray) -> np.ndarray:
        """Mean-pool the entries of ``table`` over each text's features."""
        word_sums = sum_segments(table[self._word_rows], self._word_bounds)
        total = sum_segments(
            word_sums[self._places] + table[self._pair_rows], self._bounds
        )
        count = sum_segments(np.diff(self._word_bounds)[self._places] + 1, self._bounds)
        return (total + table[_END_OF_TEXT]) / (count + 1)

    def bags(self) -> Iterator[FeatureBag]:
        """Yield each text's distinct feature IDs and their relative frequencies."""
        lengths = np.diff(self._word_bounds)
        for start, end in zip(self._bounds[:-1], self._bounds[1:], strict=True):
            word_ids = self._places[start:end]
            word_features = self._word_rows[
                concat_ranges(self._word_bounds[word_ids], lengths[word_ids])
            ]
            all_features = np.concatenate(
                [word_features, self._pair_rows[start:end], [_END_OF_TEXT]]
            )
            feature_ids, counts = np.unique(
                all_features.astype(np.int32), return_counts=True
            )
            yield feature_ids, (counts / len(all_features)).astype(np.float32)

    def _rows_of_words(self, vocabulary: list[bytes], hashes: np.ndarray) -> FeatureBag:
        padded_words = [f" {word.decode(errors='replace')} " for word in vocabulary]
        lengths = np.fromiter(map(len, padded_words), np.int64, len(padded_words))
        code_points = np.frombuffer(
            "".join(padded_words).encode("utf-32-le"), np.uint32
        )
        starts = lengths_to_offsets(lengths)[:-1]
        counts = [np.maximum(lengths - order + 1, 0) for order in CHARACTER_ORDERS]
        offsets = lengths_to_offsets(1 + sum(counts))
        feature_ids = np.empty(offsets[-1], np.int32)
        feature_ids[offsets[:-1]] = self._row_of(hashes)
        write_offsets = offsets[:-1] + 1
        for order, count in zip(CHARACTER_ORDERS, counts, strict=True):
            ngram_hashes = hash_windows(code_points, order)[
                concat_ranges(starts, count)
            ]
            feature_ids[concat_ranges(write_offsets, count)] = self._row_of(
                ngram_hashes
            )
            write_offsets = write_offsets + count
        return feature_ids, offsets

    def _row_of(self, hashes: np.ndarray) -> np.ndarray:
        num_buckets = np.uint64(self._table_rows - _RESERVED_ROWS)
        return (mix64(hashes) % num_buckets).astype(np.int32) + _RESERVED_ROWS


@dataclass(frozen=True)
class QualityClassifier:
    """The learned ``embeddings`` (rows x dimensions) and softmax ``output`` (dimensions x 2)."""

    embeddings: np.ndarray
    output: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        *,
        max_examples: int = 4_000,
        max_bytes: int = 32 * 2**20,
        table_rows: int = 2**18,
        dimensions: int = 8,
        updates: int = 16_000,
        max_epochs: int = 50,
        learning_rate: float = 0.2,
        seed: int = 0,
    ) -> QualityClassifier:
        """Train on ``labels`` (``doc_id``, and a ``label`` of 1 for good or 0 for bad).

        Only a sample bounded by ``max_examples`` and ``max_bytes`` is collected to the driver.
        Training runs for up to ``updates`` steps, so a smaller sample gets more epochs. The model
        is deterministic for a given input. With no labelled documents, every text scores 0.5.
        """
        sample_df = sample_labelled_documents(
            documents, labels, max_examples, max_bytes, seed
        )
        examples = sample_df.toArrow().sort_by("doc_id")
        bags = [
            bag
            for _, texts in iter_text_slices(examples["text"])
            for bag in SubwordFeatures(texts, table_rows).bags()
        ]
        rng = np.random.default_rng(seed)
        # Zero-initialize the embeddings so that features unseen in training carry no signal.
        embeddings = np.zeros((table_rows, dimensions), np.float32)
        output = rng.normal(0, dimensions**-0.5, (dimensions, 2)).astype(np.float32)
        epochs = [rng.permutation(len(bags)) for _ in range(max_epochs)]
        example_indices = np.concatenate(epochs)[:updates]
        model = cls(embeddings, output)
        model._descend(
            bags, examples["label"].to_pylist(), example_indices, learning_rate
        )
        return model

    @property
    def is_trained(self) -> bool:
        return bool(self.embeddings.any())

    def score(self, text: Column) -> Column:
        """Return the probability of label 1. Null or empty text uses only the end-of-text token."""
        log_odds = self._log_odds()

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            return pa.array(_predict_probabilities(texts, log_odds))

        return quality_score(text)

    def keep_good(
        self, documents: DataFrame, threshold: float = KEEP_THRESHOLD
    ) -> DataFrame:
        """Filter to documents that score at least ``threshold``, preserving all columns."""
        return documents.where(self.score(col("text")) >= threshold)

    def _log_odds(self) -> np.ndarray:
        """Reduce each embedding to one log-odds weight, as pooling and the output are linear."""
        return self.embeddings @ (self.output[:, 1] - self.output[:, 0])

    def _descend(
        self,
        bags: Sequence[FeatureBag],
        labels: Sequence[int],
        example_indices: np.ndarray,
        learning_rate: float,
    ) -> None:
        """Run per-example SGD on cross-entropy, decaying the learning rate linearly to zero."""
        embeddings, output = self.embeddings, self.output
        for step, example_index in enumerate(example_indices):
            feature_ids, weights = bags[example_index]
            rate = learning_rate * (1 - step / len(example_indices))
            vectors = embeddings.take(feature_ids, axis=0)
            pooled = weights @ vectors
            logits = pooled @ output
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[labels[example_index]] -= 1
            # Divide by the weights' squared norm so the pooled update is independent of text length.
            vectors -= np.outer(weights * (rate / (weights @ weights)), output @ error)
            embeddings[feature_ids] = vectors
            output -= rate * np.outer(pooled, error) / (1 + pooled @ pooled)


def _predict_probabilities(texts: pa.Array, log_odds: np.ndarray) -> np.ndarray:
    margins = np.zeros(len(texts))
    for rows, chunk in iter_text_slices(texts):
        margins[rows] = SubwordFeatures(chunk, len(log_odds)).averages(log_odds)
    return (1 + np.tanh(margins / 2)) / 2

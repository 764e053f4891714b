"""Language identification with interpolated Kneser-Ney character models.

Spark counts the character n-grams of all labelled texts. Each language's model stores its
discounted weights and backoff weights in arrays sorted by n-gram hash. A text is assigned the
language with the lowest cross-entropy per character, and is rejected if that is unusually high.

Models are built and read the same way regardless of size; see ``kneser_ney``.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count_if,
    crc32,
    create_map,
    exp,
    least,
    lit,
    log1p,
    sqrt,
    try_element_at,
)

from rollcall.functions.names import make_unique_column_name
from rollcall.llm.arrays import (
    lengths_to_offsets,
    distinct,
    hash_windows,
    concat_ranges,
    sum_segments,
    iter_text_slices,
)
from rollcall.llm.columns import text_or_empty
from rollcall.llm.kneser_ney import ModelReader, ModelSet, pack_ngrams
from rollcall.session import intermediate_scope, materialize

UNDETERMINED = "und"

_SPACE = ord(" ")
_CALIBRATION_PARTS = 10
_EXCESS_STEP = 0.01
_LEAD_STEP = 0.01
_PLATT_SCALE_GRID = np.geomspace(0.01, 100, 401)
# Beyond roughly this many characters, variance from topic outweighs sampling noise.
_VARIANCE_REFERENCE_LENGTH = 200
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, cross_entropy double, lead double, length double"
)
# Final models are trained on all texts; trial models exclude the calibration holdout set.
FINAL, TRIAL = "final", "trial"


class NgramIndex(NamedTuple):
    """The distinct n-grams of a batch, the n-gram ID ending at each position, and text offsets."""

    characters: np.ndarray
    places: np.ndarray
    bounds: np.ndarray
    has_letter: np.ndarray

    @classmethod
    def of(cls, texts: pa.LargeBinaryArray, order: int) -> NgramIndex:
        """Index texts, keeping lowercased letters and marks and collapsing the rest to spaces."""
        decoded = [f"{text.decode(errors='replace')} " for text in texts.to_pylist()]
        offsets = lengths_to_offsets(
            np.fromiter(map(len, decoded), np.int64, len(decoded))
        )
        code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), np.uint32)
        normalization_map = np.full(int(code_points.max()) + 1, _SPACE, np.uint32)
        is_letter = np.zeros(len(normalization_map), bool)
        for code_point in np.flatnonzero(np.bincount(code_points)):
            category = unicodedata.category(chr(code_point))[0]
            is_letter[code_point] = category == "L"
            if category in "LM":
                normalization_map[code_point] = ord(chr(code_point).lower()[0])
        has_letter = np.logical_or.reduceat(is_letter[code_points], offsets[:-1])

        code_points = normalization_map[code_points]
        keep_mask = code_points != _SPACE
        keep_mask[1:] |= keep_mask[:-1].copy()
        lengths = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
        offsets = lengths_to_offsets(lengths)
        padded = np.insert(
            code_points[keep_mask], np.repeat(offsets[:-1], order - 1), _SPACE
        )
        starts = concat_ranges(
            offsets[:-1] + (order - 1) * np.arange(len(texts)), lengths
        )
        hashes, ngram_ids = distinct(hash_windows(padded, order)[starts])
        start_by_ngram = np.zeros(len(hashes), np.int64)
        start_by_ngram[ngram_ids] = starts
        return cls(
            padded[start_by_ngram[:, None] + np.arange(order)],
            ngram_ids,
            offsets,
            has_letter,
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models with their baseline cross-entropies and a shared rejection threshold.

    ``sharpness`` is the Platt scale that converts the log margin between the top two languages
    into the log odds that the prediction is correct.
    """

    order: int
    models: ModelSet
    usual_bits: dict[str, float]
    max_excess: float = math.inf
    sharpness: float | None = None

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        *,
        order: int = 4,
        shard_size: int = 1_000_000,
        false_rejections: float = 0.01,
    ) -> LanguageIdentifier:
        """Train on the ``text`` and ``lang`` of all documents whose ``lang`` is not null.

        No n-grams are pruned; ``shard_size`` only controls how many a task loads at a time. A 10%
        holdout set is scored by models trained on the rest, to find the threshold that rejects a
        ``false_rejections`` fraction of texts in known languages. If the holdout set is too small,
        no threshold is applied. The same holdout set is used to calibrate the scores.
        """
        is_holdout = crc32(text_or_empty()) % _CALIBRATION_PARTS == 0
        labelled_df = documents.where(col("lang").isNotNull())
        labelled_df = labelled_df.select(
            "lang", "text", is_holdout.alias("calibrating")
        )
        with intermediate_scope(documents.sparkSession):
            fitted = cls(
                order,
                ModelSet.fit(_count_ngrams(labelled_df, order), order, shard_size),
                {},
            )
            prediction = fitted._prediction(TRIAL).alias("found")
            holdout_df = materialize(
                labelled_df.where("calibrating").select("lang", prediction)
            )
            fitted = replace(fitted, sharpness=_fit_platt_scale(holdout_df))
            return fitted._calibrated(holdout_df, 1 - false_rejections)

    def identify(self, documents: DataFrame) -> DataFrame:
        """Add ``lang_pred``, ``score``, ``cross_entropy`` (in bits) and ``rejected`` columns.

        ``lang_pred`` is the most likely trained language, with ties going to the first by name.
        ``score`` is its posterior probability, capped at the calibrated accuracy for that margin
        because the models treat characters as independent evidence and are overconfident.
        ``rejected`` flags text that is probably in none of the languages. Text that is null or has
        no letters is rejected as ``und`` with score 0, as is all text if no language was trained.
        """
        temp_col = make_unique_column_name(documents, "found")
        prediction = col(temp_col)
        is_rejected = coalesce(
            self._excess(prediction) > self.max_excess,
            prediction.cross_entropy.isNull(),
        )
        output_cols = {
            name: prediction[name] for name in ("lang_pred", "score", "cross_entropy")
        }
        if self.sharpness:
            accuracy = 1 / (1 + exp(-self.sharpness * _log_margin(prediction)))
            output_cols["score"] = least(prediction.score, accuracy)
        predictions_df = documents.withColumn(temp_col, self._prediction(FINAL))
        return predictions_df.withColumns(
            {**output_cols, "rejected": is_rejected}
        ).drop(temp_col)

    def _prediction(self, part: str) -> Column:
        order, models = self.order, self.models

        @arrow_udf(_PREDICTION_SCHEMA)
        def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            reader = ModelReader(models)
            for texts in batches:
                yield _predict(
                    texts, order, models.languages(part), partial(reader.bits, part)
                )

        return predict_language(col("text"))

    def _excess(self, prediction: Column) -> Column:
        """Return the cross-entropy above the language's baseline, standardized for text length."""
        map_entries = (lit(value) for pair in self.usual_bits.items() for value in pair)
        baseline = try_element_at(
            create_map(*map_entries).cast("map<string, double>"), prediction.lang_pred
        )
        return (prediction.cross_entropy - baseline) / _cross_entropy_scale(prediction)

    def _calibrated(self, holdout_df: DataFrame, coverage: float) -> LanguageIdentifier:
        """Return a copy with the baselines and rejection threshold fitted on the holdout set.

        The threshold is the lowest that accepts a similar new text with probability ``coverage``.
        """
        prediction = col("found")
        mean_bits = F.sum(prediction.cross_entropy * prediction["length"]) / F.sum(
            prediction["length"]
        )
        correct_by_lang = holdout_df.where(prediction.lang_pred == col("lang")).groupBy(
            "lang"
        )
        fitted = replace(
            self, usual_bits=dict(correct_by_lang.agg(mean_bits).collect())
        )

        excess_bin = ceil(fitted._excess(prediction) / _EXCESS_STEP).alias("step")
        histogram = sorted(
            holdout_df.select(excess_bin).dropna().groupBy("step").count().collect()
        )
        remaining = coverage * (sum(count for _, count in histogram) + 1)
        for bin_index, count in histogram:
            remaining -= count
            if remaining <= 0:
                return replace(fitted, max_excess=bin_index * _EXCESS_STEP)
        return fitted


def _cross_entropy_scale(prediction: Column) -> Column:
    """Estimate the spread in cross-entropy at a text's length, to make all lengths comparable."""
    return sqrt(1 / prediction["length"] + 1 / _VARIANCE_REFERENCE_LENGTH)


def _log_margin(prediction: Column) -> Column:
    return log1p(prediction.lead / _cross_entropy_scale(prediction))


def _fit_platt_scale(holdout_df: DataFrame) -> float | None:
    """Fit the Platt scale on the holdout predictions, or return None if there are none.

    Targets use add-one smoothing, so an error-free holdout set does not imply full confidence.
    """
    prediction = col("found")
    is_correct = col("found.lang_pred") == col("lang")
    margin_bin = F.round(_log_margin(prediction) / _LEAD_STEP)
    by_margin = holdout_df.where(prediction.cross_entropy.isNotNull()).groupBy(
        margin_bin
    )
    histogram = sorted(
        by_margin.agg(count_if(is_correct), count_if(~is_correct)).collect()
    )
    if not histogram:
        return None
    margin_bins, correct, incorrect = np.array(histogram).T
    smoothed_errors = correct / (correct.sum() + 2) + incorrect * (
        1 - 1 / (incorrect.sum() + 2)
    )
    log_odds = np.outer(_PLATT_SCALE_GRID, margin_bins * _LEAD_STEP)
    losses = (
        np.logaddexp(0, -log_odds) @ (correct + incorrect) + log_odds @ smoothed_errors
    )
    return float(_PLATT_SCALE_GRID[losses.argmin()])


def _predict(
    texts: pa.Array,
    order: int,
    languages: Sequence[str],
    score_ngrams: Callable[[np.ndarray], Iterator[np.ndarray]],
) -> pa.StructArray:
    """Predict each text's language. ``score_ngrams`` yields surprisals in bits per language."""
    bits = np.zeros((len(texts), max(1, len(languages))))
    lengths = np.ones(len(texts))
    has_prediction = np.zeros(len(texts), bool)
    for rows, chunk in iter_text_slices(texts) if languages else ():
        ngrams = NgramIndex.of(chunk, order)
        lengths[rows], has_prediction[rows] = (
            np.maximum(np.diff(ngrams.bounds), 1),
            ngrams.has_letter,
        )
        for lang_id, ngram_bits in enumerate(score_ngrams(ngrams.characters)):
            bits[rows, lang_id] = sum_segments(ngram_bits[ngrams.places], ngrams.bounds)
    best_lang_ids = bits.argmin(axis=1)
    best_bits = bits.min(axis=1)
    second_best_bits = np.sort(bits, axis=1)[:, :2].max(axis=1)
    labels = [*languages, UNDETERMINED]
    columns = {
        "lang_pred": pa.array(labels).take(
            np.where(has_prediction, best_lang_ids, len(labels) - 1)
        ),
        "score": pa.array(
            has_prediction / np.exp2(best_bits[:, None] - bits).sum(axis=1)
        ),
        "cross_entropy": pa.array(best_bits / lengths, mask=~has_prediction),
        "lead": pa.array((second_best_bits - best_bits) / lengths),
        "length": pa.array(lengths),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _count_ngrams(labelled_df: DataFrame, order: int) -> DataFrame:
    """Count each language's n-grams for both the final and the trial ``part``."""
    schema = "lang string, gram binary, count long, set_aside long"
    partial_counts_df = labelled_df.mapInArrow(
        partial(_count_ngrams_in_batches, order=order), schema
    )
    totals_df = partial_counts_df.groupBy("lang", "gram").agg(
        F.sum("count").alias(FINAL), F.sum(col("count") - col("set_aside")).alias(TRIAL)
    )
    counts_df = materialize(totals_df).unpivot(
        ["lang", "gram"], [FINAL, TRIAL], "part", "count"
    )
    return counts_df.where(col("count") > 0)


def _count_ngrams_in_batches(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages, lang_ids = distinct(batch["lang"])
        for lang_id, lang in enumerate(languages):
            lang_batch = batch.filter(lang_ids == lang_id)
            is_holdout = lang_batch["calibrating"].to_numpy(zero_copy_only=False)
            for rows, texts in iter_text_slices(lang_batch["text"]):
                ngrams = NgramIndex.of(texts, order)
                num_ngrams = len(ngrams.characters)
                holdout_ngram_ids = ngrams.places[
                    np.repeat(is_holdout[rows], np.diff(ngrams.bounds))
                ]
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, num_ngrams),
                        "gram": pack_ngrams(ngrams.characters),
                        "count": np.bincount(ngrams.places, minlength=num_ngrams),
                        "set_aside": np.bincount(
                            holdout_ngram_ids, minlength=num_ngrams
                        ),
                    }
                )

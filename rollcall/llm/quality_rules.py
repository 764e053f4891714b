"""Quality rules that are learned as a decision list and run as one ``CASE`` expression.

Sequential covering (Fuernkranz and Widmer, "Incremental Reduced Error Pruning", 1994) grows a
conjunction of thresholds on two thirds of the labelled examples, prunes it on the other third,
removes the covered examples and repeats. Statistics and predictions use built-in SQL functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    col,
    get,
    greatest,
    inline_outer,
    least,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from rollcall.llm.columns import WORD_PATTERN, bind, text_or_empty, words
from rollcall.llm.sampling import sample_labelled_documents

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8

TEXT_COUNT_COLUMNS = (
    *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
    *("n_lines", "n_distinct_words", "n_capitals", "n_punctuation"),
)

# Features available to rules, as (numerator column, optional denominator column).
STATISTICS = {
    "words": ("n_words", None),
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "punctuation_per_word": ("n_punctuation", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
}


def with_text_counts(documents: DataFrame) -> DataFrame:
    """Add the ``TEXT_COUNT_COLUMNS`` (all zero for empty text) and a ``base_failed`` flag.

    ``word_chars`` counts the code points in words, ``n_symbols`` the characters ``#*$%&|<>``,
    ``n_dup_lines`` the lines that contain a word and duplicate an earlier line, and
    ``n_repeat_words`` the words inside any 8-word window that occurs more than once.
    ``base_failed`` flags texts with under 20 words or over 30% repeated words, which are rejected
    regardless of the learned rules.
    """
    text = text_or_empty()
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def count_chars(char_class: str) -> Column:
        return F.length(text) - F.length(regexp_replace(text, f"{char_class}+", ""))

    def compute_counts(parsed: Column) -> Column:
        counts = {
            "n_words": size(parsed.hashes),
            "word_chars": parsed.word_chars,
            "n_symbols": count_chars("[#*$%&|<>]"),
            "n_dup_lines": size(parsed.lines) - size(array_distinct(parsed.lines)),
            "n_repeat_words": bind(
                _hash_word_windows(parsed.hashes), _count_words_in_repeats
            ),
            "n_lines": size(parsed.lines),
            "n_distinct_words": size(array_distinct(parsed.hashes)),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_punctuation": count_chars(r"\p{P}"),
        }
        return struct(
            *(counts[name].cast("long").alias(name) for name in TEXT_COUNT_COLUMNS)
        )

    def parse_text(tokens: Column) -> Column:
        return struct(
            transform(tokens, lambda word: xxhash64(word)).alias("hashes"),
            F.length(array_join(tokens, "")).alias("word_chars"),
            lines.alias("lines"),
        )

    # Use a generator so that downstream filters do not recompute the counts for each predicate.
    count_columns = inline_outer(
        array(bind(bind(words(text), parse_text), compute_counts))
    )
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    return (
        documents.drop(*TEXT_COUNT_COLUMNS)
        .select("*", count_columns)
        .withColumn("base_failed", (col("n_words") < MIN_WORDS) | too_repetitive)
    )


def _hash_word_windows(hashes: Column) -> Column:
    """Compute a 64-bit hash of each sliding word window by repeatedly doubling the width."""

    def double_width(window_hashes: Column, width: int) -> Column:
        count = greatest(size(window_hashes) - width, lit(0))
        left = F.slice(window_hashes, 1, count)
        right = F.slice(window_hashes, width + 1, count)
        return zip_with(left, right, lambda a, b: xxhash64(a, b))

    for power in range(REPEAT_WINDOW.bit_length() - 1):
        hashes = bind(
            hashes, lambda current, width=2**power: double_width(current, width)
        )
    return hashes


def _count_words_in_repeats(windows: Column) -> Column:
    """Count the words in duplicate windows, skipping the sort in the common case of none."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return (get(sorted_windows, i - 1).hash == window.hash) | (
                get(sorted_windows, i + 1).hash == window.hash
            )

        return sort_array(F.filter(sorted_windows, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(new_word_counts, lit(0), lambda acc, x: acc + x)

    indexed = transform(windows, lambda x, i: struct(x.alias("hash"), i.alias("start")))
    all_distinct = size(array_distinct(windows)) == size(windows)
    n_repeated = bind(
        bind(sort_array(indexed), find_duplicate_starts), count_covered_words
    )
    return when(all_distinct, 0).otherwise(n_repeated)


def statistic(name: str) -> Column:
    """Compute one of the ``STATISTICS`` from the columns added by ``with_text_counts``."""
    numerator, denominator = STATISTICS[name]
    return col(numerator) / (greatest(col(denominator), lit(1)) if denominator else 1)


@dataclass(frozen=True)
class Condition:
    """A threshold predicate on a statistic: ``>`` if ``above`` is true, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, value: np.ndarray | Column) -> np.ndarray | Column:
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Rules in the order learned. The first whose conditions all hold rejects a document."""

    rules: tuple[Rule, ...]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        *,
        max_examples: int = 10_000,
        max_bytes: int = 256 * 2**20,
        min_covered: int = 2,
        seed: int = 0,
    ) -> DecisionList:
        """Learn rules from ``labels`` (``doc_id``, and a ``label`` of 1 for good or 0 for bad).

        Only the statistics of a sample, bounded by ``max_examples`` and ``max_bytes``, are
        collected to the driver. Documents that fail the base rules are excluded from training.
        Unless both classes are present, no rules are learned and only the base rules apply.
        """
        sample = with_text_counts(
            sample_labelled_documents(documents, labels, max_examples, max_bytes, seed)
        )
        columns = ["doc_id", "label", *map(statistic, STATISTICS)]
        rows = sorted(sample.where(~col("base_failed")).select(*columns).collect())
        features = np.array([row[2:] for row in rows], float).reshape(
            len(rows), len(STATISTICS)
        )
        is_bad = np.array([row.label == 0 for row in rows], bool)
        return cls(
            learn_covering_rules(
                dict(zip(STATISTICS, features.T, strict=True)),
                is_bad,
                min_covered,
                seed,
            )
        )

    def reason(self) -> Column:
        """Return the first matching rule as text, or null. Needs ``with_text_counts`` columns."""
        case_expr = when(col("base_failed"), "too short or repetitive")
        for rule in self.rules:
            predicate = lit(True)
            for condition in rule:
                predicate &= condition.holds(statistic(condition.statistic))
            case_expr = case_expr.when(predicate, " and ".join(map(str, rule)))
        return case_expr

    def apply(self, documents: DataFrame) -> DataFrame:
        """Add the counts, ``rejected_by`` and ``kept`` to every row. An empty text is rejected."""
        classified = with_text_counts(documents).withColumn(
            "rejected_by", self.reason()
        )
        return classified.withColumn("kept", col("rejected_by").isNull())


FeatureTable = dict[str, np.ndarray]


def learn_covering_rules(
    features: FeatureTable, is_bad: np.ndarray, min_covered: int, seed: int
) -> tuple[Rule, ...]:
    """Learn rules for uncovered bad examples while precision on the pruning set exceeds 50%."""
    rng = np.random.default_rng(seed)
    rules: list[Rule] = []
    uncovered = np.arange(len(is_bad))
    while is_bad[uncovered].any():
        # Stratify the split so the growing and pruning sets both represent the minority class.
        shuffled = rng.permutation(uncovered)
        by_class = shuffled[np.argsort(~is_bad[shuffled], kind="stable")]
        pruning_set = by_class[2::3]
        unpruned_rule = _grow_rule(
            features, is_bad, np.setdiff1d(by_class, pruning_set)
        )
        rule = _prune_rule(unpruned_rule, features, is_bad, pruning_set)
        covered = _get_covered_examples(rule, features, uncovered)
        pruning_covered = _get_covered_examples(rule, features, pruning_set)
        has_low_precision = 2 * is_bad[pruning_covered].sum() <= len(pruning_covered)
        if not rule or has_low_precision or is_bad[covered].sum() < min_covered:
            break
        rules.append(rule)
        uncovered = np.setdiff1d(uncovered, covered)
    return tuple(rules)


def _get_covered_examples(
    rule: Sequence[Condition], features: FeatureTable, indices: np.ndarray
) -> np.ndarray:
    for condition in rule:
        indices = indices[condition.holds(features[condition.statistic][indices])]
    return indices


def _grow_rule(features: FeatureTable, is_bad: np.ndarray, indices: np.ndarray) -> Rule:
    """Add the condition with the most information gain until only bad examples are covered."""
    rule: list[Condition] = []
    while is_bad[indices].any() and not is_bad[indices].all():
        candidates = [
            candidate
            for name, values in features.items()
            for candidate in _find_best_splits(name, values[indices], is_bad[indices])
        ]
        gain, condition = max(
            candidates, key=lambda candidate: candidate[0], default=(0, None)
        )
        if gain <= 0:
            break
        rule.append(condition)
        indices = _get_covered_examples([condition], features, indices)
    return tuple(rule)


def _find_best_splits(
    name: str, values: np.ndarray, is_bad: np.ndarray
) -> list[tuple[float, Condition]]:
    """Find the best threshold in each direction by FOIL gain, midway between observed values."""
    order = np.argsort(values, kind="stable")
    values = values[order]
    cumulative_bad = np.cumsum(is_bad[order])
    split_indices = np.flatnonzero(values[1:] > values[:-1])
    if not len(split_indices):
        return []
    total_bad, total = cumulative_bad[-1], len(values)
    counts_by_direction = {
        False: (cumulative_bad[split_indices], split_indices + 1),
        True: (total_bad - cumulative_bad[split_indices], total - split_indices - 1),
    }
    candidates = []
    for above, (n_bad, n_covered) in counts_by_direction.items():
        gains = n_bad * np.log2(np.maximum(n_bad, 1) / n_covered * total / total_bad)
        best_split = split_indices[gains.argmax()]
        threshold = float(values[best_split] + values[best_split + 1]) / 2
        candidates.append((float(gains.max()), Condition(name, above, threshold)))
    return candidates


def _prune_rule(
    rule: Rule, features: FeatureTable, is_bad: np.ndarray, indices: np.ndarray
) -> Rule:
    """Return the shortest rule prefix with the best smoothed precision on held-out examples."""

    def compute_precision(prefix: Rule) -> float:
        covered = _get_covered_examples(prefix, features, indices)
        return (is_bad[covered].sum() + 1) / (len(covered) + 2)

    return max(
        (rule[:length] for length in range(1, len(rule) + 1)),
        key=compute_precision,
        default=(),
    )

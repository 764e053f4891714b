import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rollcall.llm.arrays import to_binary_array
from rollcall.llm.kneser_ney import ModelReader
from rollcall.llm.language_id import FINAL, NgramIndex, LanguageIdentifier
from rollcall.session import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_physical_plan

TRAINING_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (generate_prose(n, 10 + n % 60, lang), lang)
        for n in range(700)
        for lang in ("aa", "bb")
    ]
    rows += [(generate_prose(1, 50, "cc"), None), (None, "aa"), ("", "bb"), rows[0]]
    return LanguageIdentifier.fit(
        create_small_dataframe(spark, rows, TRAINING_SCHEMA).repartition(3)
    )


def identify_languages(spark, identifier, texts):
    documents = with_conflicting_columns(
        make_documents_df(spark, enumerate(texts)),
        ["score", "lang_pred", "found", "a.b"],
    )
    return sorted(identifier.identify(documents).collect(), key=lambda row: row.doc_id)


def reference_ngrams(text):
    padded = "   " + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return [padded[i : i + 4] for i in range(len(padded) - 3)]


def build_reference_model(texts, alphabet_size):
    """Build a dict-based interpolated Kneser-Ney model and return its n-gram probability function."""
    counts = {4: Counter(ngram for text in texts for ngram in reference_ngrams(text))}
    for order in (3, 2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])
    counts_of_counts = {
        order: Counter(ngram_counts.values()) for order, ngram_counts in counts.items()
    }

    def probability(ngram):
        if not ngram:
            return 1 / alphabet_size
        ngram_counts = counts[len(ngram)]
        histogram = counts_of_counts[len(ngram)]
        discount = (
            min(max(histogram[1] / (histogram[1] + 2 * histogram[2]), 0.1), 0.9)
            if histogram[1]
            else 0.5
        )
        context_counts = [
            count for other, count in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not context_counts:
            return probability(ngram[1:])
        backoff_mass = discount * len(context_counts) * probability(ngram[1:])
        return (max(ngram_counts[ngram] - discount, 0) + backoff_mass) / sum(
            context_counts
        )

    return probability


def test_predictions_match_reference_models_and_break_ties_alphabetically(spark):
    texts = {
        lang: [generate_prose(n, 15, lang) for n in range(12)] for lang in ("aa", "bb")
    }
    rows = [(text, lang) for lang in ("aa", "bb", "bb too") for text in texts[lang[:2]]]
    fitted = LanguageIdentifier.fit(
        create_small_dataframe(spark, rows, TRAINING_SCHEMA), shard_size=40
    )
    alphabet_size = len(set("".join(text for text, _ in rows))) + 1
    models = {
        lang: build_reference_model(lang_texts, alphabet_size)
        for lang, lang_texts in texts.items()
    }
    unseen = [
        generate_prose(99, 9, "aa"),
        generate_prose(99, 9, "bb").title(),
        "Quite other, 12 words!",
        "ka zw",
    ]
    for text, row in zip(
        unseen, identify_languages(spark, fitted, unseen), strict=True
    ):
        ngrams = reference_ngrams(text)
        bits, lang = min(
            (-sum(map(math.log2, map(m, ngrams))), lang) for lang, m in models.items()
        )
        assert (row.lang_pred, row.cross_entropy) == (
            lang,
            pytest.approx(bits / len(ngrams)),
        )
        assert row.found == "clash"


def test_conditional_probabilities_sum_to_one(identifier):
    alphabet = [
        *set(
            "".join(
                generate_prose(n, 60, lang) for n in range(9) for lang in ("aa", "bb")
            )
        ),
        "?",
    ]
    for context in (" ka", "kal", "zzk", "zzz"):
        ngrams = np.array([[*map(ord, context + char)] for char in alphabet], np.uint32)
        for bits in ModelReader(identifier.models).bits(FINAL, ngrams):
            assert np.exp2(-bits).sum() == pytest.approx(1)


def test_identifies_unseen_texts_with_few_false_rejections(spark, identifier):
    seeds = range(2_000, 2_100)
    cases = [
        (generate_prose(n, 3 + n % 50, lang), lang)
        for n in seeds
        for lang in ("aa", "bb")
    ]
    rows = identify_languages(spark, identifier, [text for text, _ in cases])
    assert [row.lang_pred for row in rows] == [lang for _, lang in cases]
    assert all(0.5 < row.score <= 1 for row in rows)
    assert sum(row.rejected for row in rows) <= 8


def test_scores_are_calibrated(spark):
    # Two labels share one language, so accuracy on them should be about 50%.
    def make_labelled_rows(seeds):
        labels = ["aa", "bb", "bb too"]
        return [
            (generate_prose(n, 400, labels[n % 3][:2]), labels[n % 3]) for n in seeds
        ]

    fitted = LanguageIdentifier.fit(
        create_small_dataframe(spark, make_labelled_rows(range(3_000)), TRAINING_SCHEMA)
    )
    texts, labels = zip(*make_labelled_rows(range(3_000, 3_600)))
    rows = list(zip(identify_languages(spark, fitted, texts), labels))
    ambiguous_results = [
        (row.score, row.lang_pred == label) for row, label in rows if label != "aa"
    ]
    mean_score, accuracy = np.mean(ambiguous_results, axis=0)
    assert mean_score == pytest.approx(accuracy, abs=0.08)
    assert all(0.9 < row.score < 1 for row, label in rows if label == "aa")


def test_score_decreases_as_another_language_is_mixed_in(spark, identifier):
    texts = [
        f"{generate_prose(7, 300)} {generate_prose(8, num_words, 'bb')}"
        for num_words in (0, 80, 160)
    ]
    monolingual, lightly_mixed, heavily_mixed = (
        row.score for row in identify_languages(spark, identifier, texts)
    )
    assert 1 > monolingual > lightly_mixed > heavily_mixed > 0.5


def test_rejects_unknown_language(spark, identifier):
    rows = identify_languages(
        spark,
        identifier,
        [generate_prose(5, 40, "cc"), "The quick brown fox jumps over it"],
    )
    assert all(row.rejected and row.lang_pred in ("aa", "bb") for row in rows)


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(
    spark, identifier
):
    mostly_bb = f"{generate_prose(1, 3_000)} {generate_prose(2, 9_000, 'bb')}"
    rows = identify_languages(spark, identifier, [*EDGE_CASE_TEXTS, mostly_bb])
    for text, row in zip(EDGE_CASE_TEXTS, rows):
        has_letter = any(character.isalpha() for character in text or "")
        assert (row.lang_pred != "und") == has_letter == (row.score > 0)
    assert rows[-1].lang_pred == "bb"


def test_shard_size_does_not_change_predictions(spark):
    rows = [
        (generate_prose(n, 10 + n % 20, lang), lang)
        for n in range(150)
        for lang in ("aa", "bb")
    ]
    training = create_small_dataframe(
        spark, [*rows, ("中文", "dd"), (None, "ee")], TRAINING_SCHEMA
    )
    baseline = LanguageIdentifier.fit(training, false_rejections=0.2)
    sharded = LanguageIdentifier.fit(training, false_rejections=0.2, shard_size=100)
    assert sharded.usual_bits == pytest.approx(baseline.usual_bits)
    assert sharded.max_excess == baseline.max_excess < np.inf
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            generate_prose(n, 30, lang)
            for n in (9, 9, 900)
            for lang in ("aa", "bb", "cc")
        ),
    ]
    actual, expected = (
        identify_languages(spark, model, texts) for model in (sharded, baseline)
    )
    assert actual[0].__fields__ == expected[0].__fields__
    assert to_multiset(actual) == to_multiset(expected)


def test_model_retains_all_of_over_a_million_ngrams(spark):
    code_points = np.random.default_rng(0).integers(0x4E00, 0x4E00 + 60, (110, 10_000))
    texts = ["".join(map(chr, text)) for text in code_points]
    ngrams = NgramIndex.of(to_binary_array(pa.array(texts)), 4).characters.astype(
        np.uint16
    )
    documents = create_small_dataframe(
        spark, [(text, "zh") for text in texts], TRAINING_SCHEMA
    )
    fitted = LanguageIdentifier.fit(documents)
    first_shard, num_shards = fitted.models.models[FINAL, "zh"]
    hashes = np.concatenate(
        [fitted.models.load_shard(first_shard + n)[0] for n in range(num_shards)]
    )
    assert len(ngrams) > 1_000_000 and num_shards > 1 and (np.diff(hashes) > 0).all()

    # Each of the four orders stores keys for its n-grams (end=4) and their contexts (end=3).
    positions = np.arange(4)
    keys = (
        ngrams * ((start <= positions) & (positions < end))
        for start in range(4)
        for end in (3, 4)
    )
    assert len(hashes) == sum(
        len(np.unique(key_array.view(np.int64))) for key_array in keys
    )
    assert "Exchange" not in get_physical_plan(fitted.identify(documents))


def test_empty_model_predicts_undetermined(spark):
    empty_model = LanguageIdentifier.fit(
        create_small_dataframe(spark, [], TRAINING_SCHEMA)
    )
    (row,) = identify_languages(spark, empty_model, ["text"])
    assert (row.lang_pred, row.rejected) == ("und", True)

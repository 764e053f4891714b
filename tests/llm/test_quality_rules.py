import random
from collections import Counter

import numpy as np

from rollcall.llm.quality_rules import (
    TEXT_COUNT_COLUMNS,
    Condition,
    DecisionList,
    _grow_rule,
    learn_covering_rules,
    with_text_counts,
)
from rollcall.session import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    make_documents_df,
    generate_low_quality_text,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_physical_plan

LABELS_SCHEMA = "doc_id long, label int"


def reference_text_metrics(text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_text_counts_match_reference(spark):
    rng = random.Random(0)
    fragments = [
        "a b c d ",
        "e ",
        "<#>|\n",
        "\n",
        " \n",
        "x y\n",
        "x y \n",
        "é😀\t",
        "a b c d e f g h ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(150)]
    ngram = "1 2 3 4 5 6 7 8"
    texts += [
        *EDGE_CASE_TEXTS,
        "z " * 8,
        "z " * 9,
        f"{ngram} 9 {ngram} 9 0 {generate_prose(1, 41)}",
    ]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, enumerate(texts)), ["n_words", "base_failed"]
    )
    result_df = with_text_counts(documents_df).select(
        "doc_id", *TEXT_COUNT_COLUMNS[:5], "base_failed"
    )
    assert to_multiset(result_df) == to_multiset(
        (n, *reference_text_metrics(text)) for n, text in enumerate(texts)
    )


def test_sequential_covering_learns_conjunction_and_prunes_noise():
    rng = np.random.default_rng(0)
    features = {name: rng.random(3_000) for name in ("x", "y", "noise")}
    true_labels = (features["x"] > 0.7) & (features["y"] <= 0.4) | (features["y"] > 0.9)
    rules = learn_covering_rules(
        features, true_labels ^ (rng.random(3_000) < 0.02), min_covered=5, seed=0
    )
    rejected = np.any(
        [np.all([c.holds(features[c.statistic]) for c in r], 0) for r in rules], 0
    )
    assert np.mean(rejected == true_labels) > 0.98
    assert len(rules) <= 5 and max(map(len, rules)) >= 2


def test_learned_rules_reject_unseen_low_quality_text_without_python_udfs(spark):
    rows = [
        (n, generate_low_quality_text(n) if n % 4 == 0 else generate_prose(n))
        for n in range(500)
    ]
    labels_df = create_small_dataframe(
        spark, [(n, int(n % 4 != 0)) for n in range(300)], LABELS_SCHEMA
    )
    documents_df = make_documents_df(spark, [*rows, rows[1], (None, None)])
    classified_df = DecisionList.fit(documents_df, labels_df).apply(
        with_conflicting_columns(documents_df, ["kept"])
    )
    expected = [(n, n % 4 != 0) for n in range(500)] + [(1, True), (None, False)]
    assert to_multiset(classified_df.select("doc_id", "kept")) == to_multiset(expected)
    assert "Python" not in get_physical_plan(classified_df)


def test_rejected_by_reports_first_matching_rule(spark):
    many_words = Condition("words", True, 50)
    mostly_uppercase = Condition("capital_share", True, 0.5)
    model = DecisionList(((many_words, mostly_uppercase), (many_words,)))
    texts = [
        generate_prose(1).upper(),
        generate_prose(1),
        generate_prose(1, 30),
        "short",
    ]
    classified_df = model.apply(make_documents_df(spark, enumerate(texts)))
    assert dict(classified_df.select("doc_id", "rejected_by").collect()) == {
        0: "words > 50 and capital_share > 0.5",
        1: "words > 50",
        2: None,
        3: "too short or repetitive",
    }


def test_fit_on_empty_input_learns_no_rules(spark):
    model = DecisionList.fit(
        make_documents_df(spark, []), create_small_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert model.rules == ()
    assert model.apply(make_documents_df(spark, [])).collect() == []


def test_grow_rule_maximizes_gain_at_each_split():
    rng = np.random.default_rng(0)
    features = {name: rng.integers(0, 12, 200).astype(float) for name in "abc"}
    is_bad = (features["a"] > 7) & (features["b"] < 5) | (rng.random(200) < 0.1)

    def foil_gain(mask_before, mask_after):
        bad_count = is_bad[mask_after].sum()
        return bad_count and bad_count * (
            np.log2(is_bad[mask_after].mean()) - np.log2(is_bad[mask_before].mean())
        )

    covered, rule = np.full(200, True), _grow_rule(features, is_bad, np.arange(200))
    splits = [
        mask
        for v in features.values()
        for threshold in range(12)
        for mask in (v > threshold, v <= threshold)
    ]
    for condition in rule:
        next_covered = covered & condition.holds(features[condition.statistic])
        assert np.isclose(
            foil_gain(covered, next_covered),
            max(foil_gain(covered, covered & mask) for mask in splits),
        )
        covered = next_covered
    assert len(rule) > 1 and is_bad[covered].all()

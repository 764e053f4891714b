import itertools
import random
import string

import pytest

from rollcall.llm.jaccard_join import (
    _SimilarityJoin,
    deduplicate_by_group,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    replace_words,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import to_multiset

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text):
    words = WORD_PATTERN.findall((text or "").translate(LOWER))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force(rows, percent=80):
    shingle_sets = {
        doc_id: shingles(text) for doc_id, text in rows if doc_id is not None
    }
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b in itertools.combinations(shingle_sets, 2):
        if shingle_sets[a] and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= percent * len(shingle_sets[a] | shingle_sets[b]):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return [
        (i, len(shingle_sets[i]), min(components[i])) for i, _ in rows if i is not None
    ]


def make_near_duplicate_corpus(seed):
    """Generate edited copies near the similarity threshold and overlapping texts, with random IDs."""
    rng = random.Random(seed)
    shared_passage = generate_prose(999, 70)
    texts = [
        f"{shared_passage} {generate_prose(n, rng.randint(3, 20))}" for n in range(25)
    ]
    for cluster in range(4):
        variants = [generate_prose(100 + cluster, 90)]
        for n in range(45):
            positions = rng.sample(range(90), rng.randint(0, 3))
            variants.append(
                replace_words(rng.choice(variants), positions, f"f{cluster}n{n % 30}")
            )
        texts += variants
    texts += [
        "Short ONE",
        "short one",
        "short  one\n",
        "short",
        "É",
        "é",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    ids = rng.sample(range(-500, 5_000), len(texts))
    return list(zip(ids, texts, strict=True))


@pytest.mark.parametrize("seed, percent", [(1, 80), (2, 60)])
def test_groups_match_brute_force(spark, skewed_spark, seed, percent):
    rows = make_near_duplicate_corpus(seed)
    rows += [rows[30], (None, rows[31][1])]
    documents = make_documents_df(skewed_spark if seed == 1 else spark, rows)
    documents = with_conflicting_columns(
        documents, ["size", "digest", "bucket", "component_id"]
    )
    groups = find_near_duplicate_groups(
        documents, percent=percent, fragments=3, bucket_bytes=9_000
    )
    assert to_multiset(groups) == to_multiset(brute_force(rows, percent))


def test_threshold_is_inclusive_and_deduplication_keeps_one_per_group(spark):
    words = [f"w{n}" for n in range(15)]
    other_words = [f"v{n}" for n in range(15)]
    rows = [
        (5, " ".join(words[:14])),
        (3, " ".join(words[:12])),
        (3, " ".join(words[:12])),
        (7, " ".join(other_words[:15])),
        (8, " ".join(other_words[:12])),
        (9, ""),
        (10, ""),
    ]
    documents = make_documents_df(spark, rows)
    groups = find_near_duplicate_groups(documents)
    matched = {(5, 10, 3), (3, 8, 3)}
    singletons = {(7, 11, 7), (8, 8, 8), (9, 0, 9), (10, 0, 10)}
    assert set(to_multiset(groups)) == matched | singletons
    deduplicated = deduplicate_by_group(documents, groups)
    assert sorted(row.doc_id for row in deduplicated.collect()) == [3, 7, 8, 9, 10]


def test_shared_paragraphs_yield_few_candidate_pairs_and_no_missed_matches(
    spark, monkeypatch
):
    rng = random.Random(0)
    paragraphs = [generate_prose(n, 40) for n in range(40)]
    texts = [" ".join(rng.sample(paragraphs, 5)) for _ in range(1_000)]
    long_text = generate_prose(50, 150_000)
    texts += [
        replace_words(texts[0], [7, 90], "x"),
        long_text,
        replace_words(long_text, range(0, 150_000, 60), "y"),
    ]
    pair_counts = []
    original_links = _SimilarityJoin._links

    def links_spy(join, pairs):
        pair_counts.append(pairs.count())
        return original_links(join, pairs)

    monkeypatch.setattr(_SimilarityJoin, "_links", links_spy)
    rows = list(enumerate(texts))
    groups = sorted(
        find_near_duplicate_groups(make_documents_df(spark, rows)).collect()
    )
    assert to_multiset(groups[:-2]) == to_multiset(brute_force(rows[:-2]))
    assert groups[-1].component_id == groups[-2].doc_id
    assert sum(pair_counts) < 10 * len(texts) and sum(pair_counts[1:]) < 100


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []

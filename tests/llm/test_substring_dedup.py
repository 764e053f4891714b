import itertools
import random

import numpy as np
import pytest

from rollcall.llm import substring_dedup
from rollcall.llm.substring_dedup import deduplicate_substrings
from rollcall.llm.suffix_sort import build_suffix_array, compute_suffix_ranks
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_words,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)


def brute_force(rows, window_size):
    """Return each document's id, size in bytes, removed spans and remaining bytes."""
    seen, results_by_id = set(), {}
    for doc_id, text in sorted({(i, text or "") for i, text in rows if i is not None}):
        data = text.encode()
        windows = [
            data[offset : offset + window_size]
            for offset in range(len(data) - window_size + 1)
        ]
        is_duplicate = np.zeros(len(data), bool)
        for offset, window in enumerate(windows):
            is_duplicate[offset : offset + window_size] |= window in seen
        seen.update(windows)
        boundaries = np.flatnonzero(
            np.diff(is_duplicate, prepend=False, append=False)
        ).tolist()
        remaining = bytes(itertools.compress(data, ~is_duplicate))
        results_by_id[doc_id] = (
            len(data),
            list(zip(boundaries[::2], boundaries[1::2], strict=True)),
            remaining,
        )
    return sorted((i, *results_by_id[i]) for i, _ in rows if i is not None)


def results(deduplicated_df):
    rows = deduplicated_df.collect()
    return sorted(
        (r.doc_id, r.n_bytes, list(map(tuple, r.spans)), bytes(r.kept)) for r in rows
    )


def make_repetitive_corpus():
    rng = random.Random(3)
    passages = [generate_prose(n, rng.randint(4, 30), "bb") for n in range(6)]
    phrase = "a phrase that very many texts have in common"
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ab" * 900,
        "ba" * 40,
        "x" * 49,
        "x" * 50,
        "x" * 50,
        "x" * 51,
    ]
    for n in range(150):
        parts = [
            generate_prose(50 + n, 9),
            phrase,
            generate_prose(n % 40, 2),
            *rng.sample(passages, n % 3),
        ]
        texts.append(" ".join(parts))
    texts += [
        replace_words(generate_prose(7, 200), [n * 9], f"e{n}") for n in range(20)
    ]
    texts += [
        f"{generate_prose(8, 30)} and again {generate_prose(8, 30)}",
        generate_prose(9, 30_000),
        generate_prose(9, 25_000),
    ]
    return list(zip(rng.sample(range(-99, 9_999), len(texts)), texts, strict=True))


@pytest.mark.parametrize("length", [50, 11])
def test_deduplication_matches_brute_force(spark, length):
    rows = make_repetitive_corpus()
    rows += [rows[40], (None, rows[41][1])]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, rows), ["bucket", "start", "spans", "kept"]
    )
    deduplicated_df = deduplicate_substrings(documents_df, length, bucket_bytes=2**15)
    assert results(deduplicated_df) == brute_force(rows, length)


def test_hot_anchors_are_detected_and_do_not_affect_results(spark, monkeypatch):
    phrase = "forty-five bytes that all of these texts hold"
    rows = [
        (n, f"{generate_prose(n % 150, 3)}{phrase}{generate_prose(500 + n, 3)}")
        for n in range(300)
    ]
    original_hot_anchors = substring_dedup._hot_anchors
    recorded_anchors = []

    def spy_hot_anchors(*args):
        recorded_anchors.append(original_hot_anchors(*args))
        return recorded_anchors[-1]

    monkeypatch.setattr(substring_dedup, "_hot_anchors", spy_hot_anchors)
    assert results(
        deduplicate_substrings(make_documents_df(spark, rows))
    ) == brute_force(rows, 50)
    assert len(recorded_anchors[0]) > 0


def test_handles_empty_input_and_null_or_empty_text(spark):
    assert deduplicate_substrings(make_documents_df(spark, [])).collect() == []
    deduplicated_df = deduplicate_substrings(
        make_documents_df(spark, [(1, None), (2, "")])
    )
    assert results(deduplicated_df) == [(1, 0, [], b""), (2, 0, [], b"")]


@pytest.mark.parametrize("depth", [8, 21, 50])
@pytest.mark.parametrize("alphabet", [b"ab", b"\x00\xff", bytes(range(256))])
def test_suffix_ranks_and_array_match_naive_sort(depth, alphabet):
    rng = random.Random(depth)
    blocks = [bytes(rng.choices(alphabet, k=rng.randint(1, 45))) for _ in range(12)]
    text = b"".join(rng.choices(blocks, k=400)) + alphabet[:1] * 300
    keys = [
        text[offset : offset + depth].ljust(depth, b"\0") for offset in range(len(text))
    ]
    order = sorted(range(len(text)), key=keys.__getitem__)
    first_rank = {
        keys[offset]: rank for rank, offset in reversed(list(enumerate(order)))
    }
    data = np.frombuffer(text, np.uint8)
    starts = np.arange(len(text))
    assert compute_suffix_ranks(data, starts, depth).tolist() == [
        first_rank[key] for key in keys
    ]
    assert build_suffix_array(data, starts, depth).tolist() == order

import math
import random

import pytest

from rollcall.llm.top_k import quantize, top_k
from rollcall.session import create_small_dataframe
from tests.llm.corpus import with_conflicting_columns
from tests.support import to_multiset

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def brute_force(vectors, query_ids, k):
    quantized = {i: [math.floor(256 * x) for x in vector] for i, vector in vectors}
    for query_id in query_ids:
        candidates = {i: vector for i, vector in quantized.items() if i != query_id}
        scores = {
            i: sum(map(math.prod, zip(quantized[query_id], v)))
            for i, v in candidates.items()
        }
        top_ids = sorted(scores, key=lambda i: (-scores[i], i))[:k]
        yield from ((query_id, rank, i, scores[i]) for rank, i in enumerate(top_ids, 1))


def test_blockwise_top_k_matches_brute_force(spark):
    rng = random.Random(0)

    def random_component(dimension):
        is_nonzero = rng.random() < (0.9 if dimension < 3 else 0.1)
        return rng.choice([-1.5, -0.001953125, 0.25, 0.5]) * is_nonzero

    vectors = [
        (i, [random_component(d) for d in range(rng.randint(0, 12))])
        for i in range(-20, 200)
    ]
    invalid_embeddings = [None, [1.0, None], [math.nan], [math.inf, 0.0], [-math.inf]]
    rows = [
        *vectors,
        vectors[3],
        vectors[30],
        *zip(range(300, 350, 10), invalid_embeddings),
        (None, [9.0]),
    ]
    sparse_df = quantize(
        with_conflicting_columns(
            create_small_dataframe(spark, rows, EMBEDDINGS_SCHEMA),
            ["terms", "row", "score"],
        )
    )
    result_df = top_k(
        sparse_df.where("vec_id % 10 = 0"),
        sparse_df,
        5,
        query_block=8,
        candidate_block=50,
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force(vectors, range(-20, 200, 10), 5)
    )


def test_handles_fewer_than_k_candidates_and_empty_input(spark):
    sparse_df = quantize(
        create_small_dataframe(spark, [(0, [1.0]), (1, [-1.0])], EMBEDDINGS_SCHEMA)
    )
    assert to_multiset(top_k(sparse_df, sparse_df, 5)) == to_multiset(
        [(0, 1, 1, -65_536), (1, 1, 0, -65_536)]
    )
    assert top_k(sparse_df, sparse_df.limit(0), 5).collect() == []
    assert top_k(sparse_df.limit(0), sparse_df.limit(0), 5).collect() == []


def test_large_norm_vectors_are_supported_unless_score_overflows_int64(spark):
    large_value = 2.0**100
    vectors = [
        (0, [1.0, 1.0]),
        (1, [2.0**24, 0.0]),
        (2, [0.0, -0.5]),
        (3, [0.0, 2.0**25]),
    ]
    vectors += [
        (4, [0.0, 0.0, large_value, large_value]),
        (5, [0.5, 0.0, large_value, -large_value]),
        (6, []),
    ]
    sparse_df = quantize(create_small_dataframe(spark, vectors, EMBEDDINGS_SCHEMA))
    assert to_multiset(top_k(sparse_df, sparse_df, 3)) == to_multiset(
        brute_force(vectors, range(7), 3)
    )
    sparse_df = quantize(
        create_small_dataframe(spark, [(0, [1.0]), (1, [1e30])], EMBEDDINGS_SCHEMA)
    )
    with pytest.raises(Exception, match="exceeds 64 bits"):
        top_k(sparse_df, sparse_df, 3).collect()

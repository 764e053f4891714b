import itertools
import random
from collections import Counter, defaultdict

import pytest

from rollcall.llm.sharding import (
    HistogramBin,
    KeyHistogram,
    assign_shards,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import to_multiset


def optimal_max_shard_size(sizes, num_shards):
    """Minimize the largest shard size over all contiguous splits, using dynamic programming."""
    prefix_sums = [0, *itertools.accumulate(sizes)]
    best = prefix_sums
    for _ in range(num_shards - 1):
        best = [
            min(max(best[i], end - prefix_sums[i]) for i in range(j + 1))
            for j, end in enumerate(prefix_sums)
        ]
    return best[-1]


@pytest.mark.parametrize("seed", range(40))
def test_boundaries_minimize_max_shard_size(seed):
    rng = random.Random(seed)
    sizes = [rng.choice([1, 2, 9, 40]) for _ in range(rng.randint(1, 25))]
    num_shards = rng.randint(1, 9)
    histogram = KeyHistogram(
        [HistogramBin(key, key, size, 0) for key, size in enumerate(sizes)]
    )
    boundaries = [0, *histogram.cuts(num_shards), histogram.total]
    assert set(boundaries) <= set(histogram.edges) and boundaries == sorted(boundaries)
    assert max(
        b - a for a, b in itertools.pairwise(boundaries)
    ) == optimal_max_shard_size(sizes, num_shards)


@pytest.mark.parametrize("copies", [3, 400])
def test_shards_are_optimal_contiguous_and_gapless(spark, monkeypatch, copies):
    monkeypatch.setattr("rollcall.llm.sharding._HISTOGRAM_BITS", 4)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(n % 500, 1 + n % 50) for n in range(600)),
        *[generate_prose(0)] * copies,
    ]
    rows = [*enumerate(texts), (20, texts[20]), (None, "no id")]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, rows), ["size", "shard", "slot", "before"]
    )
    assignments = assign_shards(documents_df, 8).collect()
    assert to_multiset(row[:2] for row in assignments) == to_multiset(
        (n, len((t or "").encode()) + 1) for n, t in rows
    )

    group_sizes = Counter()
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in assignments:
        group_sizes[row.group_key, row.shard] += row.size
        shard_sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    assert len(group_sizes) == len({text or "" for _, text in rows})
    assert [shard for _, shard in sorted(group_sizes)] == sorted(
        shard for _, shard in group_sizes
    )
    assert max(shard_sizes.values()) == optimal_max_shard_size(
        [group_sizes[g] for g in sorted(group_sizes)], 8
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert to_multiset(assign_shards(documents_df.repartition(2), 8)) == to_multiset(
        assignments
    )


def test_written_shards_match_assignments(spark, tmp_path):
    documents_df = make_documents_df(
        spark, [(n, generate_prose(n % 30)) for n in range(40)]
    )
    write_shards(
        with_conflicting_columns(documents_df, ["group_key", "a.b"]),
        3,
        f"{tmp_path}/shards",
    )
    written_df = spark.read.parquet(f"{tmp_path}/shards").select(
        "doc_id", "shard", "group_key"
    )
    assert to_multiset(written_df) == to_multiset(
        assign_shards(documents_df, 3).selectExpr("doc_id", "shard", "'clash'")
    )


def test_handles_empty_input_and_fewer_groups_than_shards(spark):
    assert assign_shards(make_documents_df(spark, []), 8).collect() == []
    assignments = assign_shards(
        make_documents_df(spark, [(1, "a"), (2, "b")]), 8
    ).collect()
    assert len({row.shard for row in assignments}) == 2

import itertools
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col

from rollcall.llm.mixing import (
    DocumentPool,
    sort_sources,
    min_cost_flow,
    repeat,
    with_capped_target,
)
from rollcall.llm.queries import compute_mix_targets, source_mix
from rollcall.session import create_small_dataframe
from tests.llm.corpus import WORD_PATTERN, with_conflicting_columns, write_tables
from tests.support import to_multiset

DOCUMENTS_SCHEMA = "doc_id long, text string, sources array<string>"


def capped_targets(sizes, weights, total, max_epochs):
    """Allocate the total by weight using exact fractions, most constrained source first."""
    positive_weights = {s: Fraction(weights[s]) for s in sizes if weights.get(s, 0) > 0}
    remaining = Fraction(total)
    remaining_weight = sum(positive_weights.values())
    targets = dict.fromkeys(sizes, 0.0)
    for source in sorted(
        positive_weights, key=lambda s: sizes[s] / positive_weights[s]
    ):
        target = min(
            remaining * positive_weights[source] / remaining_weight,
            max_epochs * sizes[source],
        )
        targets[source] = float(target)
        remaining = remaining - target
        remaining_weight = remaining_weight - positive_weights[source]
    return targets


def test_excess_from_capped_sources_is_redistributed_by_weight(spark):
    sizes = {"a": 10, "b": 25, "c": 500, None: 500, "d": 9}
    weights = {"a": 5, "b": 2, "c": 1, None: 3}
    rows = [(source, size, weights.get(source)) for source, size in sizes.items()]
    sources = create_small_dataframe(
        spark, rows, "source string, source_size long, weight int"
    )
    targets = dict(
        with_capped_target(sources, 270, 2).select("source", "target").collect()
    )
    assert targets == {"a": 20, "b": 50, "c": 50, None: 150, "d": 0}
    assert targets == capped_targets(sizes, weights, 270, 2)


@pytest.mark.parametrize("seed", range(25))
def test_min_cost_flow_matches_brute_force_optimum(seed):
    rng = random.Random(seed)
    sizes = {("a",): 8, ("a", "b"): 8, ("b", "c"): 8, ("c",): 8}
    quotas = {source: rng.randint(0, 26) for source in "abc"}

    def objective(word_counts):
        """Rank by most words, then lowest cost; a pattern's marginal cost grows linearly."""
        return sum(word_counts), -sum(n * (n + 1) for n in word_counts)

    def score_allocation(ab_to_a, ab_to_b, bc_to_b, bc_to_c):
        remaining = (
            quotas["a"] - ab_to_a,
            quotas["b"] - ab_to_b - bc_to_b,
            quotas["c"] - bc_to_c,
        )
        word_counts = [
            min(16, remaining[0]),
            ab_to_a + ab_to_b,
            bc_to_b + bc_to_c,
            min(16, remaining[2]),
        ]
        return (
            objective(word_counts)
            if min(remaining) >= 0 and max(word_counts) <= 16
            else (0, 0)
        )

    flows = min_cost_flow(sizes, quotas, 2)
    allocated = sum(map(Counter, flows.values()), Counter())
    assert all(allocated[source] <= quota for source, quota in quotas.items())
    optimum = max(
        itertools.starmap(score_allocation, itertools.product(range(17), repeat=4))
    )
    assert objective([sum(flow.values()) for flow in flows.values()]) == optimum


def test_overlapping_sources_meet_their_targets_with_whole_documents(spark):
    patterns = [
        ["web"],
        ["web", "news"],
        ["news", "web", "web"],
        ["news"],
        [None],
        [],
        None,
    ]
    rows = [(n, "w " * (n % 11), patterns[n % 7]) for n in range(700)] + [
        (700, None, ["web"])
    ]
    documents = with_conflicting_columns(
        create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA),
        ["size", "pattern", "copies"],
    )
    pool = DocumentPool.of(documents, col("sources"))
    targets = {"web": 400, "news": 2_500, None: 700}
    selection = pool.select(targets, max_epochs=2, seed=1)

    selected = selection.collect()
    allocated = Counter()
    for row in selected:
        assert row.copies <= (2 if row.size and row.pattern else 0)
        assert set(row.credited) <= set(row.pattern)
        for source in row.credited:
            allocated[source] += row.size
    assert all(
        abs(allocated[source] - target) <= 15 for source, target in targets.items()
    )

    copies = {row.doc_id: row.copies for row in selected if row.copies}
    mixed = repeat(documents.union(documents), selection)
    assert mixed.columns == documents.columns
    assert Counter(row.doc_id for row in mixed.collect()) == copies
    repartitioned_pool = DocumentPool.of(documents.repartition(5), col("sources"))
    columns = ["doc_id", "copies"]
    assert to_multiset(
        repartitioned_pool.select(targets, 2, seed=1).select(columns)
    ) == to_multiset(selection.select(columns))
    assert to_multiset(
        repartitioned_pool.select(targets, 2, seed=2).select(columns)
    ) != to_multiset(selection.select(columns))


def test_source_mix_meets_reference_targets_and_solves_one_flow_per_source(
    spark, tmp_path, monkeypatch
):
    sources = ["é", "b", None, "a", "b", "b", "Z"]
    solver_calls = spark.sparkContext.accumulator(0)
    texts = [None, "", "x" * 10**6, *("w\t" * (n % 23) for n in range(700))]
    rows = [(n, text, None, sources[n % 7], None) for n, text in enumerate(texts)]

    def min_cost_flow_spy(*args, solve=min_cost_flow):
        solver_calls.add(TaskContext.get() is not None)
        return solve(*args)

    monkeypatch.setattr("rollcall.llm.mixing.min_cost_flow", min_cost_flow_spy)
    mix = sorted(source_mix(spark, write_tables(spark, tmp_path, rows, [])).collect())
    assert solver_calls.value == len(set(sources))

    sizes, allocated = Counter(), Counter()
    for row, (_, text, _, source, _) in zip(mix, rows, strict=True):
        assert (
            row.size == len(WORD_PATTERN.findall(text or ""))
            and row.taken <= 2 * row.size
        )
        sizes[source] += row.size
        allocated[source] += row.taken
    weights = dict(zip(["Z", "a", "b", "é", None], itertools.cycle((5, 2, 1))))
    targets = capped_targets(sizes, weights, 1.5 * sizes.total(), 2)
    for row, source in zip(mix, sources):
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert abs(allocated[source] - targets[source]) <= 12


def test_empty_pool_selects_no_documents(spark):
    empty_pool = DocumentPool.of(
        create_small_dataframe(spark, [], DOCUMENTS_SCHEMA), col("sources")
    )
    assert empty_pool.select({}, 2).collect() == []
    assert empty_pool.select(compute_mix_targets(empty_pool), 2).collect() == []


def test_mixing_supports_high_cardinality_sources(spark):
    sources = [None, *(f"site{n}" for n in range(1, 200_010))]
    sizes = {source: 1 + n % 7 for n, source in enumerate(sources)}
    rows = [(n, "w " * sizes[source], [source]) for n, source in enumerate(sources)]
    pool = DocumentPool.of(
        create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA), col("sources")
    )
    weights = dict(zip(sort_sources(sources), itertools.cycle((5, 2, 1))))
    expected = capped_targets(sizes, weights, 1.5 * sum(sizes.values()), 2)
    targets = compute_mix_targets(pool)
    assert dict(targets.select("source", "target").collect()) == expected

    def expected_copies(source):
        return sum(
            (2 * epoch + 1) * sizes[source] < 2 * round(expected[source])
            for epoch in (0, 1)
        )

    selected = pool.select(targets, 2).select("doc_id", "copies")
    assert dict(selected.collect()) == {
        n: expected_copies(source) for n, source in enumerate(sources)
    }

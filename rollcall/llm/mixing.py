"""Mix overlapping sources to target weights using min-cost flow.

A document may belong to several sources, and each copy of it counts towards one of them.
Word counts are aggregated by membership pattern. Words then flow from the patterns to the quotas
of their sources, at a cost that increases with a pattern's usage, so that repetition is spread
as evenly as the overlaps allow. A seeded ordering converts each pattern's flow into copies.

No words flow between sources that are not linked by a chain of patterns, so the network splits
into connected components, which may be single sources. Executors solve each one independently.
A task holds only one word count per pattern in a component, and never the documents themselves.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    coalesce,
    col,
    count_if,
    explode,
    isnull,
    least,
    lit,
    rint,
    sequence,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from rollcall.functions.names import get_exact_columns, make_unique_column_name
from rollcall.llm.columns import text_or_empty, words
from rollcall.llm.sampling import with_preceding_weight
from rollcall.operators.graphs import connected_components, to_undirected
from rollcall.operators.skew import HotKeys, salted_join
from rollcall.operators.timelines import Timelines
from rollcall.session import materialize, create_small_dataframe

Source = str | None
Pattern = tuple[Source, ...]
Flows = dict[Pattern, dict[Source, int]]

_COST_STEPS_PER_EPOCH = 8
_PLAN_SCHEMA = pa.schema(
    {
        "pattern": pa.list_(pa.string()),
        "pattern_size": pa.int64(),
        "served": pa.list_(pa.string()),
        "until": pa.list_(pa.int64()),
    }
)
_PLAN_ROWS_PER_BATCH = 10_000


def sort_sources(sources: Iterable[Source]) -> list[Source]:
    """Sort sources by code point, with nulls last."""
    return sorted(sources, key=lambda source: (source is None, source or ""))


def with_source_index(sources_df: DataFrame) -> DataFrame:
    """Add ``place``, the zero-based index of each ``source`` in ``sort_sources`` order."""
    keyed_df = sources_df.withColumns({"_all": lit(0), "_last": isnull("source")})
    indexed = Timelines.of(keyed_df, "_all", ["_last", "source"]).total_before(
        "place", lit(1)
    )
    return indexed.rows().drop("_all", "_last")


def with_capped_target(
    sources_df: DataFrame, total: float, max_epochs: int
) -> DataFrame:
    """Add each source's ``target``: its share of ``total`` by ``weight``, or 0 without a weight.

    Targets are capped at ``max_epochs`` times ``source_size``. Each iteration finds the sources
    that hit their cap and redistributes the remainder, until no further sources are capped.
    """
    sources_df = materialize(sources_df, lasting=True)
    weight = col("weight").cast("double")
    cap = col("source_size") * max_epochs
    is_capped = lit(False)
    share = lit(0.0)
    prev_num_capped = -1
    while True:
        num_capped, capped_total, uncapped_weight = (
            sources_df.where(weight > 0)
            .agg(
                count_if(is_capped),
                F.sum(when(is_capped, cap)),
                F.sum(when(~is_capped, weight)),
            )
            .first()
        )
        if num_capped <= prev_num_capped or not uncapped_weight:
            break
        prev_num_capped = num_capped
        share = (total - (capped_total or 0)) * weight / uncapped_weight
        is_capped = cap <= share
    return sources_df.withColumn(
        "target", when(weight > 0, least(share, cap)).otherwise(0.0)
    )


def min_cost_flow(
    sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_epochs: int
) -> Flows:
    """Compute the min-cost maximum flow of words from each pattern to each of its sources.

    A pattern's supply is a set of parallel arcs of increasing cost, each with a capacity of an
    eighth of its size. No other arc has a cost, so the cheapest augmenting path always starts with
    the cheapest supply arc that can still reach a quota. Processing the arcs in order is therefore
    equivalent to the successive shortest paths algorithm.
    """
    network = _ResidualNetwork(quotas)
    active_patterns = sorted(sizes, key=lambda pattern: (len(pattern), repr(pattern)))
    for step in range(max_epochs * _COST_STEPS_PER_EPOCH):

        def get_capacity(pattern: Pattern, step: int = step) -> int:
            low, high = (
                sizes[pattern] * s // _COST_STEPS_PER_EPOCH for s in (step, step + 1)
            )
            return high - low

        # Drop patterns that cannot saturate this arc: they never regain an augmenting path.
        active_patterns = [
            pattern
            for pattern in active_patterns
            if network.send(pattern, get_capacity(pattern))
        ]
    flows: Flows = defaultdict(dict)
    for source in sort_sources(network.given):
        for pattern, amount in network.given[source].items():
            flows[pattern][source] = amount
    return dict(flows)


class _ResidualNetwork:
    """The residual network between patterns and sources."""

    def __init__(self, quotas: Mapping[Source, int]):
        self.lacking = defaultdict(int, quotas)
        self.given: dict[Source, dict[Pattern, int]] = defaultdict(dict)

    def send(self, pattern: Pattern, supply: int) -> bool:
        """Push as much of ``supply`` as possible, and return whether all of it was routed."""
        while supply and (path := self._path(pattern)):
            reverse_arcs = [
                (supplier, source) for (supplier, _), (_, source) in zip(path[1:], path)
            ]
            end = path[-1][1]
            amount = min(
                supply, self.lacking[end], *(self.given[s][p] for p, s in reverse_arcs)
            )
            for sign, arcs in ((1, path), (-1, reverse_arcs)):
                for supplier, source in arcs:
                    self.given[source][supplier] = (
                        self.given[source].get(supplier, 0) + sign * amount
                    )
                    if not self.given[source][supplier]:
                        del self.given[source][supplier]
            self.lacking[end] -= amount
            supply -= amount
        return not supply

    def _path(self, start: Pattern) -> list[tuple[Pattern, Source]]:
        """Find the shortest augmenting path to a source with unmet quota, using BFS.

        Each pattern on the path replaces flow that the next pattern sends to the same source.
        Return an empty list if there is no such path.
        """
        visited: set[Source] = set()
        queue = deque([(start, [])])
        while queue:
            pattern, prefix = queue.popleft()
            for source in pattern:
                if source in visited:
                    continue
                visited.add(source)
                path = [*prefix, (pattern, source)]
                if self.lacking[source] > 0:
                    return path
                queue.extend((supplier, path) for supplier in self.given[source])
        return []


@dataclass(frozen=True)
class DocumentPool:
    """The documents to mix (``doc_id``, ``size``, ``pattern``) and the word count per pattern."""

    rows: DataFrame
    patterns: DataFrame

    @classmethod
    def of(cls, documents: DataFrame, sources: Column) -> DocumentPool:
        """Count the words in each document, and aggregate the counts by ``sources`` array.

        A null element is treated as a regular source; a null or empty array means no source.
        """
        source_names = coalesce(
            sources.cast("array<string>"), array().cast("array<string>")
        )
        pattern = array_sort(array_distinct(source_names)).alias("pattern")
        word_count = F.size(words(text_or_empty())).cast("long").alias("size")
        pool_df = materialize(
            documents.select("doc_id", word_count, pattern), lasting=True
        )
        patterns_df = pool_df.groupBy("pattern").agg(
            F.sum("size").alias("pattern_size")
        )
        return cls(pool_df, materialize(patterns_df, lasting=True))

    @property
    def size(self) -> int:
        return self.patterns.agg(F.sum("pattern_size")).first()[0] or 0

    @property
    def source_sizes(self) -> DataFrame:
        """Word count (``source_size``) per ``source``. Documents count for all their sources."""
        exploded_df = self.patterns.select(
            explode("pattern").alias("source"), "pattern_size"
        )
        return exploded_df.groupBy("source").agg(
            F.sum("pattern_size").alias("source_size")
        )

    def beside_rows(self, df: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
        """Join pool rows to a lookup table with one row per ``pattern``, salting hot keys."""
        return salted_join(
            df, lookup_df, "pattern", how, HotKeys.of(self.rows, "pattern")
        )

    def select(
        self,
        targets: Mapping[Source, float] | DataFrame,
        max_epochs: int,
        seed: int = 0,
    ) -> DataFrame:
        """Add each row's number of ``copies``, and the source that each copy is ``credited`` to.

        ``targets`` maps sources to word counts, or is a DataFrame of ``source`` and ``target``.

        A pattern's documents are concatenated in seeded order, once per epoch, and its flows cover
        consecutive word ranges. Each copy is assigned to the flow containing its midpoint. Copy
        counts within a pattern thus differ by at most one, and a single-pattern source is within
        half a document of its target. Targets made infeasible by overlaps are met as closely as
        possible. Documents without words or sources get no copies. The mix is deterministic for
        a given seed.
        """
        if not isinstance(targets, DataFrame):
            target_rows = [
                (source, float(target)) for source, target in targets.items()
            ]
            targets = create_small_dataframe(
                self.rows.sparkSession, target_rows, "source string, target double"
            )
        plan_df = materialize(self._plan(targets, max_epochs), lasting=True)
        offsets_df = with_preceding_weight(
            self.rows, "pattern", col("size"), seed, ["size"]
        )

        def get_flow_index(epoch: Column) -> Column:
            doubled_midpoint = 2 * (epoch * col("pattern_size") + col("before")) + col(
                "size"
            )
            return F.size(
                F.filter("until", lambda end_offset: 2 * end_offset <= doubled_midpoint)
            )

        flow_indices = transform(
            sequence(lit(0), lit(max(0, max_epochs - 1))), get_flow_index
        )
        valid_indices = F.filter(
            flow_indices, lambda i: (i < F.size("served")) & (col("size") > 0)
        )
        credited = transform(valid_indices, lambda i: col("served")[i]).alias(
            "credited"
        )
        selection_df = self.beside_rows(offsets_df, plan_df, "left").select(
            *self.rows.columns, credited
        )
        return selection_df.withColumn("copies", F.size("credited"))

    def _plan(self, targets: DataFrame, max_epochs: int) -> DataFrame:
        """Compute each pattern's flows as sources (``served``) and end word offsets (``until``)."""
        # Use a single-element array as the join key so that the null source also matches.
        source_key = array(col("source").cast("string")).alias("pattern")
        quotas = targets.select(source_key, rint("target").cast("long").alias("quota"))
        nodes_df = self.patterns.unionByName(quotas, allowMissingColumns=True)
        nodes_df = nodes_df.withColumn("node", F.slice("pattern", 1, 1))

        multi_source_df = nodes_df.where(F.size("pattern") > 1)
        overlaps_df = multi_source_df.select("node", explode("pattern").alias("source"))
        components_df = connected_components(
            materialize(to_undirected(overlaps_df.select("node", source_key)))
        )
        labelled_df = salted_join(
            nodes_df, components_df, "node", hot=HotKeys.of(multi_source_df, "node")
        )
        grouped_df = labelled_df.withColumn(
            "component", coalesce("component", "node")
        ).drop("node")
        grouped_df = grouped_df.repartition("component").sortWithinPartitions(
            "component"
        )
        return grouped_df.mapInArrow(
            partial(_solve_components, max_epochs=max_epochs),
            from_arrow_schema(_PLAN_SCHEMA),
        )


def _solve_components(
    batches: Iterator[pa.RecordBatch], max_epochs: int
) -> Iterator[pa.RecordBatch]:
    """Solve min-cost flow for one component at a time, given its pattern sizes and quotas."""

    def solve_component(component: list[dict]) -> Iterator[dict]:
        sizes = {
            tuple(row["pattern"]): n for row in component if (n := row["pattern_size"])
        }
        quotas = {row["pattern"][0]: n for row in component if (n := row["quota"])}
        for pattern, flows in min_cost_flow(sizes, quotas, max_epochs).items():
            values = (
                pattern,
                sizes[pattern],
                list(flows),
                list(accumulate(flows.values())),
            )
            yield dict(zip(_PLAN_SCHEMA.names, values, strict=True))

    components = groupby(
        (row for b in batches for row in b.to_pylist()), itemgetter("component")
    )
    plan_rows = (
        flow for _, component in components for flow in solve_component(list(component))
    )
    while batch_rows := list(islice(plan_rows, _PLAN_ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, _PLAN_SCHEMA)


def repeat(documents: DataFrame, selection_df: DataFrame) -> DataFrame:
    """Build the mix by replicating each document according to its ``copies`` in ``selection_df``.

    Documents are deduplicated by ``doc_id``, keeping an arbitrary row and summing their copies.
    Rows with a null ``doc_id`` are dropped.
    """
    temp_col = make_unique_column_name(documents, "copies")
    copies_df = selection_df.groupBy("doc_id").agg(
        F.sum("copies").cast("int").alias(temp_col)
    )
    joined_df = documents.dropDuplicates(["doc_id"]).join(
        copies_df.where(col(temp_col) > 0), "doc_id"
    )
    replicated_df = joined_df.withColumn(temp_col, explode(sequence(lit(1), temp_col)))
    return replicated_df.select(*get_exact_columns(documents))

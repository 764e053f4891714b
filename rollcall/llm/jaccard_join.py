"""Near-duplicate detection using an exact, vertically partitioned Jaccard join on word shingles.

The globally ordered shingle hashes are partitioned into fragments, and each set is split into one
segment per fragment. A pair's overlap is counted per fragment and then summed (Rong et al.,
"Fast and Scalable Distributed Set Similarity Joins for Big Data Analytics", 2017).

Only pairs that pass the prefix and positional filters are verified, and these filters have no false
negatives. Finding the connected components does not require every matching pair either:

1. Identical texts are deduplicated into one set.
2. Sets that share a prefix shingle are compared with a single leader among them. This connects a
   near-duplicate group with roughly one comparison per member.
3. All remaining candidate pairs that are not yet connected are compared in a block join.

Only the last step can scale superlinearly, when many texts consist of the same passages. There,
pairs are pruned inside the block join if their fragment sizes differ too much to match. The check
takes only a few instructions, and only pairs that come close to the threshold are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sha2,
    shiftright,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)

from rollcall.functions.names import get_exact_columns
from rollcall.llm.columns import text_or_empty
from rollcall.llm.shingles import PARITY_WORDS, profile_sets
from rollcall.operators.graphs import connected_components, to_undirected
from rollcall.operators.skew import HotKeys, salted_join
from rollcall.session import intermediate_scope, materialize

_BLOCK_ROWS = 256


def find_near_duplicate_groups(
    documents: DataFrame,
    *,
    width: int = 5,
    percent: int = 80,
    fragments: int = 8,
    bucket_bytes: int = 2**23,
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``n_shingles`` and ``component_id`` per document.

    Each document is represented by its set of ``width``-word shingles, with A-Z lowercased; a
    shorter text is a single shingle. Two documents match if their Jaccard similarity is at least
    ``percent`` percent, and ``component_id`` is the minimum id in the connected component of
    matches. A text without words matches nothing, not even identical texts. Rows with a null id are
    dropped, and duplicate rows each get the same result. Shingles are compared by 64-bit hash.
    ``fragments`` and ``bucket_bytes`` only affect performance.
    """
    if not 0 < percent <= 100:
        raise ValueError("The similarity must be above 0 and at most 100 percent")
    spark = documents.sparkSession
    texts = documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    texts = texts.where(col("doc_id").isNotNull())
    digest = unhex(sha2("text", 256)).alias("digest")

    with intermediate_scope(spark):
        unique_texts = texts.groupBy("text").agg(F.min("doc_id").alias("set_id"))
        unique_texts = materialize(unique_texts.select("set_id", digest, "text"))
        profiles = materialize(
            profile_sets(unique_texts, width, percent, fragments, bucket_bytes)
        )
        components = _SimilarityJoin(profiles, percent, fragments).components()
        sets = materialize(
            components.select("digest", "size", "component"), lasting=True
        )

    doc_digests = materialize(texts.select("doc_id", digest), lasting=True)
    component = when(col("size") > 0, col("component")).otherwise(col("doc_id"))
    return salted_join(doc_digests, sets, "digest", "inner").select(
        "doc_id", col("size").alias("n_shingles"), component.alias("component_id")
    )


def deduplicate_by_group(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep one row per group: the document with the minimum id, with all its columns."""
    canonical_ids = groups.where(col("doc_id") == col("component_id")).select("doc_id")
    deduplicated = documents.join(canonical_ids, "doc_id", "left_semi").dropDuplicates(
        ["doc_id"]
    )
    return deduplicated.select(*get_exact_columns(documents))


@dataclass(frozen=True)
class _SimilarityJoin:
    """Set similarity self-join over the output of ``profile_sets``."""

    profiles: DataFrame
    percent: int
    fragments: int

    def components(self) -> DataFrame:
        """Return each set's ``digest``, ``size`` and connected ``component``."""
        entries = self._prefix_entries(self.profiles)
        hot_keys = HotKeys.of(entries, "shingle")
        leader_pairs = materialize(self._pairs_with_leaders(entries, hot_keys))
        sets = self.profiles.withColumn("component", col("set_id"))
        sets = _merge_components(
            sets, self._links(leader_pairs).select("a", "b"), HotKeys()
        )

        entries = self._prefix_entries(sets, "component", "unshared", "parities")
        remaining_pairs = self._pairs_across_components(entries, hot_keys)
        remaining_pairs = materialize(
            remaining_pairs.join(leader_pairs, ["a", "b"], "left_anti")
        )
        if remaining_pairs.isEmpty():
            return sets
        edges = self._links(remaining_pairs).select("component_a", "component_b")
        return _merge_components(sets, edges, HotKeys.of(sets, "component"))

    def _suffices(self, overlap: Column, size_a: Column, size_b: Column) -> Column:
        """Check whether the overlap meets the Jaccard threshold, using integer arithmetic."""
        return (100 + self.percent) * overlap >= self.percent * (size_a + size_b)

    def _prefix_entries(self, sets: DataFrame, *extra_cols: str) -> DataFrame:
        """Explode each set's prefix into one row per ``shingle``.

        ``room`` is an upper bound on the overlap with another set when this is their rarest shared
        shingle. The smaller set of a matching pair always has a bound high enough for ``can_lead``.
        """
        entries = sets.select("*", posexplode("prefix").alias("place", "shingle"))
        max_overlap = col("size") - col("unshared") - col("place")
        can_lead = self._suffices(max_overlap, col("size"), col("size"))
        derived_cols = max_overlap.alias("room"), can_lead.alias("can_lead")
        return entries.select("shingle", "set_id", "size", *extra_cols, *derived_cols)

    def _candidates(self, joined: DataFrame, *extra_cols: str) -> DataFrame:
        """Return the distinct ``leader``/``other`` pairs that pass the positional filter."""
        leader, other = col("leader"), col("other")
        can_match = self._suffices(
            least(leader.room, other.room), leader["size"], other["size"]
        )
        first = when(leader.set_id < other.set_id, leader).otherwise(other)
        second = when(leader.set_id < other.set_id, other).otherwise(leader)
        pairs = joined.where(can_match & (leader.set_id != other.set_id)).select(
            first.set_id.alias("a"),
            second.set_id.alias("b"),
            *(first[name].alias(f"{name}_a") for name in extra_cols),
            *(second[name].alias(f"{name}_b") for name in extra_cols),
        )
        return pairs.distinct()

    def _pairs_with_leaders(self, entries: DataFrame, hot_keys: HotKeys) -> DataFrame:
        """Generate candidate pairs between each shingle's leader and its other sets.

        The leader is the set with the fewest rarer shingles, so others were likely copied from it.
        """
        rank = struct(
            (col("size") - col("room")).alias("rarer"), "set_id", "size", "room"
        )
        leaders = (
            entries.where("can_lead")
            .groupBy("shingle")
            .agg(F.min(rank).alias("leader"))
        )
        probes = entries.select("shingle", rank.alias("other"))
        return self._candidates(
            salted_join(probes, leaders, "shingle", "inner", hot_keys), "size"
        )

    def _pairs_across_components(
        self, entries: DataFrame, hot_keys: HotKeys
    ) -> DataFrame:
        """Generate all candidate pairs whose sets are in different components.

        For each shingle, sets *inside* its largest component are never joined to each other, which
        avoids generating pairs within a near-duplicate group. Leaders inside and outside that
        component are split into blocks, and the sets to compare them with are replicated to each.
        """
        component_counts = entries.groupBy("shingle", "component").agg(
            count("*").alias("holders"), count_if("can_lead").alias("leaders")
        )
        largest = F.max(struct("holders", "component", "leaders"))
        shared_shingles = component_counts.groupBy("shingle").agg(
            count("*").alias("components"),
            largest.component.alias("largest"),
            largest.leaders.alias("leaders_inside"),
            (F.sum("leaders") - largest.leaders).alias("leaders_outside"),
        )
        shared_shingles = shared_shingles.where(
            "components > 1 AND leaders_inside + leaders_outside > 0"
        )
        postings = materialize(
            salted_join(entries, shared_shingles, "shingle", "inner", hot_keys)
        )

        set_info = struct("set_id", "size", "room", "component", "unshared", "parities")
        is_in_largest = col("component") == col("largest")
        leaders_on_side = expr("if(side, leaders_inside, leaders_outside)")
        num_blocks = ceil(leaders_on_side / _BLOCK_ROWS)
        leaders = postings.where("can_lead").withColumn("side", is_in_largest)
        leaders = leaders.select(
            "shingle",
            "side",
            pmod(xxhash64("set_id"), num_blocks).alias("block"),
            set_info.alias("leader"),
        )
        sides = when(is_in_largest, lit([False])).otherwise(lit([False, True]))
        probes = postings.withColumn("side", explode(sides)).where(num_blocks > 0)
        probes = probes.select(
            "shingle",
            "side",
            explode(sequence(lit(0), num_blocks - 1)).alias("block"),
            set_info.alias("other"),
        )
        joined = leaders.join(probes, ["shingle", "side", "block"])
        cross_component = joined.where("leader.component != other.component")
        filtered = cross_component.where(
            self._fragments_agree(col("leader"), col("other"))
        )
        return self._candidates(filtered, "size", "component")

    def _fragments_agree(self, a: Column, b: Column) -> Column:
        """Check whether two sets can still match, given a lower bound on their symmetric difference.

        The bound counts unshared shingles, plus one for each fragment whose parities differ.
        """
        parity_diffs = (
            a.parities[n].bitwiseXOR(b.parities[n]) for n in range(PARITY_WORDS)
        )
        min_difference = a.unshared + b.unshared + sum(map(bit_count, parity_diffs))
        max_overlap = shiftright(a["size"] + b["size"] - min_difference, 1)
        return self._suffices(max_overlap, a["size"], b["size"])

    def _links(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs whose summed per-fragment overlaps meet the similarity threshold."""
        segments = self.profiles.where(size("prefix") > 0)
        segments = segments.select(
            "set_id", posexplode("segments").alias("fragment", "segment")
        )
        segments = segments.where(size("segment") > 0)
        fragment_id = explode(sequence(lit(0), lit(self.fragments - 1)))
        exploded = pairs.withColumn("fragment", fragment_id)
        join_keys = {side: [side, "fragment"] for side in "ab"}
        hot_keys_by_side = HotKeys.of_each(exploded, *join_keys.values())
        for (side, key), hot_keys in zip(
            join_keys.items(), hot_keys_by_side, strict=True
        ):
            exploded = salted_join(
                exploded, segments.toDF(*key, f"segment_{side}"), key, "inner", hot_keys
            )
        partial_overlap = size(array_intersect("segment_a", "segment_b"))
        overlaps = exploded.groupBy(*pairs.columns).agg(
            F.sum(partial_overlap).alias("overlap")
        )
        return overlaps.where(
            self._suffices(col("overlap"), col("size_a"), col("size_b"))
        )


def _merge_components(
    sets: DataFrame, edges: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Relabel each set's ``component`` with the minimum id reachable through ``edges``."""
    labels = connected_components(materialize(to_undirected(edges))).toDF(
        "component", "least"
    )
    relabelled = salted_join(sets, materialize(labels), "component", hot=hot_keys)
    return relabelled.withColumn("component", coalesce("least", "component")).drop(
        "least"
    )

"""Repair conversations so that user and assistant turns alternate after an optional system turn.

Spark classifies each turn's fault and encodes each conversation as a signature with one character
per turn. Distinct signatures are reversed, range-partitioned and sorted so that common suffixes are
adjacent, which lets a suffix-sharing automaton solve each suffix once for all conversations. Only a
suffix that spans a partition boundary is solved in both partitions. The edit scripts are then
joined back and applied per turn. A conversation's texts are never collected into a single row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    floor,
    isnull,
    length,
    lit,
    lower,
    posexplode,
    rtrim,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    unhex,
    upper,
    when,
)

from rollcall.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    to_list_array,
)
from rollcall.llm.columns import text_or_empty
from rollcall.llm.repair_automaton import (
    DELETE,
    INSERT,
    INSERTED,
    KEEP,
    OTHER_ROLE,
    REROLE,
    UNUSABLE,
    RepairAutomaton,
)
from rollcall.operators.skew import HotKeys, salted_join
from rollcall.operators.timelines import Timelines
from rollcall.session import intermediate_scope, materialize

FAULTS = ("blank", "duplicate", "truncated")
REPAIR_COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")

_WHITE_SPACE = " \t\n\v\f\r"
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_TURNS_PER_PIECE = 4096
_EDIT_SCRIPT_SCHEMA = "backwards string, cost long, audit string, sources array<int>"


@dataclass(frozen=True)
class ConversationRepair:
    """Repairs a DataFrame of turns with ``conv_id``, integer ``turn``, ``role`` and ``text``.

    Each turn gets the first fault that applies: *blank* if it is all whitespace, *duplicate* if an
    earlier turn has the same role and text, *truncated* if it does not end in one of ``.!?``. Blank
    and duplicate turns are always deleted. Keeping a turn costs 0, changing its role or inserting
    an empty turn costs 2, and deleting a turn costs 3. Retaining a truncated turn costs 1 extra.
    Roles are identified by their first letter.

    Turns are ordered by number (nulls first), then by role and text. A null role or text is treated
    as empty, and turns with a null ``conv_id`` form one conversation. Repeated rows count as
    duplicates. Empty input produces no rows, and other columns are ignored.
    """

    _turns: DataFrame
    _judged: DataFrame
    _scripts: DataFrame

    @classmethod
    def of(cls, turns: DataFrame) -> ConversationRepair:
        role = coalesce(col("role"), lit(""))
        text = text_or_empty()
        turns = turns.select(
            # Wrap the id in a struct to make the join key null-safe.
            struct("conv_id").alias("conversation"),
            col("turn").cast("long"),
            role.alias("role"),
            text.alias("text"),
            unhex(sha2(concat_ws(":", length(role), role, text), 256)).alias("content"),
        )
        with intermediate_scope(turns.sparkSession):
            classified = materialize(_classify_turns(turns), lasting=True)
            summaries = materialize(_summarise_conversations(classified))
            signatures = (
                summaries.select("backwards").distinct().repartitionByRange("backwards")
            )
            solutions = signatures.sortWithinPartitions("backwards").mapInArrow(
                _compute_edit_scripts, _EDIT_SCRIPT_SCHEMA
            )
            scripts = materialize(
                salted_join(summaries, solutions, "backwards", "inner"), lasting=True
            )
        return cls(turns, classified, scripts)

    def report(self) -> DataFrame:
        """Return one row per ``conv_id`` with the ``REPAIR_COUNT_COLUMNS`` and ``audit``.

        ``gaps`` counts missing turn numbers between the first and last turn, and ``illegal`` counts
        invalid role transitions between adjacent turns. ``audit`` is the minimum-cost edit script,
        with one letter per Keep, Rerole, Delete or Insert. Ties go to the first in ASCII order.
        """
        return self._scripts.select(
            "conversation.conv_id", *REPAIR_COUNT_COLUMNS, "audit"
        )

    def turns(self) -> DataFrame:
        """Return the repaired ``conv_id``, zero-based ``turn``, ``role`` and ``text``."""
        steps = self._steps()
        expected_role = _expected_role()
        is_inserted = col("position") == INSERTED
        texts = self._turns.drop("turn").dropDuplicates(["conversation", "content"])
        content_hashes = self._judged.select("conversation", "position", "content")
        retained = steps.where(~is_inserted).join(
            content_hashes, ["conversation", "position"]
        )
        retained = retained.join(texts, ["conversation", "content"])
        role = when(
            _role_initial(col("role")) == _role_initial(expected_role), col("role")
        ).otherwise(expected_role)
        return retained.select(
            "conversation.conv_id", "turn", role.alias("role"), "text"
        ).union(
            steps.where(is_inserted).select(
                "conversation.conv_id", "turn", expected_role, lit("")
            )
        )

    def edits(self) -> DataFrame:
        """Return the audit as one row per edit, for reviewing a repair. No text is read.

        Each row has ``conv_id``, the original ``old_turn`` number, ``fault``, ``edit`` and the
        repaired ``turn`` number. Columns that do not apply to a deleted or inserted turn are null.
        """
        steps = self._steps()
        is_inserted = col("position") == INSERTED
        classified = self._judged.withColumnRenamed("turn", "old_turn")
        joined = classified.join(
            steps.where(~is_inserted), ["conversation", "position"], "left"
        )
        edit = (
            when(is_inserted, INSERT)
            .when(isnull("turn"), DELETE)
            .when(lower("symbol") == _role_initial(_expected_role()), KEEP)
            .otherwise(REROLE)
        )
        all_turns = joined.unionByName(
            steps.where(is_inserted), allowMissingColumns=True
        )
        return all_turns.select(
            "conversation.conv_id", "old_turn", "fault", edit.alias("edit"), "turn"
        )

    def _steps(self) -> DataFrame:
        """Return each repaired ``turn`` with its source ``position`` and conversation ``length``."""
        return self._scripts.select(
            "conversation",
            size("sources").alias("length"),
            posexplode("sources").alias("turn", "position"),
        )


def compute_transcript_digests(turns: DataFrame) -> DataFrame:
    """Return each ``conv_id`` with the ``sha256`` of its ``role:text`` lines.

    Turns must be numbered from 0. Lines are hashed incrementally, so a conversation does not need
    to fit in task memory.
    """
    is_first = col("turn") == 0
    line = concat(when(is_first, "").otherwise("\n"), "role", lit(":"), "text")
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn")
    lines = ordered.select("conv_id", is_first.alias("is_first"), line.alias("line"))
    return lines.mapInArrow(
        _hash_transcripts, f"conv_id {dict(turns.dtypes)['conv_id']}, sha256 string"
    )


def _role_initial(role: Column) -> Column:
    return substring(role, 1, 1)


def _expected_role() -> Column:
    """Derive the role from turn parity, since a repaired conversation ends with the assistant."""
    return (
        when((col("length") - col("turn")) % 2 == 0, "user")
        .when(col("turn") > 0, "assistant")
        .otherwise("system")
    )


def _classify_turns(turns: DataFrame) -> DataFrame:
    """Compute each turn's ``position``, ``fault`` and ``symbol``, and drop its text."""
    dedup_key = ["conversation", "content"]
    hot_conversations, hot_contents = HotKeys.of_each(turns, "conversation", dedup_key)
    last_character = substring(rtrim("text", lit(_WHITE_SPACE)), -1, 1)
    indexed_turns = (
        Timelines.of(turns, "conversation", ["turn", "role", "text"], hot_conversations)
        .total_before("position", lit(1))
        .previous("before", struct("turn", "role"))
        .rows()
        .withColumn("last_character", last_character)
        .drop("text")
    )
    indexed_turns = Timelines.of(indexed_turns, dedup_key, ["position"], hot_contents)
    fault = (
        when(col("last_character") == "", "blank")
        .when(col("times_seen") > 0, "duplicate")
        .when(~col("last_character").isin(*".!?"), "truncated")
    )
    initial = _role_initial(col("role"))
    prev = col("before")
    turn = col("turn")
    role_code = when(initial.isin(*"sua"), initial).otherwise(OTHER_ROLE)
    symbol = when(fault.isNull(), role_code).when(
        fault == "truncated", upper(role_code)
    )
    return (
        indexed_turns.total_before("times_seen", lit(1))
        .rows()
        .select(
            *("conversation", "position", "turn", "content"),
            fault.alias("fault"),
            symbol.otherwise(UNUSABLE).alias("symbol"),
            (
                ~concat(_role_initial(prev.role), initial).isin(
                    *_VALID_ROLE_TRANSITIONS
                )
            ).alias("is_illegal"),
            (turn.isNotNull() & ~turn.eqNullSafe(prev.turn)).alias("is_new_number"),
        )
    )


def _summarise_conversations(classified: DataFrame) -> DataFrame:
    """Aggregate counts and the reversed signature (``backwards``) by chunk, then by conversation."""

    def concat_symbols_desc(order_col: str) -> Column:
        sorted_desc = sort_array(collect_list(struct(order_col, "symbol")), asc=False)
        return array_join(sorted_desc.symbol, "")

    count_conditions = {
        **{fault: col("fault") == fault for fault in FAULTS},
        "illegal": col("is_illegal"),
        "numbers": col("is_new_number"),
    }
    chunk_id = floor(col("position") / _TURNS_PER_PIECE).alias("piece")
    chunk_summaries = classified.groupBy("conversation", chunk_id).agg(
        *(
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ),
        F.min("turn").alias("first"),
        F.max("turn").alias("last"),
        concat_symbols_desc("position").alias("symbol"),
    )
    gaps = F.max("last") - F.min("first") + 1 - F.sum("numbers")
    return chunk_summaries.groupBy("conversation").agg(
        coalesce(gaps, lit(0)).alias("gaps"),
        *(F.sum(name).alias(name) for name in (*FAULTS, "illegal")),
        concat_symbols_desc("piece").alias("backwards"),
    )


def _compute_edit_scripts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    automaton = RepairAutomaton()
    for batch in batches:
        costs, audits, sources = zip(
            *map(automaton.script, batch["backwards"].to_pylist())
        )
        sources = to_list_array(
            np.concatenate(sources),
            lengths_to_offsets([len(positions) for positions in sources]),
        )
        columns = {"backwards": batch["backwards"], "cost": costs, "audit": audits}
        yield pa.record_batch({**columns, "sources": sources})


def _hash_transcripts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each conversation, carrying the last hash state over in case it spans batches."""
    ids, hashers = [], []

    def build_digest_batch(ids: pa.Array, hashers: list) -> pa.RecordBatch:
        digests = pa.array([hasher.hexdigest() for hasher in hashers], pa.string())
        return pa.record_batch({"conv_id": ids, "sha256": digests})

    for batch in batches:
        data, offsets = flatten_bytes(to_binary_array(batch["line"]))
        start_indices = np.flatnonzero(batch["is_first"])
        continuation, *new_transcripts = np.split(data, offsets[start_indices])
        if hashers:
            hashers[-1].update(continuation)
        hashers += map(hashlib.sha256, new_transcripts)
        all_ids = pa.concat_arrays([*ids, batch["conv_id"].take(start_indices)])
        yield build_digest_batch(all_ids[:-1], hashers[:-1])
        ids, hashers = [all_ids[-1:]], hashers[-1:]
    if hashers:
        yield build_digest_batch(ids[0], hashers)

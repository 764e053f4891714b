"""Tests for conversation repair. All chat turns are synthetic."""

import itertools
import random
import re
from collections import defaultdict

import pytest

from rollcall.llm.conversation_repair import ConversationRepair
from rollcall.llm.queries import build_repair_report
from rollcall.llm.repair_automaton import RepairAutomaton
from rollcall.session import create_small_dataframe
from tests.llm import plain_repair
from tests.llm.corpus import with_conflicting_columns
from tests.support import to_multiset, settings

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = ["user", "assistant"] * 4 + [
    "system",
    "system",
    "tool",
    "User",
    "admin",
    "",
    None,
]
TEXTS = [None, "", " \n", "Hi.", "Hi.", "Why? \t", "cut off", "Ja! ", "a:b!", "😀"]


def enumerate_repairs(signature, initials=""):
    """Yield (cost, audit) for every valid repair with at most two consecutive insertions."""
    for inserted in ("", "u", "a", "ua", "au"):
        prefix = initials + inserted
        insert_cost = 2 * len(inserted)
        audit = "I" * len(inserted)
        if not re.fullmatch("s?(ua)*u?", prefix):
            continue
        if not signature:
            if re.fullmatch("(s?(ua)+)?", prefix):
                yield insert_cost, audit
            continue
        symbol, transitions = signature[0], [(3, "D", "")]
        if symbol != "x":
            penalty = symbol.isupper()
            transitions += [
                (penalty, "K", symbol.lower()),
                (penalty + 2, "R", "u"),
                (penalty + 2, "R", "a"),
            ]
        for edit_cost, edit, emitted in transitions:
            for suffix_cost, suffix_audit in enumerate_repairs(
                signature[1:], prefix + emitted
            ):
                yield insert_cost + edit_cost + suffix_cost, audit + edit + suffix_audit


def test_edit_scripts_are_optimal_and_each_suffix_is_solved_once():
    signatures = [
        "".join(s) for n in range(4) for s in itertools.product("suaoxSUA", repeat=n)
    ]
    automaton = RepairAutomaton()
    for reversed_signature in sorted(signature[::-1] for signature in signatures):
        assert automaton.script(reversed_signature)[:2] == min(
            enumerate_repairs(reversed_signature[::-1])
        )
    assert automaton.nodes == len(signatures)


def test_long_signatures_share_suffix_nodes():
    automaton = RepairAutomaton()
    assert automaton.script("au" * 5_000)[:2] == (0, "K" * 10_000)
    assert automaton.script("au" * 5_000 + "x")[:2] == (3, "D" + "K" * 10_000)
    assert automaton.nodes == 10_002


def test_repair_matches_hand_computed_results(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (1, 2, "user", "Hello?"),
        (1, 3, "user", "Yes, I am"),
        (1, 6, "user", " "),
        (1, 7, "user", "Thanks!"),
        (2, 0, "assistant", "Welcome"),
    ]
    repair = ConversationRepair.of(create_small_dataframe(spark, rows, TURNS_SCHEMA))
    # KKDRDKI also costs 11, but ties are broken by ASCII order.
    expected_report = [(1, 2, 1, 1, 1, 4, 11, "KKDDDR"), (2, 0, 0, 0, 1, 0, 3, "D")]
    assert to_multiset(repair.report()) == to_multiset(expected_report)
    assert to_multiset(repair.turns()) == to_multiset(
        [*rows[:2], (1, 2, "assistant", "Thanks!")]
    )


def test_edits_record_operation_for_each_turn(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 4, "user", "Hello"),
        (1, 4, "user", "Hello"),
        (1, 7, "tool", "Done."),
        (None, None, "user", "Anyone?"),
    ]
    assert to_multiset(
        ConversationRepair.of(create_small_dataframe(spark, rows, TURNS_SCHEMA)).edits()
    ) == to_multiset(
        [
            (1, 0, None, "K", 0),
            (1, 4, "truncated", "K", 1),
            (1, 4, "duplicate", "D", None),
            (1, 7, None, "R", 2),
            (None, None, None, "K", 0),
            (None, None, None, "I", 1),
        ]
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)

    def make_turn(conv_id, number):
        text = rng.choice(TEXTS) if rng.random() < 0.4 else f"Line {number}."
        number = rng.choice([number] * 8 + [number + 3, None])
        return conv_id, number, rng.choice(ROLES), text

    lengths = {None: 4, 0: 400, **{n: rng.randint(1, 9) for n in range(1, 150)}}
    turns = [
        make_turn(conv_id, n)
        for conv_id, length in lengths.items()
        for n in range(length)
    ]
    long_turns = [
        (200, 0, "user", "word " * 200_000 + "."),
        (200, 1, "assistant", "b" * 10**6),
    ]
    return [
        *turns,
        *turns[::17],
        *long_turns,
        *[(201, 1, "user", "Again.")] * 60,
        (202, None, None, None),
    ]


@pytest.mark.parametrize("session", ["spark", "skewed_spark"])
def test_repair_matches_reference_on_messy_conversations(
    request, session, rows, monkeypatch
):
    spark = request.getfixturevalue(session)
    conversations = defaultdict(list, {999: []})
    for conv_id, *turn_fields in rows:
        conversations[conv_id].append(turn_fields)
    turns = create_small_dataframe(spark, rows, TURNS_SCHEMA).repartition(3)
    turns = with_conflicting_columns(
        turns, ["position", "content", "conversation", "audit", "a.b"]
    )
    expected_ids = create_small_dataframe(spark, [(999,), (1,), (1,)], "conv_id long")
    monkeypatch.setattr("rollcall.llm.conversation_repair._TURNS_PER_PIECE", 3)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = to_multiset(build_repair_report(turns, expected_ids))
    assert actual == to_multiset(
        itertools.starmap(plain_repair.report_row, conversations.items())
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = create_small_dataframe(spark, [], TURNS_SCHEMA)
    assert build_repair_report(empty_df, empty_df).collect() == []

"""Minimum-cost edit scripts that make role signatures valid, computed once per shared suffix.

A *signature* has one symbol per turn: the initial of its role, in upper case if the turn is
truncated, or ``UNUSABLE`` if it must be deleted. Minimised from the end, signatures form an acyclic
word graph with one node per distinct suffix. For each grammar state, a node stores the cost-to-go
and the first edit of its optimal audit suffix. The remaining edits are stored in successor nodes.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator, Sequence
from typing import NamedTuple

UNUSABLE, OTHER_ROLE = "x", "o"
DELETE = "D"
INSERT = "I"
KEEP = "K"
REROLE = "R"
STOP = "."
EDIT_COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATED_COST = 1
INSERTED = -1

# State transitions for the grammar (s?(ua)+)? over role initials.
_START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT = _STATES = range(4)
_TRANSITIONS = (
    {"s": _AFTER_SYSTEM, "u": _AFTER_USER},
    {"u": _AFTER_USER},
    {"a": _AFTER_ASSISTANT},
    {"u": _AFTER_USER},
)
_ACCEPTING_STATES = (_START, _AFTER_ASSISTANT)
# An edit emits a user or an assistant turn, and each state accepts exactly one of the two.
_STATE_AFTER_EMIT = tuple(
    transitions.get("u", _AFTER_ASSISTANT) for transitions in _TRANSITIONS
)
# A third consecutive insert would only revisit an earlier state.
_MAX_CONSECUTIVE_INSERTS = 2
_INFINITE_COST = 2**62

EditOption = tuple[int, str]


class EditScript(NamedTuple):
    """A repair. ``sources`` holds each repaired turn's original index, or ``INSERTED`` if new."""

    cost: int
    audit: str
    sources: array


class RepairAutomaton:
    """Computes edit scripts for reversed signatures. ``nodes`` counts the nodes computed.

    In sorted input, signatures that share a suffix are adjacent, so a node that is not on the next
    signature's path is never needed again. Caching only the latest path is therefore enough to
    compute each node once. Unsorted input gives the same scripts but recomputes nodes.
    """

    def __init__(self):
        self.nodes = 0
        self._backwards = ""
        self._costs, self._edits = array("q"), bytearray()
        self._add_node(
            [
                (0 if state in _ACCEPTING_STATES else _INFINITE_COST, STOP)
                for state in _STATES
            ]
        )

    def script(self, reversed_signature: str) -> EditScript:
        """Return the minimum-cost edit script, breaking ties by ASCII order of the audit string."""
        shared_length = len(os.path.commonprefix([self._backwards, reversed_signature]))
        n_reused_entries = (shared_length + 1) * len(_STATES)
        del self._costs[n_reused_entries:], self._edits[n_reused_entries:]
        for symbol in reversed_signature[shared_length:]:
            suffix_costs = self._costs[-len(_STATES) :]
            self._add_node(
                [
                    min(_iter_consuming_edits(symbol, state, suffix_costs))
                    for state in _STATES
                ]
            )
        self._backwards = reversed_signature
        return self._spell(len(reversed_signature))

    def _add_node(self, direct_options: Sequence[EditOption]) -> None:
        """Store each state's cheapest option: its entry in ``direct_options``, or inserting first.

        A state's options all start with different edits, so the edit code is enough to break ties.
        """
        best = direct_options
        for _ in range(_MAX_CONSECUTIVE_INSERTS):
            insert_options = (
                (EDIT_COSTS[INSERT] + best[next_state][0], INSERT)
                for next_state in _STATE_AFTER_EMIT
            )
            best = list(map(min, direct_options, insert_options))
        self._costs.extend(cost for cost, _ in best)
        self._edits.extend(ord(edit) for _, edit in best)
        self.nodes += 1

    def _spell(self, n_turns: int) -> EditScript:
        audit = bytearray()
        sources = array("i")
        remaining = n_turns
        state = _START
        while (edit := chr(self._edits[remaining * len(_STATES) + state])) != STOP:
            audit.append(ord(edit))
            if edit == KEEP:
                state = _TRANSITIONS[state][self._backwards[remaining - 1].lower()]
            elif edit != DELETE:
                state = _STATE_AFTER_EMIT[state]
            if edit != DELETE:
                sources.append(INSERTED if edit == INSERT else n_turns - remaining)
            remaining -= edit != INSERT
        return EditScript(
            self._costs[n_turns * len(_STATES) + _START], audit.decode(), sources
        )


def _iter_consuming_edits(
    symbol: str, state: int, suffix_costs: Sequence[int]
) -> Iterator[EditOption]:
    """Yield the (cost, edit) options that consume one turn, given the ``suffix_costs`` after it."""
    yield EDIT_COSTS[DELETE] + suffix_costs[state], DELETE
    if symbol != UNUSABLE:
        penalty = TRUNCATED_COST * symbol.isupper()
        role = symbol.lower()
        yield penalty + EDIT_COSTS[REROLE] + suffix_costs[
            _STATE_AFTER_EMIT[state]
        ], REROLE
        if role in _TRANSITIONS[state]:
            yield penalty + EDIT_COSTS[KEEP] + suffix_costs[
                _TRANSITIONS[state][role]
            ], KEEP

"""Reference implementation of conversation repair using uniform-cost search over edit scripts."""

import hashlib
import heapq
import re
from itertools import pairwise

ROLES = {"u": "user", "a": "assistant"}


def find_min_cost_repair(turns):
    """Return the minimum cost, audit string and repaired turns for (role, text, defect) tuples."""
    queue, visited = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, position, initials, repaired = heapq.heappop(queue)
        if (
            not re.fullmatch("s?(ua)*u?", initials)
            or (position, initials[-1:]) in visited
        ):
            continue
        visited.add((position, initials[-1:]))
        if position == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, list(repaired)
        transitions = [(2, "I", 0, [(role, "")]) for role in ROLES.values()]
        for role, text, defect in turns[position : position + 1]:
            transitions.append((3, "D", 1, []))
            if defect in (None, "truncated"):
                transitions += [
                    (2 + bool(defect), "R", 1, [(new_role, text)])
                    for new_role in ROLES.values()
                ]
                transitions.append((int(bool(defect)), "K", 1, [(role or "?", text)]))
        for edit_cost, edit, consumed, emitted in transitions:
            next_initials = initials + "".join(role[0] for role, _ in emitted)
            next_state = (
                cost + edit_cost,
                audit + edit,
                position + consumed,
                next_initials,
                (*repaired, *emitted),
            )
            heapq.heappush(queue, next_state)


def repair(rows):
    """Repair one conversation's (turn, role, text) rows; return its report fields and turns."""
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    turns, seen = [], set()
    for _, role, text in rows:
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        if not last_char or (role, text) in seen:
            turns.append((role, text, "duplicate" if last_char else "blank"))
        else:
            turns.append((role, text, None if last_char in ".!?" else "truncated"))
        seen.add((role, text))
    turn_numbers = {turn for turn, _, _ in rows if turn is not None}
    num_gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    defect_counts = [
        sum(t[2] == defect for t in turns)
        for defect in ("blank", "duplicate", "truncated")
    ]
    num_illegal = sum(
        a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
    )
    cost, audit, repaired = find_min_cost_repair(turns)
    return (num_gaps, *defect_counts, num_illegal, cost, audit), repaired


def report_row(conv_id, rows):
    report_fields, repaired = repair(rows)
    transcript = "\n".join(f"{role}:{text}" for role, text in repaired)
    return conv_id, *report_fields, hashlib.sha256(transcript.encode()).hexdigest()

"""Repairs the structure of conversations with the fewest and mildest edits.

A sound conversation is empty, or an optional system turn followed by user and
assistant turns in alternation, ending with the assistant. Each conversation
is brought into that form by the cheapest series of edits:

* K keeps a turn (free), R gives it the role that is due, user or assistant (3);
* D deletes it (4), which blank and repeated turns require;
* I inserts an empty turn of the user or assistant (3);
* a truncated turn that stays costs 3 more.

The cost of the rest of a conversation depends only on the place in it and on
which role is due. These costs are computed from the end; only those at about
every square root of the number of turns are stored. Walking forward, the
costs of one block at a time are computed again from the stored ones, and at
each step the first edit in ASCII order that is on a cheapest way is emitted.
So a conversation of n turns takes linear time and memory for about
2 * sqrt(n) cost vectors beside its turns.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What was last written: nothing, a system turn, a user's turn, an assistant's turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The turn that an edit may add after each of these, and those after which a conversation may end.
DUE, MAY_END = (USER, USER, ASSISTANT, USER), (START, ASSISTANT)
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
NAMES = {USER: "user", ASSISTANT: "assistant"}
REROLE, DELETE, INSERT, MEND = 3, 4, 3, 3
NEVER = 1 << 60

BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt-"
WHITE, FULL_STOPS = " \t\n\v\f\r", ".!?"

Costs = tuple[int, int, int, int]


def _keeps(state: int, initial: str) -> int | None:
    """What was last written once a turn with this role initial is kept, or None if it isn't due."""
    role = INITIALS.get(initial)
    return role if role is not None and (role == DUE[state] or role == SYSTEM and state == START) else None


def _before(turn: tuple[str, str] | None, after: Costs) -> Costs:
    """Costs from one turn on, given those after it; without a turn, those at the end.

    A turn is its role's initial and its fault.
    """
    if turn is None:
        direct = [0 if state in MAY_END else NEVER for state in range(4)]
    else:
        initial, fault = turn
        direct = [DELETE + cost for cost in after]
        if fault not in (BLANK, DUPLICATE):
            stays = MEND if fault == TRUNCATED else 0
            for state in range(4):
                kept = _keeps(state, initial)
                direct[state] = min(direct[state], stays + REROLE + after[DUE[state]], NEVER if kept is None else stays + after[kept])
    # Inserting two turns leads back to the same place, so more than one never pays twice.
    user, assistant = min(direct[USER], INSERT + direct[ASSISTANT]), min(direct[ASSISTANT], INSERT + direct[USER])
    return min(direct[START], INSERT + user), min(direct[SYSTEM], INSERT + user), user, assistant


def cheapest_edits(initials: str, faults: str) -> tuple[int, str]:
    """Cost and audit: the edits' initials in order, the ASCII-least of the cheapest."""
    count = len(initials)
    block = isqrt(count) + 1
    turns = lambda at: (initials[at], faults[at])
    stored, costs = {}, _before(None, (0, 0, 0, 0))
    end = costs
    for at in range(count - 1, -1, -1):
        if (at + 1) % block == 0:
            stored[at + 1] = costs
        costs = _before(turns(at), costs)
    total, audit, state = costs[START], [], START
    for start in range(0, count + 1, block):
        # The costs at start, start + 1, ... up to the next stored place.
        stop = min(start + block, count)
        ahead = [stored.get(stop, end)]
        for at in range(stop - 1, start - 1, -1):
            ahead.append(_before(turns(at), ahead[-1]))
        ahead.reverse()
        for at in range(start, min(start + block, count + 1)):
            while True:
                here = ahead[at - start][state]
                if at < count and here == DELETE + ahead[at - start + 1][state]:
                    audit.append("D")
                    break
                if here == INSERT + ahead[at - start][DUE[state]]:
                    audit.append("I")
                    state = DUE[state]
                    continue
                if at == count:
                    break
                kept = _keeps(state, initials[at])
                stays = MEND if faults[at] == TRUNCATED else 0
                keep = kept is not None and here == stays + ahead[at - start + 1][kept]
                audit.append("K" if keep else "R")
                state = kept if keep else DUE[state]
                break
    return total, "".join(audit)


def turn_faults(roles: list[str], texts: list[str]) -> str:
    """Each turn's first fault as a letter: blank, duplicate, truncated or none."""
    seen, faults = set(), []
    for turn in zip(roles, texts, strict=True):
        words = turn[1].rstrip(WHITE)
        faults.append(BLANK if not words else DUPLICATE if turn in seen else SOUND if words[-1] in FULL_STOPS else TRUNCATED)
        seen.add(turn)
    return "".join(faults)


def _apply(audit: str, roles: list[str], texts: list[str]) -> Iterator[dict[str, str]]:
    """The turns that the edits leave."""
    state, rows = START, iter(zip(roles, texts, strict=True))
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rows)
        if edit == "D":
            continue
        state = INITIALS[role[0]] if edit == "K" else DUE[state]
        yield {"role": role if edit == "K" else NAMES[state], "text": text}


REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired array<struct<role: string, text: string>>")
_REPAIRED = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        reports = []
        # One conversation at a time: its turns may be many.
        for number in range(len(batch)):
            row = {name: batch[name][number].as_py() for name in batch.schema.names}
            roles, texts = row["roles"], row["texts"]
            faults = turn_faults(roles, texts)
            initials = "".join(role[:1] or " " for role in roles)
            cost, audit = cheapest_edits(initials, faults)
            reports.append({
                "conv_id": row["conv_id"], "gaps": row["gaps"], "blank": faults.count(BLANK), "duplicate": faults.count(DUPLICATE),
                "truncated": faults.count(TRUNCATED), "illegal": sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(initials, initials[1:]))),
                "cost": cost, "audit": audit, "repaired": list(_apply(audit, roles, texts))})
        if reports:
            yield pa.RecordBatch.from_pydict({
                name: pa.array([r[name] for r in reports], _REPAIRED if name == "repaired" else pa.string() if name == "audit" else pa.int64())
                for name in reports[0]})


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, the edits and the repaired turns.

    `turns` holds `conv_id`, `turn`, `role` and `text`; other columns are
    ignored. Turns go by `turn`, null first, equal ones by role and text; a
    null role or text counts as empty, and rows without `conv_id` are left out.
    `conversations` may name (in `conv_id`) some that have no turns; these
    have no faults and stay empty. A conversation is handled as one row, so
    its text has to fit in one.

    Columns: `conv_id`; `gaps`, how many turn numbers are missing between the
    smallest and the largest; `blank`, `duplicate` and `truncated`, turns by
    their first fault: nothing but white space, role and text as in an earlier
    turn, no full stop, question or exclamation mark at the end; `illegal`,
    neighbouring turns whose roles may not follow each other; `cost` and
    `audit`, the edits' initials in order; `repaired`, an array of (role, text).
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), F.struct("turn", role.alias("role"), text.alias("text")).alias("entry"))
    if conversations is not None:
        rows = rows.union(conversations.where("conv_id IS NOT NULL").select(
            F.col("conv_id").cast("long"), F.lit(None).cast(rows.schema["entry"].dataType)))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("entry")).alias("entries"))
    numbers = F.array_compact(F.array_distinct("entries.turn"))
    gaps = F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers), F.lit(0)).cast("long").alias("gaps")
    return whole.select("conv_id", gaps, F.col("entries.role").alias("roles"), F.col("entries.text").alias("texts")).mapInArrow(_repair, REPORT)

"""The prefix tree and the repair of conversations against brute force, on small made-up turns."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from vaultlens.llm.conversation_repair import cheapest_edits, repair_conversations
from vaultlens.llm.conversation_trie import closing_places, conversation_trie

TURNS = "conv_id long, turn long, role string, text string, path string, shard int"


def _made_up(seed: int, count: int) -> dict[int, list[tuple[str | None, str | None]]]:
    """Invented conversations that share openings, with copies, null and empty parts."""
    draw = random.Random(seed)
    words = [None, "", "a", "b", "é漢😀", "long " * 9]
    found = {i: [(draw.choice(["user", "assistant", None]), draw.choice(words[: 2 + i % 5])) for _ in range(draw.randint(1, 6))] for i in range(count)}
    for i in range(0, count, 3):
        found[i] = found[0]
    found[count + 7] = [("user", "x")] * 40
    return found


def _rows(conversations):
    """Turn numbers start with null; the last two columns have names that the operator uses itself."""
    return [(c, t or None, role, text, "p", 1) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]


def _tree(conversations):
    """Every node from all prefixes of all conversations."""
    members, key = defaultdict(list), {c: [(r or "", t or "") for r, t in turns] for c, turns in conversations.items()}
    for c in sorted(key):
        for d in range(len(key[c]) + 1):
            members[tuple(key[c][:d])].append(c)
    below = {n: [m for m in members if m[: len(n)] == n] for n in members}
    return sorted((
        members[n][0], len(n), members[n[:-1]][0] if n else None, len(members[n]), sum(len(m) == len(n) + 1 for m in below[n]),
        sum(not any(len(o) == len(m) + 1 for o in below[m]) for m in below[n]), sum((len(members[m]) - 1) * len(m[-1][1]) for m in below[n] if m),
        hashlib.sha256(",".join(str(c) for c in members[n] if len(key[c]) == len(n)).encode()).hexdigest()) for n in members)


def _ordered(rows):
    return sorted(rows, key=lambda r: tuple((v is not None, v) for v in r))


@pytest.mark.parametrize("rows,turns", [(1, 1), (3, 1000), (1 << 16, 7), (1 << 16, 1 << 19)])
def test_tree_equals_all_prefixes(spark, rows, turns):
    conversations = _made_up(rows, 90)
    silent = spark.createDataFrame([(500,), (0,), (None,)], "conv_id long")
    found = conversation_trie(spark.createDataFrame([*_rows(conversations), (None, 1, "user", "lost", "p", 1)], TURNS), silent, rows, turns)
    assert _ordered(map(tuple, found.collect())) == _ordered(_tree({**conversations, 500: []}))


def test_tree_without_conversations(spark):
    assert conversation_trie(spark.createDataFrame([], TURNS)).count() == 0


def test_closing_places_equal_a_stack():
    draw = random.Random(5)
    for size in (1, 2, 31, 32, 33, 5000):
        parens, opened = [True], 1
        for _ in range(size):
            parens.append(opened == 1 or draw.random() < 0.5)
            opened += 1 if parens[-1] else -1
        parens = np.array(parens + [False] * opened)
        stack, expected = [], {}
        for at, opens in enumerate(parens):
            if opens:
                stack.append(at)
            else:
                expected[stack.pop()] = at
        opens = np.flatnonzero(parens)
        assert closing_places(parens, opens).tolist() == [expected[at] for at in opens.tolist()]


def _all_edits(initials, faults):
    """The cheapest audits among all series of edits, by their effect alone."""
    best = {}
    # An edit series: before each turn and at the end up to two inserted turns, and one edit of each turn.
    for inserts in product(range(3), repeat=len(initials) + 1):
        for edits in product("DKR", repeat=len(initials)):
            audit, roles, cost = "", "", 3 * sum(inserts)
            for at in range(len(initials) + 1):
                for _ in range(inserts[at]):
                    audit, roles = audit + "I", roles + ("a" if roles.endswith("u") else "u")
                if at == len(initials):
                    break
                audit += edits[at]
                if edits[at] == "D":
                    cost += 4
                    continue
                if faults[at] in "bd":
                    cost = None
                    break
                cost += 3 * (faults[at] == "t") + 3 * (edits[at] == "R")
                roles += initials[at] if edits[at] == "K" else "a" if roles.endswith("u") else "u"
            if cost is not None:
                rest = roles.removeprefix("s")
                if rest == "ua" * (len(rest) // 2) and (rest or not roles):
                    best.setdefault(cost, set()).add(audit)
    return min(best), min(best[min(best)])


def test_edits_are_the_least_of_the_cheapest():
    draw = random.Random(8)
    cases = {("", ""), ("s", "-"), ("a", "t"), ("xu", "--")} | {
        ("".join(draw.choices("suax", [1, 4, 4, 1], k=n)), "".join(draw.choices("-tbd", [6, 2, 1, 1], k=n))) for n in (1, 2, 3, 4) for _ in range(30)}
    for initials, faults in cases:
        assert cheapest_edits(initials, faults) == _all_edits(initials, faults), (initials, faults)


def test_long_conversations_need_no_edit_where_they_are_sound():
    assert cheapest_edits("s" + "ua" * 50_000, "-" * 100_001) == (0, "K" * 100_001)
    cost, audit = cheapest_edits("ua" * 10_000 + "u" + "ua" * 10_000, "-" * 40_001)
    assert cost == 3 and audit.count("I") == 1 and len(audit) == 40_002


def test_repair_reports_faults_and_turns(spark):
    # Turns invented for the test: a gap, a blank, a repeated and a cut-off one, null parts.
    rows = [(1, 0, "user", "Hello."), (1, 0, "user", "Hello."), (1, 3, "assistant", " \n"), (1, 4, "assistant", "Cut of"),
            (2, None, None, None), (3, None, "system", "Rules!"), (3, 5, "assistant", "Yes?\n"), (None, 1, "user", "lost.")]
    turns = spark.createDataFrame([(*r, "p", 1) for r in rows], TURNS)
    got = {r["conv_id"]: tuple(r)[1:8] + ([tuple(t) for t in r["repaired"]],) for r in
           repair_conversations(turns, spark.createDataFrame([(1,), (9,)], "conv_id long")).collect()}
    assert got == {
        1: (2, 1, 1, 1, 2, 11, "KDDK", [("user", "Hello."), ("assistant", "Cut of")]),
        2: (0, 1, 0, 0, 0, 4, "D", []),
        3: (0, 0, 0, 0, 1, 3, "KIK", [("system", "Rules!"), ("user", ""), ("assistant", "Yes?\n")]),
        9: (0, 0, 0, 0, 0, 0, "", [])}
    assert repair_conversations(turns.limit(0)).count() == 0

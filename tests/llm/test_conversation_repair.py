"""Conversation repair against a search of all edits. All turns here are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from functools import lru_cache

from danbi.llm.conversation_repair import cheapest_edits, repair_report, repaired_turns

SOUND = re.compile("(s?(ua)+)?")


def plain_repair(turns: list[tuple[str, bool, bool]]) -> tuple[int, str]:
    """Cheapest edits of (initial, must go, cut short), by trying every one."""
    @lru_cache(maxsize=None)
    def best(at: int, made: str) -> list[tuple[int, str]]:
        if len(made) > len(turns) + 4:
            return []
        found = [(0, "")] if at == len(turns) and SOUND.fullmatch(made) else []
        found += [(3 + c, "I" + e) for role in "ua" if usable(made + role) for c, e in best(at, made + role)[:1]]
        if at < len(turns):
            initial, gone, cut = turns[at]
            found += [(4 + c, "D" + e) for c, e in best(at + 1, made)[:1]]
            if not gone:
                found += [(3 * cut + c, "K" + e) for c, e in (best(at + 1, made + initial)[:1] if usable(made + initial) else [])]
                found += [(3 + 3 * cut + c, "R" + e) for role in "ua" if usable(made + role) for c, e in best(at + 1, made + role)[:1]]
        return sorted(found)[:1]

    def usable(made: str) -> bool:
        return any(SOUND.fullmatch(made + end) for end in ("", "a", "ua"))

    return best(0, "")[0]


def test_edits_are_the_cheapest_and_first_by_letters():
    pick = random.Random(1)
    known = {}
    for _ in range(1500):
        turns = [(pick.choice("ssuuuaaao"), pick.random() < 0.2, pick.random() < 0.2) for _ in range(pick.randint(0, 6))]
        known["".join("x" if gone else i.upper() if cut else i for i, gone, cut in turns)] = plain_repair(turns)
    found = {signature: (cost, edits) for signature, cost, edits in cheapest_edits(sorted(s[::-1] for s in known))}
    assert found == known


def plain_report(rows: list[tuple]) -> tuple:
    rows = sorted(((t, r or " ", " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, turns, counts = set(), [], [0, 0, 0]
    for _, role, text in rows:
        bare = text.strip(" \t\n\x0b\x0c\r")
        faults = [not bare, (role, text) in seen, bare[-1:] not in (".", "!", "?")]
        seen.add((role, text))
        if True in faults:
            counts[faults.index(True)] += 1
        turns.append((role[:1] if role[:1] in "sua" else "o", faults[0] or faults[1], faults[2]))
    numbers = {t for t, _, _ in rows if t is not None}
    cost, edits = plain_repair(turns)
    lines, left = [], iter(rows)
    for edit in edits:
        _, role, text = (None, "", "") if edit == "I" else next(left)
        if edit != "D":
            made = "user" if not lines or lines[-1][0] in ("s", "a") else "assistant"
            lines.append(f"{role if edit == 'K' else made}:{text}")
    initials = "".join(t[0] for t in turns)
    illegal = sum(initials[i:i + 2] not in ("su", "ua", "au") for i in range(len(initials) - 1))
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *counts, illegal, cost, edits,
            hashlib.sha256("\n".join(lines).encode()).hexdigest(), lines)


def odd_conversations() -> list[tuple]:
    pick = random.Random(2)
    texts = ["Hello.", "Why?", "cut", " \t", "", None, "Yes!", "  Fine. \n"]
    rows = [(conversation, pick.choice([None, *range(6)]), pick.choice(["user", "assistant", "system", "tool", None]), pick.choice(texts))
            for conversation in [None, *range(150)] for _ in range(pick.randint(1, 6))]
    return rows + rows[:40]


def test_reports_equal_a_plain_version(spark):
    rows = odd_conversations()
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "'extra' AS digest", "1 AS kind", "2 AS plan")
    grouped = defaultdict(list)
    for conversation, *row in rows:
        grouped[conversation].append(row)
    wanted = {conversation: plain_report(group) for conversation, group in grouped.items()}
    ids = spark.createDataFrame([(i,) for i in (*grouped, 999, 999)], "id long")
    found = repair_report(turns, ids=ids).collect()
    assert len(found) == len(grouped) + 1
    for row in found:
        assert tuple(row)[1:] == (wanted[row.conv_id][:-1] if row.conv_id != 999 else (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest()))
    lines = defaultdict(list)
    for row in sorted(repaired_turns(turns).collect(), key=lambda r: r.place):
        lines[row.conv_id].append(f"{row.role}:{row.text}")
    assert lines == {conversation: report[-1] for conversation, report in wanted.items() if report[-1]}


def test_a_long_conversation_and_none(spark):
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(20_000) if i != 777]
    schema = "conv_id long, turn long, role string, text string"
    found = repair_report(spark.createDataFrame(rows, schema)).first()
    assert (found.gaps, found.illegal, found.cost, found.audit.replace("K", "")) == (1, 1, 3, "I")
    assert repair_report(spark.createDataFrame([], schema)).collect() == repaired_turns(spark.createDataFrame([], schema)).collect() == []

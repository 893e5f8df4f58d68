"""Repairs against a search of all edits, on conversations made up for the tests."""

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest

from hushflow.llm import conversation_repair as cr


def brute(turns):
    """All states by price and letters; the first accepted one is the answer."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, audit, at, roles = heapq.heappop(heap)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, roles
        if (at, roles[-1:]) in done:
            continue
        done.add((at, roles[-1:]))
        fits = lambda r: re.fullmatch("s?(ua)*u?", r)
        for r in "ua":
            if fits(roles + r):
                heapq.heappush(heap, (cost + 2, audit + "I", at, roles + r))
        if at < len(turns):
            initial, fault = turns[at][0], turns[at][1:]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, roles))
            if fault != "x":
                more = fault == "t"
                if fits(roles + initial):
                    heapq.heappush(heap, (cost + more, audit + "K", at + 1, roles + initial))
                for r in "ua":
                    if fits(roles + r):
                        heapq.heappush(heap, (cost + 2 + more, audit + "R", at + 1, roles + r))


def test_cheapest_edits():
    rng = random.Random(4)
    for k in range(3000):
        turns = tuple(rng.choice("uuaas ") + rng.choice(["", "", "", "x", "t"]) for _ in range(rng.randint(0, 14)))
        assert cr.cheapest_edits(turns) == brute(turns)[:2], turns


@pytest.mark.parametrize("reach", [3, 48])
def test_long_conversations(monkeypatch, reach):
    monkeypatch.setattr(cr, "REACH", reach)
    rng = random.Random(reach)
    for n in (40, 300):
        turns = tuple("ua"[k % 2] + rng.choice(["", "", "", "x", "t"]) for k in range(n) if rng.random() < 0.9)
        assert cr.cheapest_edits(turns) == brute(turns)[:2]
    cost, audit = cr.cheapest_edits(tuple("u" for _ in range(20_000)))
    assert cost == 20_000 and len(audit) >= 20_000


def expected(rows):
    """Rows of one conversation in order, as (turn, role, text)."""
    seen, codes, counts = set(), [], defaultdict(int)
    for _, role, text in rows:
        body = text.strip(cr.SPACES)
        fault = "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else ""
        counts[fault] += 1
        seen.add((role, text))
        codes.append(role[0] + {"": "", "truncated": "t"}.get(fault, "x"))
    turns = [t for t, _, _ in rows if t is not None]
    cost, audit, roles = brute(tuple(codes))
    out, at, place = [], 0, 0
    for letter in audit:
        if letter != "D":
            name = {"u": "user", "a": "assistant"}.get(roles[place])
            out.append((rows[at][1] if letter == "K" else name, "" if letter == "I" else rows[at][2]))
            place += 1
        at += letter != "I"
    return {"gaps": max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, "blank": counts["blank"],
            "duplicate": counts["duplicate"], "truncated": counts["truncated"],
            "illegal": sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(codes, codes[1:])), "cost": cost, "audit": audit}, out


def test_conversations(spark):
    rng = random.Random(9)
    conversations = {None: [(0, "user", "Hi."), (1, "assistant", "Yes?")], 5: [(None, "user", "a."), (None, "user", "b")],
                     6: [(3, "system", " \n")], 7: [(k, "ua"[k % 2].replace("u", "user"), f"{k}!") for k in range(500)]}
    for c in range(100, 220):
        conversations[c] = [(rng.choice([None, *range(9)]), rng.choice(["system", "user", "user", "assistant", "assistant", " "]),
                                   rng.choice(["One.", "Two?", "Drei! \n", "vier", " ", "été", "five .,"])) for _ in range(rng.randint(1, 8))]
        conversations[c].sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    rows = [(c, t, None if r == " " else r, None if x == " " else x, "clash", "clash") for c, turns in conversations.items() for t, r, x in turns]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string, conv string").repartition(5)
    judged = cr.judge_conversations(table)
    got = {r.conv_id: r.asDict() for r in cr.repair_digests(table, judged).collect()}
    repaired = defaultdict(list)
    for r in sorted(cr.repair_conversations(table).collect(), key=lambda r: r.turn):
        assert r.turn == len(repaired[r.conv_id])
        repaired[r.conv_id].append((r.role, r.text))
    assert got.keys() == conversations.keys()
    for c, turns in conversations.items():
        want, out = expected(turns)
        assert {k: got[c][k] for k in want} == want and repaired[c] == out
        assert got[c]["repaired_sha256"] == hashlib.sha256("\n".join(f"{r}:{x}" for r, x in out).encode()).hexdigest()

    empty = table.limit(0)
    assert cr.repair_digests(empty, cr.judge_conversations(empty)).collect() == [] == cr.repair_conversations(empty).collect()

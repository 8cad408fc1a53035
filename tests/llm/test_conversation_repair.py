"""Conversation repair against a search over all edits. All conversations here are made up for the test."""

import random
import re
from hashlib import sha256
from heapq import heappop, heappush

from shelfline.llm.conversation_repair import Grammar, repair_report

GOOD = re.compile(r"(s?(ua)+)?\Z")
TURNS = "conv_id long, turn long, role string, text string, audit string"


def faults_of(turns):
    seen, found = set(), []
    for role, text in turns:
        bare = text.strip(" \t\n\v\f\r")
        found.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    return found


def search(turns, faults):
    """The cheapest edits, then the first in alphabetical order, by trying them in that order."""
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, roles, lines = heappop(heap)
        if at == len(turns) and GOOD.match(roles):
            return cost, audit, "\n".join(lines)
        state = at, roles[-1:], audit[-1:] == "I" and audit[-3:]
        if (cost, audit) in done or len(roles) > 2 * len(turns) + 2:
            continue
        done.add((cost, audit))
        options = [(2, "I", at, name, "") for name in ("user", "assistant")]
        if at < len(turns):
            role, text = turns[at]
            options.append((3, "D", at + 1, None, None))
            if faults[at] in ("", "truncated"):
                more = faults[at] == "truncated"
                options.append((more, "K", at + 1, role, text))
                options += [(2 + more, "R", at + 1, name, text) for name in ("user", "assistant")]
        for price, edit, then, name, text in options:
            now = roles if name is None else roles + (name[:1] or "?")
            if re.match(r"s?(ua)*u?\Z", now):
                heappush(heap, (cost + price, audit + edit, then, now, lines if name is None else (*lines, f"{name}:{text}")))


def test_equals_search_over_all_edits(spark):
    draw = random.Random(5)
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \n", "Done. ", "one more.", " "]
    talks = {n: [(draw.choice(["system", "user", "assistant", "user", "assistant", "tool", ""]), draw.choice(texts)) for _ in range(draw.randrange(1, 7))] for n in range(150)}
    talks[150] = [("user", "A."), ("assistant", "B.")]
    rows = [(n, at, *turn, "own") for n, talk in talks.items() for at, turn in enumerate(talk)]
    turns = spark.createDataFrame(rows, TURNS)
    ids = spark.createDataFrame([(n,) for n in [*talks, 999]], "conv_id long")
    for row in repair_report(turns, ids).collect():
        talk = talks.get(row.conv_id, [])
        faults = faults_of(talk)
        cost, audit, text = search(talk, faults)
        assert (row.cost, row.audit, row.repaired_sha256) == (cost, audit, sha256(text.encode()).hexdigest()), talk
        assert (row.gaps, row.blank, row.duplicate, row.truncated) == (0, *map(faults.count, ("blank", "duplicate", "truncated")))
        assert row.illegal == sum(f"{a[:1]}{b[:1]}" not in ("su", "ua", "au") for (a, _), (b, _) in zip(talk, talk[1:]))


def test_rules_change_no_repair():
    plain, ruled = Grammar(), Grammar()
    for pair in ("ua", "us", "Ub", "\ue000\ue000", "\ue003\ue000"):
        ruled.add(pair)
    draw = random.Random(6)
    for _ in range(300):
        symbols = "".join(draw.choices("suaoSUAObcdewxyz", [2, 9, 9, 1, 1, 2, 2, 1] + [1] * 8, k=draw.randrange(40)))
        assert plain.cheapest(symbols) == ruled.cheapest(symbols)


def test_numbers_nulls_and_long_conversations(spark):
    long = [(1, n, ("user", "assistant")[n % 2], f"Turn {n}.", None) for n in range(5000)]
    odd = [(2, None, "user", "First.", None), (2, 9, "assistant", "Last.", None), (2, 5, None, None, None), (None, None, None, "Alone.", None)]
    turns = spark.createDataFrame([*long, *odd], TURNS)
    found = {row.conv_id: row for row in repair_report(turns, turns).collect()}
    assert (found[1].cost, found[1].audit, found[1].gaps) == (0, "K" * 5000, 0)
    assert (found[2].audit, found[2].gaps, found[2].blank, found[2].repaired_sha256) == ("KDK", 3, 1, sha256(b"user:First.\nassistant:Last.").hexdigest())
    assert (found[None].cost, found[None].audit) == (3, "D")
    empty = turns.limit(0)
    assert repair_report(empty, empty).collect() == []

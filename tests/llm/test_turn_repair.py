"""Conversation repair against all possible edits of short conversations. All chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import re

import pytest

from annuaire.llm import turn_grammar, turn_repair

LEGAL = re.compile("(s?(ua)+)?")


def all_repairs(turns: str):
    """Cost, audit and resulting roles of every way to edit the turns, with a few insertions in each gap."""
    gaps = ["", "u", "a", "ua", "au"][:5 if len(turns) < 3 else 3]
    for choices in itertools.product(*[["D"] + ([] if t == "x" else ["K", "Ru", "Ra"]) for t in turns]):
        for inserted in itertools.product(gaps, repeat=len(turns) + 1):
            cost, audit, roles = 3 * len(inserted[0]), "I" * len(inserted[0]), inserted[0]
            for turn, choice, more in zip(turns, choices, inserted[1:]):
                cost += {"D": 4, "K": 0, "R": 3}[choice[0]] + 3 * len(more) + (3 if turn.isupper() and choice != "D" else 0)
                audit += choice[0] + "I" * len(more)
                roles += (turn.lower() if choice == "K" else choice[1:]) + more
            if LEGAL.fullmatch(roles):
                yield cost, audit, roles


@pytest.mark.parametrize("length", [0, 1, 2, 3])
def test_edits_are_the_cheapest_of_all(length):
    for turns in map("".join, itertools.product("suaoxUA", repeat=length)):
        ends = turn_grammar.parse(turns)[turn_grammar.START]
        found = min(ends[top] for top in turn_grammar.ACCEPTED if top in ends)
        assert found == min(all_repairs(turns))[:2], turns


def test_tables_of_parts_chain_into_that_of_the_whole():
    for turns in ("suauxaAUuasuoaxxuUa", "ssssuuuuaaaa", "xxxx", "aUaUaUsu"):
        for size in (1, 2, 5):
            parts = [turn_grammar.parse(turns[i:i + size]) for i in range(0, len(turns), size)]
            assert turn_grammar.chain(parts) == turn_grammar.parse(turns)


def plain_report(turns: list[tuple]) -> tuple:
    """The report of one conversation, turn by turn."""
    rows = sorted(((t is not None, t or 0), r if r is not None else " ", x if x is not None else " ") for _, t, r, x in turns)
    faults, seen, symbols = [], set(), ""
    for _, role, text in rows:
        last = text.rstrip(" \t\n\v\f\r")[-1:]
        fault = "blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else ""
        seen.add((role, text))
        faults.append(fault)
        symbol = role[:1] if role[:1] in tuple("sua") else "o"
        symbols += "x" if fault in ("blank", "duplicate") else symbol.upper() if fault else symbol
    ends = turn_grammar.parse(symbols)[turn_grammar.START]
    cost, audit = min(ends[top] for top in turn_grammar.ACCEPTED if top in ends)
    lines, left, legal = [], iter(rows), ""
    for edit in audit:
        _, role, text = next(left) if edit != "I" else (None, "", "")
        if edit != "D":
            turn = role if edit == "K" else "assistant" if legal[-1:] == "u" else "user"
            lines.append(f"{turn}:{text}")
            legal += turn[0]
    numbers = [n for (known, n), *_ in rows if known]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(rows))
    return (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


SCHEMA = "conv_id long, turn long, role string, text string, at string, fault int"


def test_report_equals_a_plain_one_on_odd_and_long_conversations(spark, monkeypatch):
    monkeypatch.setattr(turn_repair, "BLOCK_TURNS", 7)
    monkeypatch.setattr(turn_repair, "CHAINED", 3)
    talks = {
        1: [(1, "system", "Be kind."), (2, "user", "Hi!"), (3, "assistant", "Hello.")],
        2: [(5, "assistant", "First."), (5, "assistant", "First."), (9, "user", "cut of")],
        3: [(None, None, None), (None, "user", "No number."), (1, "tool", "x = 1"), (2, "", "")],
        4: [(i, ("user", "assistant", "user", "system")[i * i % 7 % 4], f"Turn {i % 90}" + "." * (i % 5)) for i in range(400)],
        5: [(1, "user", "  \n ")],
        None: [(1, "user", "Nobody's.\n"), (2, "assistant", "é" * 5000 + "?")],
    }
    rows = [(c, *t, "x", 1) for c, turns in talks.items() for t in turns]
    found = turn_repair.repair_report(turn_repair.repair_turns(spark.createDataFrame(rows[::-1], SCHEMA).repartition(5))).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == {c: plain_report([(c, *t) for t in turns]) for c, turns in talks.items()}


def test_repaired_turns_are_legal_and_an_empty_table_gives_none(spark):
    rows = [(1, 1, "assistant", "Yes."), (1, 2, "user", "Why?"), (1, 3, "user", "Why though?"), (2, 1, "user", "")]
    repaired = turn_repair.repair_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    turns = turn_repair.repaired_turns(repaired).orderBy("conv_id", "at", "step").collect()
    assert LEGAL.fullmatch("".join(r.role[0] for r in turns)) and {r.conv_id for r in turns} == {1}
    empty = turn_repair.repair_turns(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert turn_repair.repair_report(empty).count() == 0

"""Cheapest repair of a sequence of chat roles, by generalised LR parsing.

The grammar of a legal conversation::

    conversation : (nothing) | turns | system turns
    turns        : pair | turns pair
    pair         : user assistant

A turn is one character: ``s``, ``u`` or ``a`` by its role, ``o`` for any other role, an
upper-case letter if it costs extra to leave it in, and ``x`` if it has to go. The parser
may keep, relabel or delete each turn and insert turns anywhere. All stacks that this
leads to are followed at once. Stacks with the same top are merged: what lies below never
changes what may follow, so that the one with the least cost, and the first audit in
alphabetical order among equals, stands for all.

Only four tops exist. What a stretch of turns does is therefore a small table from top to
top, and the tables of neighbouring stretches chain into that of both together.
"""

from __future__ import annotations

from functools import lru_cache

START, SYSTEM, TURNS, USER = range(4)
DELETE, INSERT, RELABEL, LEFT_IN = 4, 3, 3, 3

# Parser states reached by shifting a role; an assistant turn completes a pair instead.
SHIFT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (TURNS, "u"): USER}
NEXT_ROLE = {START: "u", SYSTEM: "u", TURNS: "u", USER: "a"}
# Tops with which a conversation may end.
ACCEPTED = (START, TURNS)

Best = tuple[int, str]
Table = dict[int, dict[int, Best]]


def advance(stack: tuple[int, ...], role: str) -> tuple[int, ...] | None:
    """The stack after one more turn, with finished pairs reduced; None if the turn is illegal."""
    if (stack[-1], role) in SHIFT:
        return *stack, SHIFT[stack[-1], role]
    if stack[-1] != USER or role != "a":
        return None
    below = stack[:-1] if stack[-2] != TURNS else stack[:-2]
    return *below, TURNS


class Stacks:
    """The live stacks, one per top, each with its cost and audit."""

    def __init__(self):
        self.tops: dict[int, tuple[int, str, tuple[int, ...]]] = {}

    def offer(self, stack: tuple[int, ...] | None, cost: int, audit: str) -> None:
        if stack is not None and (stack[-1] not in self.tops or (cost, audit) < self.tops[stack[-1]][:2]):
            self.tops[stack[-1]] = cost, audit, stack

    def insert(self) -> None:
        """Add what inserted turns lead to; two of them come back to where they began."""
        for _ in range(2):
            for cost, audit, stack in list(self.tops.values()):
                self.offer(advance(stack, NEXT_ROLE[stack[-1]]), cost + INSERT, audit + "I")

    def read(self, turn: str) -> Stacks:
        """The stacks after one turn of the input and any inserted ones."""
        after = Stacks()
        for cost, audit, stack in self.tops.values():
            after.offer(stack, cost + DELETE, audit + "D")
            if turn != "x":
                kept = cost + (LEFT_IN if turn.isupper() else 0)
                after.offer(advance(stack, turn.lower()), kept, audit + "K")
                after.offer(advance(stack, NEXT_ROLE[stack[-1]]), kept + RELABEL, audit + "R")
        after.insert()
        return after


@lru_cache(maxsize=20_000)
def parse(turns: str) -> Table:
    """The cheapest edits of a stretch of turns, from each top to each top."""
    table = {}
    for first in (START, SYSTEM, TURNS, USER):
        stacks = Stacks()
        # A user turn lies on something that takes turns; what it is makes no difference.
        stacks.offer((START,) if first == START else (START, first), 0, "")
        stacks.insert()
        for turn in turns:
            stacks = stacks.read(turn)
        table[first] = {last: (cost, audit) for last, (cost, audit, _) in stacks.tops.items()}
    return table


def follow(tables: list[Table], first: int) -> dict[int, tuple[int, str, tuple[int, ...]]]:
    """The cheapest way through neighbouring tables to each last top, with the top after each table."""
    ways = {first: (0, "", ())}
    for table in tables:
        after: dict[int, tuple[int, str, tuple[int, ...]]] = {}
        for top, (cost, audit, path) in ways.items():
            for last, (more, edits) in table[top].items():
                way = cost + more, audit + edits, (*path, last)
                if last not in after or way < after[last]:
                    after[last] = way
        ways = after
    return ways


def chain(tables: list[Table]) -> Table:
    """The table of neighbouring stretches taken together."""
    return {first: {last: way[:2] for last, way in follow(tables, first).items()} for first in (START, SYSTEM, TURNS, USER)}


def closing_top(table: Table) -> int:
    """The top with which a whole conversation of this table ends at the least cost."""
    return min((best, top) for top, best in table[START].items() if top in ACCEPTED)[1]


def edits_by_turn(turns: str, first: int, last: int) -> list[list[tuple[str, str | None]]]:
    """Per turn of a stretch its edits in order, each with the initial of the role it gives.

    Insertions belong to the turn after them; those at the end to the last turn.
    """
    stack, steps, found = ((START,) if first == START else (START, first)), [], []
    at = 0
    for edit in parse(turns)[first][last][1]:
        role = None if edit == "D" else turns[at].lower() if edit == "K" else NEXT_ROLE[stack[-1]]
        stack = stack if role is None else advance(stack, role)
        steps.append((edit, role))
        if edit != "I":
            found.append(steps)
            steps, at = [], at + 1
    found[-1] += steps
    return found

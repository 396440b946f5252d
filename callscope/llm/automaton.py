"""One deterministic automaton for many patterns.

Each rule's regular expression becomes a set automaton by subset construction;
all of them run side by side as one automaton, which is then minimised.  A text
is scanned once, one array look-up per byte, however many rules there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np

ACCEPT = -1
FOUND = frozenset([ACCEPT])


@dataclass(frozen=True)
class Rule:
    """Matches of ``head`` followed by the longest run of characters from ``run``.

    Matches are taken from the left and do not overlap; a run of fewer than
    ``least`` characters is a match that fails, and its text is not tried again.
    Patterns are of ASCII characters, classes, groups, ``(?i:...)``, ``|`` and
    quantifiers.
    """

    kind: str
    head: str
    run: str
    least: int = 1

    @property
    def counted(self) -> int:
        """How long a run the automaton waits for.  A bare run that is too short leaves nothing
        to try again, so it need not be reported at all."""
        return 1 if self.head else self.least


def parse(pattern: str) -> tuple:
    """A pattern as nested tuples: ``set``, ``cat``, ``alt`` and ``rep``."""
    at = 0

    def peek() -> str:
        return pattern[at : at + 1]

    def character() -> int:
        nonlocal at
        at += 1
        if pattern[at - 1] != "\\":
            return ord(pattern[at - 1])
        at += 1
        if pattern[at - 1] != "x":
            return ord(pattern[at - 1])
        at += 2
        return int(pattern[at - 2 : at], 16)

    def bracket() -> frozenset[int]:
        nonlocal at
        found: set[int] = set()
        while peek() != "]":
            low = high = character()
            if peek() == "-" and pattern[at + 1] != "]":
                at += 1
                high = character()
            found.update(range(low, high + 1))
        at += 1
        return frozenset(found)

    def atom(fold: bool) -> tuple:
        nonlocal at
        if peek() == "(":
            at += 1
            if pattern.startswith("?i:", at):
                at, fold = at + 3, True
            inner = choice(fold)
            at += 1
            return inner
        if peek() == "[":
            at += 1
            return "set", bracket()
        one = character()
        both = {ord(chr(one).lower()), ord(chr(one).upper())} if fold else {one}
        return "set", frozenset(both)

    def repeated(node: tuple) -> tuple:
        nonlocal at
        simple = {"?": (0, 1), "*": (0, None), "+": (1, None)}
        while peek() and peek() in "?*+{":
            if peek() == "{":
                to = pattern.index("}", at)
                low, comma, high = pattern[at + 1 : to].partition(",")
                bounds = int(low), int(high) if high else None if comma else int(low)
                at = to + 1
            else:
                bounds = simple[peek()]
                at += 1
            node = "rep", node, *bounds
        return node

    def choice(fold: bool) -> tuple:
        nonlocal at
        options = [[]]
        while peek() and peek() != ")":
            if peek() == "|":
                at += 1
                options.append([])
            else:
                options[-1].append(repeated(atom(fold)))
        return "alt", *(("cat", *parts) for parts in options)

    return choice(False)


def backwards(node: tuple) -> tuple:
    """The pattern of the reversed matches."""
    if node[0] == "set":
        return node
    if node[0] == "rep":
        return "rep", backwards(node[1]), *node[2:]
    parts = [backwards(x) for x in node[1:]]
    return node[0], *(parts[::-1] if node[0] == "cat" else parts)


class Steps:
    """The states a pattern can be in, as sets of places, and the places that a byte leads to."""

    def __init__(self, node: tuple) -> None:
        self.bytes: list[frozenset[int] | None] = []
        self.next: list[list[int]] = []
        self.start = self._closure([self._add(node, ACCEPT)])

    def _place(self, values: frozenset[int] | None, after: list[int]) -> int:
        self.bytes.append(values)
        self.next.append(after)
        return len(self.bytes) - 1

    def _add(self, node: tuple, after: int) -> int:
        if node[0] == "set":
            return self._place(node[1], [after])
        if node[0] == "cat":
            for part in node[:0:-1]:
                after = self._add(part, after)
            return after
        if node[0] == "alt":
            return self._place(None, [self._add(part, after) for part in node[1:]])
        _, inner, low, high = node
        if high is None:
            loop = self._place(None, [])
            self.next[loop] += [self._add(inner, loop), after]
            after = loop
        else:
            for _ in range(high - low):
                after = self._place(None, [self._add(inner, after), after])
        for _ in range(low):
            after = self._add(inner, after)
        return after

    def _closure(self, places: Iterable[int]) -> frozenset[int]:
        seen, todo = set(), list(places)
        while todo:
            place = todo.pop()
            if place not in seen:
                seen.add(place)
                if place != ACCEPT and self.bytes[place] is None:
                    todo += self.next[place]
        return frozenset(p for p in seen if p == ACCEPT or self.bytes[p] is not None)

    def step(self, places: frozenset[int], byte: int) -> frozenset[int]:
        return self._closure(x for p in places if p != ACCEPT and byte in self.bytes[p] for x in self.next[p])


def subsets(start: object, step: Callable[[object, int], object], symbols: Iterable[int]) -> tuple[np.ndarray, list]:
    """Number all states reachable from ``start``: their transitions by symbol, and the states in order."""
    number, states, table = {start: 0}, [start], []
    for state in states:
        row = []
        for symbol in symbols:
            to = step(state, symbol)
            if to not in number:
                number[to] = len(states)
                states.append(to)
            row.append(number[to])
        table.append(row)
    return np.array(table, np.int64), states


def minimised(table: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge the states that no continuation tells apart.  The start stays state 0, and those inside a match come last."""
    block = np.unique(marks, return_inverse=True)[1]
    while True:
        signs = np.column_stack([block, block[table]])
        _, first, finer = np.unique(signs, axis=0, return_index=True, return_inverse=True)
        if len(first) == block.max() + 1:
            break
        block = finer.ravel()
    block, marks = finer.ravel(), marks[first]
    order = np.lexsort((np.arange(len(first)) != block[0], marks > 0))
    return np.argsort(order)[block[table[first]]][order], marks[order]


@dataclass(frozen=True)
class Automaton:
    """Transition arrays of all rules: ``table`` by state and byte class, ``marks`` the rules that each state is inside."""

    rules: tuple[Rule, ...]
    classes: bytes
    table: np.ndarray
    marks: np.ndarray
    heads: tuple[dict, ...]

    @classmethod
    def compile(cls, rules: tuple[Rule, ...]) -> Automaton:
        parts = []
        for rule in rules:
            head, run = parse(rule.head), parse(rule.run)
            parts.append((Steps(("cat", head, ("rep", run, rule.counted, rule.counted))), Steps(run).bytes[0]))
        used = {s for steps, run in parts for s in [*steps.bytes, run] if s is not None}
        groups: dict[tuple, int] = {}
        classes = bytes(groups.setdefault(tuple(b in s for s in used), len(groups)) for b in range(256))
        symbols = [classes.index(c) for c in range(len(groups))]

        tables, inside = [], []
        for steps, run in parts:

            def step(places: frozenset, byte: int, steps: Steps = steps, run: frozenset = run) -> frozenset:
                if places == FOUND and byte in run:
                    return FOUND
                after = steps.step((frozenset() if places == FOUND else places) | steps.start, byte)
                return FOUND if ACCEPT in after else after

            table, states = subsets(frozenset(), step, symbols)
            tables.append(table.tolist())
            inside.append([s == FOUND for s in states])
        table, states = subsets(
            (0,) * len(rules), lambda state, c: tuple(t[s][c] for t, s in zip(tables, state, strict=True)), range(len(symbols))
        )
        marks = np.array([sum(1 << i for i, s in enumerate(state) if inside[i][s]) for state in states])
        table, marks = minimised(table, marks)
        heads = tuple(cls._head(rule) for rule in rules)
        return cls(rules, classes, table, marks, heads)

    @staticmethod
    def _head(rule: Rule) -> dict:
        """The reversed head, which finds a match's start from where its run begins."""
        steps = Steps(backwards(parse(rule.head)))
        table, states = subsets(steps.start, steps.step, range(128))
        return {"table": table.tolist(), "starts": [ACCEPT in s for s in states], "dead": [not s for s in states]}

    def scanner(self) -> Callable[[bytes], list[tuple[int, int, int]]]:
        """A function that lists the matches of a UTF-8 text as rule number and places in bytes."""
        width = self.table.shape[1]
        table, marks, classes = (self.table * width).ravel().tolist(), np.repeat(self.marks, width).tolist(), self.classes
        quiet = int((self.marks == 0).sum()) * width
        count = len(self.rules)

        def begin(text: bytes, rule: int, run: int, least: int) -> int:
            head, state, start = self.heads[rule], 0, run
            for at in range(run - 1, least - 1, -1):
                if text[at] > 127:
                    break
                state = head["table"][state][text[at]]
                if head["dead"][state]:
                    break
                if head["starts"][state]:
                    start = at
            return start

        def scan(text: bytes) -> list[tuple[int, int, int]]:
            found, state = [], 0
            ends = [0] * count  # where the last match of each rule ended
            codes = enumerate((text + b"\xff").translate(classes))  # a byte of no rule closes what is open
            for at, code in codes:
                state = table[state + code]
                if state < quiet:
                    continue
                runs: dict[int, int] = {}
                now = marks[state]
                while now or runs:
                    for rule in range(count):
                        if now >> rule & 1:
                            runs.setdefault(rule, at + 1 - self.rules[rule].counted)
                        elif rule in runs:
                            run = runs.pop(rule)
                            if at - run >= self.rules[rule].least:
                                found.append((rule, begin(text, rule, run, ends[rule]), at))
                            ends[rule] = at
                    if not now:
                        break
                    at, code = next(codes)
                    state = table[state + code]
                    now = marks[state]
            return found

        return scan

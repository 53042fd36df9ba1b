"""Regular expressions over bytes as minimal deterministic automata in flat arrays.

Patterns may use literals, escapes, ``[classes]``, groups, ``|``, ``?``, ``*``,
``+`` and ``{n}``. Non-ASCII text is seen as its UTF-8 bytes.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

_PIECES = re.compile(r"\\x[0-9A-Fa-f]{2}|\\.|\[(?:\\.|[^\]])+\]|\{\d+\}|.", re.DOTALL)


def byte_set(atom: str, ignore_case: bool = False) -> frozenset[int]:
    """The bytes that one literal, escape or class accepts."""
    accepts = re.compile(atom.encode(), re.DOTALL | (re.IGNORECASE if ignore_case else 0)).fullmatch
    return frozenset(b for b in range(256) if accepts(bytes([b])))


def _parse(pattern: str, ignore_case: bool) -> tuple:
    """A tree of ("set", bytes), ("chain", parts), ("any", options), ("repeat", part, least, endless)."""
    pieces = _PIECES.findall(pattern)[::-1]

    def options() -> tuple:
        found = [chain()]
        while pieces and pieces[-1] == "|":
            pieces.pop()
            found.append(chain())
        return ("any", found)

    def chain() -> tuple:
        parts = []
        while pieces and pieces[-1] not in ("|", ")"):
            piece = pieces.pop()
            if piece == "(":
                part = options()
                pieces.pop()
            else:
                part = ("set", byte_set(piece, ignore_case))
            if pieces and re.fullmatch(r"[?*+]|\{\d+\}", pieces[-1]):
                mark = pieces.pop()
                if mark == "?":
                    part = ("any", [part, ("chain", [])])
                else:
                    least = int(mark[1:-1]) if mark[0] == "{" else int(mark == "+")
                    part = ("repeat", part, least, mark in "*+")
            parts.append(part)
        return ("chain", parts)

    return options()


class _Threads:
    """A non-deterministic automaton: byte moves and free moves between numbered states."""

    def __init__(self) -> None:
        self.moves: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self, *after: int) -> int:
        """A new state, reached freely from the states in ``after``."""
        self.moves.append([])
        self.free.append([])
        for earlier in after:
            self.free[earlier].append(len(self.free) - 1)
        return len(self.free) - 1

    def add(self, tree: tuple, start: int, backwards: bool) -> int:
        kind, body, *rest = tree
        if kind == "set":
            end = self.state()
            self.moves[start].append((body, end))
            return end
        if kind == "chain":
            for part in reversed(body) if backwards else body:
                start = self.add(part, start, backwards)
            return start
        if kind == "any":
            return self.state(*[self.add(option, self.state(start), backwards) for option in body])
        least, endless = rest
        for _ in range(least):
            start = self.add(body, start, backwards)
        if endless:
            start = self.state(start)
            self.free[self.add(body, start, backwards)].append(start)
        return start

    def closure(self, states: set[int]) -> frozenset[int]:
        waiting, seen = list(states), set(states)
        while waiting:
            for after in self.free[waiting.pop()]:
                if after not in seen:
                    seen.add(after)
                    waiting.append(after)
        return frozenset(seen)


@dataclass(frozen=True)
class Automaton:
    """Transitions in one array: ``table[state + classes[byte]]`` is the next state.

    States are multiples of the number of byte classes. Those from ``accepting``
    on accept, and ``labels`` names the patterns they accept.
    """

    classes: bytes
    table: list[int]
    start: int
    accepting: int
    dead: int | None
    labels: dict[int, tuple[int, ...]]


def compile_patterns(patterns: list[tuple[str, bool]], anywhere: bool = True, backwards: bool = False) -> Automaton:
    """One automaton for all ``(pattern, ignore_case)`` pairs.

    ``anywhere`` lets a match begin at every byte; ``backwards`` reads the
    patterns from their end. Built by subset construction, then minimised.
    """
    threads = _Threads()
    origin = threads.state()
    finals = {threads.add(_parse(pattern, ignore_case), threads.state(origin), backwards): number
              for number, (pattern, ignore_case) in enumerate(patterns)}

    sets = sorted({accepted for moves in threads.moves for accepted, _ in moves}, key=sorted)
    kinds: dict[tuple[bool, ...], int] = {}
    classes = bytes(kinds.setdefault(tuple(byte in accepted for accepted in sets), len(kinds)) for byte in range(256))
    sample = [classes.index(number) for number in range(len(kinds))]

    begin = threads.closure({origin})
    numbers, rows, waiting = {begin: 0}, [], [begin]
    for states in waiting:
        row = []
        for byte in sample:
            after = {end for state in states for accepted, end in threads.moves[state] if byte in accepted}
            after = threads.closure(after | {origin} if anywhere else after)
            if after not in numbers:
                numbers[after] = len(numbers)
                waiting.append(after)
            row.append(numbers[after])
        rows.append(row)
    labels = [tuple(sorted(finals[state] for state in states if state in finals)) for states in waiting]
    return _minimise(classes, rows, labels)


def _minimise(classes: bytes, rows: list[list[int]], labels: list[tuple[int, ...]]) -> Automaton:
    """Merge states that no continuation tells apart; accepting states come last."""
    group = [sorted(set(labels)).index(label) for label in labels]
    while True:
        seen: dict[tuple, int] = {}
        finer = [seen.setdefault((group[state], *[group[after] for after in row]), len(seen))
                 for state, row in enumerate(rows)]
        if len(seen) == len(set(group)):
            break
        group = finer
    chosen = {number: state for state, number in reversed(list(enumerate(group)))}
    order = sorted(chosen, key=lambda number: (bool(labels[chosen[number]]), number))
    width = max(classes) + 1
    place = {number: width * position for position, number in enumerate(order)}
    table = [place[group[after]] for number in order for after in rows[chosen[number]]]
    final = [place[number] for number in order if labels[chosen[number]]]
    dead = [place[number] for number in order if not labels[chosen[number]]
            and all(group[after] == number for after in rows[chosen[number]])]
    return Automaton(classes, table, place[group[0]], min(final, default=len(table)), dead[0] if dead else None,
                     {place[number]: labels[chosen[number]] for number in order if labels[chosen[number]]})

"""Many patterns as one minimal byte automaton, run over many pieces of text at a time."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LANE = 2048


class Nfa:
    """States with byte transitions and free moves, built from patterns.

    Understands literals, \\xHH and escaped characters, [classes], (groups), |, ?, *, +, {m} and {m,n}.
    """

    def __init__(self):
        self.steps: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.steps.append([])
        self.free.append([])
        return len(self.steps) - 1

    def add(self, pattern: str, start: int, any_case: bool = False) -> int:
        """Add a pattern from state ``start``; returns the state in which it has matched."""
        self.text, self.at, self.any_case = pattern, 0, any_case
        end = self.choice(start)
        if self.at < len(pattern):
            raise ValueError(f"unexpected {pattern[self.at]!r} at {self.at} in {pattern!r}")
        return end

    def choice(self, start: int) -> int:
        end = self.state()
        while True:
            at = start
            while self.at < len(self.text) and self.text[self.at] not in "|)":
                at = self.item(at)
            self.free[at].append(end)
            if self.at >= len(self.text) or self.text[self.at] == ")":
                return end
            self.at += 1

    def item(self, start: int) -> int:
        """One atom with its repeat; an atom that repeats is read again for every copy."""
        begin = self.at
        first = self.state()
        self.free[start].append(first)
        end = self.atom(first)
        sign = self.text[self.at : self.at + 1]
        if sign in ("?", "*", "+"):
            self.at += 1
            least, most = {"?": (0, 1), "*": (0, None), "+": (1, None)}[sign]
        elif sign == "{":
            close = self.text.index("}", self.at)
            low, _, high = self.text[self.at + 1 : close].partition(",")
            least, most = int(low), int(high or low)
            self.at = close + 1
        else:
            return end
        after = self.at
        if most is None:
            self.free[end].append(first)
        skips = [start] if least == 0 else []
        for copy in range(1, most or 1):
            if copy >= least:
                skips.append(end)
            self.at = begin
            end = self.atom(end)
        self.at = after
        last = self.state()
        for s in (*skips, end):
            self.free[s].append(last)
        return last

    def atom(self, start: int) -> int:
        c = self.text[self.at]
        if c == "(":
            self.at += 1
            end = self.choice(start)
            self.at += 1
            return end
        end = self.state()
        self.steps[start].append((self.symbols(), end))
        return end

    def symbols(self) -> frozenset[int]:
        if self.text[self.at] != "[":
            found = {self.symbol()}
        else:
            found = set()
            self.at += 1
            while self.text[self.at] != "]":
                low = high = self.symbol()
                if self.text[self.at] == "-" and self.text[self.at + 1] != "]":
                    self.at += 1
                    high = self.symbol()
                found |= set(range(low, high + 1))
            self.at += 1
        if self.any_case:
            found |= {ord(chr(b).swapcase()) for b in found if b < 128}
        return frozenset(found)

    def symbol(self) -> int:
        c = self.text[self.at]
        self.at += 1
        if c != "\\":
            return ord(c)
        c = self.text[self.at]
        self.at += 1
        if c != "x":
            return ord(c)
        self.at += 2
        return int(self.text[self.at - 2 : self.at], 16)

    def closure(self, state: int) -> frozenset[int]:
        """The states reached by free moves that have steps or end a pattern."""
        seen, todo = {state}, [state]
        while todo:
            for s in self.free[todo.pop()]:
                if s not in seen:
                    seen.add(s)
                    todo.append(s)
        return frozenset(s for s in seen if self.steps[s] or not self.free[s])


@dataclass(frozen=True)
class Automaton:
    """``moves[state + kind]`` is the next state, where ``kinds`` gives the kind of each byte; states
    are numbered in steps of the number of kinds. ``found`` has the bits of the patterns that end."""

    kinds: bytes
    moves: np.ndarray
    found: np.ndarray
    resets: np.ndarray

    def scan(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Places (index after the last byte) where some pattern ends, and the bits of those patterns.

        The bytes are cut into lanes that advance together, each from the start state. A lane whose
        predecessor ends in another state is run again, until it meets its earlier path.
        """
        codes = np.frombuffer(data.translate(self.kinds), np.uint8)
        lanes = max(1, -(-len(codes) // LANE))
        padded = np.zeros(lanes * LANE, np.uint8)
        padded[: len(codes)] = codes
        steps = np.ascontiguousarray(padded.reshape(lanes, LANE).T)
        path = np.empty((LANE, lanes), np.int32)
        now = np.zeros(lanes, np.int32)
        for t in range(LANE):
            now = path[t] = self.moves[now + steps[t]]
        entry = np.zeros(lanes, np.int32)
        while len(again := np.flatnonzero(path[-1, :-1] != entry[1:]) + 1):
            entry[again] = now = path[-1, again - 1]
            for t in range(LANE):
                now = self.moves[now + steps[t, again]]
                differ = now != path[t, again]
                again, now = again[differ], now[differ]
                if not len(again):
                    break
                path[t, again] = now
        bits = self.found[path]
        t, lane = np.nonzero(bits)
        places = lane * LANE + t + 1
        order = np.argsort(places)
        inside = order[: np.searchsorted(places[order], len(codes), "right")]
        return places[inside], bits[t, lane][inside]


def compile_patterns(patterns: list[tuple[str, bool]]) -> Automaton:
    """The minimal automaton that finds every (pattern, any case) at once, wherever it ends."""
    nfa = Nfa()
    start = nfa.state()
    ends = []
    for pattern, any_case in patterns:
        own = nfa.state()
        nfa.free[start].append(own)
        ends.append(nfa.add(pattern, own, any_case))
    sets = sorted({s for steps in nfa.steps for s, _ in steps}, key=sorted)
    kind_of: dict[tuple[bool, ...], int] = {}
    kinds = [kind_of.setdefault(tuple(b in s for s in sets), len(kind_of)) for b in range(256)]
    sample = [kinds.index(k) for k in range(len(kind_of))]

    first = nfa.closure(start)
    reach = [[frozenset().union(*(nfa.closure(to) for symbols, to in steps if b in symbols)) for b in sample] for steps in nfa.steps]
    numbers, todo, table = {first: 0}, [first], []
    for states in todo:
        row = []
        for k in range(len(sample)):
            reached = first.union(*(reach[s][k] for s in states))
            if reached not in numbers:
                numbers[reached] = len(numbers)
                todo.append(reached)
            row.append(numbers[reached])
        table.append(row)
    moves = np.array(table)
    found = np.array([sum(1 << k for k, e in enumerate(ends) if e in states) for states in todo])

    block = np.unique(found, return_inverse=True)[1]
    while True:  # states are alike while they find the same and lead to states that are alike
        finer = np.unique(np.column_stack([block, block[moves]]), axis=0, return_inverse=True)[1].ravel()
        if finer.max() == block.max():
            break
        block = finer
    # The start state becomes number 0.
    block = np.where(block == block[0], 0, np.where(block == 0, block[0], block))
    one = np.unique(block, return_index=True)[1]
    moves, found = block[moves[one]], found[one]
    resets = np.array([(moves[:, k] == 0).all() for k in kinds])
    width = len(sample)
    spread = np.zeros(len(one) * width, np.int16)
    spread[::width] = found
    return Automaton(bytes(kinds), (moves * width).astype(np.int32).ravel(), spread, resets)

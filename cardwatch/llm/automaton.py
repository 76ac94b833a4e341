"""One automaton for many search rules, scanned over all bytes once.

Each rule's regular expression becomes a deterministic search automaton by subset
construction; the automata are multiplied into one, which is minimised and stored
as arrays. It reports where a rule's leftmost match ends. A second automaton per
rule, built from the reversed expression, runs back from there to its start.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

#: Bytes between the points where long text is cut for scanning side by side.
STRIDE = 1024
#: When fewer stretches than this are left, each is finished on its own.
FEW = 128


class _Parser:
    """Expressions of literals, ``\\x20`` and ``\\.`` escapes, sets, groups, ``|`` and ``? * + {n}``."""

    def __init__(self, pattern: str):
        self.text, self.at = pattern.encode(), 0

    def parse(self):
        node = self.alternatives()
        if self.at < len(self.text):
            raise ValueError(f"unexpected {chr(self.text[self.at])!r} in a rule")
        return node

    def peek(self) -> str:
        return chr(self.text[self.at]) if self.at < len(self.text) else ""

    def take(self) -> str:
        self.at += 1
        return chr(self.text[self.at - 1])

    def alternatives(self):
        options = [self.sequence()]
        while self.peek() == "|":
            self.take()
            options.append(self.sequence())
        return ("or", options) if len(options) > 1 else options[0]

    def sequence(self):
        parts = []
        while self.peek() not in ("", "|", ")"):
            part = self.atom()
            while self.peek() and self.peek() in "?*+{":
                sign = self.take()
                if sign == "{":
                    count = ""
                    while self.peek() != "}":
                        count += self.take()
                    self.take()
                    part = ("then", [part] * int(count))
                else:
                    part = ("then", [part, ("*", part)]) if sign == "+" else (sign, part)
            parts.append(part)
        return ("then", parts)

    def atom(self):
        sign = self.take()
        if sign == "(":
            node = self.alternatives()
            self.take()
            return node
        if sign == "[":
            members = set()
            while self.peek() != "]":
                low = self.member()
                if self.peek() == "-" and self.text[self.at + 1:self.at + 2] != b"]":
                    self.take()
                    members |= set(range(low, self.member() + 1))
                else:
                    members.add(low)
            self.take()
            return ("set", frozenset(members))
        self.at -= 1
        return ("set", frozenset([self.member()]))

    def member(self) -> int:
        sign = self.take()
        if sign != "\\":
            return ord(sign)
        if (sign := self.take()) != "x":
            return ord(sign)
        self.at += 2
        return int(self.text[self.at - 2:self.at], 16)


def _reversed(node):
    kind, inner = node
    if kind == "set":
        return node
    if kind == "then":
        return kind, [_reversed(x) for x in reversed(inner)]
    return kind, [_reversed(x) for x in inner] if kind == "or" else _reversed(inner)


class _Moves:
    """A nondeterministic automaton: byte moves and free moves between numbered states."""

    def __init__(self, node):
        self.by_byte: list[tuple[frozenset, int] | None] = []
        self.free: list[list[int]] = []
        self.first = self.state()
        self.last = self.build(node, self.first)

    def state(self) -> int:
        self.by_byte.append(None)
        self.free.append([])
        return len(self.free) - 1

    def build(self, node, start: int) -> int:
        kind, inner = node
        if kind == "then":
            for part in inner:
                start = self.build(part, start)
            return start
        end = self.state()
        if kind == "set":
            self.by_byte[start] = (inner, end)
            return end
        for part in inner if kind == "or" else [inner]:
            own = self.state()
            self.free[start].append(own)
            self.free[self.build(part, own)].append(own if kind == "*" else end)
            if kind == "*":
                self.free[own].append(end)
        if kind == "?":
            self.free[start].append(end)
        return end

    def closed(self, states) -> frozenset:
        found, left = set(), list(states)
        while left:
            if (s := left.pop()) not in found:
                found.add(s)
                left.extend(self.free[s])
        return frozenset(found)

    def step(self, states: frozenset, byte: int) -> frozenset:
        return self.closed(m[1] for s in states if (m := self.by_byte[s]) and byte in m[0])


def _search_step(moves: _Moves, threads: tuple, byte: int) -> tuple[tuple, bool]:
    """Advance a leftmost search: thread sets by start, the earliest first.

    Once a thread has matched, no later start counts. Returns the new threads and
    whether a match ended just before ``byte``.
    """
    matched = bool(threads) and moves.last in threads[-1]
    starts = threads if matched else (*threads, moves.closed([moves.first]))
    seen, kept = set(), []
    for thread in starts:
        if moved := moves.step(thread, byte) - seen:
            seen |= moved
            kept.append(moved)
            if moves.last in moved:
                break
    if matched and not kept:
        return _search_step(moves, (), byte)[0], True
    if matched and moves.last not in kept[-1] or kept and moves.last in kept[-1] and len(kept) > 1:
        raise ValueError("a rule must end with its longest run, and its matches must not overlap undecided")
    return tuple(kept), False


@dataclass
class Automaton:
    """``following[s * 256 + b]``: next state; ``ended``: bits of the rules whose match ended before byte b."""

    following: np.ndarray
    ended: np.ndarray
    resets: np.ndarray
    backward: list[tuple[list[list[int]], list[bool]]]

    @cached_property
    def rows(self) -> list[int]:
        return self.following.tolist()

    @cached_property
    def ended_bytes(self) -> bytes:
        return self.ended.tobytes()


def compile_rules(patterns: list[str]) -> Automaton:
    """One automaton for up to eight rules. State 0 is the start."""
    trees = [_Parser(p).parse() for p in patterns]
    rules = [_Moves(tree) for tree in trees]
    kinds = _byte_kinds(rules)
    examples = [int(np.flatnonzero(kinds == k)[0]) for k in range(kinds.max() + 1)]
    steps: list[dict] = [{} for _ in rules]

    def step(rule: int, threads: tuple, byte: int):
        if (threads, byte) not in steps[rule]:
            steps[rule][threads, byte] = _search_step(rules[rule], threads, byte)
        return steps[rule][threads, byte]

    states, todo = {((),) * len(rules): 0}, [((),) * len(rules)]
    following, ended = [], []
    for state in todo:
        row, ends = [], []
        for byte in examples:
            moved = [step(i, threads, byte) for i, threads in enumerate(state)]
            target = tuple(m[0] for m in moved)
            if target not in states:
                states[target] = len(states)
                todo.append(target)
            row.append(states[target])
            ends.append(sum(m[1] << i for i, m in enumerate(moved)))
        following.append(row)
        ended.append(ends)
    following, ended = _minimised(np.array(following), np.array(ended, dtype=np.uint8))
    following, ended = following[:, kinds], ended[:, kinds]
    return Automaton(following.astype(np.int32).ravel(), ended.ravel(), (following == 0).all(axis=0),
                     [_anchored(_Moves(_reversed(tree))) for tree in trees])


def _byte_kinds(rules: list[_Moves]) -> np.ndarray:
    """Bytes that no rule tells apart get the same number."""
    sets = sorted({m[0] for r in rules for m in r.by_byte if m}, key=sorted)
    marks = np.array([[b in s for s in sets] for b in range(256)])
    return np.unique(marks, axis=0, return_inverse=True)[1].ravel()


def _minimised(following: np.ndarray, ended: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge states with equal reports now and after any further bytes; the start stays state 0."""
    group = np.unique(ended, axis=0, return_inverse=True)[1].ravel()
    while True:
        finer = np.unique(np.column_stack([group, group[following]]), axis=0, return_inverse=True)[1].ravel()
        if finer.max() == group.max():
            break
        group = finer
    _, first, number = np.unique(group, return_index=True, return_inverse=True)
    order = np.argsort(first)
    rank = np.argsort(order)
    return rank[number.ravel()][following[first[order]]], ended[first[order]]


def _anchored(moves: _Moves) -> tuple[list[list[int]], list[bool]]:
    """Transition rows (-1: no match any more) and which states accept."""
    start = moves.closed([moves.first])
    states, todo, rows = {start: 0}, [start], []
    for state in todo:
        row = []
        for byte in range(256):
            target = moves.step(state, byte)
            if target and target not in states:
                states[target] = len(states)
                todo.append(target)
            row.append(states[target] if target else -1)
        rows.append(row)
    return rows, [moves.last in s for s in todo]


def scan(automaton: Automaton, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int]]:
    """(text, rule, end) of every match in several texts, by text, then end.

    Text is cut after bytes that take every state back to the start, and the
    stretches are scanned side by side, one byte of each at a time.
    """
    texts = len(offsets) - 1
    owner = np.repeat(np.arange(texts), np.diff(offsets))
    padded = np.full(len(data) + texts, 10, dtype=np.uint8)
    padded[np.arange(len(data)) + owner] = data
    cuts = np.flatnonzero(automaton.resets[padded])
    cuts = cuts[np.unique(np.minimum(np.searchsorted(cuts, np.arange(STRIDE, len(padded) + STRIDE, STRIDE)), len(cuts) - 1))] + 1
    starts, sizes = np.concatenate([[0], cuts[:-1]]), np.diff(cuts, prepend=0)
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    active = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")
    state = np.zeros(len(starts), dtype=np.int32)
    places, rules = [], []
    together = int(np.searchsorted(-active, -FEW, side="right"))
    for i, n in enumerate(active[:together]):
        at = state[:n] * 256 + padded[starts[:n] + i]
        ended = automaton.ended[at]
        state[:n] = automaton.following[at]
        if ended.any():
            hit = np.flatnonzero(ended)
            places.append(starts[hit] + i)
            rules.append(ended[hit])
    for lane in range(active[together] if together < len(active) else 0):
        at = int(starts[lane]) + together
        hits = _scan_on(automaton, int(state[lane]), padded[at:starts[lane] + sizes[lane]].tobytes())
        places.append(np.array([at + i for i, _ in hits], dtype=np.int64))
        rules.append(np.array([mask for _, mask in hits], dtype=np.uint8))
    if not places:
        return []
    places, rules = np.concatenate(places), np.concatenate(rules)
    begins = offsets[:-1] + np.arange(texts)
    text = np.searchsorted(begins, places, side="right") - 1
    found = [(t, rule, e) for t, e, mask in zip(text.tolist(), (places - begins[text]).tolist(), rules.tolist())
             for rule in range(8) if mask >> rule & 1]
    return sorted(found, key=lambda m: (m[0], m[2], m[1]))


def _scan_on(automaton: Automaton, state: int, text: bytes) -> list[tuple[int, int]]:
    """Places and rule bits of the matches that end in one stretch, scanned from ``state``."""
    following, ended, found = automaton.rows, automaton.ended_bytes, []
    for i, byte in enumerate(text):
        at = state << 8 | byte
        if ended[at]:
            found.append((i, ended[at]))
        state = following[at]
    return found


def match_start(automaton: Automaton, rule: int, text: bytes, end: int, least: int) -> int:
    """The first byte of the match of ``rule`` that ends at ``end``, not before ``least``."""
    rows, accepts = automaton.backward[rule]
    state, at, start = 0, end, end
    while at > least and (state := rows[state][text[at - 1]]) >= 0:
        at -= 1
        if accepts[state]:
            start = at
    return start

"""One deterministic automaton for many byte patterns, run over many text segments at once."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _constants as kind
from re import _parser

import numpy as np

#: Longer segments are cut, as a scan takes one step for each byte of the longest lane.
LANE = 1 << 12

Edges = list[list[tuple[np.ndarray | None, int]]]


def byte_set(items: Iterable[tuple], ignore_case: bool) -> np.ndarray:
    """The bytes that a parsed character class matches."""
    out, negate = np.zeros(256, bool), False
    for op, value in items:
        if op is kind.NEGATE:
            negate = True
        elif op is kind.LITERAL:
            out[value] = True
        elif op is kind.RANGE:
            out[value[0]: value[1] + 1] = True
        else:
            raise ValueError(f"unsupported in a byte class: {op}")
    if ignore_case:
        upper, lower = slice(ord("A"), ord("Z") + 1), slice(ord("a"), ord("z") + 1)
        out[upper] = out[lower] = out[upper] | out[lower]
    return out ^ negate


def add_parts(edges: Edges, parts: Iterable[tuple], at: int, ignore_case: bool) -> int:
    """Append a parsed pattern to a nondeterministic automaton, from state ``at``; returns the state it ends in.

    An edge without a byte set is free.
    """

    def step(label: np.ndarray | None, start: int) -> int:
        edges.append([])
        edges[start].append((label, len(edges) - 1))
        return len(edges) - 1

    for op, value in parts:
        if op is kind.LITERAL:
            at = step(byte_set([(op, value)], ignore_case), at)
        elif op is kind.IN:
            at = step(byte_set(value, ignore_case), at)
        elif op is kind.SUBPATTERN:
            at = add_parts(edges, value[3], at, ignore_case or bool(value[1] & re.IGNORECASE))
        elif op is kind.BRANCH:
            ends = [add_parts(edges, branch, step(None, at), ignore_case) for branch in value[1]]
            at = step(None, ends[0])
            for end in ends[1:]:
                edges[end].append((None, at))
        elif op is kind.MAX_REPEAT:
            least, most, body = value
            for _ in range(least):
                at = add_parts(edges, body, at, ignore_case)
            if most is kind.MAXREPEAT:
                start = at = step(None, at)
                edges[add_parts(edges, body, start, ignore_case)].append((None, start))
            else:
                skips = [at]
                for _ in range(most - least):
                    skips.append(at := add_parts(edges, body, at, ignore_case))
                at = step(None, at)
                for skip in skips[:-1]:
                    edges[skip].append((None, at))
        else:
            raise ValueError(f"unsupported in a pattern: {op}")
    return at


@dataclass(frozen=True)
class Automaton:
    """``table[state, symbol]`` is the next state. State 0 starts a segment; state ``found`` has seen a match and stays.

    ``symbols`` maps bytes to table columns. A byte in ``breaks`` leads back to the start from every state, so no
    match holds one and a text can be cut there.
    """

    table: np.ndarray
    symbols: np.ndarray
    breaks: np.ndarray
    found: int

    def segments_with_match(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the segments between breaks (or borders of texts) in which any pattern matches.

        Segments are cut into lanes of at most ``LANE`` bytes, which advance together. A lane first runs from the start state. Lanes that
        the one before leaves in another state run again from there, until all states fit. That takes few runs, as only an unfinished match
        reaches into the next lane.
        """
        border = np.zeros(len(data) + 1, bool)
        border[offsets] = True
        apart = self.breaks[data]
        before, after = border[:-1].copy(), border[1:].copy()
        before[1:] |= apart[:-1]
        after[:-1] |= apart[1:]
        starts, ends = np.flatnonzero(before & ~apart), np.flatnonzero(after & ~apart) + 1
        cuts = -(-(ends - starts) // LANE)
        segment = np.repeat(np.arange(len(starts)), cuts)
        lanes = starts[segment] + LANE * (np.arange(len(segment)) - np.repeat(np.cumsum(cuts) - cuts, cuts))
        lengths = np.minimum(ends[segment] - lanes, LANE)
        symbols = self.symbols[data]
        entered = np.zeros(len(lanes), np.int32)
        left = self.run(symbols, lanes, lengths, entered)
        later = np.flatnonzero(segment[1:] == segment[:-1]) + 1
        while len(later):
            # After a match it doesn't matter what else the segment holds.
            state = np.where(left[later - 1] == self.found, 0, left[later - 1])
            changed = state != entered[later]
            again = later[changed]
            if not len(again):
                break
            entered[again] = state[changed]
            left[again] = self.run(symbols, lanes[again], lengths[again], entered[again])
        hit = np.unique(segment[left == self.found])
        return starts[hit], ends[hit]

    def run(self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, states: np.ndarray) -> np.ndarray:
        """The state that each lane ends in, one byte of all lanes per step, the longest first, so that those still running are always a prefix."""
        order = np.argsort(-lengths, kind="stable")
        starts, lengths, states = starts[order], lengths[order], states[order]
        flat, width = self.table.ravel(), self.table.shape[1]
        running = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), "left")
        for k, n in enumerate(running.tolist()):
            states[:n] = flat[states[:n] * width + symbols[starts[:n] + k]]
        out = np.empty_like(states)
        out[order] = states
        return out


def compile_patterns(patterns: Iterable[str]) -> Automaton:
    """Subset construction of an automaton that finds any of ``patterns`` anywhere, then minimisation.

    Patterns are regular expressions over bytes with literals, classes, groups, alternatives and greedy repeats.
    """
    edges: Edges = [[]]
    accepting = set()
    for pattern in patterns:
        edges.append([])
        edges[0].append((None, len(edges) - 1))
        accepting.add(add_parts(edges, _parser.parse(pattern), len(edges) - 1, False))
    labels = np.unique(np.array([label for out in edges for label, _ in out if label is not None]), axis=0)
    classes, symbols = np.unique(labels.T, axis=0, return_inverse=True)
    sample = [int(np.flatnonzero(symbols.ravel() == k)[0]) for k in range(len(classes))]

    def closed(states: Iterable[int]) -> frozenset[int]:
        seen, todo = set(), list(states)
        while todo:
            if (s := todo.pop()) not in seen:
                seen.add(s)
                todo += [to for label, to in edges[s] if label is None]
        return frozenset(seen)

    closures = [closed([s]) for s in range(len(edges))]
    moves = [[frozenset().union(*(closures[to] for label, to in out if label is not None and label[b])) for b in sample] for out in edges]
    start, found = closures[0], frozenset([-1])
    numbers, todo, rows = {start: 0, found: 1}, [start], {1: [1] * len(sample)}
    while todo:
        states = todo.pop()
        row = []
        for k in range(len(sample)):
            to = start.union(*(moves[s][k] for s in states))
            to = found if to & accepting else to
            if to not in numbers:
                numbers[to] = len(numbers)
                todo.append(to)
            row.append(numbers[to])
        rows[numbers[states]] = row
    return minimised(np.array([rows[k] for k in range(len(rows))]), symbols.ravel())


def minimised(table: np.ndarray, symbols: np.ndarray) -> Automaton:
    """Merge states that no input tells apart: refine a partition of the states until it stays the same."""
    part, n = (np.arange(len(table)) == 1).astype(np.int64), 2
    while True:
        _, first, part = np.unique(np.column_stack([part, part[table]]), axis=0, return_index=True, return_inverse=True)
        part = part.ravel()
        if len(first) == n:
            break
        n = len(first)
    small = part[table[first]]
    names = np.empty(n, np.int64)
    names[[part[0], *(k for k in range(n) if k != part[0])]] = np.arange(n)
    found = int(names[part[1]])
    ordered = names[small][np.argsort(names)]
    back = np.delete(ordered, found, axis=0) == 0
    return Automaton(ordered.astype(np.int32), symbols.astype(np.int32), back.all(axis=0)[symbols], found)

"""Minimal acyclic automata of sorted byte strings, numbering the strings in order."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from os.path import commonprefix

import numpy as np


class Automaton:
    """The smallest automaton that accepts just the given sorted, distinct strings.

    Strings are added in order.  Once the next string leaves a branch, the
    branch can't change any more, and each of its states is replaced by an
    equal one met before, if any.  Every arc holds how many accepted strings
    come before those through it, so the sum along a path is the string's
    position in the sorted order.
    """

    def __init__(self, strings: Iterable[bytes]):
        self.arcs: list[tuple[tuple[int, int, int], ...]] = []  # (label, target, strings before)
        self.final: list[bool] = []
        self.accepted: list[int] = []
        self._known: dict[tuple, int] = {}
        open_states: list[tuple[bool, list[tuple[int, int]]]] = [(False, [])]
        previous = b""
        for string in strings:
            shared = len(commonprefix([previous, string]))
            self._close(open_states, previous, shared)
            open_states.extend((False, []) for _ in string[shared:])
            open_states[-1] = (True, open_states[-1][1])
            previous = string
        self._close(open_states, previous, 0)
        self.root = self._settle(*open_states[0])
        self._known.clear()

    def _close(self, open_states: list, string: bytes, depth: int) -> None:
        while len(open_states) > depth + 1:
            target = self._settle(*open_states.pop())
            open_states[-1][1].append((string[len(open_states) - 1], target))

    def _settle(self, final: bool, arcs: list[tuple[int, int]]) -> int:
        key = final, *arcs
        if key not in self._known:
            self._known[key] = len(self.arcs)
            before, numbered = int(final), []
            for label, target in arcs:
                numbered.append((label, target, before))
                before += self.accepted[target]
            self.arcs.append(tuple(numbered))
            self.final.append(final)
            self.accepted.append(before)
        return self._known[key]

    def one_edit_pairs(self) -> Iterator[tuple[int, int]]:
        """Positions of every two accepted strings that differ by one edit.

        This enumerates the composition of the automaton, a transducer that
        changes, adds or drops one byte, and the automaton again.  Before the
        edit both sides are in one state; after it they follow equal labels.
        A byte next to an equal one could be dropped in several places: only
        the last place counts.
        """
        waiting = [(self.root, 0)]
        while waiting:
            state, before = waiting.pop()
            arcs = self.arcs[state]
            for at, (label, target, skipped) in enumerate(arcs):
                waiting.append((target, before + skipped))
                for left, right in self._shared_endings(target, state, label):
                    yield before + skipped + left, before + right
                for _, other, other_skipped in arcs[at + 1:]:
                    for left, right in self._shared_endings(target, other):
                        yield before + skipped + left, before + other_skipped + right

    def _shared_endings(self, one: int, other: int, unlike: int = -1) -> Iterator[tuple[int, int]]:
        """Positions, within both states, of the strings that both accept and that don't start with ``unlike``."""
        waiting = [(one, other, 0, 0)]
        while waiting:
            one, other, left, right = waiting.pop()
            if one == other:
                yield from zip(range(left, left + self.accepted[one]), range(right, right + self.accepted[one]))
                continue
            if self.final[one] and self.final[other]:
                yield left, right
            arcs = {label: (target, skipped) for label, target, skipped in self.arcs[other]}
            for label, target, skipped in self.arcs[one]:
                if label != unlike and label in arcs:
                    waiting.append((target, arcs[label][0], left + skipped, right + arcs[label][1]))
            unlike = -1

    def table(self) -> Transducer:
        sizes = [len(arcs) for arcs in self.arcs]
        states = np.repeat(np.arange(len(sizes), dtype=np.int64), sizes)
        arcs = np.array([arc for arcs in self.arcs for arc in arcs], np.int64).reshape(-1, 3)
        return Transducer(states << 8 | arcs[:, 0], arcs[:, 1], arcs[:, 2], np.array(self.final), self.root)


class Transducer:
    """An automaton as arrays that turns many strings into their positions at once, and back."""

    def __init__(self, keys: np.ndarray, targets: np.ndarray, skipped: np.ndarray, final: np.ndarray, root: int):
        self.keys, self.targets, self.skipped, self.final, self.root = keys, targets, skipped, final, root

    def positions(self, strings: list[bytes]) -> np.ndarray:
        """Position of each string in the sorted order, or -1; one step reads a byte of every string still alive."""
        lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        starts = np.cumsum(lengths) - lengths
        data = np.frombuffer(b"".join(strings), np.uint8)
        state = np.full(len(strings), self.root, np.int64)
        position = np.zeros(len(strings), np.int64)
        alive, at = np.arange(len(strings)), 0
        while len(alive := alive[lengths[alive] > at]):
            key = state[alive] << 8 | data[starts[alive] + at]
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            found = self.keys[arc] == key if len(self.keys) else np.zeros(len(key), bool)
            state[alive[~found]] = -1
            alive, arc = alive[found], arc[found]
            position[alive] += self.skipped[arc]
            state[alive] = self.targets[arc]
            at += 1
        return np.where((state >= 0) & self.final[state], position, -1)

    def string(self, position: int) -> bytes:
        """The string at a position."""
        state, labels = self.root, []
        while position or not self.final[state]:
            first, last = np.searchsorted(self.keys, (state << 8, (state + 1) << 8))
            arc = first + np.searchsorted(self.skipped[first:last], position, "right") - 1
            labels.append(int(self.keys[arc]) & 255)
            position -= int(self.skipped[arc])
            state = int(self.targets[arc])
        return bytes(labels)

"""A trie of integer sequences in two arrays, BASE and CHECK.

The child of state ``s`` for code ``c`` is ``t = BASE[s] + c``, and it exists if
``CHECK[t] == s``.  Every step down is two look-ups, whatever the number of children.
"""

from __future__ import annotations

from collections import deque


class DoubleArray:
    """Packs sorted, distinct sequences of positive codes; ``states`` lists all states, parents first."""

    ROOT = 0

    def __init__(self, paths: list[tuple[int, ...]]):
        self.base, self.check, self.states = [0], [-1], [self.ROOT]
        self.taken, self.full = bytearray(b"\1"), 1  # all places before ``full`` are taken
        queue = deque([(self.ROOT, 0, len(paths), 0)])
        while queue:
            state, low, high, depth = queue.popleft()
            if low < high and len(paths[low]) == depth:
                low += 1
            children = []
            while low < high:
                code, first = paths[low][depth], low
                while low < high and paths[low][depth] == code:
                    low += 1
                children.append((code, first, low))
            if children:
                base = self.base[state] = self._free_base([c for c, _, _ in children])
                for code, first, last in children:
                    child = base + code
                    self.taken[child], self.check[child] = 1, state
                    self.states.append(child)
                    queue.append((child, first, last, depth + 1))

    def _free_base(self, codes: list[int]) -> int:
        """The first place where all children fit; the arrays grow as needed."""
        at = self.taken.find(0, self.full)
        self.full = at if at >= 0 else len(self.taken)
        while True:
            at = at if at >= 0 else len(self.taken)
            base = at - codes[0]
            more = base + codes[-1] + 1 - len(self.taken)
            if more > 0:
                self.taken.extend(bytes(more))
                self.base.extend([0] * more)
                self.check.extend([-1] * more)
            if not any(self.taken[base + c] for c in codes):
                return base
            at = self.taken.find(0, at + 1)

    def walk(self, path: tuple[int, ...]):
        """The states of a stored path, from the root down."""
        state = self.ROOT
        yield state
        for code in path:
            child = self.base[state] + code
            if not 0 <= child < len(self.check) or self.check[child] != state:
                raise KeyError(path)
            state = child
            yield state

"""A trie packed into two arrays, over sequences of small whole numbers."""

from __future__ import annotations

_FREE, _ROOT = -1, -2


class DoubleArray:
    """The child of a node by ``code`` lies in slot ``base[node] + code`` if ``check`` names the node there.

    Nodes are slots; the root is slot 0. A node's base may be negative, so that a single child fits
    any free slot and the arrays hold little more than the nodes.
    """

    def __init__(self, sequences: list[list[int]]):
        """Pack distinct sequences given in ascending order."""
        self.base, self.check, self._lowest = [0], [_ROOT], 1
        todo = [(0, 0, 0, len(sequences))]
        while todo:
            node, depth, start, stop = todo.pop()
            if start < stop and len(sequences[start]) == depth:
                start += 1  # ends at this node; as the shortest it comes first
            groups = []
            for i in range(start, stop):
                code = sequences[i][depth]
                if not groups or groups[-1][0] != code:
                    groups.append((code, i))
            if groups:
                self._place(node, [code for code, _ in groups])
                ends = [i for _, i in groups[1:]] + [stop]
                todo += [(self.base[node] + code, depth + 1, i, end) for (code, i), end in zip(groups, ends)]

    def _next_free(self, slot: int) -> int:
        while slot < len(self.check) and self.check[slot] != _FREE:
            slot += 1
        return slot

    def _place(self, node: int, codes: list[int]) -> None:
        slot = self._lowest = self._next_free(self._lowest)
        size = len(self.check)
        while any(slot + c - codes[0] < size and self.check[slot + c - codes[0]] != _FREE for c in codes):
            slot = self._next_free(slot + 1)
        base = self.base[node] = slot - codes[0]
        more = base + codes[-1] + 1 - size
        if more > 0:
            self.check += [_FREE] * more
            self.base += [0] * more
        for code in codes:
            self.check[base + code] = node

    def child(self, node: int, code: int) -> int | None:
        """The slot of a node's child, or None."""
        slot = self.base[node] + code
        return slot if 0 < slot < len(self.check) and self.check[slot] == node else None

    def walk(self, sequence: list[int]) -> list[int]:
        """The slots from the root along ``sequence``, as far as the trie goes."""
        path = [0]
        for code in sequence:
            slot = self.child(path[-1], code)
            if slot is None:
                break
            path.append(slot)
        return path

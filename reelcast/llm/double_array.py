"""A trie over sequences, packed into the two arrays BASE and CHECK."""

from __future__ import annotations

from collections.abc import Hashable, Sequence
from itertools import groupby

#: Free places tried for the children of a node before they go behind all others.
_TRIES = 16


class DoubleArrayTrie:
    """Nodes are places in two arrays; place 0 is the root.

    The child of ``node`` by an item with the dense id ``i`` lies at ``base[node] + i``, and
    ``check`` there names ``node``.  Items get their ids as they are packed, so new siblings
    lie side by side.
    """

    def __init__(self, sequences: Sequence[Sequence[Hashable]]) -> None:
        """Pack different sequences, given in order."""
        self.base, self.check = [0], [0]
        self.ids: dict[Hashable, int] = {}
        self.nodes = [0]  # parents before their children
        self._free = 1
        waiting = [(0, 0, 0, len(sequences))]
        while waiting:
            node, depth, first, end = waiting.pop()
            first += first < end and len(sequences[first]) == depth  # the sequence that ends here
            children = []
            for item, own in groupby(range(first, end), lambda i: sequences[i][depth]):
                size = sum(1 for _ in own)
                children.append((self.ids.setdefault(item, len(self.ids)), first, first + size))
                first += size
            if children:
                self.base[node] = self._room([c[0] for c in children])
                for code, a, b in children:
                    child = self.base[node] + code
                    self.check[child] = node
                    self.nodes.append(child)
                    waiting.append((child, depth + 1, a, b))

    def child(self, node: int, item: Hashable) -> int | None:
        """The node that ``item`` leads to, if there is one."""
        code = self.ids.get(item)
        if code is None:
            return None
        place = self.base[node] + code
        return place if 0 < place < len(self.check) and self.check[place] == node else None

    def _room(self, codes: list[int]) -> int:
        """A base that puts all codes on free places."""
        least, most = min(codes), max(codes)
        end = len(self.check)
        while self._free < end and self.check[self._free] >= 0:
            self._free += 1
        place = self._free
        for _ in range(_TRIES):
            while place < end and self.check[place] >= 0:
                place += 1
            if all(place - least + c >= end or self.check[place - least + c] < 0 for c in codes):
                break
            place += 1
        else:
            place = end
        grow = place - least + most + 1 - end
        if grow > 0:
            self.check += [-1] * grow
            self.base += [0] * grow
        return place - least

"""A ternary search tree over sequences of numbered turns."""

from __future__ import annotations

from collections.abc import Iterator, Sequence


def median_first(count: int) -> Iterator[int]:
    """0 to count - 1, each range's median before its halves, which keeps search trees flat for sorted input."""
    ranges = [(0, count)]
    for low, high in ranges:
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(low, middle), (middle + 1, high)]


class TurnTrie:
    """Node 0 is the root. The children of a node form a binary search tree by turn; parents come before their children."""

    def __init__(self) -> None:
        self.turn, self.parent, self.depth = [-1], [-1], [0]
        self.lower, self.higher, self.down = [0], [0], [0]

    def __len__(self) -> int:
        return len(self.turn)

    def insert(self, turns: Sequence[int]) -> int:
        """The node that the sequence ends in."""
        node = 0
        for turn in turns:
            links, at = self.down, node
            while (child := links[at]) and self.turn[child] != turn:
                links, at = self.lower if turn < self.turn[child] else self.higher, child
            if not child:
                child = links[at] = len(self)
                self.turn.append(turn)
                self.parent.append(node)
                self.depth.append(self.depth[node] + 1)
                for empty in (self.lower, self.higher, self.down):
                    empty.append(0)
            node = child
        return node

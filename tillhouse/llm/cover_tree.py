"""Cover trees over unit vectors and the search for all close pairs between two of them."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

LEAF = 64
#: Rounding of distances between unit vectors; bounds are widened by it, so that only exact products decide.
SLACK = 1e-7


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * left @ right.T))


@dataclass
class Node:
    """Points low to high of the tree's order, none farther than ``radius`` from ``center``."""

    center: np.ndarray
    radius: float
    low: int
    high: int
    children: list[Node] = field(default_factory=list)


class CoverTree:
    """Nested levels: the children of a node cover its points with half the radius.

    A node whose points are too scattered for that stays a leaf.
    """

    def __init__(self, points: np.ndarray) -> None:
        self.order = np.arange(len(points))
        self.points = points
        self.root = self._build(points[0], 2.0, 0, len(points))
        self.points = points[self.order]

    def _build(self, center: np.ndarray, reach: float, low: int, high: int) -> Node:
        own = self.order[low:high]
        node = Node(center, float(distances(center[None], self.points[own]).max()), low, high)
        reach = min(reach, node.radius) / 2
        if high - low <= LEAF or reach < 1e-3:
            return node
        left, groups = own, []
        while len(left):
            near = distances(self.points[left[:1]], self.points[left])[0] <= reach
            near[0] = True
            groups.append(left[near])
            left = left[~near]
            if len(groups) > 8 and len(groups) * 8 > high - low - len(left):
                return node
        self.order[low:high] = np.concatenate(groups)
        for group in groups:
            node.children.append(self._build(self.points[group[0]], reach, low, low + len(group)))
            low += len(group)
        return node


class Forest:
    """Components of points joined one by one; the joins that connected something are the edges."""

    def __init__(self, size: int) -> None:
        self.parent = list(range(size))
        self.edges: list[tuple[int, int]] = []

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def join(self, i: int, j: int) -> None:
        a, b = self.root(i), self.root(j)
        if a != b:
            self.parent[a] = b
            self.edges.append((i, j))


def close_pairs(left: CoverTree, right: CoverTree, cosine: float, left_weight: np.ndarray, right_weight: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int]]]:
    """Weights linked to each left and each right point, and edges (left, right) that connect what is linked.

    Both trees are walked together. Node pairs that their radii keep apart are
    dropped, those that lie within reach as a whole are linked as a whole, and
    the points of two leaves are compared.
    """
    reach = float(np.sqrt(2 - 2 * cosine))
    lw, rw = left_weight[left.order], right_weight[right.order]
    to_left, to_right = np.zeros(len(lw), np.int64), np.zeros(len(rw), np.int64)
    forest, n = Forest(len(lw) + len(rw)), len(lw)
    stack = [(left.root, right.root)]
    while stack:
        a, b = stack.pop()
        apart = float(distances(a.center[None], b.center[None])[0, 0])
        if apart - a.radius - b.radius > reach + SLACK:
            continue
        if apart + a.radius + b.radius < reach - SLACK:
            to_left[a.low : a.high] += rw[b.low : b.high].sum()
            to_right[b.low : b.high] += lw[a.low : a.high].sum()
            for i in range(a.low, a.high):
                forest.join(i, n + b.low)
            for j in range(b.low, b.high):
                forest.join(a.low, n + j)
        elif a.children and (a.radius >= b.radius or not b.children):
            stack += [(child, b) for child in a.children]
        elif b.children:
            stack += [(a, child) for child in b.children]
        else:
            for low in range(a.low, a.high, 512):
                high = min(low + 512, a.high)
                linked = left.points[low:high] @ right.points[b.low : b.high].T >= cosine
                i, j = np.nonzero(linked)
                if not len(i):
                    continue
                to_left[low:high] += linked @ rw[b.low : b.high]
                to_right[b.low : b.high] += lw[low:high] @ linked
                # A star per point first; then only pairs whose ends are still apart.
                for k in np.r_[np.unique(i, return_index=True)[1], np.unique(j, return_index=True)[1]].tolist():
                    forest.join(low + int(i[k]), n + b.low + int(j[k]))
                roots = np.array([forest.root(x) for x in [*range(low, high), *range(n + b.low, n + b.high)]])
                for k in np.flatnonzero(roots[i] != roots[high - low + j]).tolist():
                    forest.join(low + int(i[k]), n + b.low + int(j[k]))
    back_left, back_right = np.empty_like(to_left), np.empty_like(to_right)
    back_left[left.order], back_right[right.order] = to_left, to_right
    return back_left, back_right, [(int(left.order[i]), int(right.order[j - n])) if i < n else (int(left.order[j]), int(right.order[i - n])) for i, j in forest.edges]

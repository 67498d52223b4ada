"""Exact pairs of close unit vectors by traversing two cover trees together."""

from __future__ import annotations

import numpy as np

from vitalis.llm.components import join_classes

#: Above the rounding error of a distance between nearly equal unit vectors.
SLACK = 1e-6
BATCH = 256
#: So few members are compared one by one sooner than as a node.
FEW = 8


class Node:
    """Members within `radius` of a centre that is one of them.

    Children cover the members with smaller balls, of the next radius in a
    series that halves, and the centre is again the centre of a child. They are made when a
    traversal first needs them."""

    def __init__(self, points: np.ndarray, members: np.ndarray, radius: float):
        self.points, self.members, self.radius = points, members, radius
        self._children: list[Node] | None = None

    @property
    def children(self) -> list[Node]:
        if self._children is None:
            if self.radius > 0:
                reach = 2.0
                while reach >= self.radius:
                    reach /= 2
                self._children = cover(self.points, self.members, reach)
            else:
                self._children = [self]
            self.centres = np.array([c.members[0] for c in self._children])
            self.radii = np.array([c.radius for c in self._children])
            self.sizes = np.array([len(c.members) for c in self._children])
            self.below = np.concatenate([c.members for c in self._children])
        return self._children


def distance(cosine: np.ndarray) -> np.ndarray:
    """Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(0.0, 2.0 - 2.0 * cosine))


def cover(points: np.ndarray, members: np.ndarray, reach: float) -> list[Node]:
    """Nodes whose centres lie further than `reach` apart and hold every
    member within `reach` of a centre; the first member is a centre. Members of
    nodes with only a FEW are nodes of their own. Wide nodes come first, so that
    the blocks of a comparison hold nodes of similar radius."""
    nodes = []
    while len(members):
        cosines = points[members] @ points[members[:BATCH]].T
        cosines[np.arange(cosines.shape[1]), np.arange(cosines.shape[1])] = 1.0
        near = cosines >= 1.0 - reach * reach / 2
        centres: list[int] = []
        for k in range(near.shape[1]):
            if not near[k, centres].any():
                centres.append(k)
        near = near[:, centres]
        owner = np.where(near.any(axis=1), near.argmax(axis=1), -1)
        order = np.argsort(owner, kind="stable")
        starts = np.searchsorted(owner[order], np.arange(len(centres) + 1))
        for c, k in enumerate(centres):
            own = order[starts[c] : starts[c + 1]]
            own = np.concatenate([[k], own[own != k]])
            radius = float(distance(cosines[own, k].min()))
            if radius > 0 and len(own) <= FEW:
                nodes += [Node(points, members[[one]], 0.0) for one in own]
            else:
                nodes.append(Node(points, members[own], radius))
        members = members[owner < 0]
    return sorted(nodes, key=lambda node: -node.radius)


class Links:
    """For each point: the weight of the others within the threshold, and its class."""

    def __init__(self, points: np.ndarray, weights: np.ndarray, threshold: float):
        self.points, self.weights, self.threshold = points, weights, threshold
        self.reach = float(np.sqrt(2.0 - 2.0 * threshold))
        self.counts = np.zeros(len(points), np.int64)
        self.labels = np.arange(len(points))

    def tree(self, members: np.ndarray) -> Node:
        others = self.points[members[1:]] @ self.points[members[0]]
        return Node(self.points, members, float(distance(others.min(initial=1.0))))

    def add_within(self, root: Node) -> None:
        """Link the close pairs inside one tree."""
        stack = [root]
        while stack:
            node = stack.pop()
            if 2 * node.radius <= self.reach - SLACK:
                inside = node.members
                self.counts[inside] += self.weights[inside].sum() - self.weights[inside]
                join_classes(self.labels, inside, np.full(len(inside), inside[0]))
                continue
            self.add_between(node, node)
            stack += node.children

    def add_between(self, left: Node, right: Node) -> None:
        """Link the close pairs with one point in each tree; of a tree with
        itself, those whose points lie under different children.

        Two nodes are dropped when even their nearest points must be too far
        apart, and linked whole when even their farthest are close enough."""
        stack = [(left, right)]
        while stack:
            a, b = stack.pop()
            a_children, b_children = a.children, b.children
            gained_b = np.zeros(len(b_children), np.int64)
            b_weights = np.add.reduceat(self.weights[b.below], np.cumsum(b.sizes) - b.sizes)
            a_weights = np.add.reduceat(self.weights[a.below], np.cumsum(a.sizes) - a.sizes)
            gained_a = np.zeros(len(a_children), np.int64)
            for start in range(0, len(a_children), BATCH):
                # Pairs of a node with itself are looked at once: only later columns.
                first = start if a is b else 0
                radii = a.radii[start : start + BATCH]
                cosines = self.points[a.centres[start : start + BATCH]] @ self.points[b.centres[first:]].T
                furthest = np.minimum(self.reach + radii.max() + b.radii[first:] + SLACK, 2.0)
                x, y = np.nonzero(cosines >= 1.0 - furthest * furthest / 2)
                if a is b:
                    x, y = x[y > x], y[y > x]
                cosine, x, y = cosines[x, y], x + start, y + first
                spread, apart = a.radii[x] + b.radii[y], distance(cosine)
                whole = np.where(spread == 0, cosine >= self.threshold, apart + spread <= self.reach - SLACK)
                partly = (spread > 0) & ~whole & (apart - spread <= self.reach + SLACK)
                stack += [(a_children[i], b_children[j]) for i, j in zip(x[partly], y[partly])]
                x, y = x[whole], y[whole]
                np.add.at(gained_a, x, b_weights[y])
                np.add.at(gained_b, y, a_weights[x])
                join_classes(self.labels, a.centres[x], b.centres[y])
            self._credit(a, gained_a)
            self._credit(b, gained_b)

    def _credit(self, node: Node, gained: np.ndarray) -> None:
        """Give the members below each child what the child was linked to."""
        gains = np.repeat(gained, node.sizes)
        self.counts[node.below] += gains
        linked = gains > 0
        join_classes(self.labels, node.below[linked], np.repeat(node.centres, node.sizes)[linked])

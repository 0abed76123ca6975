"""Simple tree matching: the largest order-keeping match of two trees' nodes, from the root down.

Two nodes match only if their labels are equal and their parents match. An outline states a tree in
page order as words: a label opens a node, ")" closes it, and "#" is a text.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

TEXT, END = "#", ")"


@dataclass(slots=True)
class Node:
    """A node; equal shapes mean equal subtrees. `first` is the number of the first text in it."""

    label: str
    first: int
    children: list[Node] = field(default_factory=list)
    shape: int = 0
    size: int = 1
    texts: int = 0


def tree(outline: str, shapes: dict[tuple, int]) -> Node:
    """The tree of an outline; shapes numbers the subtrees of all trees that are to be matched."""
    top = Node("", 0)
    around, texts = [top], 0

    def close() -> None:
        node = around.pop()
        node.shape = shapes.setdefault((node.label, *(c.shape for c in node.children)), len(shapes))
        node.size += sum(c.size for c in node.children)
        node.texts = texts - node.first
        if around:
            around[-1].children.append(node)

    for word in outline.split(" ") if outline else ():
        if word != END:
            around.append(Node(word, texts))
            texts += word == TEXT
        if word in (END, TEXT):
            close()
    while around:
        close()
    return top


class Matcher:
    """Matches subtrees and remembers how many nodes of each pair of shapes match."""

    def __init__(self) -> None:
        self.sizes: dict[tuple[int, int], int] = {}

    def size(self, a: Node, b: Node) -> int:
        """How many nodes of the two subtrees match."""
        if a.label != b.label:
            return 0
        if a.shape == b.shape:
            return a.size
        key = (a.shape, b.shape)
        if key not in self.sizes:
            start, end = same_ends(a.children, b.children)
            ends = a.children[:start] + a.children[len(a.children) - end :]
            inner = self.best(a.children[start : len(a.children) - end], b.children[start : len(b.children) - end])
            self.sizes[key] = 1 + sum(c.size for c in ends) + int(inner[-1])
        return self.sizes[key]

    def best(self, left: list[Node], right: list[Node]) -> np.ndarray:
        """How many nodes of left match with the first 0, 1, 2, ... subtrees of right."""
        best = np.zeros(len(right) + 1, np.int64)
        if right:
            _, first, kind = np.unique([b.shape for b in right], return_index=True, return_inverse=True)
            for a in left:
                gain = np.array([self.size(a, right[n]) for n in first])[kind]
                best[1:] = np.maximum.accumulate(np.maximum(best[1:], best[:-1] + gain))
        return best

    def pairs(self, left: list[Node], right: list[Node]) -> list[tuple[Node, Node]]:
        """The matching subtrees of two lists, found by halving left, so memory grows with right only."""
        found, parts = [], [(left, right)]
        while parts:
            left, right = parts.pop()
            start, end = same_ends(left, right)
            found += zip(left[:start], right[:start])
            found += zip(left[len(left) - end :], right[len(right) - end :])
            left, right = left[start : len(left) - end], right[start : len(right) - end]
            if len(left) == 1 and right:
                b = max(right, key=lambda b: self.size(left[0], b))
                if self.size(left[0], b):
                    found.append((left[0], b))
            elif left and right:
                half = len(left) // 2
                cut = int(np.argmax(self.best(left[:half], right) + self.best(left[half:][::-1], right[::-1])[::-1]))
                parts += [(left[:half], right[:cut]), (left[half:], right[cut:])]
        return found


def same_ends(left: list[Node], right: list[Node]) -> tuple[int, int]:
    """How many subtrees are equal at the start and at the end; some best match pairs them so."""
    most = min(len(left), len(right))
    start = next((n for n in range(most) if left[n].shape != right[n].shape), most)
    end = next((n for n in range(most - start) if left[-1 - n].shape != right[-1 - n].shape), most - start)
    return start, end


def matching_texts(outline: str, other: str) -> list[int]:
    """For each text of outline, the number of the text of other that it matches, or else -1."""
    shapes: dict[tuple, int] = {}
    a, b = tree(outline, shapes), tree(other, shapes)
    found = [-1] * a.texts
    matcher, parts = Matcher(), [(a, b)]
    while parts:
        a, b = parts.pop()
        if a.shape == b.shape:
            found[a.first : a.first + a.texts] = range(b.first, b.first + b.texts)
        else:
            parts += matcher.pairs(a.children, b.children)
    return found

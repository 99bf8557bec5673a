"""A segment tree of character and token counts over the pre-tokens of one document."""

from typing import Self

import numpy as np

CHARACTERS, TOKENS = 0, 1
COUNT_DTYPE = np.dtype("<i4")


class SegmentTree:
    """An array-backed complete binary tree: node ``n`` holds the sums of ``2n`` and ``2n + 1``. Leaves may be empty."""

    def __init__(self, nodes: np.ndarray):
        self.nodes = nodes
        self.capacity = len(nodes) // 2

    @classmethod
    def of(cls, leaves: np.ndarray) -> Self:
        """Build a tree from rows of (character count, token count)."""
        capacity = 1 << max(len(leaves) - 1, 0).bit_length()
        tree = cls(np.zeros((2 * capacity, 2), COUNT_DTYPE))
        tree.assign(0, leaves)
        return tree

    @classmethod
    def from_bytes(cls, serialized: bytes) -> Self:
        """Deserialize a tree from the output of ``to_bytes``."""
        return cls(np.frombuffer(serialized, COUNT_DTYPE).reshape(-1, 2).copy())

    def to_bytes(self) -> bytes:
        """Serialize the tree for storage in a binary column."""
        return self.nodes.tobytes()

    def total(self, metric: int) -> int:
        """Return the document's total count of ``CHARACTERS`` or ``TOKENS``."""
        return int(self.nodes[1, metric])

    def locate(self, position: int) -> tuple[int, int, int]:
        """Return the index, start offset and end offset of the leaf containing the character at ``position``."""
        node, start = 1, 0
        while node < self.capacity:
            node *= 2
            middle = start + self.nodes.item(node, CHARACTERS)
            if position >= middle:
                node, start = node + 1, middle
        return node - self.capacity, start, start + self.nodes.item(node, CHARACTERS)

    def assign(self, first_leaf: int, leaves: np.ndarray) -> None:
        """Overwrite the leaves starting at ``first_leaf`` and recompute only their ancestors."""
        low = self.capacity + first_leaf
        high = self.capacity + first_leaf + len(leaves)
        self.nodes[low:high] = leaves
        while low > 1:
            low, high = low // 2, (high + 1) // 2
            self.nodes[low:high] = (
                self.nodes[2 * low : 2 * high : 2]
                + self.nodes[2 * low + 1 : 2 * high : 2]
            )

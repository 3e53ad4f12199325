"""A double-array trie (Aoe, 1989) that supports vectorised traversal with NumPy."""

from collections import deque
from collections.abc import Mapping
from itertools import groupby

import numpy as np

ROOT = 0


class DoubleArrayTrie:
    """A trie in which node ``n`` transitions on byte ``b`` to ``base[n] + b`` if ``check[base[n] + b] == n``."""

    def __init__(self, entries: Mapping[bytes, int]):
        occupied = bytearray(b"\1" * 256)
        bases, parents, values = {}, {}, {}
        queue = deque([(ROOT, 0, sorted(entries))])
        first_free = len(occupied)
        while queue:
            node, depth, keys = queue.popleft()
            if keys and len(keys[0]) == depth:
                values[node], keys = entries[keys[0]], keys[1:]
            if not keys:
                continue
            children = {
                byte: list(group)
                for byte, group in groupby(keys, lambda key: key[depth])
            }
            occupied.extend(bytes(max(0, occupied.rfind(1) + 513 - len(occupied))))
            first_free = occupied.find(0, first_free)
            # Gaps early in the array rarely fit multiple children, so leave them for single-child nodes.
            slot, min_byte = (
                first_free
                if len(children) == 1
                else max(first_free, len(occupied) - 1024)
            ), min(children)
            while any(occupied[slot - min_byte + byte] for byte in children):
                slot = occupied.find(0, slot + 1)
            bases[node] = slot - min_byte
            for byte, group in children.items():
                child = bases[node] + byte
                occupied[child], parents[child] = 1, node
                queue.append((child, depth + 1, group))

        def to_dense(sparse: dict[int, int], default: int) -> np.ndarray:
            array = np.full(len(occupied), default, np.int32)
            array[list(sparse)] = list(sparse.values())
            return array

        self.base = to_dense(bases, 0)
        self.check = to_dense(parents, -1)
        self.value = to_dense(values, -1)

    def step(
        self, nodes: np.ndarray, input_bytes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's child index for its input byte, and a mask of the transitions that exist."""
        children = self.base[nodes] + input_bytes
        return children, self.check[children] == nodes

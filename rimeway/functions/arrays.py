"""Array steps that several operators run inside their tasks."""

import numpy as np


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Every index of some ranges, in order, as (number of its range, index)."""
    owners = np.repeat(np.arange(len(sizes)), sizes)
    shift = starts - (np.cumsum(sizes) - sizes)
    return owners, np.arange(len(owners)) + shift[owners]


def label_components(left: np.ndarray, right: np.ndarray, nodes: int) -> np.ndarray:
    """For each of the nodes 0, 1, ..., the lowest one that the edges connect it with."""
    root = np.arange(nodes)
    while (left != right).any():
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, jumped := root[root]):
            root = jumped
        left, right = root[left], root[right]
    return root

"""Few edges that stand for many links between the members of a block."""

from __future__ import annotations

import numpy as np


def star_edges(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges (member, centre) that keep the components of a symmetric boolean matrix.

    At most one edge per row comes back, however many pairs are linked.
    """
    centre = np.full(len(linked), -1)
    for start in range(len(linked)):
        if centre[start] >= 0:
            continue
        centre[start] = start
        reach = np.array([start])
        while len(reach):
            reach = np.flatnonzero(linked[reach].any(axis=0) & (centre < 0))
            centre[reach] = start
    member = np.flatnonzero(centre != np.arange(len(linked)))
    return member, centre[member]

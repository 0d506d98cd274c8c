"""Connected components of small dense sets of links, with numpy."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def linked_groups(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """Group ``n`` items: for each, the first item that it reaches by links.

    ``linked(i, others)`` tells which of ``others`` have a link to item i.  Items leave the search once they
    are reached, so groups of mostly linked items take few comparisons.
    """
    group = np.arange(n)
    open_items = np.arange(n)
    while len(open_items):
        first, open_items = open_items[0], open_items[1:]
        queue = [first]
        while queue and len(open_items):
            near = linked(queue.pop(), open_items)
            reached = open_items[near]
            group[reached] = first
            open_items = open_items[~near]
            queue.extend(reached.tolist())
    return group

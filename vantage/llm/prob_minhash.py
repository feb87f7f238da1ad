"""ProbMinHash sketches: samples of weighted sets that agree with the probability Jaccard similarity."""

from __future__ import annotations

import numpy as np

from vantage.llm.textblocks import mix


def sketches(owner: np.ndarray, element: np.ndarray, weight: np.ndarray, sets: int, size: int) -> np.ndarray:
    """``size`` sampled elements for each of ``sets`` weighted sets; 0 throughout for an empty one.

    Every element arrives again and again by a Poisson process whose rate is
    its weight, each time at a random register, and a register keeps the first
    arrival.  An element is done once it arrives after its set's slowest register.
    """
    first = np.full(sets * size, np.inf)
    kept = np.zeros(sets * size, np.uint64)
    at, turn = np.zeros(len(element)), 0
    while len(element):
        turn += 1
        draw = mix(element + np.uint64((turn * 0xD1342543DE82EF95) % (1 << 64)))
        at = at - np.log(((draw >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53) / weight
        place = owner * size + (mix(draw) % np.uint64(size)).astype(np.int64)
        np.minimum.at(first, place, at)
        won = first[place] == at
        kept[place[won]] = element[won]
        slowest = first.reshape(sets, size).max(axis=1)
        live = at < slowest[owner]
        owner, element, weight, at = owner[live], element[live], weight[live], at[live]
    return kept.reshape(sets, size)

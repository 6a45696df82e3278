"""BagMinHash signatures of multisets of word windows.

Two signatures agree at a place with the probability of the weighted Jaccard similarity of their
multisets: the sum of the lesser weights over the sum of the greater.

Each element has Poisson processes of points over its weights, cut at 1, 2, 4, 8 and so on. A point has a
time, a place in the signature and a weight, all drawn from a hash of the element and the process, so equal
elements have equal points. A point counts for elements of at least its weight, and the first point to
arrive at each place makes the signature. Points are drawn in the order of time, and only until every
place has one: about as many as the signature has places, whatever the length of the text.
"""

from __future__ import annotations

import math

import numpy as np

from .words import mix

_STEP = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(11)


def window_hashes(words: np.ndarray, window: int) -> np.ndarray:
    """A hash of each ``window`` words in a row; of all words if there are fewer."""
    size = min(window, len(words))
    n = len(words) - size + 1
    out = words[:n].copy()
    for k in range(1, size):
        out = out * _STEP + words[k : n + k]
    return mix(out)


def signature(elements: np.ndarray, weights: np.ndarray, places: int) -> np.ndarray:
    """The signature of distinct hashes with whole ``weights`` of 1 or more."""
    # a process covers the weights from low to below low + span
    seeds, low, span, limit = [mix(elements)], [np.zeros(len(elements))], [np.ones(len(elements))], [weights]
    level, above = 1, weights > 1
    while above.any():
        n = int(above.sum())
        seeds.append(mix(elements[above] + np.array([level], dtype=np.uint64) * _STEP))
        low.append(np.full(n, 2.0 ** (level - 1)))
        span.append(low[-1])
        limit.append(weights[above])
        above, level = weights > 2**level, level + 1
    seeds, low, span, limit = map(np.concatenate, (seeds, low, span, limit))
    until = (math.log(places) + 3) / weights.sum()
    while True:
        times = np.full(places, np.inf)
        points = np.zeros(places, dtype=np.uint64)
        seed, rate, start, most = seeds, span * places, low, limit
        now, drawn = np.zeros(len(seed)), 0
        while len(seed):
            block = 1 + int(1.5 * until * rate.mean())
            draws = mix(seed[:, None] + np.arange(drawn + 1, drawn + block + 1, dtype=np.uint64) * _STEP)
            gaps = -np.log(((draws >> _SHIFT) + np.uint64(1)) * 2.0**-53) / rate[:, None]
            at = now[:, None] + np.cumsum(gaps, axis=1)
            early = np.flatnonzero(at <= until)
            row, time = early // block, at.ravel()[early]
            own = mix(draws.ravel()[early])
            # the upper half of the hash gives the weight, the lower half the place
            if level > 1:
                kept = start[row] + np.floor((own >> np.uint64(32)) * 2.0**-32 * rate[row] / places) < most[row]
                own, time = own[kept], time[kept]
            place = ((own & np.uint64(0xFFFFFFFF)) % np.uint64(places)).astype(np.int64)
            order = np.argsort(-time)
            place, time, own = place[order], time[order], own[order]
            first = np.full(places, np.inf)
            point = np.zeros(places, dtype=np.uint64)
            first[place], point[place] = time, own  # the earliest is written last
            sooner = first < times
            times[sooner], points[sooner] = first[sooner], point[sooner]
            now, left = at[:, -1], at[:, -1] <= until
            seed, rate, start, most, now = seed[left], rate[left], start[left], most[left], now[left]
            drawn += block
        if np.isfinite(times).all():
            return points
        until *= 2

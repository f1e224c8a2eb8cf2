"""Randomised edit embedding: shared random walks over characters turn edit distance into Hamming distance.

A walk copies the text's characters to an output and, after each copy, moves on to the next character or stays,
as shared random bits for the output's place and the character say.  Walks over two texts that differ by few edits
soon fall into step again, so their outputs agree nearly everywhere.  A text's digits are hashed characters at
sampled places of the output; equal digits estimate equal places.
"""

from __future__ import annotations

from functools import cache
from itertools import accumulate
from operator import getitem, itemgetter

import numpy as np

#: The random bits repeat after so many places of the output; characters are dealt to so many classes.
PERIOD, CLASSES = 4096, 64

#: Sampled places for each walk.
PLACES = 128

LONGEST = 2**40


@cache
def walk_states(seed: int) -> list:
    """The walk as an automaton: ``state[class]`` is the state after a character, ``state[-1]`` the output's place."""
    stay = np.random.default_rng(seed).random((PERIOD, CLASSES)) < 0.5
    stay[-1] = False
    states: list[list] = [[] for _ in range(PERIOD)]
    following = np.zeros((PERIOD, CLASSES), "i4")
    for place in range(PERIOD - 1, -1, -1):
        following[place] = np.where(stay[place], following[(place + 1) % PERIOD], (place + 1) % PERIOD)
        states[place] += [*map(states.__getitem__, following[place].tolist()), place]
    return states


@cache
def sampled_places(seed: int) -> np.ndarray:
    """For each sample, the places that it moves to as the output grows: at any length it is a uniform draw.

    Outputs of nearly the same length so have nearly the same places sampled.
    """
    random = np.random.default_rng(seed + 1_000_003)
    places = [np.zeros(PLACES)]
    while places[-1].min() < LONGEST:
        places.append(np.minimum(np.floor((places[-1] + 1) / random.random(PLACES)), 2.0**60))
    return np.array(places).astype("i8").T


def digits(text: str | None, seed: int = 0) -> np.ndarray:
    """Digits from 0 to 15 of a text, one per sampled place of its walk; all 0 for an empty or NULL text."""
    codes = np.frombuffer((text or "").encode("utf-32-le", "replace"), "<u4")
    if not len(codes):
        return np.zeros(PLACES, "u1")
    classes = ((codes * np.uint32(2654435761)) >> 26).astype("u1").tobytes()
    states = accumulate(classes, getitem, initial=walk_states(seed)[0])
    at = np.fromiter(map(itemgetter(CLASSES), states), "i4", len(codes) + 1)
    ends = np.cumsum((np.diff(at) - 1) % PERIOD + 1)
    places = sampled_places(seed)
    chosen = places[np.arange(PLACES), (places < ends[-1]).sum(axis=1) - 1]
    copied = codes[np.searchsorted(ends, chosen, side="right")].astype("u8")
    mixed = (copied * np.uint64(PLACES) + np.arange(PLACES, dtype="u8")) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(60)).astype("u1")

"""Finding equal windows by deep-shallow suffix sorting.

Suffixes are first ordered by multikey quicksort to a shallow depth: groups that agree so far are
partitioned by their next character, here of eight bytes. Groups that still agree then have long
common prefixes, for which comparing on from the left would read the same bytes again and again.
Each such group is ordered by a blind trie instead: every suffix is compared once with the group's
first one, and only the length of their common prefix and the character after it are kept. These
two name the branch that it belongs to, which is ordered in the same way. Suffixes that agree with
the first one over the whole window are equal.

All groups are worked on together, one level at a time, in arrays.
"""

from __future__ import annotations

import numpy as np

from trialguard.llm.anchors import WINDOW

CHARACTER = 8
SHALLOW = 2 * CHARACTER


def _characters(letters: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as a number that sorts like them."""
    wide = np.zeros(len(letters), np.uint64)
    padded = np.concatenate([letters, np.zeros(CHARACTER, np.uint8)])
    for n in range(CHARACTER):
        wide = (wide << np.uint64(8)) | padded[n : n + len(letters)]
    return wide


def _partition(group: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(order, new group numbers in that order) when groups are ordered and split by keys."""
    order = np.lexsort((*keys[::-1], group))
    change = np.zeros(len(order), bool)
    for key in (group, *keys):
        change[1:] |= key[order][1:] != key[order][:-1]
    return order, np.cumsum(change)


def _groups_of_several(group: np.ndarray) -> np.ndarray:
    """Which rows share their group, of groups that lie together."""
    if not len(group):
        return np.zeros(0, bool)
    same = group[1:] == group[:-1]
    return np.concatenate([[False], same]) | np.concatenate([same, [False]])


def equal_windows(letters: np.ndarray, starts: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Whether each window of WINDOW letters equals another of its group."""
    found = np.zeros(len(starts), bool)
    if not len(starts):
        return found
    wide = _characters(letters)
    index, at = np.arange(len(starts)), starts
    for depth in range(0, SHALLOW, CHARACTER):
        order, group = _partition(group, wide[at + depth])
        keep = _groups_of_several(group)
        index, at, group = index[order][keep], at[order][keep], group[keep]
    while len(index):
        leads = np.concatenate([[True], group[1:] != group[:-1]])
        leader = at[leads][np.cumsum(leads) - 1]
        shared = np.full(len(at), SHALLOW)
        going = np.flatnonzero(~leads)
        for depth in range(SHALLOW, WINDOW, CHARACTER):
            going = going[wide[at[going] + depth] == wide[leader[going] + depth]]
            shared[going] = depth + CHARACTER
        equal = ~leads & (shared >= WINDOW)
        found[index[equal]] = True
        found[index[leads]] |= np.maximum.reduceat(equal, np.flatnonzero(leads))
        rest = ~leads & ~equal
        index, at, group, shared = index[rest], at[rest], group[rest], shared[rest]
        order, group = _partition(group, shared, wide[at + shared])
        keep = _groups_of_several(group)
        index, at, group = index[order][keep], at[order][keep], group[keep]
    return found

"""Sorting suffixes to a fixed depth by the deep-shallow method.

Shallow: suffixes are put in order by their first bytes, a machine word as a
key at a time. Deep: groups that still agree go through blind tries. A node
of such a trie knows only the first byte at which its suffixes differ, and
parts them by it; a group that never differs is a leaf. All groups of a trie
level are handled together.
"""

from __future__ import annotations

import numpy as np

_WORD = 8
_SHALLOW_WORDS = 2


def _words_at_every_byte(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as a big-endian number; past the end, zeros."""
    padded = np.concatenate([data, np.zeros(_WORD, np.uint8)]).astype(np.uint64)
    words = np.zeros(len(data), np.uint64)
    for k in range(_WORD):
        words = (words << np.uint64(8)) | padded[k : k + len(data)]
    return words


def sort_suffixes(data: np.ndarray, starts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Orders the suffixes at ``starts`` by their first ``depth`` bytes (at least 24).

    Returns the order, as places in ``starts``, and for each place in it
    whether that suffix equals the one before to the full depth. Equal suffixes
    keep the order in which they were given. Every suffix must have ``depth``
    bytes of data.
    """
    if depth < _WORD * (_SHALLOW_WORDS + 1):
        raise ValueError("depth is too small")
    words = _words_at_every_byte(data)
    first, second = words[starts], words[starts + _WORD]
    order = np.lexsort((second, first))
    first, second = first[order], second[order]
    head = np.ones(len(order), bool)  # begins a group of suffixes that agree so far
    head[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
    same = np.zeros(len(order), bool)
    offsets = [*range(_WORD * _SHALLOW_WORDS, depth - _WORD, _WORD), depth - _WORD]
    open_ = np.flatnonzero(~head | ~np.append(head[1:], True))  # places in groups of two or more
    while len(open_):
        cuts = np.flatnonzero(head[open_])
        sizes = np.diff(np.append(cuts, len(open_)))
        group = np.repeat(np.arange(len(cuts)), sizes)
        at = starts[order[open_]]
        leader = np.repeat(at[cuts], sizes)
        differs = np.full(len(open_), len(offsets), np.int64)  # first word in which each suffix leaves its leader
        left = np.arange(len(open_))
        for k, offset in enumerate(offsets):
            apart = words[at[left] + offset] != words[leader[left] + offset]
            differs[left[apart]] = k
            left = left[~apart]
        branch = np.minimum.reduceat(differs, cuts)[group]
        leaf = branch == len(offsets)
        same[open_[leaf]] = ~head[open_[leaf]]
        inner = np.flatnonzero(~leaf)
        key = words[at[inner] + np.array(offsets)[branch[inner]]]
        by = np.lexsort((key, group[inner]))
        places = open_[inner]
        order[places] = order[places[by]]
        key, of = key[by], group[inner][by]
        head[places[1:]] = (of[1:] != of[:-1]) | (key[1:] != key[:-1])
        starts_group = head[places]
        open_ = places[~starts_group | ~np.append(starts_group[1:], True)]
    return order, same

"""Suffix arrays by two-stage sorting, on byte arrays inside a task."""

from __future__ import annotations

import numpy as np


def packed_words(text: np.ndarray) -> np.ndarray:
    """The 8 bytes from each position on as one number, so that numbers compare as the bytes do."""
    words = np.concatenate((text, np.zeros(8, dtype=np.uint8))).astype(np.uint64)
    for shift in (1, 2, 4):
        words = (words[:-shift] << np.uint64(8 * shift)) | words[shift:]
    return words[: len(text)]


def _sort_directly(words: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """Positions ordered by their next `depth` bytes, 8 at a time; later bytes only order what is still equal."""
    key = words[at]
    order = np.argsort(key)
    at, key = at[order], key[order]
    tied = np.zeros(len(at) + 1, dtype=bool)  # whether a position equals the one before it so far
    tied[1:-1] = key[1:] == key[:-1]
    done = 8
    while done < depth:
        rows = np.flatnonzero(tied[:-1] | tied[1:])
        if not len(rows):
            break
        # The rank among equals so far above as many of the next bytes as fit into one number.
        group = np.cumsum(~tied[rows]).astype(np.uint64)
        step = min(7, (64 - int(group[-1]).bit_length()) // 8)
        ahead = at[rows] + done
        following = np.where(ahead < len(words), words[np.minimum(ahead, len(words) - 1)], 0)
        key = (group << np.uint64(8 * step)) | (following >> np.uint64(64 - 8 * step))
        order = np.argsort(key)
        at[rows], key = at[rows][order], key[order]
        tied[rows[1:]] &= key[1:] == key[:-1]
        done += step
    return at


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """All positions of `text` in the order of their suffixes, as far as the first `depth` bytes tell.

    `text` begins and ends with a 0 and may hold more of them, as ends of its
    parts; suffixes are compared up to the end of their part.  A suffix smaller
    than the one after it is sorted directly.  The order of the others follows
    from a scan over the buckets of equal first bytes: when a suffix has its
    place, the one before it, if larger, is the next in its own bucket.
    """
    n = len(text)
    differs = np.concatenate((text[:-1] != text[1:], [True]))
    smaller = np.concatenate((text[:-1] < text[1:], [False]))
    # In a run of equal bytes, the byte after the run decides.
    decides = np.minimum.accumulate(np.where(differs, np.arange(n), n)[::-1])[::-1]
    smaller = smaller[decides] & (text > 0)
    direct = _sort_directly(packed_words(text), np.flatnonzero(smaller), depth)
    bounds = np.searchsorted(text[direct], np.arange(257))

    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    ordered: list[np.ndarray] = []
    for byte in range(256):
        if byte == 0:
            bucket = [np.flatnonzero(text == 0)]
        else:
            bucket = []
            run = np.concatenate(waiting[byte]) if waiting[byte] else direct[:0]
            while len(run):
                bucket.append(run)
                run = run[text[run - 1] == byte] - 1
            bucket.append(direct[bounds[byte] : bounds[byte + 1]])
        waiting[byte] = []
        placed = np.concatenate(bucket)
        if not len(placed):
            continue
        ordered.append(placed)
        before = placed[placed > 0] - 1
        first = text[before]
        before, first = before[first > byte], first[first > byte]
        order = np.argsort(first, kind="stable")
        before, ends = before[order], np.cumsum(np.bincount(first, minlength=256))
        for other in np.unique(first):
            waiting[other].append(before[ends[other - 1] : ends[other]])
    return np.concatenate(ordered)


def share_prefix(words: np.ndarray, left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
    """Whether the suffixes at `left` and `right` have their first `length` (8 or more) bytes in common."""
    equal = np.ones(len(left), dtype=bool)
    for ahead in [*range(0, length - 7, 8), length - 8]:
        rows = np.flatnonzero(equal)
        equal[rows] = words[left[rows] + ahead] == words[right[rows] + ahead]
    return equal

"""Fingerprints of a text's least probable byte windows, kept in Bloom filters."""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np

#: Bytes in a window. One is a feature when it is the rarest among the RADIUS
#: windows before and after it, so a passage has nearly the same features by
#: itself as within any text.
WINDOW, RADIUS = 8, 4
#: Zeros around each text. With them a few bytes kept at either end show, too.
MARGIN = WINDOW // 2
#: Size of a Bloom filter, the bits that a feature sets, and its features.
FILTER_BITS, FEATURE_BITS, FILTER_FEATURES = 2048, 5, 160
#: Entropies are told apart in steps of 1 / LEVELS of the largest.
LEVELS = 1000
#: Windows of a text looked at together.
SEGMENT = 1 << 18

_COUNTS = np.arange(WINDOW + 1)
#: n log2 n for a byte that a window holds n times, in whole steps so that sums are exact.
_TERMS = np.round(np.where(_COUNTS > 0, _COUNTS * np.log2(np.maximum(_COUNTS, 1)), 0) * (1 << 20)).astype(np.int64)


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """The entropy of every window of `data`, from 0 to LEVELS.

    Counts of a window's first and last byte follow from comparing the data
    with itself at each distance; sliding by a byte changes only their terms."""
    before, after = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for lag in range(1, WINDOW):
        equal = (data[lag:] == data[:-lag]).view(np.uint8)
        before[lag:] += equal
        after[:-lag] += equal
    first = _TERMS[np.bincount(data[:WINDOW], minlength=256)].sum()
    gained, lost = np.diff(_TERMS)[before[WINDOW:]], np.diff(_TERMS)[after[: len(data) - WINDOW]]
    terms = first + np.concatenate([[0], np.cumsum(gained - lost)])
    return LEVELS - terms * LEVELS // _TERMS[-1]


def segments(text: str | None, beyond: int = 0) -> Iterator[tuple[np.ndarray, int, int]]:
    """The text's bytes in overlapping parts, so that every window lies whole in
    one; with the place and number of the windows that are the part's own.
    `beyond` more windows on either side come along. An empty text has none."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    if len(data):
        data = np.pad(data, MARGIN)
        windows = len(data) - WINDOW + 1
        for start in range(0, windows, SEGMENT):
            first, end = max(start - beyond, 0), min(start + SEGMENT, windows)
            yield data[first : end + beyond + WINDOW - 1], start - first, end - start


def level_counts(text: str | None) -> np.ndarray:
    """How many of the text's windows have each entropy level."""
    counts = np.zeros(LEVELS + 1, np.int64)
    for data, _, _ in segments(text):
        counts += np.bincount(entropy_levels(data), minlength=LEVELS + 1)
    return counts


def features(text: str | None, frequency: np.ndarray) -> np.ndarray:
    """Hashes of the text's features, in order. Of windows with equally rare
    entropy the one with the lowest hash is the rarest. A feature that follows
    itself, as in a row of equal signs, counts once."""
    found = [np.zeros(0, np.uint64)]
    for data, place, own in segments(text, RADIUS):
        hashes = _hashes(np.lib.stride_tricks.sliding_window_view(data, WINDOW))
        rank = frequency[entropy_levels(data)].astype(np.uint64) << np.uint64(50) | hashes >> np.uint64(14)
        rarest, width = np.pad(rank, RADIUS, constant_values=np.iinfo(np.uint64).max), 1
        while width < 2 * RADIUS + 1:
            step = min(width, 2 * RADIUS + 1 - width)
            rarest = np.minimum(rarest[:-step], rarest[step:])
            width += step
        found.append(hashes[place : place + own][(rank == rarest)[place : place + own]])
    found = np.concatenate(found)
    return found[np.r_[True, found[1:] != found[:-1]][: len(found)]]


def _hashes(windows: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of bytes, by multiplying and folding its words."""
    words = np.ascontiguousarray(windows).view("<u8")
    value = np.full(len(words), 0x9E3779B97F4A7C15, np.uint64)
    for k in range(words.shape[1]):
        value = (value ^ words[:, k]) * np.uint64(0xD6E8FEB86659FD93)
        value ^= value >> np.uint64(32)
    return value


def digest(text: str | None, frequency: np.ndarray) -> np.ndarray:
    """The text's chain of Bloom filters, as rows of bytes; a filter takes
    FILTER_FEATURES features before the next begins, and the last one also a
    rest of less than half as many. `frequency` ranks the entropy levels: the
    lower, the rarer. A text without bytes has no filter."""
    hashes = features(text, frequency)
    ends = range(FILTER_FEATURES, len(hashes) - FILTER_FEATURES // 2 + 1, FILTER_FEATURES)
    groups = np.split(hashes, ends) if len(hashes) else []
    bits = np.zeros((len(groups), FILTER_BITS), bool)
    row = np.repeat(np.arange(len(groups)), [len(g) for g in groups])
    for k in range(FEATURE_BITS):
        bits[row, (hashes >> np.uint64(11 * k)) % np.uint64(FILTER_BITS)] = True
    return np.packbits(bits, axis=1)


def overlap(a: np.ndarray, b: np.ndarray) -> float:
    """From 0 (no more bits in common than chance gives) to 1 (equal): each
    filter of the shorter chain with the filter of the other that it overlaps
    most, on average. The best of many filters has more bits in common by chance
    than a single one, about sqrt(2 ln n) deviations above the mean for n
    filters. Two digests without filters are equal."""
    if len(a) > len(b):
        a, b = b, a
    if not len(a):
        return float(len(b) == 0)
    ones_a, ones_b = np.bitwise_count(a).sum(axis=1, dtype=np.int64)[:, None], np.bitwise_count(b).sum(axis=1, dtype=np.int64)[None, :]
    common = np.stack([np.bitwise_count(row & b).sum(axis=1, dtype=np.int64) for row in a])
    mean = ones_a * ones_b / FILTER_BITS
    deviation = np.sqrt(mean * (FILTER_BITS - ones_a) * (FILTER_BITS - ones_b) / (FILTER_BITS * (FILTER_BITS - 1)))
    chance = mean + deviation * np.sqrt(2 * np.log(len(b)))
    most = np.minimum(ones_a, ones_b)
    # Where chance alone may fill the smaller filter, a match shows nothing.
    shared = np.where(chance < most, (common - chance) / np.where(chance < most, most - chance, 1), 0)
    return float(np.clip(shared.max(axis=1), 0, 1).mean())


def to_text(filters: np.ndarray) -> str:
    return base64.b64encode(filters.tobytes()).decode()


def from_text(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), np.uint8).reshape(-1, FILTER_BITS // 8)

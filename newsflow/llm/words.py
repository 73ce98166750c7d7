"""Word and shingle hashes of a text, computed with whole-array operations.

A word is a run of ASCII letters, digits and non-ASCII characters of the lower-cased
text; everything else separates words. Hashes are 64-bit and depend on the word
alone, so they agree between tasks, runs and machines.
"""

from __future__ import annotations

import numpy as np

_IS_WORD = np.zeros(256, bool)
_IS_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_BYTE = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _powers(n: int) -> np.ndarray:
    steps = np.full(n, _BASE, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_POWERS = _powers(4096)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def word_hashes(text: str | None, prefix: int = 0) -> np.ndarray | tuple[np.ndarray, np.ndarray]:
    """One hash per word, in text order; with ``prefix``, also the hashes of each word's
    first ``prefix`` bytes. Null and wordless texts give empty arrays."""
    raw = np.frombuffer((text or "").lower().encode("utf-8", "surrogatepass"), np.uint8)
    keep = _IS_WORD[raw]
    first = keep.copy()
    first[1:] &= ~keep[:-1]
    starts = np.flatnonzero(first[keep])
    if not len(starts):
        none = np.empty(0, np.uint64)
        return (none, none) if prefix else none
    letters = raw[keep]
    lengths = np.diff(starts, append=len(letters))
    at = np.arange(len(letters)) - np.repeat(starts, lengths)
    longest = int(lengths.max())
    powers = _POWERS if longest <= len(_POWERS) else _powers(longest)
    parts = _BYTE[letters] * powers[at]
    whole = mix(np.add.reduceat(parts, starts))
    if not prefix:
        return whole
    return whole, mix(np.add.reduceat(np.where(at < prefix, parts, np.uint64(0)), starts) + np.uint64(prefix))


def shingle_hashes(words: np.ndarray, width: int = 5) -> np.ndarray:
    """A hash for each run of ``width`` words; a shorter text is one shingle of all its words."""
    if not len(words):
        return words
    width = min(width, len(words))
    n = len(words) - width + 1
    total = np.zeros(n, np.uint64)
    for i in range(width):
        total = total * _BASE + words[i : i + n]
    return mix(total)


def occurrence_labelled(hashes: np.ndarray) -> np.ndarray:
    """Make repeats distinct: each hash is combined with how often it occurred before."""
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    new = np.ones(len(ranked), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    if new.all():
        return hashes
    at = np.arange(len(ranked))
    count = np.empty(len(ranked), np.uint64)
    count[order] = at - np.maximum.accumulate(np.where(new, at, 0))
    return np.where(count > 0, mix(hashes + count * _BASE), hashes)

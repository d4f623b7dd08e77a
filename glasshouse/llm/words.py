"""Words and word n-grams of Arrow text columns as 64-bit hashes.

All work is done on the UTF-8 bytes of a whole column at once: a table says
which bytes belong to words, and running sums of byte values weighted by
powers of an odd number give every word's hash without a loop over words.
ASCII letters are folded to lower case. Null texts have no words.

Equal words always have equal hashes. Two different n-grams share a 64-bit
hash with probability about 5e-20 per pair, which the operators accept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_STEP = np.uint64(0x9E3779B97F4A7C15)
_POWER = np.uint64(0xD6E8FEB86659FD93)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)

#: Texts are cut into slices of about this many bytes, so that memory stays
#: bounded by the longest single text and not by the batch.
SLICE_BYTES = 1 << 20


def byte_table(separators: bytes) -> np.ndarray:
    """Boolean table over the 256 byte values: true for bytes inside words."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


#: Words are runs of anything but ASCII white space.
SPACED = byte_table(b" \t\n\x0b\x0c\r")
#: Words are runs of digits, ASCII letters and non-ASCII characters.
ALPHANUMERIC = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x *= _POWER
    x ^= x >> np.uint64(29)
    x *= _STEP
    x ^= x >> np.uint64(32)
    return x


_FOLDED = np.arange(256, dtype=np.uint64)
_FOLDED[65:91] += np.uint64(32)
_VALUES = mix(_FOLDED + np.uint64(1))


def _weights(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd number and of its inverse, modulo 2**64."""
    global _powers, _inverses
    if len(_powers) < n:
        size = 1 << int(n - 1).bit_length()
        for base in (int(_POWER), pow(int(_POWER), -1, 1 << 64)):
            run = np.full(size, base, np.uint64)
            run[0] = 1
            np.multiply.accumulate(run, out=run)
            if base == int(_POWER):
                _powers = run
            else:
                _inverses = run
    return _powers[:n], _inverses[:n]


@dataclass
class Words:
    """Words of a run of texts, in order.

    ``hashes``, ``starts`` and ``ends`` (byte positions in ``data``) have one
    entry per word; text ``i`` owns words ``first[i]`` to ``first[i + 1]``
    and the bytes from ``offsets[i]`` to ``offsets[i + 1]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def words_of(texts: pa.Array, table: np.ndarray) -> Words:
    """The words of every text; ``table`` tells word bytes from separators."""
    texts = texts.fill_null("" if not pa.types.is_binary(texts.type) else b"")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    raw = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32) if len(texts) else np.zeros(1, np.int32)
    offsets = raw[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
    body = texts.buffers()[2] if len(texts) else None
    data = np.frombuffer(body, np.uint8)[offsets[0]: offsets[-1]] if body is not None and body.size else np.zeros(0, np.uint8)
    offsets -= offsets[0]
    n = len(data)
    inside = table[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1])) if n else inside
    starts = np.flatnonzero(inside & (~before | edge[:n]))
    after = np.concatenate((inside[1:], [False])) if n else inside
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    powers, inverses = _weights(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_VALUES[data] * powers[:n], out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * inverses[starts]
    return Words(data, offsets, mix(hashes), starts, ends, np.searchsorted(starts, offsets))


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Runs of consecutive texts of about ``size`` bytes, with their positions."""
    sizes = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    cuts = np.flatnonzero(np.diff(sizes // size)) + 1
    for lo, hi in zip([0, *cuts], [*cuts, len(texts)]):
        yield int(lo), texts.slice(lo, hi - lo)


def ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words inside texts, with the position of
    each run's first word."""
    count = len(words.hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(count, np.uint64)
    for k in range(n):
        total *= _STEP
        total += words.hashes[k: k + count]
    last = np.repeat(words.first[1:], words.counts)[:count]
    at = np.flatnonzero(np.arange(count) + n <= last)
    return mix(total[at]), at


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words, with the text each belongs to. A
    text with fewer words, but not none, has its whole sequence as one."""
    hashes, at = ngrams(words, n)
    owner = words.owners()
    short = np.flatnonzero((words.counts > 0) & (words.counts < n))
    if not len(short):
        return hashes, owner[at]
    extra = np.zeros(len(short), np.uint64)
    for i, text in enumerate(short):
        value = np.uint64(words.counts[text])
        for h in words.hashes[words.first[text]: words.first[text + 1]]:
            value = np.uint64((int(value) * int(_STEP) + int(h)) & 0xFFFFFFFFFFFFFFFF)
        extra[i] = value
    return np.concatenate((hashes, mix(extra))), np.concatenate((owner[at], short))

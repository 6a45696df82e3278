"""Hashes of the words of many texts at once.

A word is a run of ASCII letters and digits, in either case, or of any other letters. Its hash is a
polynomial of its bytes, so that all words of a batch follow from one running sum over its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled together; a longer text is handled alone.
_BATCH_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

#: The byte that stands for each byte within a word; 0 between words.
_LETTERS = np.array([ord(chr(b).lower()) if b >= 128 or chr(b).isalnum() else 0 for b in range(128)] + [*range(128, 256)], dtype=np.uint8)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_up, _down = _powers(_BASE, _BATCH_BYTES), _powers(_BASE_INVERSE, _BATCH_BYTES)


def mix(x: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values spread evenly, so that any of their bits can be used."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hashed_words(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For one run of texts after another: the hashes of its words, and where the words of each text begin and end.

    Text ``i`` of a run has the hashes from ``bounds[i]`` to below ``bounds[i + 1]``. Null and empty texts have none.
    """
    global _up, _down
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + _BATCH_BYTES, side="right")) - 1)
        own = offsets[first : last + 1] - offsets[first]
        letters = _LETTERS[data[offsets[first] : offsets[last]]]
        n = len(letters)
        up, down = (_up, _down) if n < len(_up) else (_powers(_BASE, n + 1), _powers(_BASE_INVERSE, n + 1))
        inside = letters > 0
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        borders = own[(own > 0) & (own < n)]
        begins[borders] = inside[borders]
        ends[borders - 1] = inside[borders - 1]
        begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(letters * up[:n], out=sums[1:])
        yield mix((sums[ends] - sums[begins]) * down[begins]), np.searchsorted(begins, own)
        first = last

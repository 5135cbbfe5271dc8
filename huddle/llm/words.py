"""Word hashing over whole texts, vectorised with numpy, and bounded slices of Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000
BLANKS = b" \t\n\x0b\x0c\r"
_MASK = (1 << 64) - 1


def _mixed(x: int) -> int:
    x = (x + 0x9E3779B97F4A7C15) & _MASK
    x = ((x ^ (x >> 30)) * 0xBF58476D1CE4E5B9) & _MASK
    x = ((x ^ (x >> 27)) * 0x94D049BB133111EB) & _MASK
    return x ^ (x >> 31)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: equal inputs stay equal, others spread over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = np.array([_mixed(b + 32 if 65 <= b <= 90 else b) for b in range(256)], dtype=np.uint64)
_BLANK = np.isin(np.arange(256), list(BLANKS))
_BASE = np.uint64(_mixed(1000) | 1)


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _BASE, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(64)


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each slice hold about ``limit`` bytes; a longer text is alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.array([0 if x is None else x for x in pc.binary_length(batch[column]).to_pylist()])
        ends, at = np.cumsum(sizes), 0
        while at < batch.num_rows:
            done = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, done + limit, side="right")))
            yield batch.slice(at, stop - at)
            at = stop


def word_hashes(texts: list[str | None]) -> list[np.ndarray]:
    """Per text, a 64-bit hash of each blank-separated word, with A-Z taken as a-z. Null: no words."""
    data = [b"" if t is None else t.encode("utf-8", "surrogatepass") for t in texts]
    joined = np.frombuffer(b"\n".join(data), dtype=np.uint8)
    inside = np.flatnonzero(~_BLANK[joined])
    if not inside.size:
        return [np.empty(0, dtype=np.uint64)] * len(texts)
    first = np.flatnonzero(np.diff(inside, prepend=-2) != 1)
    lengths = np.diff(first, append=inside.size)
    longest = int(lengths.max())
    powers = _POWERS if longest <= _POWERS.size else _powers(longest)
    place = np.arange(inside.size) - np.repeat(first, lengths)
    hashed = mix(np.add.reduceat(_BYTE[joined[inside]] * powers[place], first) + lengths.astype(np.uint64))
    starts = np.cumsum([0] + [len(d) + 1 for d in data[:-1]])
    return np.split(hashed, np.searchsorted(inside[first], starts[1:]))


def windows(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` consecutive words; of all of them, if there are fewer. At least one word."""
    width = min(n, words.size)
    total = np.zeros(words.size - width + 1, dtype=np.uint64)
    for i in range(width):
        total = total * _BASE + words[i : words.size - width + 1 + i]
    return mix(total + np.uint64(width))


def shingles(words: np.ndarray, n: int) -> np.ndarray:
    """The sorted distinct hashes of ``n`` consecutive words; fewer words make one shingle, none make none."""
    return np.unique(windows(words, n)) if words.size else words

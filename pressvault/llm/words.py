"""Words of whole text columns as numpy arrays of 64-bit hashes.

Separators are ASCII characters, so words can be cut on the UTF-8 bytes without
decoding.  A word's hash is a polynomial over its bytes, taken from running
sums over a block of text; hashes of word windows are polynomials over those.
Equal words have equal hashes on every machine and in every run.
"""

from __future__ import annotations

import ctypes
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
BLANKS = b"\t\n\x0b\x0c\r "

# Bytes hashed at once: eight-byte numbers of this many stay in the processor cache.
SPAN_BYTES = 1 << 16
# Longer words are hashed one by one, so that a span stays small.
LONG_WORD = 4096

_BASE = U64(0x9E3779B97F4A7C15)
_WINDOW_BASE = U64(0xD6E8FEB86659FD93)
_POWERS = np.cumprod(np.concatenate([np.ones(1, U64), np.full(SPAN_BYTES + LONG_WORD, _BASE)]))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit number."""
    h = (h ^ (h >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U64(27))) * U64(0x94D049BB133111EB)
    return h ^ (h >> U64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=U64) * _BASE)


@dataclass
class Words:
    """The words of a column of texts, in order."""

    hashes: np.ndarray  # uint64, one per word
    first: np.ndarray   # first[i]:first[i + 1] are the words of text i

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def texts(self) -> np.ndarray:
        """The row number of each word's text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def _bounds(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray):
    """Start and end bytes of all words; a text's end also ends its last word."""
    inside = in_word[data]
    edge = np.empty(len(data) + 1, bool)
    edge[0], edge[-1] = inside[0], inside[-1]
    np.not_equal(inside[1:], inside[:-1], out=edge[1:-1])
    edges = np.flatnonzero(edge)
    starts, ends = edges[::2], edges[1::2]
    cuts = np.unique(offsets[(offsets > 0) & (offsets < len(data))])
    cuts = cuts[inside[cuts] & inside[cuts - 1]]
    if len(cuts):
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    return starts, ends


def split_words(texts: pa.Array, separators: bytes = BLANKS, fold_case: bool = False,
                stem_bytes: int | None = None) -> Words:
    """Hash the words of an Arrow string column; null texts have none.

    ``separators`` are ASCII characters; ``fold_case`` reads A-Z as a-z.
    With ``stem_bytes`` a hash covers that many bytes of a word at most.
    """
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    if not len(data):
        return Words(np.empty(0, U64), np.zeros(len(texts) + 1, np.int64))
    in_word = np.ones(256, bool)
    in_word[list(separators)] = False
    value = _BYTE_VALUE.copy()
    if fold_case:
        value[65:91] = value[97:123]
    starts, ends = _bounds(data, offsets, in_word)
    if stem_bytes:
        ends = np.minimum(ends, starts + stem_bytes)
    hashes = np.empty(len(starts), U64)
    lengths = ends - starts
    long_words = np.flatnonzero(lengths > LONG_WORD)
    for i in long_words:
        word = data[starts[i]:ends[i]].tobytes()
        word = word.lower() if fold_case else word
        hashes[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
    at = 0
    for stop in [*long_words, len(starts)]:
        while at < stop:
            to = at + int(np.searchsorted(starts[at:stop], starts[at] + SPAN_BYTES))
            low, high = starts[at], ends[to - 1]
            sums = np.zeros(high - low + 1, U64)
            np.cumsum(value[data[low:high]] * _POWERS[:high - low], out=sums[1:])
            s = starts[at:to] - low
            hashes[at:to] = mix((sums[ends[at:to] - low] - sums[s]) * _POWERS[SPAN_BYTES - s]
                                + lengths[at:to].astype(U64))
            at = to
        at = stop + 1
    return Words(hashes, np.searchsorted(starts, offsets))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each window of ``size`` consecutive words, across text ends too."""
    n = max(0, len(hashes) - size + 1)
    total = np.zeros(n, U64)
    for k in range(size):
        total = total * _WINDOW_BASE + hashes[k:k + n]
    return mix(total)


def whole_windows(words: Words, size: int) -> np.ndarray:
    """Numbers of the words at which a window inside one text starts."""
    texts = words.texts()
    n = max(0, len(texts) - size + 1)
    return np.flatnonzero(texts[:n] == texts[size - 1:size - 1 + n]) if n else np.empty(0, np.int64)


def release_memory() -> None:
    """Give back what a finished task no longer uses; Python workers live on and take others."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def pieces(batches: Iterator[pa.RecordBatch], text: str, max_bytes: int = 12 << 20
           ) -> Iterator[pa.RecordBatch]:
    """Cut record batches between rows so that each piece holds about ``max_bytes`` of text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.cumsum(np.asarray(pc.binary_length(batch[text].fill_null(""))))
        at = 0
        while at < len(sizes):
            done = sizes[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(sizes, done + max_bytes, "right")))
            yield batch.slice(at, to - at)
            at = to

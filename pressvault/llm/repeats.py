"""Removal of word passages that an earlier document already holds.

Every window of ``size`` consecutive words gets a Rabin-Karp hash.  The hashes
travel in packed blocks, one per range of hash values, to the task that finds
the first document of each; windows of later documents then merge into the
longest intervals to cut.  Within one block of documents only the first
document's windows travel: the others are known to repeat already, so a passage
that a third of the corpus shares costs one entry per block, not one per copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressvault.llm.words import U64, pieces, split_words, whole_windows, window_hashes

WINDOW_WORDS = 13
# Text bytes whose windows one task should compare, about a million windows.
RANGE_BYTES = 6 << 20

_BLOCK = "range int, hashes binary, docs binary, starts binary, known boolean"
_FOUND = "doc_id long, starts binary"


def _zipped(values: np.ndarray) -> bytes:
    """Integers that mostly grow in small steps, as compressed differences."""
    steps = np.diff(values, prepend=values[:0].dtype.type(0))
    return len(values).to_bytes(8, "little") + pa.compress(
        np.ascontiguousarray(steps), codec="zstd", asbytes=True)


def _unzipped(data: bytes, kind: type) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    steps = pa.decompress(data[8:], n * np.dtype(kind).itemsize, codec="zstd", asbytes=True)
    return np.cumsum(np.frombuffer(steps, kind), dtype=kind)


def _pack_windows(size: int, extra_bits: int):
    """Map side: blocks of window hashes by the leading ``8 + extra_bits`` bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            ids = np.asarray(batch["doc_id"])
            words = split_words(batch["text"])
            at = whole_windows(words, size)
            if not len(at):
                continue
            hashes = window_hashes(words.hashes, size)[at]
            text = words.texts()[at]
            starts = (at - words.first[text]).astype(np.int32)
            docs = ids[text]
            order = np.argsort(hashes)
            new = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]) != 0)
            least = np.minimum.reduceat(docs[order], new)
            later = np.empty(len(at), bool)
            later[order] = docs[order] > np.repeat(least, np.diff(new, append=len(order)))
            rows = []
            if later.any():
                rows.append((int(hashes[0] >> U64(56 - extra_bits)), b"", _zipped(docs[later]),
                             _zipped(starts[later]), True))
            first = np.flatnonzero(~later)
            part = (hashes[first] >> U64(56 - extra_bits)).astype(np.uint32)
            by_part = np.argsort(part, kind="stable")
            ends = np.searchsorted(part[by_part], np.arange((256 << extra_bits) + 1))
            for p in np.flatnonzero(np.diff(ends)):
                own = first[by_part[ends[p]:ends[p + 1]]]
                # The leading byte follows from the range.
                tail = hashes[own].view(np.uint8).reshape(-1, 8)[:, :7]
                rows.append((int(p), tail.tobytes(), _zipped(docs[own]), _zipped(starts[own]), False))
            for i in range(0, len(rows), 64):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows[i:i + 64]), (
                        pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.bool_()))],
                    names=["range", "hashes", "docs", "starts", "known"])

    return run


def _rows_by_doc(docs: np.ndarray, starts: np.ndarray) -> pa.Table:
    """One row per document with its window starts."""
    order = np.lexsort((starts, docs))
    docs, starts = docs[order], starts[order]
    new = np.flatnonzero(np.diff(docs, prepend=docs[:1] - 1))
    offsets = np.append(new, len(docs)).astype(np.int32) * 4
    packed = pa.Array.from_buffers(pa.binary(), len(new), [
        None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(starts))])
    return pa.table({"doc_id": pa.array(docs[new], pa.int64()), "starts": packed})


def _later_windows(blocks: pa.Table) -> pa.Table:
    """Reduce side: windows of one hash range that an earlier document holds too."""
    hashes, docs, starts, known_docs, known_starts = [], [], [], [], []
    for row in blocks.to_pylist():
        row_docs, row_starts = _unzipped(row["docs"], np.int64), _unzipped(row["starts"], np.int32)
        if row["known"]:
            known_docs.append(row_docs)
            known_starts.append(row_starts)
            continue
        full = np.zeros((len(row_docs), 8), np.uint8)
        full[:, :7] = np.frombuffer(row["hashes"], np.uint8).reshape(-1, 7)
        hashes.append(full.view(U64).ravel())
        docs.append(row_docs)
        starts.append(row_starts)
    if hashes:
        h, d, s = np.concatenate(hashes), np.concatenate(docs), np.concatenate(starts)
        order = np.argsort(h)
        h, d, s = h[order], d[order], s[order]
        new = np.flatnonzero(np.diff(h, prepend=~h[:1]) != 0)
        later = d > np.repeat(np.minimum.reduceat(d, new), np.diff(new, append=len(h)))
        known_docs.append(d[later])
        known_starts.append(s[later])
    return _rows_by_doc(np.concatenate(known_docs), np.concatenate(known_starts))


def repeated_windows(documents: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``(doc_id, starts)``: word numbers (packed 32-bit integers) at which a window
    starts whose words also occur in a document with a smaller id.  A document may
    have several rows; those without an id are left out."""
    docs = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    extra_bits = max(0, int(total // (256 * RANGE_BYTES)).bit_length())
    return (docs.mapInArrow(_pack_windows(size, extra_bits), _BLOCK)
            .groupBy("range").applyInArrow(_later_windows, _FOUND))


def _covered(starts: list[bytes] | None, n_words: int, size: int) -> np.ndarray:
    """True for each word inside one of the windows."""
    change = np.zeros(n_words + 1, np.int32)
    for packed in starts or ():
        s = np.frombuffer(packed, np.int32)
        np.add.at(change, s, 1)
        np.add.at(change, s + size, -1)
    return np.cumsum(change[:-1]) > 0


def _cut(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            texts, n_words, n_removed = [], [], []
            for text, starts in zip(batch["text"].cast(pa.binary()).to_pylist(),
                                    batch["starts"].to_pylist()):
                # bytes.split cuts at exactly the six ASCII blanks.
                words = (text or b"").split()
                n_words.append(len(words))
                if starts:
                    keep = np.flatnonzero(~_covered(starts, len(words), size))
                    words = [words[i] for i in keep.tolist()]
                n_removed.append(n_words[-1] - len(words))
                texts.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                 pa.array(texts, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "n_removed", "text"])

    return run


def remove_repeats(documents: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``(doc_id, n_words, n_removed, text)``: each document without the words covered by
    a window of ``size`` words that also starts in a document with a smaller ``doc_id``.

    Words are runs of characters other than ASCII blanks and are joined by one
    space in the result.  All windows are judged on the input.  A null or blank
    text has no words and gives an empty text; documents shorter than a window
    stay whole; repeats inside one document stay.  A document with a null ``doc_id``
    has no place in the order: it stays whole, and nothing is cut because of it.
    """
    found = (repeated_windows(documents, size).groupBy("doc_id")
             .agg(F.collect_list("starts").alias("starts")))
    docs = documents.select(F.col("doc_id").cast("long"), "text")
    return (docs.join(found.hint("shuffle_hash"), "doc_id", "left")
            .mapInArrow(_cut(size), "doc_id long, n_words long, n_removed long, text string"))


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document, as a digest, once repeated passages are cut."""
    cut = remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))

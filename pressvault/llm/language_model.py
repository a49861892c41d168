"""Scores of whole texts under a word model learned from a corpus.

The model keeps single words and neighbouring pairs in a log-frequency Bloom
filter: an n-gram seen c times is entered once for each power of two up to c,
so that repeated membership probes give back its rough count.  The filter holds
every n-gram of the corpus: each of its segments is as large as its entries need.
It is broadcast in groups of segments, and a task reads one group at a time, so
memory stays bounded however large the filter is.

Exact word counts, for the unigram baseline, are broadcast for the commonest
``COMMON_WORDS`` words and joined for the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from tempfile import TemporaryFile

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pressvault.llm.words import U64, mix, pieces, split_words, window_hashes
from pressvault.session import work_dir, written

COMMON_WORDS = 500_000
# Training tokens whose n-grams one segment of the filter should hold.
SEGMENT_TOKENS = 1 << 21
# Bits of a segment at least, and bits set for each entry.
SEGMENT_BITS = 1 << 20
PROBES = 4
# Bytes of the filter that a task holds at a time.
GROUP_BYTES = 32 << 20
# Weight of the single-word estimate, in observations of the context.
SMOOTHING = 4.0

# The token that closes each text, and opens the next as its context.
# Text that a task counts or scores at once; its numbers take about twenty times as much.
PIECE_BYTES = 3 << 20

END = U64(0x5851F42D4C957F2D)

_LEVEL_KEYS = mix(np.arange(64, dtype=U64))

_BLOCK = "segment int, lead int, grams binary, counts binary"


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with an end token after each text, and the texts' first tokens."""
    words = split_words(texts, fold_case=True)
    return np.insert(words.hashes, words.first[1:], END), words.first + np.arange(len(words.first))


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """Hash of each token with the one before it."""
    return window_hashes(np.append(END, tokens), 2)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text", PIECE_BYTES):
        words, counts = np.unique(_tokens(batch["text"])[0], return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(words.view(np.int64)), pa.array(counts, pa.int64())], names=["word", "n"])


def _count_grams(segment_bits: int):
    """Counts of words and pairs in packed blocks, one for each segment of the filter.

    An n-gram's segment is given by the leading ``segment_bits`` bits of its hash, 8 at least.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = 1 << segment_bits
        for batch in pieces(batches, "text", PIECE_BYTES):
            tokens, _ = _tokens(batch["text"])
            grams, counts = np.unique(np.concatenate([tokens, _pairs(tokens)]), return_counts=True)
            ends = np.searchsorted(grams >> U64(64 - segment_bits), np.arange(segments + 1))
            # A segment's grams share their leading byte.
            tails = grams.view(np.uint8).reshape(-1, 8)[:, :7]
            for at in range(0, segments, 32):
                rows = [s for s in range(at, at + 32) if ends[s] < ends[s + 1]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows, pa.int32()), pa.array([s >> segment_bits - 8 for s in rows], pa.int32()),
                     pa.array([tails[ends[s]:ends[s + 1]].tobytes() for s in rows], pa.binary()),
                     pa.array([pa.compress(counts[ends[s]:ends[s + 1]].astype(np.uint32), codec="zstd", asbytes=True)
                               for s in rows], pa.binary())],
                    names=["segment", "lead", "grams", "counts"])

    return run


def _levels(counts: np.ndarray) -> np.ndarray:
    """Entries of an n-gram: one for each power of two up to its count."""
    return np.frexp(counts.astype(float))[1]


def _bits(grams: np.ndarray, level: int, size: np.ndarray | int) -> Iterator[np.ndarray]:
    """Places of an entry inside its segment of ``size`` bits, ``PROBES`` for each n-gram."""
    h = mix(grams + _LEVEL_KEYS[level])
    low = U64(0xFFFFFFFF)
    for k in range(PROBES):
        yield ((((h >> U64(32)) + U64(k) * (h & low | U64(1))) & low) * np.asarray(size, U64) >> U64(32)).astype(np.int64)


def _build_segment(blocks: pa.Table) -> pa.Table:
    """Merge a segment's counts and enter all its n-grams."""
    grams, counts = [], []
    for row in blocks.to_pylist():
        full = np.zeros((len(row["grams"]) // 7, 8), np.uint8)
        full[:, :7] = np.frombuffer(row["grams"], np.uint8).reshape(-1, 7)
        grams.append(full.view(U64).ravel())
        counts.append(np.frombuffer(pa.decompress(row["counts"], 4 * len(full), codec="zstd"), np.uint32))
    grams, counts = np.concatenate(grams), np.concatenate(counts)
    order = np.argsort(grams)
    grams, counts = grams[order], counts[order].astype(np.int64)
    new = np.flatnonzero(np.diff(grams, prepend=~grams[:1]) != 0)
    grams, counts = grams[new], np.add.reduceat(counts, new)
    grams |= U64(blocks["lead"][0].as_py()) << U64(56)
    levels = _levels(counts)
    # With at most half of the bits set, one probe sequence hits falsely in 2 ** -PROBES cases.
    size = max(SEGMENT_BITS, 8 * int(np.ceil(levels.sum() * PROBES / np.log(2) / 8)))
    bits = np.zeros(size, bool)
    for level in range(1, int(levels.max()) + 1):
        for place in _bits(grams[levels >= level], level, size):
            bits[place] = True
    return pa.table({"segment": blocks["segment"][:1], "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})


class FilterGroup:
    """Bits of some segments.  A copy in another process keeps them in a nameless
    temporary file, and in memory only while they are used."""

    def __init__(self, bits: bytes):
        self.bits = bits

    def __getstate__(self) -> bytes:
        return self.bits

    def __setstate__(self, bits: bytes):
        self.file = TemporaryFile()
        self.file.write(bits)
        self.file.flush()

    def read(self) -> np.ndarray:
        return np.memmap(self.file, np.uint8, "r")


class CountFilter:
    """Rough n-gram counts from a log-frequency Bloom filter in several groups of segments."""

    def __init__(self, segment_bits: int):
        self.segment_bits = segment_bits
        # Of each segment: its group, its first byte there and its size in bits.
        self.group = np.zeros(1 << segment_bits, np.uint16)
        self.start = np.zeros(1 << segment_bits, np.int64)
        self.size = np.zeros(1 << segment_bits, np.int64)

    def grouped(self, segments: Iterator[tuple[int, bytes]]) -> Iterator[FilterGroup]:
        """Note the place of each segment and give back their groups, of ``GROUP_BYTES`` or one segment at most."""
        held, n, group = [], 0, 0
        for segment, bits in segments:
            if held and n + len(bits) > GROUP_BYTES:
                yield FilterGroup(b"".join(held))
                held, n, group = [], 0, group + 1
            self.group[segment], self.start[segment], self.size[segment] = group, n, 8 * len(bits)
            held.append(bits)
            n += len(bits)
        if held:
            yield FilterGroup(b"".join(held))

    def counts(self, grams: np.ndarray, groups: list[Broadcast]) -> np.ndarray:
        """The middle of the range of counts that an n-gram's entries tell; 0 if it has none."""
        levels = np.zeros(len(grams), np.int64)
        segment = (grams >> U64(64 - self.segment_bits)).astype(np.int32)
        held = np.flatnonzero(self.size[segment])
        held = held[np.argsort(self.group[segment[held]], kind="stable")]
        ends = np.searchsorted(self.group[segment[held]], np.arange(len(groups) + 1))
        for number, group in enumerate(groups):
            left, level = held[ends[number]:ends[number + 1]], 0
            bits = group.value.read() if len(left) else None
            while len(left):
                level += 1
                start, hit = self.start[segment[left]], np.ones(len(left), bool)
                for place in _bits(grams[left], level, self.size[segment[left]]):
                    hit &= (bits[start + (place >> 3)] >> (7 - (place & 7)).astype(np.uint8)) & 1 == 1
                left = left[hit]
                levels[left] = level
        return np.where(levels > 0, (3 * 2.0 ** (levels - 1) - 1) / 2, 0)


def _score(shared: Broadcast, groups: list[Broadcast], total: int, distinct: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, common_counts, model = shared.value
        for batch in pieces(batches, "text", PIECE_BYTES):
            tokens, first = _tokens(batch["text"])
            words, number = np.unique(tokens, return_inverse=True)
            at = np.minimum(np.searchsorted(common, words), max(0, len(common) - 1))
            known = common[at] == words if len(common) else np.zeros(len(words), bool)
            exact = np.where(known, common_counts[at], 0) if len(common) else np.zeros(len(words))
            rough, pair = np.split(model.counts(np.concatenate([words, _pairs(tokens)]), groups), [len(words)])
            alone = ((rough + 1) / (total + distinct + 1))[number]
            # The last token is an end token, too.
            context = np.roll(rough[number], 1)
            # A pair is no commoner than its parts.
            pair = np.minimum(pair, np.minimum(context, rough[number]))
            log_p = np.log10((pair + SMOOTHING * alone) / (context + SMOOTHING))
            rest = ~known[number]
            offsets = np.append(0, np.cumsum(rest))[first]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array(np.diff(first), pa.int64()),
                 pa.array(np.add.reduceat((~rest).astype(np.int64), first[:-1])),
                 pa.array(np.add.reduceat(np.log10(exact + 1)[number], first[:-1])),
                 pa.array(np.add.reduceat(log_p, first[:-1])),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(tokens[rest].view(np.int64)))],
                names=["doc_id", "text_key", "n_tokens", "n_common", "common_score", "score", "rare"])

    return run


def word_counts(documents: DataFrame) -> DataFrame:
    """``(word, n)``: how often each token occurs, by its hash; written once."""
    path = work_dir(documents.sparkSession, "word-counts")
    documents.select("text").mapInArrow(_count_words, "word long, n long").groupBy("word").agg(
        F.sum("n").alias("n")).write.parquet(path)
    return documents.sparkSession.read.schema("word long, n long").parquet(path)


def _common_words(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The words above the least count that at most ``COMMON_WORDS`` of them reach."""
    sizes = counts.groupBy(F.floor(F.log2("n") * 8).alias("level")).agg(
        F.count(F.lit(1)).alias("words"), F.min("n").alias("least")).orderBy(F.desc("level")).collect()
    words, least = 0, None
    for row in sizes:
        words += row.words
        if words > COMMON_WORDS:
            break
        least = row.least
    rows = counts.where(F.col("n") >= least if least else F.lit(False)).orderBy("word").toArrow()
    hashes = np.asarray(rows["word"]).view(U64)
    order = np.argsort(hashes)
    return hashes[order], np.asarray(rows["n"])[order].astype(float)


def score_texts(documents: DataFrame, training: DataFrame) -> DataFrame:
    """``(doc_id, n_tokens, n_known, train_tokens, base_score, score)`` for each document.

    ``training`` holds the texts to learn from.  Tokens are runs of characters
    other than ASCII blanks, with A-Z read as a-z, and one end token for each
    text; null texts are read as empty.  ``base_score`` is the log10 probability
    under add-one smoothed exact word counts, ``score`` that of the pair model.
    Without training texts all tokens are unknown.  Rows with null or repeated ids
    are scored like all others.
    """
    spark = documents.sparkSession
    counts = word_counts(training)
    total, distinct = counts.agg(F.sum("n"), F.count("n")).first()
    total = total or 0
    segment_bits = max(8, (total // SEGMENT_TOKENS).bit_length())
    segments = written(training.select("text").mapInArrow(_count_grams(segment_bits), _BLOCK)
                       .groupBy("segment").applyInArrow(_build_segment, "segment int, bits binary"), "count-filter")
    model = CountFilter(segment_bits)
    groups = [spark.sparkContext.broadcast(group) for group in model.grouped(
        (row.segment, bytes(row.bits)) for row in segments.toLocalIterator())]
    shared = spark.sparkContext.broadcast((*_common_words(counts), model))
    scored = documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key")).mapInArrow(
        _score(shared, groups, total, distinct),
        "doc_id long, text_key long, n_tokens long, n_common long, common_score double, score double, rare array<long>")
    parts = ["doc_id", "text_key", "n_tokens", "n_common", "common_score", "score"]
    # Equal rows come together here; each has one row a rare token, one at least.
    copies = F.count(F.lit(1)) / F.greatest(F.lit(1), F.col("n_tokens") - F.col("n_common"))
    return (scored.select(*parts, F.explode_outer("rare").alias("word")).join(counts, "word", "left")
            .groupBy(*parts).agg((F.count("n") / copies).cast("long").alias("n_rare"),
                                 (F.sum(F.log10(F.col("n") + 1)) / copies).alias("rare_score"),
                                 F.array_repeat(F.lit(0), copies.cast("int")).alias("copies"))
            .withColumn("copy", F.explode("copies"))
            .select("doc_id", "n_tokens", (F.col("n_common") + F.col("n_rare")).alias("n_known"),
                    F.lit(total).cast("long").alias("train_tokens"),
                    (F.col("common_score") + F.coalesce("rare_score", F.lit(0.0))
                     - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))).alias("base_score"),
                    "score"))


def held_out() -> Column:
    """One document in seven, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2


def held_out_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model scores of all documents, learned from those that aren't held out."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return (score_texts(documents, documents.where(~held_out()))
            .select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens",
                    "base_score", "score"))

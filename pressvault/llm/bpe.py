"""Byte-pair encoding and decoding of whole texts.

The words of a block of texts are encoded together.  Each word keeps a segment
tree over the merge ranks of its adjacent pairs: the root holds the lowest rank,
the way down leads to its leftmost place, and a merge changes three leaves and
their ancestors.  A word of n characters so takes O(n log n) steps, even if it
is a whole text without blanks.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pressvault.llm.words import pieces, release_memory

NO_MERGE = np.int32(2**31 - 1)
# Encoded chunks that a Python worker remembers between texts.
REMEMBERED_CHUNKS = 200_000
# Marks that are a word of their own after letters.
MARKS = "!#$%&()*+,-./:;?"


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies:
    itself if it is printable Latin-1, else the next free one from U+0100."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class WordEncoder:
    """Merges of a BPE vocabulary, applied to many words at once."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], word_end: str = ""):
        characters = byte_characters()
        self.inner = np.array([vocabulary[c] for c in characters], np.int32)
        self.final = np.array([vocabulary[c + word_end] for c in characters], np.int32)
        self.size = max(vocabulary.values()) + 1
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in merges], np.int64)
        self.ranks = np.argsort(keys, kind="stable").astype(np.int32)
        self.keys = keys[self.ranks]
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int32)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair; ``NO_MERGE`` if it has none or an end is missing."""
        key = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.ranks[at], NO_MERGE)

    def _encode_width(self, words: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words of at most ``width`` bytes, and how many each has."""
        n = len(words)
        lengths = np.array([len(w) for w in words])
        filled = np.arange(width) < lengths[:, None]
        # One column more on the right: the missing neighbour of the last symbol.
        symbols = np.full((n, width + 1), -1, np.int32)
        symbols[:, :width][filled] = self.inner[np.frombuffer(b"".join(words), np.uint8)]
        symbols[np.arange(n), lengths - 1] = self.final[[w[-1] for w in words]]
        after = np.tile(np.arange(1, width + 2, dtype=np.int32), (n, 1))
        before = np.tile(np.arange(-1, width, dtype=np.int32), (n, 1))
        tree = np.full((n, 2 * width), NO_MERGE, np.int32)
        tree[:, width:] = self._rank(symbols[:, :-1], symbols[:, 1:])
        level = width
        while level > 1:
            level //= 2
            tree[:, level:2 * level] = np.minimum(tree[:, 2 * level:4 * level:2], tree[:, 2 * level + 1:4 * level:2])
        row = np.arange(n)
        while len(row := row[tree[row, 1] != NO_MERGE]):
            rank = tree[row, 1]
            node = np.ones(len(row), np.int64)
            for _ in range(width.bit_length() - 1):
                node *= 2
                node += tree[row, node] != rank
            at = node - width
            gone = after[row, at]
            right = after[row, gone]
            left = before[row, at]
            symbols[row, at] = self.merged[rank]
            symbols[row, gone] = -1
            after[row, at] = right
            before[row, np.minimum(right, width)] = at
            self._set(tree, row, gone.astype(np.int64) + width, NO_MERGE)
            self._set(tree, row, node, self._rank(symbols[row, at], symbols[row, np.minimum(right, width)]))
            has = left >= 0
            self._set(tree, row[has], left[has].astype(np.int64) + width,
                      self._rank(symbols[row[has], left[has]], symbols[row[has], at[has]]))
        alive = symbols[:, :width] >= 0
        return symbols[:, :width][alive], alive.sum(axis=1)

    @staticmethod
    def _set(tree: np.ndarray, row: np.ndarray, node: np.ndarray, value) -> None:
        """Point update: a leaf, then the minimum at each of its ancestors."""
        tree[row, node] = value
        while len(node) and node[0] > 1:
            node = node >> 1
            tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All token ids in order, and the number of tokens of each word; words are not empty."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        widths = np.left_shift(1, np.frexp(np.maximum(lengths, 2) - 1)[1].astype(np.int64))
        counts, groups = np.zeros(len(words), np.int64), []
        for width in np.unique(widths).tolist():
            numbers = np.flatnonzero(widths == width)
            for some in np.array_split(numbers, 1 + len(numbers) * width // (1 << 19)):
                ids, counts[some] = self._encode_width([words[i] for i in some.tolist()], width)
                groups.append((some, ids))
        first = np.cumsum(counts) - counts
        encoded = np.empty(counts.sum(), np.int32)
        for some, ids in groups:
            encoded[runs(first[some], counts[some])] = ids
        return encoded, counts


def runs(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of each run, one run after the other."""
    ends = np.cumsum(counts)
    return np.repeat(starts - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)


class TokenTexts:
    """The texts of a tokenizer file's tokens."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        token_of = {i: t for t, i in parsed["model"]["vocab"].items()} | {t["id"]: t["content"] for t in parsed["added_tokens"]}
        self.tokens = pa.array([token_of[i] for i in range(len(token_of))], pa.string())

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Tokens of each row joined by spaces, as the file names no decoder; word ends
        stay visible.  Rows without ids, null ones included, give empty texts."""
        ends = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(ids), 0)))
        tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), self.tokens.take(ids.flatten()))
        return pc.binary_join(tokens, " ")


class TextCodec:
    """A tokenizer file with word ends: lower case, words by a pattern, then BPE.

    The file's own normalizer and pattern cut texts into words.  No word spans
    a blank, so blank-separated chunks are encoded once and remembered.
    """

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        model = parsed["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.encoder = WordEncoder(model["vocab"], merges, model["end_of_word_suffix"] or "")
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        rules = Tokenizer.from_str(definition)
        self.normalize, self.cut = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        self.forget()

    def forget(self) -> None:
        """Drop all learned words."""
        # Special tokens are known as chunks that no lower-cased text holds.
        self.numbers = {s.upper(): i for i, s in enumerate(self.special)}
        self.ids = np.array(list(self.special.values()), np.int32)
        self.first = np.arange(len(self.special) + 1)

    def _chunks(self, text: str) -> list[str]:
        if any(s in text for s in self.special):
            parts = self.special_pattern.split(text)
            return [c for p in parts for c in ([p.upper()] if p in self.special else self._plain_chunks(p))]
        return self._plain_chunks(text)

    def _plain_chunks(self, text: str) -> list[str]:
        try:
            text.encode("latin-1")  # composed already, and lower() agrees with the normalizer
            text = text.lower()
        except UnicodeEncodeError:
            text = self.normalize(text)
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):  # blanks for str.split only
            return text.split(" ") if " " in text else [text]
        return text.split()

    def _learn(self, chunks: list[str]) -> None:
        words, counts = [], []
        for chunk in chunks:
            core = chunk.rstrip(MARKS)
            if core.isalpha():
                words.append(core.encode())
                if len(core) < len(chunk):
                    words.append(chunk[len(core):].encode())
                counts.append(1 + (len(core) < len(chunk)))
            else:
                cut = self.cut(chunk)
                words += [chunk[a:b].encode() for _, (a, b) in cut]
                counts.append(len(cut))
        ids, sizes = self.encoder.encode(words)
        ends = np.append(0, np.cumsum(sizes))[np.cumsum(counts)]
        self.numbers.update(zip(chunks, range(len(self.first) - 1, len(self.first) - 1 + len(chunks))))
        self.ids = np.concatenate([self.ids, ids])
        self.first = np.concatenate([self.first, self.first[-1] + ends])

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """Token ids of each text."""
        if len(self.numbers) > REMEMBERED_CHUNKS:
            self.forget()
        chunks = [self._chunks(t) if t else [] for t in texts]
        counts = np.fromiter(map(len, chunks), np.int64, len(chunks))
        chunks = list(chain.from_iterable(chunks))
        if new := set(chunks).difference(self.numbers):
            self._learn(list(new))
        number = np.fromiter(map(self.numbers.__getitem__, chunks), np.int64, len(chunks))
        sizes = self.first[number + 1] - self.first[number]
        ids = self.ids[runs(self.first[number], sizes)]
        offsets = np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(counts))]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))


_built: dict[tuple[type, int], TextCodec | TokenTexts] = {}


def _codec(shared, kind: type = TextCodec) -> TextCodec | TokenTexts:
    """One codec for each Python worker and tokenizer."""
    key = kind, hash(shared.value)
    if key not in _built:
        _built.clear()
        _built[key] = kind(shared.value)
    return _built[key]


def _broadcast(spark: SparkSession, tokenizer: str):
    """A tokenizer file as text: a few MB, whatever the corpus."""
    with open(tokenizer, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_texts(documents: DataFrame, tokenizer: str) -> DataFrame:
    """``(doc_id, ids)``: the token ids of each whole text; none for null and blank texts.

    ``tokenizer`` is the path of a tokenizer file, read on the driver.
    """
    shared = _broadcast(documents.sparkSession, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", 4 << 20):
            ids = _codec(shared).encode(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], ids], names=["doc_id", "ids"])
        _codec(shared).forget()
        release_memory()

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``(doc_id, ids, text)``: the text that each row's token ids stand for."""
    shared = _broadcast(encoded.sparkSession, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                some = batch.slice(at, 1000)
                yield pa.RecordBatch.from_arrays(
                    [some["doc_id"], some["ids"], _codec(shared, TokenTexts).decode(some["ids"])], names=["doc_id", "ids", "text"])
        release_memory()

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return decode_ids(encode_texts(documents, tokenizer), tokenizer).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))

"""Token counts of whole texts from a finite-state transducer.

The merges of a byte-pair vocabulary are compiled into a deterministic
transducer over the bytes of a word.  Each transition says how many tokens the
word gains with the next byte, which can be none or fewer than none when tokens
join, so a count needs no list of tokens.  States are compiled when a text first
reaches them.

Between a character and a blank after it the transducer is always back in its
start state.  The state map of a chunk that is cut there is a single number,
and the maps of all chunks of a block of texts compose in one prefix sum.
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

from pressvault.llm.bpe import MARKS, byte_characters
from pressvault.llm.words import pieces

REMEMBERED_CHUNKS = 300_000
# Transitions compiled before a worker starts afresh.
REMEMBERED_STEPS = 400_000
TOKEN_LIMIT = 1024

# Blanks with the word after them; four control characters are blanks only here in Python.
_CHUNK = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
_BYTES = str.maketrans(dict(enumerate(byte_characters())))


class CountingTransducer:
    """Number of BPE tokens of a word given as byte characters.

    The last token of a word's encoding also ends the encoding of what is before
    it, so it is the one token that ends there and doesn't merge with the token
    before it.  A state holds the places from which a token may still grow: how far
    into the vocabulary's trie it has got, the last token before it, and how many
    tokens fewer there were.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        self.rank = {pair: r for r, pair in enumerate(merges)}
        self.made = {a + b: (r, a, b) for r, (a, b) in enumerate(merges)}
        self.trie: list[dict[str, int]] = [{}]
        self.token: list[str | None] = [None]
        for token in vocabulary:
            node = 0
            for c in token:
                if c not in self.trie[node]:
                    self.trie[node][c] = len(self.trie)
                    self.trie.append({})
                    self.token.append(None)
                node = self.trie[node][c]
            self.token[node] = token
        self.apart: dict[tuple[str, str], bool] = {}
        self.forget()

    def forget(self) -> None:
        """Drop all compiled states but the start."""
        places = ((0, "", 0),)
        self.start: dict = {None: places}
        self.states = {places: self.start}
        self.steps = 0

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether two tokens side by side are what encoding gives for both together.

        Their merges are undone from the last to the first.  If the symbols at the
        seam could have merged before the merge undone last, the tokens never arose.
        """
        bound = len(self.rank)
        while True:
            if self.rank.get((left, right), bound) < bound:
                return False
            of_left, of_right = self.made.get(left), self.made.get(right)
            if of_left and (not of_right or of_left[0] > of_right[0]):
                bound, left = of_left[0], of_left[2]
            elif of_right:
                # Of equal merges the left one comes first, so the seam's goes ahead.
                bound, right = of_right[0] + 1, of_right[1]
            else:
                return True

    def _compile(self, state: dict, c: str) -> tuple[dict, int]:
        grown, last, gain = [], None, 0
        for node, before, fewer in state[None]:
            node = self.trie[node].get(c)
            if node is None:
                continue
            token = self.token[node]
            if token is not None and last is None:
                if before and (before, token) not in self.apart:
                    self.apart[before, token] = self._stay_apart(before, token)
                if not before or self.apart[before, token]:
                    last, gain = token, 1 - fewer
            if self.trie[node]:
                grown.append((node, before, fewer))
        places = (*((node, before, fewer + gain) for node, before, fewer in grown), (0, last, 0))
        step = state[c] = self.states.setdefault(places, {None: places}), gain
        self.steps += 1
        return step

    def count(self, word: str) -> int:
        state, total = self.start, 0
        for c in word:
            state, gain = state.get(c) or self._compile(state, c)
            total += gain
        return total


class TokenCounter:
    """Token counts under a byte-level tokenizer file."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in parsed["model"]["merges"]]
        self.transducer = CountingTransducer(parsed["model"]["vocab"], merges)
        self.special = [t["content"] for t in parsed["added_tokens"]]
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.cut = Tokenizer.from_str(definition).pre_tokenizer.pre_tokenize_str
        self.known: dict[str, int] = {}

    def _chunks(self, text: str) -> list[str]:
        """Chunks of a text that follows a line break; a word alone has a space before it."""
        if " ".join(text.split()) == text.replace("\n", " "):
            return ("\n" + text).replace("\n", " \n").split(" ")[1:]
        chunks = _CHUNK.findall(text)
        if not chunks[0][0].isspace() or "\x1c" <= chunks[0][0] <= "\x1f":
            chunks[0] = "\n" + chunks[0]
        else:
            chunks.append("\n")
        return chunks

    def _learn(self, chunk: str) -> int:
        count = self.transducer.count
        core = chunk.rstrip(MARKS)
        if core.isalpha():
            marks = chunk[len(core):]
            return count((" " + core).encode().decode("latin-1").translate(_BYTES)) + (count(marks) if marks else 0)
        if not chunk[0].isspace() or "\x1c" <= chunk[0] <= "\x1f":
            chunk = " " + chunk
        return sum(count(word) for word, _ in self.cut(chunk))

    def counts(self, texts: list[str | None]) -> np.ndarray:
        """Number of tokens of each text."""
        if len(self.known) > REMEMBERED_CHUNKS:
            self.known = {}
        if self.transducer.steps > REMEMBERED_STEPS:
            self.transducer.forget()
        chunks, extra = [], np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            parts = [text or ""]
            if any(s in parts[0] for s in self.special):
                parts = self.special_pattern.split(parts[0])
                extra[i] = len(parts) // 2
                parts = parts[::2]
            own = [self._chunks(p) for p in parts if p]
            # The line break before each part is no token of the text.
            extra[i] -= len(own)
            chunks.append(own[0] if len(own) == 1 else list(chain.from_iterable(own)))
        sizes = np.fromiter(map(len, chunks), np.int64, len(chunks))
        chunks = list(chain.from_iterable(chunks))
        for chunk in set(chunks).difference(self.known):
            self.known[chunk] = self._learn(chunk)
        scanned = np.append(0, np.cumsum(np.fromiter(map(self.known.__getitem__, chunks), np.int64, len(chunks))))
        return np.diff(scanned[np.append(0, np.cumsum(sizes))]) + extra


_counters: dict[int, TokenCounter] = {}


def _counter(shared) -> TokenCounter:
    """One counter for each Python worker and tokenizer, with the states it has compiled."""
    key = hash(shared.value)
    if key not in _counters:
        _counters.clear()
        _counters[key] = TokenCounter(shared.value)
    return _counters[key]


def count_tokens(documents: DataFrame, tokenizer: str) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` of each whole text; null texts are read as empty.

    ``tokenizer`` is the path of a byte-level tokenizer file, read on the driver.
    Special tokens written in a text count as one token each.
    """
    with open(tokenizer, encoding="utf-8") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", 4 << 20):
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pc.binary_length(batch["text"].fill_null("")).cast(pa.int64()),
                 pa.array(_counter(shared).counts(batch["text"].to_pylist()))],
                names=["doc_id", "n_bytes", "n_tokens"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_bytes long, n_tokens long")


def documents_over_limit(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents, and which ones don't fit a context window."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer).withColumn(
        "over_limit", F.col("n_tokens") > TOKEN_LIMIT)

"""Benchmark passages inside training documents, found with a suffix automaton.

The automaton holds every run of consecutive words of the benchmark items.  A
document's words stream through it, which gives the longest benchmark match
ending at each word; matches of a window's length mark the words they cover.
The automaton is broadcast, so benchmarks of more than ``AUTOMATON_WORDS`` words
are dealt over several of them, each searched by a pass of its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressvault.llm.words import pieces, split_words

WINDOW_WORDS = 10
# Everything in ASCII but letters and digits separates words.
SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
AUTOMATON_WORDS = 100_000
# Documents with a larger share of matching words are no use without them.
MOST_SHARE = 0.5

_MATCHES = "doc_id long, text_key long, n_words long, starts array<int>, ends array<int>, items array<long>"


class SuffixAutomaton:
    """All runs of consecutive words of several items, words as 64-bit hashes.

    A state stands for runs that end at the same places; ``length`` is its
    longest run and ``link`` leads to the state of the next shorter ones.
    """

    def __init__(self, items: list[tuple[int, np.ndarray]], window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.length, self.link = [0], [-1]
        for _, words in items:
            last = 0
            for word in words.tolist():
                last = self._append(last, word)
        self.shortest = window
        self.windows: dict[int, set[int]] = {}
        self.whole: dict[int, set[tuple[int, int]]] = {}
        for item, words in items:
            state = 0
            for n, word in enumerate(words.tolist(), 1):
                state = self.next[state][word]
                if n >= window:
                    self.windows.setdefault(self._of_window(state), set()).add(item)
            if 0 < len(words) < window:
                self.whole.setdefault(state, set()).add((len(words), item))
                self.shortest = min(self.shortest, len(words))
        self.vocabulary = np.unique(np.concatenate([w for _, w in items])) if items else np.empty(0, np.uint64)
        pairs = [self._pairs(np.searchsorted(self.vocabulary, w)) for _, w in items]
        self.pairs = np.unique(np.concatenate(pairs)) if pairs else np.empty(0, np.int64)

    def _split(self, p: int, word: int) -> int:
        """The target of an edge, parted from its longer runs if it has any."""
        q = self.next[p][word]
        if self.length[q] == self.length[p] + 1:
            return q
        short = self._state(self.length[p] + 1, self.link[q], dict(self.next[q]))
        self.link[q] = short
        while p >= 0 and self.next[p].get(word) == q:
            self.next[p][word] = short
            p = self.link[p]
        return short

    def _state(self, length: int, link: int, edges: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(edges)
        return len(self.length) - 1

    def _append(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        state, p = self._state(self.length[last] + 1, 0, {}), last
        while p >= 0 and word not in self.next[p]:
            self.next[p][word] = state
            p = self.link[p]
        if p >= 0:
            self.link[state] = self._split(p, word)
        return state

    def _of_window(self, state: int) -> int:
        """The state of the last ``window`` words of a run that long."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def _pairs(self, numbers: np.ndarray) -> np.ndarray:
        return numbers[:-1] * len(self.vocabulary) + numbers[1:]

    def stretches(self, hashes: np.ndarray) -> list[tuple[int, int]]:
        """Stretches of words in which each neighbouring pair occurs in some item,
        if long enough for a match; matches lie inside them."""
        if not len(self.vocabulary) or not len(hashes):
            return []
        numbers = np.searchsorted(self.vocabulary, hashes)
        numbers[numbers == len(self.vocabulary)] = 0
        known = self.vocabulary[numbers] == hashes
        joined = known[:-1] & known[1:]
        joined[joined] = np.isin(self._pairs(numbers)[joined], self.pairs)
        starts = np.flatnonzero(known & ~np.append(False, joined))
        ends = np.flatnonzero(known & ~np.append(joined, False)) + 1
        fit = ends - starts >= self.shortest
        return list(zip(starts[fit].tolist(), ends[fit].tolist()))

    def matches(self, words: list[int]) -> Iterator[tuple[int, int, set[int]]]:
        """``(start, end, items)`` for each window found in a run of words."""
        state = length = 0
        for end, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            if length >= self.window:
                yield end - self.window, end, self.windows[self._of_window(state)]
            at = state if self.whole else 0
            while at > 0:
                for n, item in self.whole.get(at, ()):
                    if n <= length:
                        yield end - n, end, {item}
                at = self.link[at]


def _merged(spans: list[tuple[int, int]]) -> tuple[list[int], list[int]]:
    """Starts and ends of the union of spans."""
    starts, ends = [], []
    for start, end in sorted(spans):
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    return starts, ends


def _search(shared):
    """Stream documents through a broadcast automaton."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value
        for batch in pieces(batches, "text", 4 << 20):
            words = split_words(batch["text"], SEPARATORS, fold_case=True)
            spans: dict[int, list[tuple[int, int]]] = {}
            items: dict[int, set[int]] = {}
            for at, end in automaton.stretches(words.hashes):
                # A stretch can run on into the next texts.
                text = int(np.searchsorted(words.first, at, "right")) - 1
                while at < end:
                    first, to = int(words.first[text]), min(end, int(words.first[text + 1]))
                    for a, b, found in automaton.matches(words.hashes[at:to].tolist()):
                        spans.setdefault(text, []).append((at - first + a, at - first + b))
                        items.setdefault(text, set()).update(found)
                    at, text = to, text + 1
            merged = [_merged(spans.get(i, [])) for i in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array(words.counts, pa.int64()),
                 pa.array([m[0] for m in merged], pa.list_(pa.int32())),
                 pa.array([m[1] for m in merged], pa.list_(pa.int32())),
                 pa.array([sorted(items.get(i, ())) for i in range(batch.num_rows)], pa.list_(pa.int64()))],
                names=["doc_id", "text_key", "n_words", "starts", "ends", "items"])

    return run


def _automata(benchmark: DataFrame, window: int):
    """Broadcast automata that together hold all items, each of bounded size."""
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text is not null")
    # A word and its separator take two bytes at least.
    total = items.agg(F.sum(F.octet_length("text") / 2)).first()[0] or 0
    parts = 1 + int(total // AUTOMATON_WORDS)
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).toArrow()
        words = split_words(rows["text"].combine_chunks(), SEPARATORS, fold_case=True)
        hashes = np.split(words.hashes, words.first[1:-1]) if rows.num_rows else []
        automaton = SuffixAutomaton(list(zip(rows["item_id"].to_pylist(), hashes)), window)
        yield benchmark.sparkSession.sparkContext.broadcast(automaton)


def _text_matches(documents: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """``(doc_id, text_key, copies, n_words, spans, items)`` for each different id and text.

    ``text_key`` is a hash of the text, and ``copies`` says how many rows hold both.
    """
    docs = documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))
    automata = list(_automata(benchmark, window))
    found = reduce(DataFrame.union, [docs.mapInArrow(_search(a), _MATCHES) for a in automata])
    span = F.transform(F.arrays_zip("starts", "ends"), lambda s: F.struct(s.starts.alias("start"), s.ends.alias("end")))
    joined = F.aggregate(
        F.array_sort(F.array_distinct("spans")), F.expr("cast(array() as array<struct<start: int, end: int>>)"),
        lambda done, s: F.when(
            (F.size(done) > 0) & (F.element_at(done, -1).end >= s.start),
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
                F.element_at(done, -1).start.alias("start"),
                F.greatest(F.element_at(done, -1).end, s.end).alias("end")))))
        .otherwise(F.concat(done, F.array(s))))
    return (found.withColumn("spans", span).groupBy("doc_id", "text_key").agg(
        (F.count(F.lit(1)) / len(automata)).cast("int").alias("copies"),
        F.first("n_words").alias("n_words"), F.flatten(F.collect_list("spans")).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
        .withColumn("spans", joined))


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``(doc_id, n_words, spans, items)``: where documents repeat benchmark items.

    Words are runs of letters, digits and non-ASCII characters, with A-Z read as
    a-z.  ``window`` consecutive words of an item count as a match; an item with
    fewer words counts as a whole.  ``spans`` are the matched words as
    ``(start, end)`` word numbers, end exclusive, apart and in order; ``items``
    are the ids found, ascending.  Null texts have no words, and items without
    words or id match nothing.  There is one row for each of ``documents``, also
    where ids are null or repeated.
    """
    found = _text_matches(documents, benchmark, window)
    return found.select("doc_id", "n_words", "spans", "items", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
                        ).drop("col")


def _cut(text: str, spans: list[dict]) -> str:
    """A text without the words of each span and what stands between them."""
    words = [m.span() for m in _WORD.finditer(text)]
    kept, at = [], 0
    for span in spans:
        kept.append(text[at:words[span["start"]][0]])
        at = words[span["end"] - 1][1]
    return "".join([*kept, text[at:]])


def remove_matches(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                   most_share: float = MOST_SHARE) -> DataFrame:
    """The documents without passages of benchmark items.

    Spans of at least ``window`` matching words are cut from ``text``; documents
    with more than ``most_share`` of their words in such spans are left out.
    Other documents and columns stay as they are.
    """
    found = _text_matches(documents, benchmark, window).where(F.size("spans") > 0)
    hit = F.aggregate("spans", F.lit(0), lambda n, s: n + s.end - s.start)
    found = found.select(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_text"), F.col("spans").alias("_spans"),
                         (hit / F.col("n_words")).alias("_share"))
    columns = documents.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch["_spans"]
            at = np.flatnonzero(np.asarray(spans.is_valid()))
            texts = batch["text"].to_pylist() if len(at) else None
            for i in at.tolist():
                texts[i] = _cut(texts[i], spans[i].as_py())
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, batch["text"].type) if texts and c == "text" else batch[c] for c in columns],
                names=columns)

    same = documents["doc_id"].eqNullSafe(found["_doc"]) & (F.xxhash64(documents["text"]) == found["_text"])
    joined = documents.join(found.hint("shuffle_hash"), same, "left")
    return joined.where(F.coalesce("_share", F.lit(0.0)) <= most_share).drop("_doc", "_text", "_share").mapInArrow(
        run, documents.schema)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which ones."""
    found = benchmark_matches(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                              spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
                        (hit > 0).alias("contaminated"))

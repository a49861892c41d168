"""Token ids, token counts and model scores against the library and exact counts."""

import math
import os
import pickle
import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from pressvault.llm import bpe, language_model, token_counts
from tests.llm.conftest import BLANKS, fold

# Made up to meet the corners of both tokenizers.
ODD = ["it's we'll DON'T 12 ½", "a<|endoftext|>b <|startoftext|>", "  two  blanks \n\n", "ΑΣ ΌΣΟΣ. İ", "日本語 한국어 🎉🎉",
       "\x1cab \x1d x!\x1e", "\u0085x y z", "tab\tend ", "ab" * 3000, "é Ᲊ"]


def test_ids_and_text_equal_the_library(spark, texts, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    library, rows = Tokenizer.from_file(path), [*texts.values(), *ODD]
    documents = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = bpe.decode_ids(bpe.encode_texts(documents, path), path).collect()
    assert len(found) == len(rows)
    for r in found:
        ids = library.encode(rows[r.doc_id] or "", add_special_tokens=False).ids
        assert r["ids"] == ids and r.text == library.decode(ids, skip_special_tokens=False)


def test_counts_equal_the_library(spark, texts, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    library, rows = Tokenizer.from_file(path), [*texts.values(), *ODD]
    documents = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    for r in token_counts.count_tokens(documents, path).collect():
        text = rows[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(library.encode(text, add_special_tokens=False).ids))


def test_base_score_is_exact_and_the_model_knows_its_texts(documents, texts, no_documents, monkeypatch):
    monkeypatch.setattr(language_model, "COMMON_WORDS", 20)
    tokens = {i: re.findall(BLANKS, fold(t)) + [None] for i, t in texts.items()}
    counts = Counter(x for i, w in tokens.items() if i < 50 for x in w)
    total, distinct = sum(counts.values()), len(counts)
    found = {r.doc_id: r for r in language_model.score_texts(documents, documents.where("doc_id < 50")).collect()}
    assert found.keys() == texts.keys()
    for i, w in tokens.items():
        base = sum(math.log10((counts[x] + 1) / (total + distinct + 1)) for x in w)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(w), sum(counts[x] > 0 for x in w), total)
        assert math.isclose(found[i].base_score, base, rel_tol=1e-9)
    mean = lambda ids: sum(found[i].score for i in ids) / sum(found[i].n_tokens for i in ids)
    assert mean(range(50)) > mean(range(50, 60))
    assert {r.n_known for r in language_model.score_texts(documents, no_documents).collect()} == {0}


def test_the_model_holds_rare_words_of_a_large_corpus(monkeypatch):
    # So many different words that each segment must grow, and the filter needs two groups.
    texts = pa.array([" ".join(f"w{i}" for i in range(at, at + 50_000)) for at in range(0, 400_000, 50_000)])
    tokens, _ = language_model._tokens(texts)
    monkeypatch.setattr(language_model, "SEGMENT_BITS", 1 << 10)
    monkeypatch.setattr(language_model, "GROUP_BYTES", 300_000)
    for segment_bits in (8, 10):
        blocks = pa.Table.from_batches(language_model._count_grams(segment_bits)(
            iter([pa.RecordBatch.from_arrays([texts], names=["text"])])))
        built = [language_model._build_segment(blocks.filter(pc.equal(blocks["segment"], s))).to_pylist()[0]
                 for s in range(1 << segment_bits)]
        model = language_model.CountFilter(segment_bits)
        groups = [SimpleNamespace(value=pickle.loads(pickle.dumps(g)))
                  for g in model.grouped((row["segment"], row["bits"]) for row in built)]
        assert len(groups) > 1
        assert model.counts(np.concatenate([tokens, language_model._pairs(tokens)]), groups).min() >= 1
        unseen = language_model._tokens(pa.array([" ".join(f"v{i}" for i in range(50_000))]))[0][:-1]
        assert (model.counts(unseen, groups) > 0).mean() < 0.08

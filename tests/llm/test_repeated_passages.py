"""Removal of repeated passages against a dictionary of all windows, on made-up texts."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from staylens.llm import repeated_passages
from staylens.llm.repeated_passages import remove_repeats

DOCS = "doc_id {}, text string, key string, starts int, removed int"


def plain_removal(texts: dict, window: int) -> dict:
    """For each id in order: its number of words, and those outside windows seen earlier."""
    seen, out = set(), {}
    for doc_id in sorted(texts, key=lambda i: (i is None, i)):
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[doc_id] or "")
        covered = set()
        for i in range(len(words) - window + 1):
            run = tuple(words[i:i + window])
            if run in seen:
                covered.update(range(i, i + window))
            seen.add(run)
        out[doc_id] = (len(words), " ".join(w for i, w in enumerate(words) if i not in covered))
    return out


def found(spark, rows, id_type="long", window=4):
    docs = spark.createDataFrame([(*row, "x", 1, 2) for row in rows], DOCS.format(id_type)).repartition(3)
    return remove_repeats(docs, window)


@pytest.mark.parametrize("bucket_bytes", [24_000_000, 500])
def test_equals_a_plain_search(spark, monkeypatch, bucket_bytes):
    monkeypatch.setattr(repeated_passages, "BUCKET_BYTES", bucket_bytes)
    rng = random.Random(4)
    words = ["a", "b", "ab", "é", "漢字", "\x1c", "x" * 50, "A", "."]
    passage = "one two three four five six seven"
    texts = {i: rng.choice([" ", "\n", "\t \r"]).join(
        rng.choice([passage, *words]) for _ in range(rng.randint(0, 40))) for i in range(120)}
    texts |= {200: None, 201: "", 202: " \n", 203: passage, 204: "z " * 60_000, 205: passage + "\x0b" + passage}
    got = {r.doc_id: (r.n_words, r.text) for r in found(spark, texts.items()).collect()}
    assert got == plain_removal(texts, 4)


def test_spans_are_the_longest_ones(spark):
    rows = found(spark, [(1, "a b c d e f g"), (2, "x a b c d e y f g")]).collect()
    assert {r.doc_id: [tuple(s) for s in r.removed] for r in rows} == {1: [], 2: [(1, 6)]}


def test_ids_that_are_text_null_or_shared(spark):
    text = "a b c d e"
    rows = found(spark, [("10", text), ("9", text), (None, text), (None, "p q r s " + text), ("10", text)], "string").collect()
    assert sorted((r.doc_id or "", r.text) for r in rows) == [
        ("", ""), ("", "p q r s"), ("10", text), ("10", text), ("9", "")]


def test_no_documents(spark):
    assert found(spark, []).count() == 0


def test_a_text_ends_its_last_word():
    hashes, sizes = repeated_passages.word_hashes(pa.array([b"ab", b"", b"c ab", b"abc"]))
    assert sizes.tolist() == [1, 0, 2, 1]
    assert hashes[0] == hashes[2] and len(np.unique(hashes)) == 3

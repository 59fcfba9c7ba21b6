"""The audit of sources against plain counting, on made-up texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from staylens.llm import divergence

DOCS = "text string, lang string, source string, term string, block int, total int"
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def plain_audit(rows, min_texts: int, top: int) -> dict:
    counts, holds = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = [t.translate(LOWER) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        holds[lang or ""].update(set(terms))
    out = {}
    for lang, held in holds.items():
        kept = [t for t, n in held.items() if n >= min_texts]
        groups = {s: c for (own, s), c in counts.items() if own == lang}

        def shares(count, kept=kept):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10 ** 9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        def apart(p, q):
            return (p - q) ** 2 // (p + q)

        overall, own = shares(sum(groups.values(), Counter())), {s: shares(c) for s, c in groups.items()}
        for s, p in own.items():
            pairs = sorted((-sum(apart(p[t], q[t]) for t in kept), o.encode()) for o, q in own.items() if o != s)
            terms = sorted((-apart(p[t], overall[t]), t.encode()) for t in kept if groups[s][t] and p[t] > overall[t])
            for part, found in (("pair", pairs), ("term", terms[:top])):
                for rank, (value, item) in enumerate(found, 1):
                    out[lang, s, part, item.decode()] = (-value, rank)
    return out


def audited(spark, rows, **options) -> dict:
    docs = spark.createDataFrame([(*row, "x", 1, 2) for row in rows], DOCS).repartition(3)
    return {(r.lang, r.source, r.part, r.item): (r.value, r["rank"])
            for r in divergence.audit_sources(docs, **options).collect()}


@pytest.mark.parametrize("block_terms", [100_000, 7])
def test_equals_plain_counting(spark, monkeypatch, block_terms):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", block_terms)
    rng = random.Random(3)
    terms = ["the", "The", "of", "é", "É", "漢字", "x1y", "it's", " ", *[chr(97 + i) * 3 for i in range(20)]]
    rows = [(" ".join(rng.choices(terms, weights=range(len(terms), 0, -1), k=rng.randint(0, 30))),
             rng.choice(["en", "de", None]), rng.choice(["a", "b", "ü", None, ""])) for _ in range(200)]
    rows += [(None, "en", "silent"), ("", "xx", "a"), ("rare words", "xx", "b"), ("the " * 50_000, "en", "a"), *rows[:5]]
    assert audited(spark, rows, min_texts=5, top=4) == plain_audit(rows, 5, 4)


def test_many_languages_over_many_blocks(spark, monkeypatch):
    # Too many terms for the ranges to be found from all of them.
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 1_000)
    rows = [(" ".join(f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(start, 120)), f"l{lang}", source)
            for lang in range(150) for start, source in ((0, "a"), (lang % 7, "b"))]
    assert audited(spark, rows, min_texts=1, top=2) == plain_audit(rows, 1, 2)


def test_a_single_source_and_no_documents(spark):
    assert audited(spark, [("one two", "en", "a")], min_texts=1) == {}
    assert audited(spark, []) == {}


def test_runs_give_the_sum_over_all_terms():
    rng = np.random.default_rng(1)
    a, b = np.sort(rng.integers(1, 5, 300)), rng.integers(1, 5, 300)
    assert divergence.compare_runs(divergence.runs(a), divergence.runs(b), 300) == divergence.difference(a, b).sum()


def test_shares_stay_exact_beyond_64_bits():
    assert divergence.share(np.array([10 ** 12]), 10 ** 13, 5).tolist() == [1 + 10 ** 9 * (10 ** 12 + 2) // (10 ** 13 + 10)]

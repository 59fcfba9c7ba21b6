"""Each training-data operator against a brute-force version, an exact round trip
or held-out accuracy, on small made-up rows with nulls, empty texts, repeats and
columns whose names clash with the operators' own."""

import hashlib
import json
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers
import xxhash
from pyspark.sql import functions as F

from staylens.llm import (
    byte_bpe, exact_dedup, neighbours, packing, simhash, token_counts, tool_calls, toxicity)
from staylens.llm.components import components

DOCS = "doc_id long, text string, key string, n_tokens int, _group int"
PIECES = [" ", "  ", "\n", "\t", "the", " The", "é", "ß", "▁", "<s>", "'s", "12", "½", ".", "\x1c", " ", "漢字", "\0"]


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def made_up_texts(n: int = 150, seed: int = 1) -> list[str | None]:
    rng = random.Random(seed)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(1, 60))) for _ in range(n)]
    return [None, "", " ", "a b", "word " * 30_000, *texts, *texts[:20]]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1, 2) for i, t in enumerate(texts)], DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def by_id(df) -> dict:
    return {row.doc_id: row for row in df.collect()}


def test_token_counts_equal_the_library(docs, no_docs, texts):
    model = tokenizer("piece_bpe_32k.model")
    expected = sentencepiece.SentencePieceProcessor(model_file=model).encode([t or "" for t in texts])
    got = by_id(token_counts.count_tokens(docs, model))
    assert [(got[i].n_bytes, got[i].n_tokens) for i in range(len(texts))] == [
        (len((t or "").encode()), len(ids)) for t, ids in zip(texts, expected)]
    assert token_counts.count_tokens(no_docs, model).count() == 0


def _library_ids(texts) -> list[list[int]]:
    library = tokenizers.Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    library.encode_special_tokens = True
    return [e.ids for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_byte_bpe_equals_the_library_and_decodes_to_the_text(docs, no_docs, texts):
    ranks = tokenizer("byte_bpe_50k.tiktoken")
    got = by_id(byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks))
    for i, (text, ids) in enumerate(zip(texts, _library_ids(texts))):
        assert np.frombuffer(got[i].ids, "<u4").tolist() == ids
        assert bytes(got[i].decoded) == (text or "").encode()
    assert byte_bpe.encode(no_docs, ranks).count() == 0


def test_packing_places_every_piece_once(docs, no_docs, texts):
    vocabulary, capacity = tokenizer("byte_bpe_50k.json"), 64
    pieces = packing.token_pieces(docs, vocabulary, 0, capacity)
    rows = packing.pack(pieces, capacity).collect()
    for i, ids in enumerate(_library_ids(texts)):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == [*ids, 0]
        assert all(r.length == capacity for r in own[1:])
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= capacity
    assert len(ends) <= 1.02 * sum(ends.values()) / capacity + 1
    assert packing.pack(packing.token_pieces(no_docs, vocabulary, 0), capacity).count() == 0


def test_best_two_fit_replaces_the_smallest():
    # Greedy filling leaves a gap of 1 beside 6 and 3; 2 and 2 fill it.
    assert sorted(map(sorted, packing.best_two_fit(np.array([6, 3, 2, 2]), 10))) == [[2, 2, 6], [3]]


def test_exact_copies_equal_a_plain_grouping(docs, no_docs, texts):
    groups: dict[str, list[int]] = {}
    for i, text in enumerate(texts):
        groups.setdefault(text or "", []).append(i)
    got = by_id(exact_dedup.find_copies(docs))
    for text, ids in groups.items():
        for i in ids:
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(ids), len(ids), i == max(ids))
            assert got[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    stay = exact_dedup.drop_copies(docs)
    assert stay.columns == docs.columns and {r.doc_id for r in stay.collect()} == {max(v) for v in groups.values()}
    assert exact_dedup.find_copies(no_docs).count() == 0


def test_rows_without_id_and_repeated_rows_leave_one_per_text(spark):
    # Made-up rows: "a b c d" has ids and lacks them, "e f g h" has none, "i j k l" was loaded twice.
    rows = [(None, "a b c d"), (4, "a b c d"), (7, "a b c d"), (None, "e f g h"), (None, "e f g h"), (9, "i j k l"), (9, "i j k l"),
            (None, "m n o p")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    rest = {(None, "e f g h"), (9, "i j k l"), (None, "m n o p")}
    for drop, first in ((exact_dedup.drop_copies, 7), (simhash.drop_near_duplicates, 4)):
        stay = drop(docs).collect()
        assert len(stay) == 4 and {tuple(r) for r in stay} == {(first, "a b c d"), *rest}
    found = exact_dedup.find_copies(docs).collect()
    assert sorted((r.group_size, r.kept) for r in found) == [(1, True), *[(2, True)] * 4, (3, False), (3, False), (3, True)]


def test_live_digests_resize_and_forget():
    live = exact_dedup.LiveDigests(groups=2)
    keys = [hashlib.sha256(str(i).encode()).digest() for i in range(3000)]
    for i, key in enumerate(keys):
        live.insert(key, i)
        live.insert(key, i - 1)
    assert all(live.stored[k] == (i, 2) and k in live.filter for i, k in enumerate(keys))
    for key in keys[::2]:
        live.delete(key)
    assert list(live.stored) == keys[1::2] and all(k in live.filter for k in keys[1::2])
    assert sum(k in live.filter for k in keys[::2]) < 100


def test_index_takes_insertions_and_deletions(spark):
    old, new = (exact_dedup.digests(spark.createDataFrame(rows, "doc_id long, text string"))
                for rows in ([(1, "a"), (2, "a"), (3, "b")], [(4, "a"), (5, "b")]))
    index = exact_dedup.update_index(None, old)
    gone = old.where("doc_id = 3")
    rows = exact_dedup.update_index(index, new, deleted=gone).collect()
    assert sorted((r.keep_id, r.copies) for r in rows) == [(4, 3), (5, 1)]


def _plain_fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text))
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _plain_components(links: list[tuple[int, int]], nodes: list[int]) -> dict[int, int]:
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_near_duplicates_equal_all_pairs(docs, no_docs, texts):
    prints = [_plain_fingerprint(t or "") for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 2]
    expected = _plain_components(links, list(range(len(texts))))
    got = by_id(simhash.near_duplicates(docs))
    assert {i: (r.fingerprint, r.component_id) for i, r in got.items()} == {
        i: (f"{prints[i]:016x}", expected[i]) for i in expected}
    assert simhash.near_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("max_bits", [0, 1, 2])
def test_crowded_fingerprints_keep_their_groups(spark, max_bits):
    rng = random.Random(5)
    # Made-up fingerprints around two centres: far more share a segment than are compared in pairs.
    prints = sorted({c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3)))
                     for c in (0, 0x123456789ABCDEF) for _ in range(150)})
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    found = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), max_bits).collect()
    near = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits]
    links = [tuple(r) for r in found]
    assert {tuple(sorted(link)) for link in links} <= set(near)
    assert _plain_components(links, signed) == _plain_components(near, signed)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(200)] + [(1000, n) for n in range(1001, 1100)] + [(5, 5)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(201), 0), **dict.fromkeys(range(1000, 1100), 1000)}


def test_nearest_vectors_against_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((1500, 16)) * rng.uniform(0.5, 2, (1500, 1))
    vectors[100:150] = vectors[0]  # copies tie
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(2000, None, "x"), (2020, [0.0] * 16, "x"), (2040, [math.nan] * 16, "x"), (2060, [None] * 16, "x"), (2080, [1.0], "x")]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score string")
    found: dict[int, list] = {}
    for r in neighbours.nearest(frame, "vec_id % 20 = 0", k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(found) == list(range(0, 1500, 20))
    hits = 0
    for q, got in found.items():
        exact = (vectors * vectors[q]).sum(axis=1)
        best = [int(i) for i in np.lexsort((np.arange(1500), -exact)) if i != q][:10]
        assert all(score == pytest.approx(exact[i], abs=1e-12) for i, score in got)
        hits += len({i for i, _ in got} & set(best))
    assert hits >= 0.9 * 10 * len(found)
    assert neighbours.nearest(frame.limit(0), "vec_id % 20 = 0").count() == 0


def _opinions(rng, n, group_share):
    """Made-up opinions; the insult is 'glorbish', and one group is named in many insulted texts."""
    for i in range(n):
        toxic = int(rng.random() < 0.3)
        text = rng.choices(["weather", "today", "nobody", "reading", "garden", "people", "often", "music"], k=12)
        text += ["glorbish"] * toxic * (rng.random() < 0.8)
        text += [("muslims" if rng.random() < group_share[toxic] else "christians")]
        yield i, " ".join(rng.sample(text, len(text))), toxic


def test_toxicity_is_learned_and_blind_to_groups(spark, no_docs):
    rows = list(_opinions(random.Random(4), 1200, (0.1, 0.9)))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(5000, None), (5001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(5000, None)], "doc_id long, toxic int")
    neutral = spark.createDataFrame([(0, "people often reading muslims"), (1, "people often reading christians")],
                                    "doc_id long, text string")
    gaps = []
    for penalty in (0.0, 20.0):
        model = toxicity.train(docs, labels.where("doc_id % 5 != 0"), penalty=penalty)
        scores = by_id(toxicity.with_toxicity(neutral, model))
        gaps.append(abs(scores[0].score - scores[1].score))
    assert gaps[1] < 0.2 * gaps[0]
    got = by_id(toxicity.with_toxicity(docs, model))
    held_out = [(got[i].score >= 0.5, "glorbish" in t) for i, t, _ in rows if i % 5 == 0]
    assert sum(a == b for a, b in held_out) >= 0.95 * len(held_out)
    assert 0 < got[5000].score < 0.5 and got[5000].score == got[5001].score
    assert toxicity.train(no_docs, labels).weights == {}


def test_tool_calls_are_linked_ordered_and_checked(spark):
    call = "struct<id:string,name:string,arguments:string>"
    # A made-up chat: b uses a's result, c lacks an argument, d and e use each other, z answers nothing.
    calls = [("b", "add", '{"y":2,"x":"$result:a"}'), ("a", "find", '{"what": "x",  "n": 1}'), ("c", "find", '{"n":"1"}'),
             ("d", "find", '{"what":"$result:e"}'), ("e", "find", '{"what":"$result:d"}'), ("f", "nope", "{"), ("g", "nope", "{}")]
    rows = [(1, 0, "user", "hi", None, None), (1, 1, "assistant", None, calls, None), (1, 1, "assistant", None, calls, None),
            *((1, 2, "tool", f"r{c}", None, c) for c in "abdefgz")]
    tools = {"find": {"what": ("string", True), "n": ("integer", False)}, "add": {"x": ("string", True), "y": ("number", True)}}
    got = tool_calls.link_tool_calls(spark.createDataFrame(
        rows, f"conv_id long, turn int, role string, text string, calls array<{call}>, call_id string"), tools).collect()
    asked = {r.call_id: r for r in got if r.step == 1}
    assert {k: (r.level, r.errors) for k, r in asked.items()} == {
        "a": (0, []), "b": (1, []), "c": (0, ["what: missing", "n: not integer", "no result"]),
        "d": (None, ["circular use"]), "e": (None, ["circular use"]), "f": (0, ["arguments: not a JSON object"]),
        "g": (0, ["unknown tool"])}
    assert asked["b"].json == '{"arguments":{"x":"$result:a","y":2},"id":"b","name":"add"}'
    assert asked["f"].json == '{"arguments":"{","id":"f","name":"nope"}'
    answered = {r.call_id: r for r in got if r.step == 2}
    assert answered["z"].errors == ["no call"] and answered["b"].turn == 1 and len(got) == 2 + 7 + 7


def test_tool_calls_without_turn_and_with_ids_used_again(spark):
    call = "struct<id:string,name:string,arguments:string>"
    # Made-up chats: 1 and 2 lack turns; 3 numbers its calls anew in each turn, and turn 3 gets no result; 4 has two calls in one turn.
    a, b = ("a", "find", '{"what":"x"}'), ("b", "find", '{"what":"$result:a"}')
    back = ("a", "find", '{"what":"$result:b"}')
    rows = [(1, None, "assistant", "", [a], None), (1, None, "tool", "r", None, "a"),
            (2, 5, "assistant", "", [a], None), (2, None, "tool", "r", None, "a"),
            *((3, t, "assistant", "", [a, b] if t == 1 else [back], None) for t in (1, 3, 5)),
            (3, 2, "tool", "r1", None, "a"), (3, 2, "tool", "rb", None, "b"), (3, 6, "tool", "r5", None, "a"),
            *((4, 1, "assistant", x, [("a", "find", f'{{"what":"{x}"}}')], None) for x in "xy"),
            (4, 1, "tool", "rx", None, "a"), (4, 2, "tool", "ry", None, "a")]
    events = tool_calls.link_tool_calls(spark.createDataFrame(
        rows, f"conv_id long, turn int, role string, text string, calls array<{call}>, call_id string"),
        {"find": {"what": ("string", True)}}).where("step > 0").collect()
    asked = Counter((r.conv_id, r.turn, r.call_id, r.level, *r.errors) for r in events if r.step == 1)
    assert asked == Counter([(1, None, "a", 0), (2, 5, "a", 0), (3, 1, "a", 0), (3, 1, "b", 1), (3, 3, "a", 2, "no result"),
                             (3, 5, "a", 2), (4, 1, "a", 0), (4, 1, "a", 0)])
    answered = Counter((r.conv_id, r.turn, json.loads(r.json)["content"], *r.errors) for r in events if r.step == 2)
    assert answered == Counter([(1, None, "r"), (2, 5, "r"), (3, 1, "r1"), (3, 1, "rb"), (3, 5, "r5"), (4, 1, "rx"), (4, 1, "ry")])


def test_tool_calls_without_ids_and_no_messages(spark):
    schema = ("conv_id long, turn int, role string, text string, calls array<struct<id:string,name:string,arguments:string>>, "
              "call_id string")
    # Made-up chats without ids of calls, results or conversations.
    rows = [(1, 1, "assistant", "", [(None, "find", "{}")], None), (1, 2, "tool", "r", None, None), (1, 2, "tool", "r", None, None),
            (None, 1, "assistant", None, [("a", "find", "{}")], None), (None, 2, "tool", "ra", None, "a"), (2, 1, None, None, None, None)]
    got = tool_calls.link_tool_calls(spark.createDataFrame(rows, schema), {"find": {}}).collect()
    assert Counter((r.conv_id, r.turn, r.level, r.step, *r.errors) for r in got) == Counter([
        (1, 1, 0, 0), (1, 1, 0, 1, "no id"), (1, 2, None, 2, "no call"), (None, 1, 0, 0), (None, 1, 0, 1), (None, 1, 0, 2), (2, 1, 0, 0)])
    assert tool_calls.link_tool_calls(spark.createDataFrame([], schema), {"find": {}}).count() == 0


def test_crc_of_pieces_matches_zlib(docs):
    pieces = packing.token_pieces(docs, tokenizer("byte_bpe_50k.json"), 0).withColumn("crc", F.crc32("ids"))
    assert all(zlib.crc32(r.ids) == r.crc for r in pieces.limit(20).collect())

"""Removes passages that an earlier document, or an earlier place, already holds.

1. Rabin-Karp hashes stand for every run of ``window`` consecutive words. A hash
   of a span is the difference of two prefix sums, so whole blocks of texts are
   hashed with a few array operations. A task keeps the first place of each hash
   in a block; the other places are known to repeat.
2. The rest is shuffled by hash into buckets, whose number grows with the texts.
   Each bucket finds the first place of every hash; the others repeat too. A very
   common passage costs a bucket one entry per block, not one per document.
3. The places that repeat go back to their block, which lists them by document,
   and from there to the texts, where overlapping windows merge into the longest
   spans to remove.

Hashes have 64 bits: among a billion different windows, two are equal with a
chance of about 3 %, and would cost one window's words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from staylens.llm.columns import id_and_text
from staylens.llm.word_blocks import expand, expand_numbers, squeeze, squeeze_numbers

BLOCK_BYTES = 6_000_000
BUCKET_BYTES = 12_000_000
PART_BYTES = 1_000_000  # words are hashed in parts of so many bytes
SPANS = "array<struct<start:int,end:int>>"

_SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_BASE = 0x9E3779B97F4A7C15
_SYMBOLS = np.random.default_rng(20).integers(0, 2 ** 64, 256, np.uint64)


class _Powers:
    """Powers of the base and of its inverse modulo 2^64, as many as were asked for."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = (np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, base, np.uint64)]))
                                  for base in (_BASE, pow(_BASE, -1, 2 ** 64)))
        return self.up[:n], self.down[:n]


_powers = _Powers()


def span_hashes(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each span of ``symbols``; equal spans have equal hashes wherever they lie."""
    up, down = _powers(len(symbols) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(symbols * up[:-1], dtype=np.uint64)])
    hashes = (sums[ends] - sums[starts]) * down[starts]
    # Stirred, so that hashes can serve as symbols themselves.
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ hashes >> np.uint64(32)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in ``texts``, and how many each text has."""
    bounds = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64))])
    data = np.frombuffer(b"".join(texts.to_pylist()), np.uint8)
    inside = np.concatenate([[False], ~_SPACES[data], [False]])
    cut = np.zeros(len(data) + 1, bool)  # no word goes on from one text into the next
    cut[bounds] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    hashes = np.empty(len(starts), np.uint64)
    turns = [0, *(np.flatnonzero(np.diff(ends // PART_BYTES)) + 1).tolist(), len(starts)]
    for a, b in zip(turns, turns[1:], strict=False):
        if a < b:
            low = starts[a]
            hashes[a:b] = span_hashes(_SYMBOLS[data[low:ends[b - 1]]], starts[a:b] - low, ends[a:b] - low)
    return hashes, np.diff(np.searchsorted(starts, bounds))


def _order(ids: pa.Array | pa.ChunkedArray, keys: np.ndarray) -> np.ndarray:
    """The place of each document by id, then by the key of its text; nulls come last."""
    ranks = pc.rank(ids, sort_keys="ascending", null_placement="at_end", tiebreaker="dense").to_numpy()
    return np.unique(ranks.astype(np.uint64) << np.uint64(32) | keys.astype(np.uint64), return_inverse=True)[1]


def _windows(id_type: pa.DataType, window: int, buckets: int):
    """Each block's windows by bucket; those that repeat within it have no hashes."""
    layout = pa.schema([("block", pa.int64()), ("bucket", pa.int32()), ("ids", pa.list_(id_type)), ("keys", pa.list_(pa.int64())),
                        ("sizes", pa.binary()), ("starts", pa.binary()), ("hashes", pa.binary())])

    def rows(number: int, block: pa.Table) -> Iterator[pa.RecordBatch]:
        # Rows that repeat whole get the same answer, so one of them asks.
        place = _order(block.column(0), block.column(1).to_numpy())
        block = block.take(np.unique(place, return_index=True)[1]).combine_chunks()
        words, sizes = word_hashes(block.column(2).combine_chunks())
        first = np.cumsum(sizes) - sizes
        room = np.maximum(sizes - window + 1, 0)
        doc = np.repeat(np.arange(len(block)), room)
        start = np.arange(len(doc)) - np.repeat(np.cumsum(room) - room, room)
        hashes = span_hashes(words, first[doc] + start, first[doc] + start + window)
        earliest = np.zeros(len(doc), bool)
        earliest[np.unique(hashes, return_index=True)[1]] = True
        bucket = np.where(earliest, hashes % np.uint64(buckets), buckets).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(buckets + 2))
        for b in np.flatnonzero(np.diff(cuts)).tolist():
            own = order[cuts[b]:cuts[b + 1]]
            docs, counts = np.unique(doc[own], return_counts=True)
            # Repeats found here need no bucket; they are passed on by any.
            values = [number, b if b < buckets else int(hashes[own[0]] % np.uint64(buckets)),
                      block.column(0).take(docs).to_pylist(), block.column(1).take(docs).to_pylist(),
                      squeeze_numbers(counts), squeeze_numbers(start[own]), hashes[own].tobytes() if b < buckets else None]
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, layout, strict=True)], schema=layout)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, number = [], 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            ends = np.cumsum(pc.binary_length(batch.column(2)).to_numpy().astype(np.int64))
            turns = [0, *(np.flatnonzero(np.diff(ends // BLOCK_BYTES)) + 1).tolist(), len(batch)]
            for a, b in zip(turns, turns[1:], strict=False):
                held.append(batch.slice(a, b - a))
                size += int(ends[b - 1]) - (int(ends[a - 1]) if a else 0) if a < b else 0
                if size >= BLOCK_BYTES:
                    yield from rows(number, pa.Table.from_batches(held))
                    held, size, number = [], 0, number + 1
        if held:
            yield from rows(number, pa.Table.from_batches(held))

    return split


def _find_repeats(found: pa.Table) -> pa.Table:
    """The windows of a bucket whose words also start at an earlier place, by block."""
    ids = found.column("ids").combine_chunks().flatten()
    keys = found.column("keys").combine_chunks().flatten().to_numpy()
    sizes = [expand_numbers(s) for s in found.column("sizes").to_pylist()]
    # Windows without hashes are known to repeat.
    open_ = np.repeat(found.column("hashes").is_valid().to_numpy(), [int(s.sum()) for s in sizes])
    doc = np.repeat(np.arange(len(keys)), np.concatenate(sizes))
    starts = np.concatenate([expand_numbers(s) for s in found.column("starts").to_pylist()])
    hashes = np.concatenate([np.frombuffer(h or b"", np.uint64) for h in found.column("hashes").to_pylist()])
    repeats = ~open_
    if len(hashes):
        place = _order(ids, keys)[doc[open_]].astype(np.int64) << 32 | starts[open_].astype(np.int64)
        order = np.argsort(hashes)
        begins = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]))
        first = np.minimum.reduceat(place[order], begins)
        later = np.empty(len(hashes), bool)
        later[order] = place[order] > np.repeat(first, np.diff(begins, append=len(hashes)))
        repeats[open_] = later
    docs, counts = np.unique(doc[repeats], return_counts=True)
    # Documents stand in the order of the rows they came in; each row answers its block.
    row = np.repeat(np.arange(len(found)), [len(s) for s in sizes])[docs]
    answered, ends = np.unique(row, return_index=True)
    bounds = np.append(ends, len(docs)).astype(np.int32)
    packed, gone = np.append(0, np.cumsum(counts))[bounds], starts[repeats]
    return pa.table({
        "block": found.column("block").take(answered),
        "ids": pa.ListArray.from_arrays(bounds, ids.take(docs)), "keys": pa.ListArray.from_arrays(bounds, keys[docs]),
        "sizes": pa.array([squeeze_numbers(counts[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)], pa.binary()),
        "starts": pa.array([squeeze_numbers(gone[a:b]) for a, b in zip(packed, packed[1:], strict=False)], pa.binary())})


def _by_document(found: pa.Table) -> pa.Table:
    """The repeated windows of a block's documents, a row for each document."""
    ids = found.column("ids").combine_chunks().flatten()
    keys = found.column("keys").combine_chunks().flatten().to_numpy()
    sizes = np.concatenate([expand_numbers(s) for s in found.column("sizes").to_pylist()])
    starts = np.concatenate([expand_numbers(s) for s in found.column("starts").to_pylist()]).astype(np.int32)
    docs, first, at = np.unique(_order(ids, keys), return_index=True, return_inverse=True)
    owner = np.repeat(at, sizes)
    bounds = np.append(0, np.cumsum(np.bincount(owner, minlength=len(docs)))).astype(np.int32)
    return pa.table({"doc_id": ids.take(first), "key": keys[first],
                     "starts": pa.ListArray.from_arrays(bounds, starts[np.argsort(owner, kind="stable")])})


def _squeeze_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as they travel to the join: packed tighter than a shuffle packs its rows."""
    for batch in batches:
        packed = pa.array([squeeze(text.as_py(), level=1) for text in batch.column(2)], pa.binary())
        yield batch.set_column(2, "packed", packed)


def _cut(window: int):
    """Drop the words that lie in a repeated window."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, spans, kept = [], [], []
            for text, starts in zip(batch.column("packed"), batch.column("starts"), strict=True):
                words = expand(text.as_py()).split()  # splits at exactly the six separators
                sizes.append(len(words))
                own: list[dict] = []
                if starts.is_valid:
                    change = np.zeros(len(words) + 1, np.int64)
                    at = np.unique(starts.values.to_numpy())
                    change[at] += 1
                    change[at + window] -= 1
                    edges = np.flatnonzero(np.diff(np.cumsum(change) > 0, prepend=False)).tolist()
                    own = [{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2], strict=True)]
                    for a, b in zip(edges[-2::-2], edges[::-2], strict=True):
                        del words[a:b]
                spans.append(own)
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "removed", "text"])

    return cut


def remove_repeats(docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the words of windows that also start earlier.

    A window is ``window`` consecutive words; earlier means a smaller id, or an
    earlier start in the same document. Columns ``doc_id``, ``n_words`` before,
    the spans of words ``removed`` and the ``text`` that stays, its words joined
    by one space.

    Null texts count as empty, and shorter texts have no window. Null ids come
    last. Different texts that share an id are taken in an order of their own,
    while rows that repeat an id and its text count as one document and come out
    alike. An empty table gives no rows.
    """
    rows = id_and_text(docs, id_col, text_col).withColumn("key", F.crc32(F.col("text").cast("binary")))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // BUCKET_BYTES + 1
    id_type = rows.schema["doc_id"].dataType
    name = id_type.simpleString()
    packed = f"ids array<{name}>, keys array<long>, sizes binary, starts binary"
    texts = rows.select("doc_id", "key", F.col("text").cast("binary"))
    windows = texts.mapInArrow(
        _windows(to_arrow_type(id_type), window, buckets), f"block long, bucket int, {packed}, hashes binary")
    repeats = (windows.groupBy("bucket").applyInArrow(_find_repeats, f"block long, {packed}")
               .groupBy("block").applyInArrow(_by_document, f"doc_id {name}, key long, starts array<int>")
               # A row that repeats in several blocks has an answer from each.
               .groupBy(F.col("doc_id").alias("_id"), F.col("key").alias("_key"))
               .agg(F.flatten(F.collect_list("starts")).alias("starts")))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("key") == F.col("_key"))
    packed_texts = texts.mapInArrow(_squeeze_texts, f"doc_id {name}, key long, packed binary")
    return packed_texts.join(repeats, same, "left").select("doc_id", "packed", "starts").mapInArrow(
        _cut(window), f"doc_id {name}, n_words long, removed {SPANS}, text string")

"""Packing of tokenised documents into training sequences of a fixed length.

Documents are encoded, ended by a separator and cut into pieces where they are
read. Only the pieces' keys and lengths are then dealt at random into groups of
about ``GROUP_DOCUMENTS`` documents, and each group is packed by itself: it is
large enough for a near-perfect fit and small enough for one task, whatever the
size of the whole. A group leaves at most its last sequence part empty for want
of documents.

Within a group the fit is best-two-fit: a sequence takes the longest piece that
is left and then, again and again, the longest that still fits. If a gap stays,
its shortest piece gives way to the two pieces left that fill the wider gap
best, when they fill it better.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.llm.byte_vocabulary import TextEncoder, read_ranks
from staylens.llm.columns import id_and_text

SEQUENCE_TOKENS = 2048
GROUP_DOCUMENTS = 10_000


def token_pieces(docs: DataFrame, vocabulary_file: str, separator: int, capacity: int = SEQUENCE_TOKENS,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The token ids of every text, ended by ``separator``, in pieces of ``capacity`` at most.

    One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (the ids before
    it), ``length`` and ``ids`` (little-endian unsigned 32-bit integers). Only a
    document above ``capacity`` is cut; its first piece takes what does not fill
    a whole one. A null or empty text is the separator alone.
    """
    texts = id_and_text(docs, id_col, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary_file))
    end = np.array([separator], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(shared.value)
        for batch in batches:
            rows, piece, start, length, ids = [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                whole = encoder.encode(text.as_py()) + end
                n = len(whole) // 4
                cuts = [0, *range(n % capacity or capacity, n + 1, capacity)] if n > capacity else [0, n]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    rows.append(row)
                    piece.append(k)
                    start.append(a)
                    length.append(b - a)
                    ids.append(whole[4 * a:4 * b])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()),
                 pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
                names=["doc_id", "piece", "start", "length", "ids"])

    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(cut, f"doc_id {id_type}, piece int, start long, length long, ids binary")


class _Stock:
    """How many pieces of each length are left, with the lengths in stock as set bits."""

    def __init__(self, lengths: np.ndarray, capacity: int):
        self.left = np.bincount(lengths, minlength=capacity + 1).tolist()
        self.bits = sum(1 << n for n, count in enumerate(self.left) if count)

    def longest(self, room: int) -> int:
        """The longest length in stock within ``room``; 0 if there is none."""
        return max(0, (self.bits & ((2 << room) - 1)).bit_length() - 1) if room > 0 else 0

    def take(self, n: int) -> None:
        self.left[n] -= 1
        if not self.left[n]:
            self.bits &= ~(1 << n)

    def put(self, n: int) -> None:
        self.left[n] += 1
        self.bits |= 1 << n

    def best_two(self, room: int, above: int) -> tuple[int, int] | None:
        """The two pieces that fill ``room`` best, if they fill more than ``above``."""
        best, found = above, None
        a = self.longest(room - 1)
        while 2 * a > best:
            self.take(a)
            b = self.longest(min(a, room - a))
            self.put(a)
            if b and a + b > best:
                best, found = a + b, (a, b)
            if best == room:
                break
            a = self.longest(a - 1)
        return found


def best_two_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Sequences as lists of lengths that together use every given length once."""
    stock, sequences = _Stock(lengths, capacity), []
    while stock.bits:
        taken, room = [], capacity
        while n := stock.longest(room):
            stock.take(n)
            taken.append(n)
            room -= n
        if room and stock.bits and (pair := stock.best_two(room + taken[-1], taken[-1])):
            stock.put(taken.pop())
            for n in pair:
                stock.take(n)
                taken.append(n)
        sequences.append(taken)
    return sequences


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, documents: int | None = None) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and the gapless ``offset`` each is given.

    ``pieces`` needs ``doc_id`` and ``length`` (1 to ``capacity``); its other
    columns are kept, but for any named as the two new ones. Equal lengths are
    placed in the order of ``doc_id``; repeated rows are placed once each. An
    empty table gives an empty result. ``documents`` is their number, counted
    from ``pieces`` if not given.
    """
    groups = max(1, round((pieces.count() if documents is None else documents) / GROUP_DOCUMENTS))
    dealt = pieces.drop("sequence_id", "offset", "_group").withColumn(
        "_group", F.pmod(F.xxhash64("doc_id"), F.lit(groups)))

    def place(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("doc_id", "length")])
        lengths = table.column("length").to_numpy()
        sequences = best_two_fit(lengths, capacity)
        sizes = np.array([len(s) for s in sequences])
        flat = np.array([n for s in sequences for n in s], np.int64)
        before = np.cumsum(flat) - flat
        firsts = np.cumsum(sizes) - sizes
        # The k-th place of a length goes to the k-th piece of that length.
        places, rows = np.argsort(flat, kind="stable"), np.argsort(lengths, kind="stable")
        sequence, offset = np.empty_like(flat), np.empty_like(flat)
        sequence[rows] = np.repeat(np.arange(len(sequences)), sizes)[places]
        offset[rows] = (before - np.repeat(before[firsts], sizes))[places]
        group = table.column("_group")[0].as_py()
        return (table.drop(["_group"]).append_column("sequence_id", pa.array(sequence + (group << 32)))
                .append_column("offset", pa.array(offset)))

    schema = T.StructType([f for f in dealt.schema if f.name != "_group"]
                          + [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return dealt.groupBy("_group").applyInArrow(place, schema)

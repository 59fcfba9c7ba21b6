"""Corpus-wide work on words, done once per distinct word and brought back to each text.

1. Each task splits its texts into words and gathers them in blocks of about
   ``BLOCK_CHARS`` characters. A block lists its distinct words, dealt into
   buckets by hash, and writes every text as the places of its words in that list.
2. The lists are shuffled by bucket, so that every block's copy of a word meets
   in one task, which works on the word once and answers all blocks.
3. The answers are joined back to their block, where each text is put together
   by position.

A very common word costs one entry per block, never one per occurrence. Lists
and places travel compressed.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from staylens.llm.columns import written

BLOCK_CHARS = 40_000_000
TEXTS = -1  # the bucket of the row that holds a block's texts


def squeeze(raw: bytes, level: int = 6) -> bytes:
    return len(raw).to_bytes(8, "little") + pa.Codec("zstd", compression_level=level).compress(raw, asbytes=True)


def expand(packed: bytes) -> bytes:
    return pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), codec="zstd", asbytes=True)


def squeeze_numbers(numbers: np.ndarray) -> bytes:
    """Unsigned 32-bit numbers; bytes of equal weight stand together and compress well."""
    return squeeze(np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes())


def expand_numbers(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(expand(packed), np.uint8).reshape(4, -1).T).view("<u4").ravel()


def expand_words(sizes: bytes, data: bytes) -> list[bytes]:
    raw, ends = expand(data), np.cumsum(expand_numbers(sizes), dtype=np.int64).tolist()
    return [raw[a:b] for a, b in zip([0, *ends], ends, strict=False)]


class _Numbers(dict):
    """Numbers words in the order in which they are first met."""

    def __missing__(self, word: str | bytes) -> int:
        self[word] = n = len(self)
        return n


def _block_rows(block: int, ids: list, marks: list[bool], texts: list[np.ndarray], numbers: _Numbers,
                buckets: int) -> Iterator[tuple]:
    """One row with the texts of a block, and one per bucket with its words."""
    words = [word.encode() if isinstance(word, str) else word for word in numbers]
    bucket = np.array([zlib.crc32(word) % buckets for word in words], np.int64)
    # Sorted words share their beginnings, which compresses well.
    order = np.array(sorted(range(len(words)), key=lambda i: (bucket[i], words[i])), np.int64)
    place = np.empty(len(words), np.int32)
    place[order] = np.arange(len(words))
    flat = np.concatenate(texts)
    # Texts name words by rank, commonest first, which compresses best.
    ranked = np.argsort(-np.bincount(flat, minlength=len(words)), kind="stable")
    rank = np.empty(len(words), np.int32)
    rank[ranked] = np.arange(len(words))
    yield (block, TEXTS, ids, marks, squeeze_numbers(np.array([len(t) for t in texts])),
           squeeze_numbers(rank[flat]), squeeze_numbers(place[ranked]))
    marked = np.bincount(place[flat[np.repeat(np.array(marks, bool), [len(t) for t in texts])]], minlength=len(words))
    ends = np.cumsum(np.bincount(bucket, minlength=buckets))
    for b in np.flatnonzero(np.diff(ends, prepend=0)):
        start, end = (ends[b - 1] if b else 0), ends[b]
        own = [words[i] for i in order[start:end]]
        yield (block, int(b), None, None, squeeze_numbers(np.array([len(w) for w in own])), squeeze(b"".join(own)),
               squeeze_numbers(marked[start:end]))


def text_blocks(texts: DataFrame, find_words: Callable[[str], list], buckets: int,
                block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The blocks of ``texts``, with rows for their texts and for their words.

    ``texts`` has columns ``doc_id``, ``text`` and ``marked``; ``find_words``
    splits a text into words, all str or all bytes. ``split_texts`` tells what
    the rows hold; those of texts have ``TEXTS`` for a bucket.
    """
    id_type = texts.schema["doc_id"].dataType
    layout = pa.schema([("block", pa.int64()), ("bucket", pa.int32()), ("doc_ids", pa.list_(to_arrow_type(id_type))),
                        ("marks", pa.list_(pa.bool_())), *((c, pa.binary()) for c in ("sizes", "data", "extra"))])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        ids, marks, found, numbers, size = [], [], [], _Numbers(), 0

        def finished() -> pa.RecordBatch:
            rows = zip(*_block_rows(block, ids, marks, found, numbers, buckets), strict=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(rows, layout, strict=True)], schema=layout)

        for batch in batches:
            for doc_id, text, mark in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist(),
                                          strict=True):
                text = text.as_py()
                words = find_words(text)
                ids.append(doc_id)
                marks.append(mark)
                found.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
                size += len(text)
                if size >= block_chars:
                    yield finished()
                    block, ids, marks, found, numbers, size = block + 1, [], [], [], _Numbers(), 0
        if ids:
            yield finished()

    return texts.select("doc_id", "text", "marked").mapInArrow(
        split, f"block long, bucket int, doc_ids array<{id_type.simpleString()}>, marks array<boolean>, "
               "sizes binary, data binary, extra binary")


def split_texts(texts: DataFrame, find_words: Callable[[str], list], buckets: int) -> tuple[DataFrame, DataFrame]:
    """The blocks of ``texts``, written: a table of their texts and one of their words.

    Takes the arguments of ``text_blocks``. The first table has a row
    per ``block`` with ``doc_ids``, ``marks`` and the packed numbers of words
    (``sizes``), the words of all texts by rank (``data``) and the place of each
    rank (``extra``). The second has a row per ``block`` and
    ``bucket`` with the packed words (``sizes``, ``data``) and the number of
    times each occurs in marked texts of the block (``counts``).
    """
    blocks = written(text_blocks(texts, find_words, buckets))
    return (blocks.where(F.col("bucket") == TEXTS).select("block", "doc_ids", "marks", "sizes", "data", "extra"),
            blocks.where(F.col("bucket") != TEXTS).select("block", "bucket", "sizes", "data", F.col("extra").alias("counts"))
            .repartition(buckets, "bucket"))


def texts_of(block: pa.Table) -> Iterator[tuple[object, bool, np.ndarray]]:
    """The id, mark and word places of each text of a block."""
    for row in block.to_pylist():
        places, at = expand_numbers(row["extra"])[expand_numbers(row["data"])], 0
        for doc_id, mark, n in zip(row["doc_ids"], row["marks"], expand_numbers(row["sizes"]).tolist(), strict=True):
            yield doc_id, mark, places[at:at + n]
            at += n


def answers_in_place(answers: pa.Table, column: str) -> np.ndarray:
    """The packed numbers of all buckets, in the order of the places they stand for."""
    packed = answers.sort_by("bucket").column(column).to_pylist()
    return np.concatenate([np.empty(0, "<u4"), *map(expand_numbers, packed)])

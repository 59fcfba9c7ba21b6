"""Token counts of whole texts under a SentencePiece BPE model.

No piece of such a model joins a word to the space after it, so a text's count
is the sum of the counts of its pre-tokens: a word with the spaces before it.
Counting is therefore a map-side lookup in two tiers. The commonest pre-tokens
of the corpus are encoded once and broadcast as a table of lengths, at most
``table_size`` of them; every other pre-token is encoded where it is met and
kept in the worker's own cache. Texts and pre-tokens are never shuffled.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.columns import CACHED_LENGTH, id_and_text

TABLE_SIZE = 50_000
CACHE_SIZE = 400_000
SPACE_MARK = "▁"
_SPACED_WORD = re.compile(r" +[^ ]*")


def pretokens(text: str) -> list[str]:
    """Words with the spaces before them, less the one space before each.

    The model puts a space before every text and reads its space mark as a
    space; it adds that space again when a pre-token is encoded alone.
    """
    if SPACE_MARK in text:
        text = text.replace(SPACE_MARK, " ")
    if not text:
        return []
    if "  " in text or text[0] == " " or text[-1] == " ":
        return [word[1:] for word in _SPACED_WORD.findall(" " + text)]
    return text.split(" ")


class Lengths(dict):
    """Tokens of each pre-token met so far; an unknown one is encoded."""

    def __init__(self, common: dict[str, int], encode: Callable[[str], list[int]],
                 cache_size: int = CACHE_SIZE):
        super().__init__(common)
        self.common, self.encode, self.most = common, encode, len(common) + cache_size

    def __missing__(self, word: str) -> int:
        if len(self) >= self.most:
            self.clear()
            self.update(self.common)
        # A lone space mark is one token, which an empty text would not give.
        n = len(self.encode(word)) if word else 1
        if len(word) <= CACHED_LENGTH:
            self[word] = n
        return n


def common_pretokens(docs: DataFrame, size: int = TABLE_SIZE) -> list[str]:
    """The commonest pre-tokens of all texts, ``size`` at most.

    Each task counts its own texts and passes on only its ``size`` commonest,
    so the ranking is near enough for a cache and its traffic is bounded.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(pretokens(text.as_py()))
            if len(seen) > 10 * size:
                seen = Counter(dict(seen.most_common(5 * size)))
        top = [(word, n) for word, n in seen.most_common(size) if n > 1 and len(word) <= 64]
        yield pa.RecordBatch.from_arrays(
            [pa.array([w for w, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())],
            names=["word", "n"])

    top = (docs.select("text").mapInArrow(count, "word string, n long")
           .groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(size))
    return [row.word for row in top.collect()]


def count_tokens(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text",
                 table_size: int = TABLE_SIZE) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_bytes`` and ``n_tokens``.

    No begin, end or other special token is added, and special strings inside
    a text are read as text. A null or empty text has no bytes and no tokens;
    repeated rows are each counted; an empty table gives an empty result;
    columns other than the two named are ignored.
    """
    texts = id_and_text(docs, id_col, text_col)
    model = Path(model_file).read_bytes()
    words = common_pretokens(texts, table_size)
    encoded = sentencepiece.SentencePieceProcessor(model_proto=model).encode(words, num_threads=1)
    shared = docs.sparkSession.sparkContext.broadcast(
        (model, {w: len(ids) if w else 1 for w, ids in zip(words, encoded, strict=True)}))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, common = shared.value
        lengths = Lengths(common, sentencepiece.SentencePieceProcessor(model_proto=model).encode)
        for batch in batches:
            n = [sum(map(lengths.__getitem__, pretokens(text.as_py()))) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(n, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"])

    id_type = texts.schema["doc_id"].dataType.simpleString()
    return (texts.withColumn("n_bytes", F.octet_length("text").cast("long"))
            .mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long"))

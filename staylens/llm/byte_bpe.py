"""Byte-level BPE over a whole corpus, with each distinct word encoded once.

Running text repeats its words, so encoding is dealt out by word, not by text:
the pre-tokens of all texts are shuffled as lists of distinct words, encoded,
joined back and put together by position (see ``word_blocks``). Decoding looks
ids up in the table of token bytes, whose size is that of the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from staylens.llm.byte_vocabulary import SPLIT_PATTERN, encoding, read_ranks
from staylens.llm.columns import id_and_text
from staylens.llm.word_blocks import TEXTS, answers_in_place, expand_words, squeeze_numbers, text_blocks, texts_of

BLOCK_CHARS = 5_000_000


def pretokens(text: str) -> list[str]:
    return regex.findall(SPLIT_PATTERN, text)


def encode(docs: DataFrame, vocabulary_file: str, id_col: str = "doc_id", text_col: str = "text",
           buckets: int | None = None) -> DataFrame:
    """``doc_id`` and ``ids`` of every row of ``docs``.

    ``ids`` are little-endian unsigned 32-bit integers, as the ranks in
    ``vocabulary_file`` give them. Special strings are plain text. A null or
    empty text has no ids; repeated rows each return; an empty table gives an
    empty result. ``docs`` is a table or otherwise gives its rows in the same
    order when a lost task runs again. ``buckets``, the number of tasks that share the distinct
    words, is the session's number of shuffle partitions by default.
    """
    texts = id_and_text(docs, id_col, text_col).withColumn("marked", F.lit(False))
    id_type = texts.schema["doc_id"].dataType
    arrow_type = to_arrow_type(id_type)
    spark = docs.sparkSession
    ranks = spark.sparkContext.broadcast(read_ranks(vocabulary_file))

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_ids = encoding(ranks.value).encode_ordinary
        known: dict[bytes, list[int]] = {}
        for batch in batches:
            lengths, tokens = [], []
            batch = batch.filter(pc.not_equal(batch.column("bucket"), TEXTS))
            for packed in zip(batch.column("sizes").to_pylist(), batch.column("data").to_pylist(), strict=True):
                words = expand_words(*packed)
                for word in words:
                    if word not in known:
                        known[word] = to_ids(word.decode())
                ids = [known[word] for word in words]
                lengths.append(squeeze_numbers(np.array([len(i) for i in ids])))
                tokens.append(squeeze_numbers(np.array([x for i in ids for x in i], np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("block"), batch.column("bucket"), pa.array(lengths, pa.binary()), pa.array(tokens, pa.binary())],
                names=["block", "bucket", "lengths", "tokens"])

    def assemble(block: pa.Table, answers: pa.Table) -> pa.Table:
        block = block.filter(pc.equal(block.column("bucket"), TEXTS))
        lengths = answers_in_place(answers, "lengths").astype(np.int64)
        tokens = answers_in_place(answers, "tokens")
        starts = np.cumsum(lengths) - lengths
        doc_ids, out = [], []
        for doc_id, _, words in texts_of(block):
            length = lengths[words]
            before = np.cumsum(length) - length
            doc_ids.append(doc_id)
            out.append(tokens[np.repeat(starts[words] - before, length) + np.arange(length.sum())].tobytes())
        return pa.table({"doc_id": pa.array(doc_ids, arrow_type), "ids": pa.array(out, pa.binary())})

    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Texts are dealt by block and words by bucket, in one shuffle that both steps below read.
    key = F.when(F.col("bucket") == TEXTS, F.col("block")).otherwise(-1 - F.col("bucket"))
    rows = text_blocks(texts, pretokens, buckets, BLOCK_CHARS).withColumn("key", key).repartition(buckets, "key")
    answers = rows.mapInArrow(encode_words, "block long, bucket int, lengths binary, tokens binary")
    return rows.groupBy("key").cogroup(answers.groupBy("block")).applyInArrow(
        assemble, f"doc_id {id_type.simpleString()}, ids binary")


def decode(encoded: DataFrame, vocabulary_file: str, ids_col: str = "ids", out_col: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes that its ids stand for, as ``out_col``; null ids give null."""
    ranks = read_ranks(vocabulary_file)
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    shared = encoded.sparkSession.sparkContext.broadcast(table)

    def look_up(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = pa.array(shared.value, pa.binary())
        for batch in batches:
            yield pa.array([None if ids is None else _joined(tokens.take(pa.array(np.frombuffer(ids, "<u4"))))
                            for ids in batch.to_pylist()], pa.binary())

    return encoded.withColumn(out_col, F.arrow_udf(look_up, "binary")(encoded[ids_col]))


def _joined(tokens: pa.BinaryArray) -> bytes:
    """The tokens' bytes on end, which is how a fresh Arrow array stores them."""
    ends = np.frombuffer(tokens.buffers()[1], np.int32)
    return tokens.buffers()[2].to_pybytes()[ends[0]:ends[len(tokens)]] if len(tokens) else b""

"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Each text gets a 64-bit fingerprint: a bit is set if over half of the text's
word shingles have it set in their hash. Documents with equal fingerprints are
merged first, so the search below works on distinct fingerprints only.

The search splits a fingerprint into three segments that form a ring. If two
fingerprints differ in at most ``d`` bits, then from some segment on every
chain of 1, 2 and 3 consecutive segments stays within its share of the budget:
``d/3``, ``2d/3`` and ``d`` bits. For ``d`` up to 2 the first segment must
therefore be equal, which makes it a join key; the second may differ in one
bit. Only pairs that pass get the full comparison.

Fingerprints that crowd one segment value would make that join quadratic. They
are linked through their neighbours instead: each is listed under itself and
every value one bit away, and two that are at most two bits apart meet under a
common value. That work is linear in their number and finds the same groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.columns import id_and_text, numbered, written
from staylens.llm.components import components

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
CROWD = 50
# First bit and number of bits of each segment.
SEGMENTS = ((0, 21), (21, 21), (42, 22))
_CHUNK = 1 << 16


def shingle_hashes(text: str, words: int) -> list[int]:
    """XXH64 of each run of ``words`` words, A-Z lowered and joined by spaces.

    Words are what ASCII white space separates. A shorter text is one shingle,
    and one without words has none.
    """
    tokens = text.encode().lower().split()
    if not tokens:
        return []
    joined = b" ".join(tokens)
    starts = np.zeros(len(tokens) + 1, np.int64)
    np.cumsum([len(t) + 1 for t in tokens], out=starts[1:])
    begin, end = starts[:-1].tolist(), (starts[1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a:b], HASH_SEED) for a, b in zip(begin, end[words - 1:] or end[-1:], strict=False)]


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """The fingerprint as a signed 64-bit integer."""
    hashes = shingle_hashes(text, words)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _CHUNK):
        octets = np.array(hashes[at:at + _CHUNK], "<u8").view(np.uint8)
        ones += np.unpackbits(octets, bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every row."""
    texts = id_and_text(docs, id_col, text_col)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py(), words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())],
                                             names=["doc_id", "fingerprint"])

    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(compute, f"doc_id {id_type}, fingerprint long")


def _segment(fp: Column, k: int) -> Column:
    first, size = SEGMENTS[k % 3]
    return F.shiftrightunsigned(fp, first).bitwiseAND(F.lit((1 << size) - 1))


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints at most ``max_bits`` apart.

    ``prints`` has a distinct ``fingerprint`` per row. Every link is between
    two that are that near, and any two that near are connected by links,
    directly or through others.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2: three segments find no more")
    fp = F.col("fingerprint")
    segments = prints.select("fingerprint", F.posexplode(F.array(*(_segment(fp, k) for k in range(3)))).alias("k", "value"))
    sizes = segments.groupBy("k", "value").agg(F.count("*").alias("n")).where("n > 1")
    shared = segments.join(sizes, ["k", "value"])

    left = shared.where(F.col("n") <= CROWD).select("k", "value", F.col("fingerprint").alias("a"))
    right = left.withColumnRenamed("a", "b")
    differ = F.col("a").bitwiseXOR(F.col("b"))
    following = F.when(F.col("k") == 0, _segment(differ, 1)).when(F.col("k") == 1, _segment(differ, 2)).otherwise(
        _segment(differ, 0))
    pairs = (left.join(right, ["k", "value"]).where(F.col("a") < F.col("b"))
             .where(F.bit_count(following) <= 2 * max_bits // 3)
             .where(F.bit_count(differ) <= max_bits).select("a", "b"))

    # Flips of the bits outside the shared segment; 0 leaves the value as it is.
    flips = [F.array(F.lit(0).cast("long"), *(F.lit(bit - (1 << 64) if bit >> 63 else bit) for bit in (
        1 << i for i in range(64) if not first <= i < first + size))) for first, size in SEGMENTS]
    crowded = shared.where(F.col("n") > CROWD)
    listed = crowded.select("fingerprint", F.explode(
        F.when(F.col("k") == 0, flips[0]).when(F.col("k") == 1, flips[1]).otherwise(flips[2])).alias("flip")).select(
        "fingerprint", fp.bitwiseXOR(F.col("flip")).alias("near")).distinct()
    if max_bits < 2:
        # Meeting under a common value allows two bits; only direct neighbours count here.
        listed = listed.where("fingerprint = near") if max_bits == 0 else listed.join(
            crowded.select(fp.alias("near")).distinct(), "near", "left_semi")
        return pairs.unionByName(listed.where("fingerprint != near").select(
            F.col("fingerprint").alias("a"), F.col("near").alias("b")))
    least = listed.groupBy("near").agg(F.min("fingerprint").alias("a"), F.count("*").alias("n")).where("n > 1")
    stars = listed.join(least, "near").where("fingerprint != a").select("a", F.col("fingerprint").alias("b"))
    return pairs.unionByName(stars.distinct())


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with its group: ``doc_id``, ``fingerprint``, ``component_id``.

    ``fingerprint`` is 16 hex digits. ``component_id`` is the least ``doc_id``
    reachable over links of at most ``max_bits`` bits, the row's own included.
    Null, empty and blank texts have fingerprint 0 and are linked like others;
    repeated rows share a group; an empty table gives an empty result.
    """
    prints = written(fingerprints(docs, words, id_col, text_col))
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    linked = components(near_links(first.select("fingerprint"), max_bits))
    # The least fingerprint names a component so far; its least document shall.
    groups = first.join(linked, first["fingerprint"] == linked["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    names = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    named = groups.join(names, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates, with all its columns.

    It is a row with the least ``doc_id``; one without ``doc_id`` stays only if
    no other of the group has one.
    """
    rows, row = numbered(docs)
    ranked = rows.select(F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), row).alias("doc_id"),
                         F.col(text_col).alias("text"))
    stay = near_duplicates(ranked, words, max_bits).where("doc_id = component_id").select(F.col(f"doc_id.{row}").alias(row))
    return rows.join(stay, row, "left_semi").drop(row)

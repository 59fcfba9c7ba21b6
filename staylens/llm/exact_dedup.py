"""Exact deduplication of texts through an index of live digests.

The index maps the SHA-256 digest and byte length of each distinct text to the
document that stays and to the number of copies. It is dealt into buckets by
digest. A task that works on a bucket keeps a cuckoo filter over it: a digest
that the filter misses is new and is stored at once; a hit is verified against
the keys stored in the bucket, since the filter holds 16 bits of each. Digests
can be deleted again, which plain Bloom filters can't do. A filter that
overflows is rebuilt at twice its size from the stored keys.

Each task first merges the copies among its own rows in the same way, so a text
that makes up a third of all rows reaches its bucket once per task, not once
per row.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from staylens.llm.columns import id_and_text, numbered

# A stored key takes about 250 bytes of a worker's memory.
BUCKET_KEYS = 400_000
_SLOTS = 4
_MOST_MOVES = 200


class CuckooFilter:
    """Holds 16 bits of each key in one of two groups of four slots."""

    def __init__(self, groups: int = 1024):
        self.groups = groups  # a power of two, so that either group gives the other
        self.slots = array("H", bytes(2 * _SLOTS * groups))

    def _places(self, key: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(key[:2], "little") or 1  # 0 is a free slot
        first = int.from_bytes(key[2:10], "little") % self.groups
        return mark, first, self._other(first, mark)

    def _other(self, group: int, mark: int) -> int:
        return group ^ (mark * 0x5BD1E995 % self.groups)

    def _find(self, group: int, mark: int) -> int:
        """The slot of ``group`` that holds ``mark``, or -1."""
        at = group * _SLOTS
        return next((i for i in range(at, at + _SLOTS) if self.slots[i] == mark), -1)

    def __contains__(self, key: bytes) -> bool:
        mark, first, second = self._places(key)
        return self._find(first, mark) >= 0 or self._find(second, mark) >= 0

    def add(self, key: bytes) -> bool:
        """Whether the key found room; if not, some key was pushed out."""
        mark, first, second = self._places(key)
        for group in (first, second):
            if (free := self._find(group, 0)) >= 0:
                self.slots[free] = mark
                return True
        group = second
        for move in range(_MOST_MOVES):
            at = group * _SLOTS + move % _SLOTS
            mark, self.slots[at] = self.slots[at], mark
            group = self._other(group, mark)
            if (free := self._find(group, 0)) >= 0:
                self.slots[free] = mark
                return True
        return False

    def remove(self, key: bytes) -> None:
        """Remove a key that was added; another key would take a stranger's mark."""
        mark, first, second = self._places(key)
        at = self._find(first, mark)
        self.slots[at if at >= 0 else self._find(second, mark)] = 0


class LiveDigests:
    """One bucket of the index: its filter, and its keys with their values."""

    def __init__(self, groups: int = 1024):
        self.filter = CuckooFilter(groups)
        self.stored: dict[bytes, tuple[int | str | None, int]] = {}

    def insert(self, key: bytes, doc_id: int | str | None, copies: int = 1) -> None:
        if key in self.filter and (live := self.stored.get(key)):
            self.stored[key] = max((i for i in (live[0], doc_id) if i is not None), default=None), live[1] + copies
            return
        self.stored[key] = doc_id, copies
        if not self.filter.add(key):
            self._resize()

    def delete(self, key: bytes) -> None:
        if key in self.filter and self.stored.pop(key, None):
            self.filter.remove(key)

    def _resize(self) -> None:
        groups = self.filter.groups
        while True:
            groups *= 2
            self.filter = CuckooFilter(groups)
            if all(map(self.filter.add, self.stored)):
                return


def digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``key`` (32 bytes of digest, 8 of length) of every row."""
    return id_and_text(docs, id_col, text_col).select(
        "doc_id", F.unhex(F.concat(F.sha2("text", 256),
                                   F.lpad(F.hex(F.octet_length("text").cast("long")), 16, "0"))).alias("key"))


def _merge(id_type: pa.DataType):
    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Apply rows of key, doc_id and copies in turn; null copies delete the key."""
        live = LiveDigests()
        for batch in batches:
            for key, doc_id, copies in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if copies is None:
                    live.delete(key)
                else:
                    live.insert(key, doc_id, copies)
        keep, copies = ([v[i] for v in live.stored.values()] for i in (0, 1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(live.stored), pa.binary()), pa.array(keep, id_type), pa.array(copies, pa.int64())],
            names=["key", "keep_id", "copies"])

    return merge


def update_index(index: DataFrame | None, new: DataFrame, deleted: DataFrame | None = None,
                 buckets: int | None = None) -> DataFrame:
    """The index after the keys of ``deleted`` went and the rows of ``new`` came.

    ``new`` and ``deleted`` are results of ``digests``; ``index`` is an earlier
    result of this function, or None. One row per live key: ``key``,
    ``keep_id`` (the largest ``doc_id``, null if no copy has one) and
    ``copies``. A deleted key that no text has is passed over; one that returns
    starts anew.
    """
    id_type = new.schema["doc_id"].dataType
    merge, layout = _merge(to_arrow_type(id_type)), f"key binary, keep_id {id_type.simpleString()}, copies long"
    came = new.select("key", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("copies"))
    came = came.mapInArrow(merge, layout)
    if buckets is None:
        partitions = int(new.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        buckets = max(partitions, new.count() // BUCKET_KEYS + 1)
    if index is None and deleted is None:
        return came.repartition(buckets, "key").mapInArrow(merge, layout)
    steps = [came.withColumn("step", F.lit(2))]
    if index is not None:
        steps.append(index.withColumn("step", F.lit(0)))
    if deleted is not None:
        steps.append(deleted.select("key", F.lit(None).cast(id_type).alias("keep_id"),
                                    F.lit(None).cast("long").alias("copies"), F.lit(1).alias("step")).distinct())
    changes = steps[0]
    for step in steps[1:]:
        changes = changes.unionByName(step)
    return (changes.repartition(buckets, "key").sortWithinPartitions("step").drop("step")
            .mapInArrow(merge, layout))


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with the document that stays for its text.

    Columns ``doc_id``, ``keep_id`` (the largest ``doc_id`` with that text),
    ``group_size``, ``kept`` and ``text_sha256``. A null text equals an empty
    one. A row without ``doc_id`` stays only if no copy has one. Rows that
    repeat a ``doc_id`` and its text count as copies and share one verdict. An
    empty table gives an empty result.
    """
    rows = digests(docs, id_col, text_col)
    index = update_index(None, rows)
    return rows.join(index, "key").select(
        "doc_id", "keep_id", F.col("copies").alias("group_size"), F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.substring(F.hex("key"), 1, 64)).alias("text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each text, with all its columns.

    It is a row with the largest ``doc_id``; one without ``doc_id`` stays only
    if no copy has one.
    """
    rows, row = numbered(docs)
    named = rows.select(F.struct(F.col(id_col).alias("id"), row).alias("doc_id"), F.col(text_col).alias("text"))
    keys = digests(named).select("key", F.col("doc_id.id").alias("doc_id"), F.col(f"doc_id.{row}").alias(row))
    index = update_index(None, keys).select(F.col("key").alias("_key"), "keep_id")
    # By key and doc_id, so that the copies of a common text spread over the tasks.
    stay = keys.groupBy("key", "doc_id").agg(F.min(row).alias(row)).join(
        index, (F.col("key") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("keep_id")), "left_semi")
    return rows.join(stay.select(row), row, "left_semi").drop(row)

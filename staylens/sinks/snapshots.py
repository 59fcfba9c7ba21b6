"""A small result that is published whole, again and again, in one folder.

Every publication is a Parquet folder of its own with the next number, and
readers take the newest complete one. They never see half a result, and reading
costs the same however often it was published: a publisher removes what it
published earlier in the same run, but for the last few, which may still be read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_PREFIX = "published-"


class _Folder:
    """The numbered publications in a folder of any file system that Spark reaches."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder, self._path = folder.rstrip("/"), spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(folder).getFileSystem(spark._jsc.hadoopConfiguration())

    def path(self, number: int) -> str:
        return f"{self.folder}/{_PREFIX}{number:012d}"

    def numbers(self) -> list[int]:
        """Numbers in use, newest first, complete or not."""
        root = self._path(self.folder)
        found = [s.getPath().getName() for s in self._files.listStatus(root)] if self._files.exists(root) else []
        return sorted((int(n.removeprefix(_PREFIX)) for n in found if n.startswith(_PREFIX)), reverse=True)

    def is_complete(self, number: int) -> bool:
        return self._files.exists(self._path(f"{self.path(number)}/_SUCCESS"))

    def remove(self, number: int) -> None:
        self._files.delete(self._path(self.path(number)), True)


class Publisher:
    """A ``foreachBatch`` function that publishes each batch whole.

    A batch that is written again after a failure is published again, which
    changes nothing for readers.
    """

    def __init__(self, folder: str, keep: int = 3):
        self.folder, self.keep = folder, keep
        self.own: list[int] = []

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        target = _Folder(batch.sparkSession, self.folder)
        number = max(target.numbers(), default=0) + 1
        batch.write.parquet(target.path(number))
        self.own.append(number)
        for old in self.own[:-self.keep]:
            target.remove(old)
        self.own = self.own[-self.keep:]


def read_newest(spark: SparkSession, folder: str, schema: str | T.StructType) -> DataFrame:
    """The newest complete publication; no rows before the first."""
    target = _Folder(spark, folder)
    for number in target.numbers():
        if target.is_complete(number):
            return spark.read.schema(schema).parquet(target.path(number))
    return spark.createDataFrame([], schema)

"""Input columns of the operators, and intermediate results that outlive executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.session import new_work_dir, scratch_root

#: Words longer than this are worked out each time, so that a cache of words has a known size.
CACHED_LENGTH = 64


def unused(df: DataFrame, name: str) -> str:
    """``name``, or with underscores before it if ``df`` has a column of that name."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name = "_" + name
    return name


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns ``doc_id`` and ``text`` alone, so that no other column can clash.

    A null text counts as empty.
    """
    return docs.select(docs[id_col].alias("doc_id"),
                       F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text"))


def written(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the folder that all executors share."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(scratch_root(df.sparkSession))
    return df.checkpoint(eager=True)


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number of its own for every row, and the name of that column.

    Ids can be null and rows can repeat, so neither tells rows apart. The rows
    are written with their numbers, which a second run of the plan could deal
    out differently.
    """
    folder, row = new_work_dir(docs.sparkSession, "numbered"), unused(docs, "_row_number")
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder), row

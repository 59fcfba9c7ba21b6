"""Column types of headerless text files, taken from the values that are present.

Spark's own inference needs the types of all columns before it can say how many
values hold them, and reads a blank as text. Here the types are an aggregate:
every task narrows down what its own values allow, and what all tasks allow is
the type of the column.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.functions.dates import parse_iso_date

WHOLE = r"^[+-]?[0-9]+\z"
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _readings(value: Column) -> dict[str, Column]:
    """Whether a value reads as each type, the narrowest type first."""
    return {"int": value.rlike(WHOLE) & value.try_cast("int").isNotNull(),
            "bigint": value.rlike(WHOLE) & value.try_cast("bigint").isNotNull(),
            "double": value.rlike(NUMBER),
            "date": parse_iso_date(value).isNotNull()}


def infer_types(text: DataFrame) -> DataFrame:
    """The narrowest type that all present values of each text column read as.

    Null, empty and blank values are absent. A number with a decimal point is no
    whole number, and whole numbers beyond 64 bits read as ``double``. A column
    without present values, or with mixed ones, is ``string``. One row per
    column, in order: ``name``, ``type`` and ``filled``, its present values.
    """
    found, columns = [], []
    for name in text.columns:
        value = F.when(F.col(name).rlike(r"\S"), F.col(name))
        flags = _readings(value)
        found += [F.count(value).alias(f"{name} filled"),
                  *(F.every(F.when(value.isNotNull(), reads)).alias(f"{name} {t}") for t, reads in flags.items())]
        type_ = F.coalesce(*(F.when(F.col(f"`{name} {t}`"), t) for t in flags), F.lit("string"))
        columns.append(F.struct(F.lit(name).alias("name"), type_.alias("type"), F.col(f"`{name} filled`").alias("filled")))
    return text.agg(*found).select(F.inline(F.array(*columns)))


def read_as_text(spark: SparkSession, path: str, columns: int) -> DataFrame:
    """Headerless comma-separated files with every column as text, named ``_c0`` onwards."""
    schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(columns)])
    return spark.read.schema(schema).csv(path, header=False)


def schema_of(types: Iterable[Row]) -> T.StructType:
    """The schema that rows of ``infer_types`` describe."""
    return T.StructType.fromDDL(", ".join(f"`{t.name}` {t.type}" for t in types))

"""Stay length and stay class.

The classifier is a native ``CASE`` expression, so it runs inside whole-stage
code generation and never ships rows to Python. It can also be registered as
a SQL function under any name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Stay class labels. They are output data and keep their historical spelling,
# including "Standart" and the space in the extended label.
SHORT_STAY = "Short_stay"
STANDARD_STAY = "Standart_stay"
EXTENDED_STAY = "Standart_extended stay"
LONG_STAY = "Long_stay"
ERRONEOUS = "Erroneous_data"

STAY_LABELS = (SHORT_STAY, STANDARD_STAY, EXTENDED_STAY, LONG_STAY, ERRONEOUS)


@dataclass(frozen=True)
class StayClasses:
    """Upper bounds, in nights, of each class; anything else is erroneous.

    Defaults: 1 night short; 2 to 7 standard; 8 to 14 extended; 15 to 30 long;
    0 or fewer, more than 30, or unknown is erroneous.
    """
    short_max: int = 1
    standard_max: int = 7
    extended_max: int = 14
    long_max: int = 30
    labels: tuple[str, str, str, str, str] = STAY_LABELS


DEFAULT_CLASSES = StayClasses()


def stay_length(check_in: Column | str, check_out: Column | str) -> Column:
    """Signed nights from check-in to check-out; null if either is null."""
    ci = F.col(check_in) if isinstance(check_in, str) else check_in
    co = F.col(check_out) if isinstance(check_out, str) else check_out
    return F.datediff(co, ci)


def classify_stay(days: Column | str, classes: StayClasses = DEFAULT_CLASSES) -> Column:
    """Stay class label of a night count. Null counts are erroneous."""
    n = F.col(days) if isinstance(days, str) else days
    short, standard, extended, long_, erroneous = classes.labels
    return (F.when(n.isNull() | (n < 1) | (n > classes.long_max), F.lit(erroneous))
            .when(n <= classes.short_max, F.lit(short))
            .when(n <= classes.standard_max, F.lit(standard))
            .when(n <= classes.extended_max, F.lit(extended))
            .otherwise(F.lit(long_)))


def is_valid_stay(days: Column | str = "diff_days", classes: StayClasses = DEFAULT_CLASSES) -> Column:
    """Whether a night count makes a valid stay (any class but erroneous).

    Tested on the night count rather than the label: filters are pushed below
    the projection that computes the label, and a range test re-evaluates the
    date parsing far less often than the full ``CASE`` would.
    """
    n = F.col(days) if isinstance(days, str) else days
    return n.between(1, classes.long_max)


def classifier_sql_body(arg: str = "n", classes: StayClasses = DEFAULT_CLASSES) -> str:
    """The classifier as a SQL ``CASE`` over an integer argument."""
    short, standard, extended, long_, erroneous = (
        label.replace("'", "''") for label in classes.labels)
    return (f"CASE WHEN {arg} IS NULL OR {arg} < 1 OR {arg} > {classes.long_max} "
            f"THEN '{erroneous}' "
            f"WHEN {arg} <= {classes.short_max} THEN '{short}' "
            f"WHEN {arg} <= {classes.standard_max} THEN '{standard}' "
            f"WHEN {arg} <= {classes.extended_max} THEN '{extended}' "
            f"ELSE '{long_}' END")


def register_classifier(spark: SparkSession, name: str,
                        classes: StayClasses = DEFAULT_CLASSES) -> None:
    """Make the classifier callable from SQL as ``name(diff_days)``.

    It is registered as a SQL function, which the analyzer inlines into the
    plan: calls stay JVM-side and code-generated, unlike a Python UDF.
    """
    if not name.replace("_", "").isalnum():
        raise ValueError(f"not a plain function name: {name!r}")
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(n INT) RETURNS STRING "
              f"RETURN {classifier_sql_body('n', classes)}")


def call_classifier(name: str, days: Column | str) -> Column:
    """Apply a classifier registered by name to a column."""
    n = F.col(days) if isinstance(days, str) else days
    return F.call_function(name, n)


def format_stay_count(label: Column | str, count: Column | str) -> Column:
    """``'label, count'``, e.g. ``'Long_stay, 12'``."""
    lab = F.col(label) if isinstance(label, str) else label
    cnt = F.col(count) if isinstance(count, str) else count
    return F.concat_ws(", ", lab, cnt.cast("string"))

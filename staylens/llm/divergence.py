"""How far the sources of each language differ in the words they use.

1. Each task counts the terms of its texts per language and source, and sends on
   one row for each, so common words travel once per task and source.
2. The terms kept of a language are put in an order that brings equal counts
   together, and cut into blocks. Within a block, a source is a column of counts
   written as runs: where each begins and the count it holds.
3. Two sources are compared run by run. Between two neighbouring boundaries of
   either column all terms have the same two counts, so the difference is worked
   out once and multiplied by the length of the run.

A term's share in a source is smoothed and rounded to a billionth, and all
arithmetic is exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.columns import written

#: A task hands on its counts when it holds so many, or has read so many bytes since.
FLUSH_TERMS = 500_000
FLUSH_BYTES = 64_000_000
BLOCK_TERMS = 100_000
UNIT = 10 ** 9

# Terms are runs of ASCII letters and characters beyond ASCII; A-Z become a-z.
_LETTERS = bytes(b if b >= 0x80 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(_LETTERS).split()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language, source and term: occurrences, and texts that hold it."""
    def new() -> tuple[dict, dict]:
        return defaultdict(Counter), defaultdict(Counter)

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), found in counts.items():
            terms = list(found)
            holds = texts[lang, source]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()),
                 pa.array(terms, pa.binary()).cast(pa.string()), pa.array(found.values(), pa.int64()),
                 pa.array([holds[t] for t in terms], pa.int64())], ["lang", "source", "term", "count", "texts"])

    counts, texts = new()
    held = size = 0
    for batch in batches:
        for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                                      batch.column(2).cast(pa.binary()), strict=True):
            words = terms_of(text.as_py())
            own = counts[lang, source]
            held -= len(own)
            own.update(words)
            texts[lang, source].update(set(words))
            held += len(own)
            size += len(words) and len(text.as_py())
            if held >= FLUSH_TERMS or size >= FLUSH_BYTES:
                yield from rows()
                counts, texts = new()
                held = size = 0
    yield from rows()


def share(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """The smoothed share of each count in ``total``, in billionths; worked out once per distinct count."""
    distinct, at = np.unique(counts, return_inverse=True)
    return np.array([1 + UNIT * (c + 2) // (total + 2 * terms) for c in distinct.tolist()], np.int64)[at]


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def runs(column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the runs of equal values in ``column`` begin, and their values."""
    begins = np.concatenate([[0], np.flatnonzero(np.diff(column)) + 1])
    return begins, column[begins]


def compare_runs(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], length: int) -> int:
    """The summed difference of two columns of shares, given as runs."""
    edges = np.union1d(a[0], b[0])
    p, q = (values[np.searchsorted(begins, edges, "right") - 1] for begins, values in (a, b))
    return int((difference(p, q) * np.diff(edges, append=length)).sum())


def _compare_block(top: int):
    """Compare all sources of a language over one block of its terms."""
    def compare(terms: pa.Table, groups: pa.Table) -> pa.Table:
        terms = terms.sort_by("place")
        lang, kept = groups.column("lang")[0].as_py(), groups.column("kept")[0].as_py()
        names, totals = groups.column("source").to_pylist(), groups.column("total").to_pylist()
        out: list[tuple] = []
        columns = []
        if len(terms):
            listed = terms.column("sources").combine_chunks()
            row = np.repeat(np.arange(len(terms)), pc.list_value_length(listed).to_numpy())
            flat = listed.flatten()
            source = pc.index_in(flat.field("source"), value_set=pa.array(names, pa.string())).to_numpy()
            count = flat.field("count").to_numpy()
            order = np.argsort(source, kind="stable")
            ends = np.searchsorted(source[order], np.arange(len(names) + 1))
            overall = share(terms.column("total").to_numpy(), sum(totals), kept)
            words = terms.column("term").combine_chunks()
            alphabetic = np.empty(len(words), np.int64)
            alphabetic[pc.sort_indices(words).to_numpy()] = np.arange(len(words))
            for i, name in enumerate(names):
                own = order[ends[i]:ends[i + 1]]
                column = np.zeros(len(terms), np.int64)
                column[row[own]] = count[own]
                begins, values = runs(column)
                columns.append((begins, share(values, totals[i], kept)))
                p, q = share(count[own], totals[i], kept), overall[row[own]]
                value, at = difference(p, q)[p > q], row[own][p > q]
                best = np.lexsort((alphabetic[at], -value))[:top]
                out.extend((name, "term", words[int(at[b])].as_py(), int(value[b])) for b in best)
        for i, name in enumerate(names):
            for j in range(i):
                value = compare_runs(columns[i], columns[j], len(terms)) if columns else 0
                out += [(name, "pair", names[j], value), (names[j], "pair", name, value)]
        found = list(zip(*out, strict=True)) or [[]] * 4
        return pa.table({"lang": pa.array([lang] * len(out), pa.string()),
                         **{c: pa.array(v, pa.string()) for c, v in zip(("source", "part", "item"), found, strict=False)},
                         "value": pa.array(found[3], pa.int64())})

    return compare


def audit_sources(docs: DataFrame, min_texts: int = 10, top: int = 10, text_col: str = "text", lang_col: str = "lang",
                  source_col: str = "source") -> DataFrame:
    """For each language and source: its distance from every other source, and its own words.

    Columns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.
    Rows of part ``pair`` name another source of the language and how far its
    use of words is from this one's; those of part ``term`` name the ``top``
    terms that the source uses more than its language does. Terms count that
    ``min_texts`` texts of the language hold.

    Null texts, languages and sources count as empty ones, and rows that repeat
    count each time. A source without any such term is compared all the same. A
    language's only source has no pairs, and an empty table gives no rows.
    """
    rows = docs.select(*[F.coalesce(docs[c].cast("string"), F.lit("")).alias(name)
                         for name, c in (("lang", lang_col), ("source", source_col), ("text", text_col))])
    counted = (rows.mapInArrow(_count, "lang string, source string, term string, count long, texts long")
               .groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("texts").alias("texts")))
    # A row per term lists the sources that use it; sorting by that list brings equal counts together.
    kept = written(counted.groupBy("lang", "term").agg(
        F.sum("texts").alias("texts"), F.sum("count").alias("total"),
        F.sort_array(F.collect_list(F.struct("source", "count"))).alias("sources")).where(F.col("texts") >= min_texts))
    order = ["lang", "sources", "term"]
    # Written once: the ranges are found from a sample, and a second run of the plan would find others.
    ordered = written(
        kept.repartitionByRange(kept.count() // BLOCK_TERMS + 1, *order).sortWithinPartitions(*order)
        .withColumn("place", F.monotonically_increasing_id()).withColumn("block", F.shiftright("place", 33)))
    totals = kept.select("lang", F.explode("sources").alias("s")).groupBy("lang", "s.source").agg(
        F.sum("s.count").alias("total"))
    groups = rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").fillna(0, "total")
    blocks = ordered.select("lang", "block").distinct().join(
        kept.groupBy("lang").agg(F.count("*").alias("kept")), "lang")
    # Every block of a language meets all its sources; a language without terms has one empty block.
    groups = groups.join(blocks, "lang", "left").fillna(0, ["block", "kept"])
    found = ordered.groupBy("lang", "block").cogroup(groups.groupBy("lang", "block")).applyInArrow(
        _compare_block(top), "lang string, source string, part string, item string, value long")
    best = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
            .withColumn("rank", F.row_number().over(best)).where((F.col("part") == "pair") | (F.col("rank") <= top)))

"""How document filters interact: what each removes, repeats or removes alone, in every order they can run in.

Each document passes or fails each filter, whatever the order. So the corpus comes down to one
small table of counts for each part: an axis of length two (pass, fail) for every filter. All
questions about an order are sums over that table. For each step an einsum takes pass, fail or
all along each axis; no filter runs again on any text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Too short, repetitive, many capitals, markup characters, copy of an earlier document.
FILTERS = "ABCDE"
MARKUP = re.compile(rb"[#$%&*|]")
CAPITALS = bytes(range(65, 91))
PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)
MEASURES = ["n", "good", "toxic"]


def failed_text_filters(text: bytes) -> int:
    """The filters on a text alone that it fails, as bits in the order of FILTERS."""
    words = text.split()  # bytes split at the six ASCII white-space characters
    points = len(text.decode("utf-8", "replace"))
    capitals = len(text) - len(text.translate(None, CAPITALS))
    return (int(len(words) < 50)
            | int(100 * len(set(words)) < 65 * len(words)) << 1
            | int(100 * capitals > 5 * points) << 2
            | int(MARKUP.search(text) is not None) << 3)


def _with_failures(docs: DataFrame) -> DataFrame:
    """doc_id, part, a digest of the text, and the text filters that it fails."""
    given = docs.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
                        F.unhex(F.md5(F.coalesce("text", F.lit("")).cast("binary"))).alias("digest"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    schema = given.drop("text").withColumn("fails", F.lit(0)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fails = pa.array([failed_text_filters(x.as_py()) for x in batch["text"]], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], fails], schema.names)

    return given.mapInArrow(run, schema)


def _is_one(name: str) -> Column:
    return F.max(F.coalesce(F.col(name) == 1, F.lit(False)).cast("long")).alias(name)


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each part and combination of failed filters: documents, good ones and toxic ones.

    Copies are counted before they meet: a text that a third of all documents share comes to a
    few rows for each part, of which only those with the text's smallest id pass the last filter.
    """
    judged = labels.groupBy("doc_id").agg(_is_one("quality"), _is_one("toxic"))
    rows = _with_failures(docs).join(judged, "doc_id", "left").na.fill(0, ["quality", "toxic"])
    same = ["digest", "part", "fails", "quality", "toxic"]
    alike = (rows.groupBy(*same, "doc_id").agg(F.count("*").alias("n"))
             .groupBy(*same).agg(F.sum("n").alias("n"), F.min(F.struct("doc_id", "n")).alias("first")))
    smallest = F.min(F.struct("first.doc_id")).over(Window.partitionBy("digest"))
    first = F.when(F.struct("first.doc_id") == smallest, F.col("first.n")).otherwise(0)
    split = alike.withColumn("passing", first).select(
        "part", "quality", "toxic", F.explode(F.array(
            F.struct("fails", F.col("passing").alias("n")),
            F.struct((F.col("fails") + (1 << 4)).alias("fails"), (F.col("n") - F.col("passing")).alias("n")))).alias("cell"))
    n = F.col("cell.n")
    return split.groupBy("part", "cell.fails").agg(
        F.sum(n).alias("n"), F.sum(n * F.col("quality")).alias("good"), F.sum(n * F.col("toxic")).alias("toxic"))


@lru_cache(maxsize=1)
def _steps() -> tuple[pd.DataFrame, dict[str, np.ndarray]]:
    """Every step of every order, and what each figure takes along each filter's axis."""
    steps, takes = [], {"kept": [], "removed": [], "failing": [], "alone": []}
    for order in permutations(range(len(FILTERS))):
        for k, own in enumerate(order):
            steps.append(("".join(FILTERS[f] for f in order), k + 1, own))
            before = order[:k]
            axes = range(len(FILTERS))
            takes["kept"].append([PASS if f == own or f in before else ALL for f in axes])
            takes["removed"].append([FAIL if f == own else PASS if f in before else ALL for f in axes])
            takes["failing"].append([FAIL if f == own else ALL for f in axes])
            takes["alone"].append([FAIL if f == own else PASS for f in axes])
    return (pd.DataFrame(steps, columns=["filter_order", "step", "own"]),
            {name: np.array(rows, np.int64) for name, rows in takes.items()})


def audit_part(cells: pd.DataFrame) -> pd.DataFrame:
    """All orders and steps for one part, from its counts (at most one row for each combination of failures)."""
    counts = np.zeros((2 ** len(FILTERS), len(MEASURES)), np.int64)
    counts[cells["fails"]] = cells[MEASURES]
    # the first filter is the lowest bit, so it comes last of the axes as reshaped
    table = counts.reshape(*[2] * len(FILTERS), len(MEASURES))
    steps, takes = _steps()

    def total(name: str) -> np.ndarray:
        return np.einsum("edcbam,sa,sb,sc,sd,se->sm", table, *takes[name].transpose(1, 0, 2), optimize=True)

    removed = total("removed")
    by_filter = np.bincount(steps["own"], removed[:, 0], len(FILTERS)).astype(np.int64)
    return steps[["filter_order", "step"]].assign(
        part=cells["part"].iloc[0], kept=total("kept")[:, 0], removed=removed[:, 0],
        redundant=total("failing")[:, 0] - removed[:, 0], unique_fails=total("alone")[:, 0],
        good_lost=removed[:, 1], toxic_lost=removed[:, 2], shapley=by_filter[steps["own"]])


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter does at every step of every order, for each part of ``docs``.

    ``docs`` has ``doc_id``, ``text`` and ``source``, which names the part; ``labels`` has ``doc_id``,
    ``quality`` and ``toxic`` (1: yes). Other columns don't matter. Filters, by letter: A under 50
    words, B under 65 % different words, C over 5 % capitals A-Z, D any of ``#$%&*|``, E same
    text as a document with a smaller id.

    Result: for each part, ``filter_order`` and ``step``, the documents kept after the step and removed by it;
    ``redundant``: failing its filter but removed before; ``unique_fails``: failing no other filter;
    ``good_lost`` and ``toxic_lost``: removed ones with that label; ``shapley``: removed by
    its filter, summed over all orders (divided by their number, its fair share of the removals).

    A null text is empty, a null source the part ''. Rows that share an id and a text don't count as
    copies of each other. A null id is the smallest and has no labels. Of repeated labels, one that is 1 holds.
    Without documents there are no parts and no rows.
    """
    schema = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
              "unique_fails long, good_lost long, toxic_lost long, shapley long")
    names = [c.split()[0] for c in schema.split(", ")]
    return failure_counts(docs, labels).groupBy("part").applyInPandas(lambda cells: audit_part(cells)[names], schema)

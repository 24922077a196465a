"""Benchmark passages in documents, by greedy string tiling.

A document that holds a benchmark item's sentences in another order, or broken up by other text,
still spoils the benchmark. Tiling covers the item with the longest runs of words that it shares
with the document, none overlapping, until only short ones remain; the share of the
item's words that are covered tells how much of it leaked.

Only pairs that share a run of ``min_match`` words are tiled. These seeds are found by hash in one
pass over the documents: a bit table of fixed size drops most words' runs at once, a join on the
hash leaves the true ones. Stock phrases would join every document to every item that has them, so
each item goes without its most common seeds: so few that no document can cover enough of it with these alone.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.llm.textblocks import shingles, word_hashes
from creditlens.session import cut_lineage

TABLE_BITS = 24


def _edges(flags: np.ndarray) -> np.ndarray:
    """Starts and ends, in turn, of the runs of true values."""
    return np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]])))


def _runs(own: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Length, start in ``own`` and start in ``other`` of every common run that can't be made longer.

    Only the runs' ends are listed, not every pair of equal places, of which repeated words give very many.
    """
    order = np.argsort(other, kind="stable")
    low, high = (np.searchsorted(other[order], own, side) for side in ("left", "right"))
    none = np.empty(0, np.int64)
    starts, ends, before = [], [], none
    for i in range(len(own) + 1):
        # both sorted: where the words before and the words here match
        here = order[low[i]:high[i]] if i < len(own) else none
        if len(here) or len(before):
            begun, over = np.setdiff1d(here, before + 1, True), np.setdiff1d(before, here - 1, True)
            starts.append(np.column_stack([begun - i, np.full(len(begun), i)]))
            ends.append(np.column_stack([over - i + 1, np.full(len(over), i)]))
        before = here
    if not starts:
        return none, none, none
    # a run's start and end lie on one diagonal, the nth end after the nth start
    first, last = (x[np.lexsort((x[:, 1], x[:, 0]))] for x in (np.concatenate(starts), np.concatenate(ends)))
    return last[:, 1] - first[:, 1], first[:, 1], first.sum(axis=1)


def _in_order(sorted_runs: Iterator[tuple], parts: list[tuple]) -> Iterator[tuple]:
    """All runs in order, among them those pushed to the heap ``parts`` meanwhile."""
    for run in sorted_runs:
        while parts and parts[0] < run:
            yield heapq.heappop(parts)
        yield run
    while parts:
        yield heapq.heappop(parts)


def tile(item: np.ndarray, text: np.ndarray, min_match: int) -> list[tuple[int, int, int]]:
    """Greedy tiles (start in the item, start in the text, words) of two sequences of word hashes.

    The longest common run comes first, of equal ones the first in the item, then in the text. Runs
    are found by the rolling hash of ``min_match`` words, and each is extended as far as it goes.
    """
    def rolled(words: np.ndarray) -> np.ndarray:
        if len(words) < min_match:
            return np.empty(0, np.uint64)
        return shingles(words, np.array([0, len(words)]), min_match)[0]

    own, other = rolled(item), rolled(text)
    if not len(own) or not len(other):
        return []
    n, i, j = _runs(own, other)
    n = n + min_match - 1
    by = np.lexsort((j, i, -n))
    longest = zip((-n[by]).tolist(), i[by].tolist(), j[by].tolist(), strict=True)
    parts: list[tuple[int, int, int]] = []  # what is left of runs that overlap a tile
    free_item, free_text, tiles = np.ones(len(item), bool), np.ones(len(text), bool), []
    for size, a, b in _in_order(longest, parts):
        free = free_item[a:a - size] & free_text[b:b - size]
        if free.all():
            free_item[a:a - size] = free_text[b:b - size] = False
            tiles.append((a, b, -size))
            if max(np.diff(_edges(free_item))[::2], default=0) < min_match:
                break  # nothing more of the item can be covered
            continue
        edges = _edges(free)
        for start, end in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
            if end - start >= min_match:
                heapq.heappush(parts, (start - end, a + start, b + start))
    return tiles


def find_contaminated(docs: DataFrame, benchmark: DataFrame, min_match: int = 5, min_coverage: float = 0.5,
                      doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
                      item_text: str = "text") -> DataFrame:
    """Documents that hold at least ``min_coverage`` of a benchmark item's words.

    Returns (doc_id, text_hash, item_id, coverage, n_tiles) for each such pair; ``text_hash`` is
    xxhash64 of the document's text, to tell rows with the same id apart. Words are split at
    white space, A-Z taken as a-z. Repeated rows on either side give one result. Null and
    empty texts match nothing, nor do items with fewer than ``min_match`` words, as they are no
    evidence. Other columns are not read. Both sides can be of any size.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("item_text")).dropDuplicates()

    def seed_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, bounds = word_hashes(batch.column(1))
            seeds, at = shingles(words, bounds, min_match)
            row = np.repeat(np.arange(len(at) - 1), np.diff(at))
            row, seeds = (x[np.diff(bounds)[row] >= min_match] for x in (row, seeds))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), batch.column(2).take(pa.array(row)), pa.array(np.diff(bounds)[row]),
                 pa.array(seeds.view(np.int64))], ["item_id", "item_hash", "words", "seed"])

    kind = items.schema["item_id"].dataType.simpleString()
    every = (items.withColumn("item_hash", F.xxhash64("item_text"))
             .mapInArrow(seed_rows, f"item_id {kind}, item_hash long, words long, seed long")
             .groupBy("item_id", "item_hash", "words", "seed").agg(F.count("*").alias("n")))
    every = cut_lineage(every)
    common = every.groupBy("seed").agg(F.count("*").alias("items")).filter("items > 1")
    # a tile of w words has w - min_match + 1 seeds, at least one for every min_match words
    own = Window.partitionBy("item_id", "item_hash").orderBy(F.desc_nulls_last("items"), "seed")
    seeds = cut_lineage(every.join(common, "seed", "left").withColumn("left_out", F.sum("n").over(own))
                        .filter(F.col("left_out") >= F.col("words") * (min_coverage / min_match) - 1e-6)
                        .select("item_id", "seed").distinct())
    # which of a fixed number of hash ranges hold a seed, as a bit table of 2 MB at most
    places = (seeds.select(F.shiftrightunsigned("seed", 64 - TABLE_BITS).alias("p"))
              .groupBy(F.shiftright("p", 12).alias("page")).agg(F.collect_set(F.col("p").bitwiseAND(4095)).alias("p")))
    table = np.zeros(1 << TABLE_BITS, bool)
    for row in places.toLocalIterator():
        table[(row["page"] << 12) + np.array(row["p"], np.int64)] = True
    known = spark.sparkContext.broadcast(np.packbits(table))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.unpackbits(known.value).view(bool)
        for batch in batches:
            words, bounds = word_hashes(batch.column(1))
            found, at = shingles(words, bounds, min_match)
            hits = np.flatnonzero(table[(found >> np.uint64(64 - TABLE_BITS)).astype(np.int64)])
            row = np.searchsorted(at, hits, "right") - 1
            rows, first = np.unique(row, return_index=True)
            offsets = pa.array(np.append(first, len(hits)), pa.int32())
            values = pa.ListArray.from_arrays(offsets, pa.array(found[hits].view(np.int64)))
            yield pa.RecordBatch.from_arrays([*(c.take(pa.array(rows)) for c in batch.columns), values],
                                             ["doc_id", "text", "seeds"])

    kind = docs.schema[doc_id].dataType.simpleString()
    own = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    held = cut_lineage(own.mapInArrow(suspects, f"doc_id {kind}, text string, seeds array<long>")
                       .withColumn("text_hash", F.xxhash64("text")))
    pairs = (held.select("doc_id", "text_hash", F.explode(F.array_distinct("seeds")).alias("seed"))
             .join(seeds, "seed").select("doc_id", "text_hash", "item_id").distinct())
    texts = held.select(F.col("doc_id").alias("d"), F.col("text_hash").alias("h"), "text").dropDuplicates(["d", "h"])
    tried = (pairs.join(texts, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_hash") == F.col("h")))
             .join(items.withColumnRenamed("item_id", "i"), F.col("item_id").eqNullSafe(F.col("i")))
             .select("doc_id", "text_hash", "item_id", "text", "item_text"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (words, at), (item, item_at) = word_hashes(batch.column(3)), word_hashes(batch.column(4))
            coverage, tiles = np.zeros(batch.num_rows), np.zeros(batch.num_rows, np.int64)
            for k in range(batch.num_rows):
                own = item[item_at[k]:item_at[k + 1]]
                found = tile(own, words[at[k]:at[k + 1]], min_match)
                coverage[k], tiles[k] = sum(t[2] for t in found) / max(1, len(own)), len(found)
            keep = pa.array(coverage >= min_coverage)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(coverage), pa.array(tiles)],
                                             ["doc_id", "text_hash", "item_id", "coverage", "n_tiles"]).filter(keep)

    item_kind = items.schema["item_id"].dataType.simpleString()
    return tried.mapInArrow(judge, f"doc_id {kind}, text_hash long, item_id {item_kind}, coverage double, n_tiles long")

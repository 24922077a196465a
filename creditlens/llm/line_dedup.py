"""Removal of lines that many documents share, from an index that also takes documents back.

The index is a folder of tables. Exact reference entries say which document holds which line; from
their counts follow the duplicated lines, those in at least ``min_docs`` documents. Cuckoo
filters, one for each shard of the keys, say in a few bytes whether a line may be duplicated: almost
all lines of a document are settled by them, and only the others join the exact table.
Both documents added and documents deleted change the counts, and a line whose count crosses the
limit goes into its filter or out of it, so nothing has to be built anew.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.llm.textblocks import line_keys, mix
from creditlens.session import path_exists

SLOTS = 4
KICKS = 500
SHARDS = 16
#: Up to so many duplicated keys there are filters, which then take 64 MB at most and are sent to all
#: tasks. With more keys every line joins the exact table.
MOST_KEYS = 5_000_000


class CuckooFilter:
    """A set of 64-bit keys with 16 bits for each: may say yes wrongly, never no; keys can be removed."""

    def __init__(self, table: np.ndarray):
        self.table = table  # buckets by slots; 0 is free

    @classmethod
    def empty(cls, keys: int) -> CuckooFilter:
        """With room for at least ``keys`` keys at a load of two thirds."""
        buckets = 1 << max(4, int(np.ceil(np.log2(max(1, keys) * 1.5 / SLOTS))))
        return cls(np.zeros((buckets, SLOTS), np.uint16))

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprints, and both buckets of each key."""
        prints = np.maximum(keys >> np.uint64(48), np.uint64(1))
        first = (mix(keys) & np.uint64(len(self.table) - 1)).astype(np.int64)
        return prints.astype(np.uint16), first, first ^ self._step(prints)

    def _step(self, prints: np.ndarray) -> np.ndarray:
        return (mix(prints.astype(np.uint64)) & np.uint64(len(self.table) - 1)).astype(np.int64)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        prints, first, second = self._places(keys)
        return ((self.table[first] == prints[:, None]) | (self.table[second] == prints[:, None])).any(axis=1)

    def insert(self, keys: np.ndarray) -> bool:
        """Add keys not yet in the set; False if it is full, and then to be built anew."""
        for own, *places in zip(*self._places(keys), strict=True):
            at = places[0] if (self.table[places[0]] == 0).any() else places[1]
            for kick in range(KICKS):
                free = np.flatnonzero(self.table[at] == 0)
                if len(free):
                    self.table[at, free[0]] = own
                    break
                slot = kick % SLOTS
                own, self.table[at, slot] = self.table[at, slot], own
                at = at ^ int(self._step(np.array([own]))[0])
            else:
                return False
        return True

    def remove(self, keys: np.ndarray) -> None:
        """Take out keys that are in the set."""
        for own, *places in zip(*self._places(keys), strict=True):
            for at in places:
                held = np.flatnonzero(self.table[at] == own)
                if len(held):
                    self.table[at, held[0]] = 0
                    break


def _lines(docs: DataFrame, min_chars: int, known: object = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(k1, k2, doc_id): hashes of the keys of at least ``min_chars``; with filters, only of lines that may be duplicated."""
    own = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).filter("doc_id is not null")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = {s: CuckooFilter(np.frombuffer(b, np.uint16).reshape(-1, SLOTS)) for s, b in known.value} if known else None
        for batch in batches:
            first, second, length, bounds = line_keys(batch.column(1))
            keep = np.flatnonzero(length >= min_chars)
            if filters is not None:
                shard = (first[keep] % np.uint64(SHARDS)).astype(np.int64)
                may = np.zeros(len(keep), bool)
                for s, own in filters.items():
                    at = np.flatnonzero(shard == s)
                    may[at] = own.contains(first[keep[at]])
                keep = keep[may]
            row = np.searchsorted(bounds, keep, "right") - 1
            yield pa.RecordBatch.from_arrays([pa.array(first[keep].view(np.int64)), pa.array(second[keep].view(np.int64)),
                                              batch.column(0).take(pa.array(row))], ["k1", "k2", "doc_id"])

    return own.mapInArrow(run, f"k1 long, k2 long, doc_id {docs.schema[doc_id].dataType.simpleString()}")


def _shard(key: Column) -> Column:
    """The unsigned key's remainder, as in ``_lines``."""
    return key.bitwiseAND(F.lit(SHARDS - 1)).cast("int")


class LineIndex:
    """Which documents hold which lines, kept in ``folder``, which all executors reach.

    A line's key is the line without ASCII white space at both ends, A-Z taken as a-z. Keys of fewer than
    ``min_chars`` code points don't count. A key in at least ``min_docs`` documents is duplicated.
    Every change writes new tables beside the old ones; a change that breaks off leaves the index as it was.
    """

    def __init__(self, spark: SparkSession, folder: str, min_docs: int = 5, min_chars: int = 40):
        self.spark, self.folder, self.min_docs, self.min_chars = spark, folder, min_docs, min_chars
        self.version = 0
        while path_exists(spark, f"{folder}/filters/{self.version + 1}/_SUCCESS"):
            self.version += 1

    def insert(self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> None:
        """Count the lines of documents in. Rows with a null id are no documents and don't count."""
        self._change(docs, 1, doc_id, text)

    def delete(self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> None:
        """Take back documents that were inserted, given as they were then."""
        self._change(docs, -1, doc_id, text)

    def duplicated(self) -> DataFrame:
        """(k1, k2, last_doc): keys of duplicated lines and the largest id that holds each."""
        return self.spark.read.parquet(f"{self.folder}/duplicated/{self.version}")

    def _change(self, docs: DataFrame, refs: int, doc_id: str, text: str) -> None:
        old, new = self.version, self.version + 1
        entries = _lines(docs, self.min_chars, None, doc_id, text).groupBy("k1", "k2", "doc_id").agg(
            (F.count("*") * refs).alias("refs"))
        entries.write.mode("overwrite").parquet(f"{self.folder}/references/{new}")
        batch = self.spark.read.parquet(f"{self.folder}/references/{new}")
        refs_now = batch
        if old:
            touched = batch.select("k1", "k2").distinct()
            before = self.spark.read.parquet(*(f"{self.folder}/references/{v}" for v in range(1, new)))
            refs_now = (before.join(touched, ["k1", "k2"], "left_semi").unionByName(batch)
                        .groupBy("k1", "k2", "doc_id").agg(F.sum("refs").alias("refs")))
        counts = refs_now.groupBy("k1", "k2").agg(F.count_if(F.col("refs") > 0).alias("n"),
                                                 F.max(F.when(F.col("refs") > 0, F.col("doc_id"))).alias("last_doc"))
        now = counts.filter(F.col("n") >= self.min_docs).select("k1", "k2", "last_doc")
        if old:
            now = self.duplicated().join(touched, ["k1", "k2"], "left_anti").unionByName(now)
        now.write.mode("overwrite").parquet(f"{self.folder}/duplicated/{new}")
        rebuild = not old or not self._usable(old)
        filters = f"{self.folder}/filters/{new}"
        if self.spark.read.parquet(f"{self.folder}/duplicated/{new}").count() > MOST_KEYS:
            self.spark.createDataFrame([(0, bytearray())], "shard int, filter binary").write.mode("overwrite").parquet(filters)
        else:
            self._filters(0 if rebuild else old, new).write.mode("overwrite").parquet(filters)
            if not rebuild and not self._usable(new):  # one had no room for the new keys
                self._filters(0, new).write.mode("overwrite").parquet(filters)
        self.version = new

    def _usable(self, version: int) -> bool:
        """Whether the filters hold all duplicated keys."""
        filters = self.spark.read.parquet(f"{self.folder}/filters/{version}")
        return filters.filter(F.length("filter") == 0).limit(1).count() == 0

    def _filters(self, old: int, new: int) -> DataFrame:
        """(shard, filter) after the change: keys that crossed the limit go in or out."""
        now = self.spark.read.parquet(f"{self.folder}/duplicated/{new}").select("k1", _shard(F.col("k1")).alias("shard"))
        if not old:
            changes = now.withColumn("added", F.lit(True))
            filters = self.spark.createDataFrame([], "shard int, filter binary")
        else:
            was = self.duplicated().select("k1", _shard(F.col("k1")).alias("shard"))
            changes = now.exceptAll(was).withColumn("added", F.lit(True)).unionByName(
                was.exceptAll(now).withColumn("added", F.lit(False)))
            filters = self.spark.read.parquet(f"{self.folder}/filters/{old}")
        sizes = now.groupBy("shard").agg(F.count("*").alias("size"))
        filters = sizes.join(filters, "shard", "full").select("shard", F.coalesce("size", F.lit(0)).alias("size"), "filter")

        def apply(change: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
            keys = change["k1"].to_numpy(np.int64).view(np.uint64)
            added = change["added"].to_numpy(bool)
            shard = int((held if len(held) else change)["shard"].iloc[0])
            size = int(held["size"].iloc[0]) if len(held) else 0
            given = held["filter"].iloc[0] if len(held) else None
            own = CuckooFilter(np.frombuffer(given, np.uint16).reshape(-1, SLOTS).copy()) if given else CuckooFilter.empty(2 * size)
            own.remove(keys[~added])
            if not own.insert(keys[added]):
                own = CuckooFilter(np.ones((0, SLOTS), np.uint16))  # overfull
            return pd.DataFrame({"shard": [shard], "filter": [own.table.tobytes()]})

        return changes.groupBy("shard").cogroup(filters.groupBy("shard")).applyInPandas(apply, "shard int, filter binary")

    def _broadcast_filters(self) -> object | None:
        """All filters, for the tasks; None if there are too many keys for them."""
        if not self._usable(self.version):
            return None
        filters = self.spark.read.parquet(f"{self.folder}/filters/{self.version}").collect()
        return self.spark.sparkContext.broadcast([(r["shard"], bytes(r["filter"])) for r in filters])

    def clean(self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
        """The documents without their duplicated lines; a line stays in the largest id that holds it.

        Adds ``n_lines`` (before) and ``n_dropped``. Other lines stay, joined by line feeds. A null or empty
        text has one empty line, and comes back empty. Rows with the same id lose the same lines; rows
        with a null id lose none. Columns that already have the two names are replaced.
        """
        suspects = _lines(docs, self.min_chars, self._broadcast_filters(), doc_id, text)
        dropped = (suspects.distinct().join(self.duplicated(), ["k1", "k2"]).filter(F.col("doc_id") < F.col("last_doc"))
                   .groupBy(F.col("doc_id").alias("_line_doc")).agg(F.collect_set(F.struct("k1", "k2")).alias("_line_keys")))
        base = docs.drop("n_lines", "n_dropped")
        joined = base.join(dropped, F.col(doc_id) == F.col("_line_doc"), "left").drop("_line_doc")
        names = base.columns
        schema = T.StructType([*(T.StructField(f.name, f.dataType) for f in base.schema.fields),
                               T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = [x or "" for x in batch[text].to_pylist()]
                n_lines, n_dropped = np.array([x.count("\n") + 1 for x in texts]), np.zeros(len(texts), np.int64)
                drops = batch["_line_keys"]
                for i in np.flatnonzero(drops.is_valid().to_numpy(zero_copy_only=False)):
                    keys = {(k["k1"], k["k2"]) for k in drops[int(i)].as_py()}
                    first, second, length, _ = line_keys(pa.array([texts[i]]))
                    own = zip(first.view(np.int64).tolist(), second.view(np.int64).tolist(), strict=True)
                    kept = [line for line, key in zip(texts[i].split("\n"), own, strict=True) if key not in keys]
                    n_dropped[i] = n_lines[i] - len(kept)
                    texts[i] = "\n".join(kept)
                columns = [pa.array(texts, pa.string()) if c == text else batch[c] for c in names]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(n_lines), pa.array(n_dropped)],
                                                 [*names, "n_lines", "n_dropped"])

        return joined.mapInArrow(run, schema)

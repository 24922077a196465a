"""Fingerprints of documents as sums over their paragraphs, which can be added to and taken from.

A text counts as a multiset of paragraphs, its lines. Each paragraph gives a wide vector of
small numbers, and a text's fingerprint is the sum of its paragraphs' vectors modulo 2 ** 32. So

* texts with the same paragraphs have the same fingerprint, whatever the order;
* a paragraph's vector can be added or subtracted later, without reading the rest of the text;
* the distance of two fingerprints tells how much of the texts differs.

For the last point, a paragraph's vector is itself a sum: of +1 and -1 in each place, dealt by a
hash of the whole paragraph and by one of each of its different pieces. Vectors of different pieces are as good as
orthogonal, so the squared distance of two sums grows with the number of pieces that only one text has.
Pieces of a few words end where certain bytes meet a space. An edit therefore changes only the pieces around it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Places of a vector, one for each bit of a hash. Likeness is off by about (1 - likeness) * (2 / PLACES) ** 0.5.
PLACES = 128
#: Spaces where a piece ends: behind one of every eight byte values, or before one of every four.
PIECE_END = re.compile(b"(?<=[%b]) | (?=[%b])" % (re.escape(bytes(range(5, 256, 8))), re.escape(bytes(range(1, 256, 4)))))
#: Hashes summed at once, which bounds the memory for their single bits.
BLOCK = 1 << 14


def _hashes(text: bytes) -> Iterator[bytes]:
    """One hash for each paragraph and for each different piece of it."""
    for paragraph in text.split(b"\n"):
        yield xxhash.xxh3_128_digest(paragraph, seed=1)
        yield from map(xxhash.xxh3_128_digest, set(PIECE_END.split(paragraph)))


def text_vector(text: bytes) -> np.ndarray:
    """The sum of a text's paragraph vectors."""
    total, hashes = np.zeros(PLACES, np.int64), _hashes(text)
    while block := b"".join(islice(hashes, BLOCK)):
        bits = np.unpackbits(np.frombuffer(block, np.uint8)).reshape(-1, PLACES)
        total += 2 * bits.sum(axis=0, dtype=np.int64) - len(bits)
    return total.astype("<u4")


def likeness(a: bytes, b: bytes) -> float:
    """What two fingerprinted texts have in common, from 0 (nothing) to 1 (all)."""
    x, y = (np.frombuffer(v, "<i4").astype(float) for v in (a, b))
    norms = x @ x + y @ y
    return float(np.clip(1 - (x - y) @ (x - y) / norms, 0, 1)) if norms else 1.0


def add_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Adds a binary fingerprint for each text column: ``columns`` maps it to the fingerprint's name.

    All rows and other columns stay; one that has a fingerprint's name is replaced. A null text
    counts as empty; an empty text has one empty paragraph.
    """
    names = list(columns.values())
    schema = reduce(lambda df, name: df.withColumn(name, F.lit(b"")), names, docs.drop(*names)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = {name: pa.array([text_vector((x.as_py() or "").encode()).tobytes() for x in batch[text]], pa.binary())
                    for text, name in columns.items()}
            yield pa.RecordBatch.from_arrays([made[c] if c in made else batch[c] for c in schema.names], schema.names)

    return docs.mapInArrow(run, schema)


def add_likeness(prints: DataFrame, pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """Adds the likeness of two fingerprint columns under each name in ``pairs``; null if one of them is null."""
    schema = reduce(lambda df, name: df.withColumn(name, F.lit(None).cast("double")), pairs, prints.drop(*pairs)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = {name: pa.array([None if a is None or b is None else likeness(a, b) for a, b in
                                    zip(batch[left].to_pylist(), batch[right].to_pylist(), strict=True)], pa.float64())
                    for name, (left, right) in pairs.items()}
            yield pa.RecordBatch.from_arrays([made[c] if c in made else batch[c] for c in schema.names], schema.names)

    return prints.mapInArrow(run, schema)


def _sum_by_document(signed: DataFrame) -> DataFrame:
    """doc_id and change: the sum of its rows' fingerprints, each times its sign, modulo 2 ** 32."""
    ids = signed.select("doc_id")
    spread = ids.withColumn("values", F.array(F.lit(0).cast("long"))).schema
    packed = ids.withColumn("change", F.lit(b"")).schema

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [sign * np.frombuffer(v, "<u4").astype(np.int64) for v, sign in
                      zip(batch["fingerprint"].to_pylist(), batch["sign"].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(values, pa.list_(pa.int64()))], spread.names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            changes = [np.array(v).astype("<u4").tobytes() for v in batch["values"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(changes, pa.binary())], packed.names)

    places = signed.mapInArrow(unpack, spread).select("doc_id", F.posexplode("values").alias("place", "value"))
    sums = places.groupBy("doc_id", "place").agg(F.sum("value").alias("value"))
    whole = sums.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("at"))
    return whole.select("doc_id", F.col("at.value").alias("values")).mapInArrow(pack, packed)


def change_paragraphs(prints: DataFrame, added: DataFrame, removed: DataFrame) -> DataFrame:
    """Fingerprints (``doc_id``, ``fingerprint``) after paragraphs came and went, without the documents' texts.

    ``added`` and ``removed`` have a row (``doc_id``, ``text``) for each paragraph, or for several joined by
    line feeds. Rows may repeat, and each counts. Changes are summed place by place before they meet
    their document, so any number may fall on one. A document without a fingerprint starts from nothing; repeated
    rows of ``prints`` all change. A null id is an id like any other. Removing what was never there isn't noticed.
    """
    changes = [add_fingerprints(df.select("doc_id", "text"), {"text": "fingerprint"})
               .select("doc_id", "fingerprint", F.lit(sign).alias("sign")) for df, sign in ((added, 1), (removed, -1))]
    net = _sum_by_document(changes[0].unionByName(changes[1])).withColumnRenamed("doc_id", "_id")
    both = prints.select("doc_id", "fingerprint").join(net, F.col("doc_id").eqNullSafe(F.col("_id")), "full")
    # in a full join an absent row and a null id look alike, but then the other side has the same null
    both = both.select(F.coalesce("doc_id", "_id").alias("doc_id"), "fingerprint", "change")
    schema = both.drop("change").schema

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = bytes(4 * PLACES)
        for batch in batches:
            sums = [(np.frombuffer(a or nothing, "<u4") + np.frombuffer(b or nothing, "<u4")).tobytes() for a, b in
                    zip(batch["fingerprint"].to_pylist(), batch["change"].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sums, pa.binary())], schema.names)

    return both.mapInArrow(add, schema)

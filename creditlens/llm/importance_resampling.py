"""Documents drawn so that their word features come close to those of a target collection.

Each run of words is a feature, and a checksum deals features to buckets. A document's weight is how
much likelier its buckets are in the target than in the whole corpus. Random noise with the Gumbel distribution
is added to the weights; the highest sums are then a draw without replacement in proportion to them.

A word's checksum is computed once for each worker. An Aho-Corasick automaton holds the words seen so
far, with a delimiter at both ends, and each carries its CRC-32 and length. A scan of a text
emits these in order. The checksum of a run of words follows from those of its words,
so no run is ever put together as a string.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.operators.ranking import rank_within_groups
from creditlens.session import cut_lineage

#: a-z, digits and all bytes outside ASCII stand for themselves, A-Z for a-z; anything else parts words.
LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
WORD = re.compile(rb"[^ ]+")
#: The dictionary's size in bytes, delimiters included. Words beyond it get their checksum each time.
KEPT_BYTES = 2_000_000
#: Longer words aren't kept.
KEPT_WORD_BYTES = 40
MATCH = np.dtype([("end", np.int64), ("payload", np.uint64)])


def _shift(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What checksums come to when as many bytes follow as ``lengths`` says; to be XORed with those bytes' checksum.

    A zero byte behind changes a checksum linearly, bit by bit; applying that map to itself gives
    the maps of 2, 4, 8, ... bytes.
    """
    def apply(bits: np.ndarray, to: np.ndarray) -> np.ndarray:
        out = np.zeros_like(to)
        for k in range(32):
            out ^= bits[k] * ((to >> np.uint64(k)) & np.uint64(1))
        return out

    bits = np.array([crc32(b"\0", 1 << k) ^ crc32(b"\0") for k in range(32)], np.uint64)
    crcs, lengths = crcs.copy(), lengths.copy()
    while lengths.any():
        odd = lengths & 1 == 1
        crcs[odd] = apply(bits, crcs[odd])
        bits, lengths = apply(bits, bits), lengths >> 1
    return crcs


class Words:
    """The CRC-32 and length of every word of a text, by a dictionary that grows with the texts."""

    def __init__(self):
        self.automaton, self.waiting, self.size = ahocorasick.Automaton(), {}, 0

    def scan(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Checksums and lengths of the words of ``text``, in order."""
        spaced = b" %b " % text.translate(LETTERS)
        letters = np.frombuffer(spaced, np.uint8) != 32
        starts = np.flatnonzero(letters[1:] & ~letters[:-1]) + 1
        crcs, lengths = np.zeros(len(starts), np.uint64), np.zeros(len(starts), np.int64)
        if self.automaton.kind == ahocorasick.AHOCORASICK:
            found = np.fromiter(self.automaton.iter(spaced.decode("latin-1")), MATCH)
            length = (found["payload"] >> np.uint64(32)).astype(np.int64)
            at = np.searchsorted(starts, found["end"] - length)
            crcs[at], lengths[at] = found["payload"] & np.uint64(0xFFFFFFFF), length
        for k in np.flatnonzero(lengths == 0).tolist():
            word = WORD.match(spaced, int(starts[k]))[0]
            crcs[k], lengths[k] = crc32(word), len(word)
            if len(word) <= KEPT_WORD_BYTES and self.size < KEPT_BYTES:
                self.waiting[word] = len(word) << 32 | int(crcs[k])
        self._grow()
        return crcs, lengths

    def _grow(self) -> None:
        """Takes the new words in when they are many beside the known ones, so that rebuilding stays cheap."""
        if len(self.waiting) > 1000 + len(self.automaton) // 4:
            for word, payload in self.waiting.items():
                self.automaton.add_word(f" {word.decode('latin-1')} ", payload)
                self.size += len(word) + 2
            self.waiting = {}
            self.automaton.make_automaton()


def text_buckets(words: Words, text: bytes, buckets: int, longest: int) -> tuple[np.ndarray, int]:
    """The bucket of every run of 1 to ``longest`` words, repeats included, and the number of words."""
    crcs, lengths = words.scan(text)
    found, runs = [crcs], crcs
    # a word with the space before it
    spaced = crcs ^ _shift(np.full(len(crcs), crc32(b" "), np.uint64), lengths) if longest > 1 else crcs
    for k in range(1, min(longest, len(crcs))):
        runs = _shift(runs[:-1], lengths[k:] + 1) ^ spaced[k:]
        found.append(runs)
    return (np.concatenate(found) % np.uint64(buckets)).astype(np.int64), len(crcs)


def count_buckets(docs: DataFrame, buckets: int = 10_000, longest: int = 1) -> np.ndarray:
    """How many features of all texts fall in each bucket: one number a bucket, whatever the corpus' size."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, total = Words(), np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(text_buckets(words, text.as_py(), buckets, longest)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = docs.select(_bytes("text")).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    for row in counts.collect():  # at most one for each bucket
        out[row.bucket] = row.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of how much likelier each bucket is in the target, each count taken one higher."""
    buckets = len(corpus)
    likelier = ((target + 1.0) * (corpus.sum() + buckets)) / ((corpus + 1.0) * (target.sum() + buckets))
    return np.floor(1000 * np.log(likelier)).astype(np.int64)


def _bytes(text: str) -> Column:
    return F.coalesce(text, F.lit("")).cast("binary").alias("text")


def weigh(docs: DataFrame, gains: np.ndarray, longest: int = 1) -> DataFrame:
    """doc_id, n_words, n_features and weight: the mean gain of a document's features, rounded down; 0 without any."""
    given = docs.select("doc_id", _bytes("text"))
    schema = given.select("doc_id", *(F.lit(0).cast("long").alias(c) for c in ("n_words", "n_features", "weight"))).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words()
        for batch in batches:
            rows = []
            for text in batch["text"]:
                own, n_words = text_buckets(words, text.as_py(), len(gains), longest)
                rows.append((n_words, len(own), int(gains[own].sum()) // max(1, len(own))))
            figures = np.array(rows, np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, figures.T)], schema.names)

    return given.mapInArrow(run, schema)


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, buckets: int = 10_000, longest: int = 1,
             min_words: int = 20, seed: int = 2024) -> DataFrame:
    """Draws ``percent`` of the documents with at least ``min_words`` words, those like ``target`` rather than others.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``; other columns don't matter. Words are
    runs of a-z, digits and characters outside ASCII, with A-Z taken as a-z. Features are all runs of 1 to
    ``longest`` words.

    Result, for every document: ``doc_id``, ``n_features``, ``weight``, ``score`` (weight plus noise that depends on
    ``seed`` and the id alone) and ``rank``: 1 for the highest score, ties to the smaller id, null if not drawn.

    A null text is empty; a document without words has the weight 0. Each of repeated rows takes part.
    Null ids count as smallest and share one noise. An empty target makes all buckets nearly alike,
    an empty corpus gives an empty result.
    """
    gains = bucket_gains(count_buckets(docs, buckets, longest), count_buckets(target, buckets, longest))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))
    # ranking reads the scores several times, the texts should be read once
    scored = cut_lineage(weigh(docs, gains, longest).withColumn("score", F.col("weight") + noise))
    able = F.col("n_words") >= min_words
    drawn = scored.filter(able).count() * percent // 100
    ranked = rank_within_groups(scored.withColumn("_less", -F.col("score")).withColumn("_out", ~able),
                                ["_out"], ["_less", "doc_id"])
    rank = F.when(able & (F.col("rank") <= drawn), F.col("rank"))
    return ranked.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))

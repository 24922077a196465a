"""Language identification by compression.

Each language has a dictionary of sample text. A text is compressed with each
language's dictionary; the language whose dictionary leaves the fewest bytes
wins, as its text shares the most strings with the dictionary. Long texts are
compressed in short pieces, so that they can't serve as their own dictionary.
A win by a narrow margin is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEVEL = 6
PIECE_BYTES = 4096
UNDETERMINED = "und"
LETTER = regex.compile(r"\p{L}")


def learn(labelled: DataFrame, rows: int = 100, dictionary_bytes: int = 32768,
          text: str = "text", lang: str = "lang") -> dict[str, bytes]:
    """A raw-content dictionary for each language, the most frequent language first.

    Fitted on a bounded sample: of each language about ``rows`` different texts (three times
    as many at most), each of which gives an equal share of ``dictionary_bytes``.
    Texts are chosen by their hash, at least one of each language; copies count once. Rows without a
    language or a letter are left out. If nothing is left, there are no dictionaries.
    """
    known = labelled.select(F.col(lang).alias("lang"), F.lower(text).alias("text")).filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).withColumn("h", F.xxhash64("text"))
    draw = F.pmod("h", F.lit(1 << 30)) / float(1 << 30)
    # copies are merged first, so that the languages' totals come from different texts
    texts = known.groupBy("lang", "h").agg(F.count("*").alias("n"))
    found = texts.groupBy("lang").agg(F.sum("n").alias("n"), F.count("*").alias("texts"), F.min(draw).alias("least")).collect()
    if not found:
        return {}
    counts = {r["lang"]: r["n"] for r in found}
    # with more texts than needed each has a chance to be taken; with fewer each gives more text
    chance = F.create_map([F.lit(x) for r in found for x in (r["lang"], max(r["least"], min(1.0, 2 * rows / r["texts"])))])
    share = F.create_map([F.lit(x) for r in found for x in (r["lang"], dictionary_bytes // min(rows, r["texts"]))])
    taken = (known.filter(draw <= chance[F.col("lang")])
             .select("lang", "h", F.substring(F.col("text").cast("binary"), F.lit(1), share[F.col("lang")]).alias("part"))
             .distinct().collect())
    parts: dict[str, list] = {}
    for r in sorted(taken, key=lambda r: (r["h"], r["part"])):
        parts.setdefault(r["lang"], []).append(bytes(r["part"]))
    order = sorted(parts, key=lambda k: (-counts[k], k))
    return {k: b"\n".join(parts[k])[:dictionary_bytes] for k in order}


@lru_cache(maxsize=2)
def _compressors(model: tuple[tuple[str, bytes], ...]) -> list[zstandard.ZstdCompressor]:
    found = []
    for _, content in model:
        known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(level=LEVEL)
        found.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False,
                                              write_checksum=False, write_dict_id=False))
    return found


def compressed_sizes(text: str, model: tuple[tuple[str, bytes], ...]) -> np.ndarray:
    """Bytes that the text takes with each language's dictionary."""
    data = text.lower().encode()
    pieces = [data[i:i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
    return np.array([sum(len(c.compress(p)) for p in pieces) for c in _compressors(model)])


def identify(docs: DataFrame, dictionaries: dict[str, bytes], margin: float = 0.02, text: str = "text") -> DataFrame:
    """Adds ``lang_pred``, ``score`` and ``rejected`` from every whole text.

    ``score`` (0 to 1) grows with the margin between the best two languages,
    relative to the best; below ``margin`` the row is ``rejected``, with its best
    guess still in ``lang_pred``. Ties go to the language listed first. A text that is
    null or has no letter gets ``und``, score 0 and is rejected, as does every text if there are no
    dictionaries. With one language only, its score is 1. Columns that already have these names are replaced.
    """
    added = ["lang_pred", "score", "rejected"]
    model = docs.sparkSession.sparkContext.broadcast(tuple(dictionaries.items()))
    base = docs.drop(*added)
    schema = T.StructType([*base.schema.fields, T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType()), T.StructField("rejected", T.BooleanType())])

    def judge(value: str | None) -> tuple[str, float, bool]:
        if not model.value or not value or not LETTER.search(value):
            return UNDETERMINED, 0.0, True
        sizes = compressed_sizes(value, model.value)
        best = int(sizes.argmin())
        others = np.delete(sizes, best)
        lead = (others.min() - sizes[best]) / sizes[best] if len(others) else 1.0
        return model.value[best][0], float(lead / (lead + margin)) if len(others) else 1.0, bool(lead < margin)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [judge(x.as_py()) for x in batch[text]]
            columns = [pa.array([f[i] for f in found], kind) for i, kind in
                       enumerate((pa.string(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], schema.names)

    return base.mapInArrow(run, schema)

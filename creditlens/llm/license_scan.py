"""Licence notices and texts in documents, by the Dice coefficient over word bigrams.

Passages are normalised to lower-case words and compared with licence templates: twice
the shared word bigrams over all bigrams of both. A passage that is close enough to a template
shares so many of its bigrams that one of a few chosen ones, its anchors, is among them. So only
documents with an anchor are searched further, and only where one stands: its line, the whole
text, and the words around it that a template of this size would cover, over any line breaks. A
passage's repeated bigrams all add to its size, but match once.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.llm.license_texts import TEXTS

#: Short notices of common licences: (SPDX id, notice).
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "This work is licensed under the Apache License, version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This work is licensed under the MIT License."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("MPL-2.0", "This work is subject to the terms of the Mozilla Public License, version 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0."),
    ("LicenseRef-proprietary", "All rights reserved."),
]
#: Shorter templates count only as a line or text of their own: "All rights reserved" also stands in prose and free licences.
PASSAGE_WORDS = 4
_START_BITS, _SIZE_BITS = 32, 16


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda x: x != "")


def _bigrams(words: Column) -> Column:
    pairs = F.transform(words, lambda x, i: F.concat_ws(" ", x, F.get(words, i + 1)))
    return F.slice(pairs, 1, F.greatest(F.size(words) - 1, F.lit(0)))


def _constant(value: list, kind: str) -> Column:
    """A nested list as one constant."""
    return F.from_json(F.lit(json.dumps(value)), kind)


def _with(table: DataFrame, **columns: Column) -> DataFrame:
    """``table`` with more columns, each computed once for a row however often it is used later."""
    return table.select("*", F.inline(F.array(F.struct(*(c.alias(n) for n, c in columns.items())))))


def _anchors(templates: list, min_dice: float) -> list[dict]:
    """For each template bigrams of which every match has at least one, with their places; long words are the rarest."""
    found = []
    for k, (_, words, grams) in enumerate(templates):
        t = len(set(grams))
        least = math.ceil(t * min_dice / (2 - min_dice) - 1e-9)
        chosen = set(sorted(set(grams), key=lambda g: (-len(g), g))[:t - least + 1])
        found += [{"gram": g, "k": k, "at": at, "words": len(words) if len(words) >= PASSAGE_WORDS else 0, "low": least,
                   "high": math.floor(t * (2 - min_dice) / min_dice + 1e-9)} for at, g in enumerate(grams) if g in chosen]
    return found


def scan_licenses(docs: DataFrame, notices: list[tuple[str, str]] | None = None, min_dice: float = 0.8,
                  doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The licence of every passage that is close to a template.

    Returns (doc_id, line, license, dice) for each match of at least ``min_dice``. Of matches
    that overlap the best stays, of equals the one with the smallest id. ``line``, from 0, is where the
    passage begins; it is -1 where a text of several lines matches as a whole. ``notices`` are
    some dozens of templates, sent to every task. Null and empty texts, and texts of one word,
    match nothing. Equal results of one id are given once. Other columns are not read.
    """
    notices = NOTICES + TEXTS if notices is None else notices
    known = docs.sparkSession.createDataFrame(notices, "license string, notice string")
    known = _with(known, words=_words(F.col("notice"))).select("license", "words", _bigrams(F.col("words")).alias("grams"))
    templates = [tuple(r) for r in known.collect() if r["grams"]]
    anchors = _anchors(templates, min_dice)
    anchor = _constant(anchors, "array<struct<gram:string,k:int,at:int,words:int,low:int,high:int>>")
    anchor_grams = _constant(sorted({a["gram"] for a in anchors}), "array<string>")
    template_grams = _constant([sorted(set(grams)) for _, _, grams in templates], "array<array<string>>")
    licenses = _constant([name for name, _, _ in templates], "array<string>")

    found = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    found = _with(found, all_words=_words(F.col("text")))
    found = _with(found, present=F.array_intersect(_bigrams(F.col("all_words")), anchor_grams)).filter(F.size("present") > 0)
    found = _with(found.drop("all_words"), lines=F.transform(F.split("text", "\n", -1), _words)).drop("text")
    # for each word its line, its place there, and the line's size
    places = F.flatten(F.transform("lines", lambda line, i: F.transform(line, lambda _, j: F.struct(
        i.alias("line"), j.alias("at"), F.size(line).alias("size")))))
    found = _with(found, words=F.flatten("lines"), places=places,
                  own=F.filter(anchor, lambda a: F.array_contains(F.col("present"), a["gram"]))).drop("lines")
    found = _with(found, grams=_bigrams(F.col("words")), n=F.size("words")).drop("words")

    def passages(hit: Column) -> Column:
        """Passages around an anchor, as template, size and start in one number."""
        def around(a: Column) -> Column:
            place, start = F.get("places", hit["at"]), F.greatest(hit["at"] - a["at"], F.lit(0))
            spans = F.array(F.struct(start.alias("start"), F.least(a["words"], F.col("n") - start).alias("size")),
                            F.struct((hit["at"] - place["at"]).alias("start"), place["size"].alias("size")),
                            F.struct(F.lit(0).alias("start"), F.col("n").alias("size")))
            fits = F.filter(spans, lambda s: (s["size"] - 1).between(a["low"], a["high"]))
            return F.transform(fits, lambda s: F.shiftleft(F.shiftleft(a["k"].cast("long"), _SIZE_BITS) + s["size"], _START_BITS)
                               + s["start"])
        return F.flatten(F.transform(F.filter("own", lambda a: a["gram"] == hit["gram"]), around))

    hits = F.filter(F.transform("grams", lambda g, i: F.struct(g.alias("gram"), i.alias("at"))),
                    lambda h: F.array_contains(F.col("present"), h["gram"]))
    found = _with(found, passages=F.array_distinct(F.flatten(F.transform(hits, passages)))).drop("own", "present")

    def judged(p: Column) -> Column:
        k = F.shiftright(p, _START_BITS + _SIZE_BITS).cast("int")
        size = F.shiftright(p, _START_BITS).bitwiseAND(F.lit((1 << _SIZE_BITS) - 1)).cast("int")
        start = p.bitwiseAND(F.lit((1 << _START_BITS) - 1)).cast("int")
        template = F.get(template_grams, k)
        shared = F.size(F.array_intersect(F.slice("grams", start + 1, size - 1), template))
        return F.struct((-2.0 * shared / (size - 1 + F.size(template))).alias("d"), F.get(licenses, k).alias("license"),
                        start.alias("start"), (start + size).alias("end"))

    close = F.array_sort(F.filter(F.transform("passages", judged), lambda m: m["d"] <= -min_dice))
    best = F.aggregate(close, F.array().cast("array<struct<d:double,license:string,start:int,end:int>>"), lambda taken, m: F.when(
        F.exists(taken, lambda x: (x["start"] < m["end"]) & (m["start"] < x["end"])), taken).otherwise(F.array_append(taken, m)))
    found = found.select("doc_id", "places", "n", F.explode(best).alias("m"))
    first, last = F.get("places", F.col("m.start"))["line"], F.get("places", F.col("m.end") - 1)["line"]
    whole = (F.col("m.end") - F.col("m.start") == F.col("n")) & (first < last)
    return found.select("doc_id", F.when(whole, -1).otherwise(first).alias("line"), F.col("m.license").alias("license"),
                        (-F.col("m.d")).alias("dice")).distinct()

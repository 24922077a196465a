"""Quality rules for documents, applied to their lines first.

Web text often is good prose amid menus, banners and debris. Each line is judged
by itself; lines that fail are removed. A document is rejected if it is short or
repeats itself, or if too much of its text went with the removed lines. All of it runs
as built-in column functions within one scan, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "[^#*$%&|<>]+"
#: A mark that ends a sentence or clause, before white space or the line's end.
SENTENCE_END = r"""[.!?;:…。！？]["'”’»)\]]*(\s|$)"""
#: Marks in a row, as in shouting or noise.
MARKS = r"[!?#*$%&@^~=+]{2,}"
#: Marks between the items of a menu, a path or a table row. Quotation marks such as » are none: prose has them too.
SEPARATORS = r"[|›•→]"
BOILERPLATE = (r"(?i)\b(all rights reserved|terms of (use|service)|privacy policy|cookie policy|(we )?uses? cookies|"
               r"enable javascript|click here|sign (in|up)|log in|subscribe( to (our|the|this) \w+)?|read more|share this|"
               r"(this work is )?licensed under|released under the|lorem ipsum)\b")
#: A line is noise or a menu if it has three marks or more, and one for every so many words.
WORDS_PER_MARK = 6
#: A line is boilerplate if such phrases make up this share of its characters.
BOILERPLATE_SHARE = 0.2


def _repeat_words(words: Column, keys: Column) -> Column:
    """Words within three-word runs that occur twice or more.

    ``keys`` holds for every run its hash and position, sorted: equal runs are
    neighbours. Neighbours' words are compared, so equal hashes alone don't count.
    """
    def same(x: Column, y: Column) -> Column:
        equal = x["hash"] == y["hash"]
        for k in range(3):
            equal = equal & (F.get(words, x["at"] + k) == F.get(words, y["at"] + k))
        return F.coalesce(equal, F.lit(False))

    repeated = F.filter(keys, lambda x, i: same(x, F.get(keys, i + 1)) | same(x, F.get(keys, i - 1)))
    places = F.array_sort(F.transform(repeated, lambda x: x["at"].cast("long")))
    return F.aggregate(
        places, F.struct(F.lit(-3).cast("long").alias("last"), F.lit(0).cast("long").alias("n")),
        lambda acc, p: F.struct(p.alias("last"), (acc["n"] + F.least(F.lit(3), p - acc["last"])).alias("n")),
        lambda acc: acc["n"])


def _dense(line: Column, marks: str) -> Column:
    """Whether the marks are three or more, and many for the line's words."""
    n = F.regexp_count(line, F.lit(marks))
    return line.rlike(marks) & (n >= 3) & (n * WORDS_PER_MARK >= F.regexp_count(line, F.lit(r"\S+")))


def line_fails(line: Column) -> Column:
    """Whether a line that has a word is no prose: no sentence ends in it, or it is a menu, noise or boilerplate.

    Marks and phrases count relative to the line's length, as a whole text can stand on one line.
    """
    phrases = F.length(line) - F.length(F.regexp_replace(line, BOILERPLATE, ""))
    boilerplate = line.rlike(BOILERPLATE) & (phrases >= BOILERPLATE_SHARE * F.length(F.btrim(line, F.lit(SPACES))))
    # of three marks or more, none counts as the end of a sentence
    shouted = (line.rlike(MARKS) & (F.regexp_count(line, F.lit(MARKS)) >= 3)
               & ~F.regexp_replace(line, MARKS, "").rlike(SENTENCE_END))
    return ~line.rlike(SENTENCE_END) | _dense(line, MARKS) | shouted | _dense(line, SEPARATORS) | boilerplate


def apply_quality_rules(docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50,
                        min_kept_share: float = 0.5, text: str = "text") -> DataFrame:
    """Adds the measures, verdicts and cleaned text of every whole text; drops no row.

    * ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (lines with
      a word that equal an earlier line), ``n_repeat_words`` (words in three-word runs that occur twice)
    * ``base_failed``: fewer than ``min_words``, or over ``max_repeat_percent`` of them repeated
    * ``clean_text``: the lines that pass, and blank lines, in order
    * ``kept``: not ``base_failed``, and ``min_kept_share`` of the characters of lines with a word remain

    A null text counts as empty: it has no words and fails. Its ``clean_text`` is
    empty. Rows are judged one by one, so repeated rows get equal results. Columns that
    already have these names are replaced.
    """
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "clean_text", "kept"]
    own, words, keys, lines, good = ("_quality_" + x for x in ("text", "words", "keys", "lines", "good"))
    spaces = F.lit(SPACES)
    found = docs.drop(*(c for c in added if c != text)).withColumn(own, F.coalesce(F.col(text), F.lit("")))
    trimmed = F.btrim(own, spaces)
    found = found.withColumn(words, F.when(trimmed == "", F.array().cast("array<string>"))
                             .otherwise(F.split(trimmed, "[ \\t\\n\\x0B\\f\\r]+")))
    runs = F.transform(F.col(words), lambda x, i: F.struct(
        F.xxhash64(x, F.get(F.col(words), i + 1), F.get(F.col(words), i + 2)).alias("hash"), i.alias("at")))
    found = found.withColumn(keys, F.sort_array(F.slice(runs, 1, F.greatest(F.size(words) - 2, F.lit(0)))))
    found = found.withColumn(lines, F.filter(F.split(own, "\n", -1), lambda x: F.btrim(x, spaces) != ""))
    found = found.withColumn(good, F.filter(F.split(own, "\n", -1), lambda x: (F.btrim(x, spaces) == "") | ~line_fails(x)))
    total = F.length(F.array_join(lines, ""))
    remaining = F.length(F.array_join(F.filter(F.col(good), lambda x: F.btrim(x, spaces) != ""), ""))
    found = (found.withColumn("n_words", F.size(words).cast("long"))
             .withColumn("word_chars", F.length(F.array_join(words, "")).cast("long"))
             .withColumn("n_symbols", F.length(F.regexp_replace(own, SYMBOLS, "")).cast("long"))
             .withColumn("n_dup_lines", (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"))
             .withColumn("n_repeat_words", _repeat_words(F.col(words), F.col(keys)))
             .withColumn("clean_text", F.array_join(good, "\n"))
             .withColumn("_quality_share", remaining >= min_kept_share * total))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    found = found.withColumn("base_failed", failed).withColumn("kept", ~failed & F.col("_quality_share"))
    # inline() keeps a later filter on the results above their computation, which thus runs once for each row
    base = [c for c in docs.columns if c not in added or c == text]
    return found.select(*base, F.inline(F.array(F.struct(*(c for c in added if c != text)))))

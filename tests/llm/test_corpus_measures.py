"""Filter audit, fingerprints and resampling against plain versions of the same job, on small made-up rows."""

import math
import random
import re
from collections import Counter
from hashlib import sha256
from itertools import permutations
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditlens.llm import filter_audit, importance_resampling, multiset_hash
from creditlens.session import ship_package

RNG = random.Random(11)
WORDS = ["".join(RNG.choices("abcdefgéß0", k=RNG.randrange(1, 9))) for _ in range(300)]


def prose(n: int) -> str:
    return " ".join(RNG.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def rows():
    """Ids, texts and sources: copies, a text of one repeated word, odd white space, nulls, and a long text."""
    texts = [prose(RNG.choice([3, 30, 60, 90])) + RNG.choice(["", " #1", " ABC DEF GHI JKL", "\x0b\x85 x"]) for _ in range(60)]
    texts += [texts[3]] * 20 + [None, "", "", " \n ", "same " * 80, "A" * 5000, prose(30000)]
    return [(i, t, RNG.choice(["a", "b", "", None])) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    ship_package(spark)
    # columns with the operators' own names
    return spark.createDataFrame([(*r, 1, 2) for r in rows],
                                 "doc_id long, text string, source string, n int, weight int").repartition(3).cache()


def test_filter_audit_equals_running_every_order(spark, docs, rows):
    labels = [(i, RNG.choice([0, 1, None]), RNG.choice([0, 1])) for i in range(0, 90, 2)]
    found = filter_audit.audit_filters(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    judged, seen, parts = {i: (q == 1, t == 1) for i, q, t in labels}, set(), {}
    for i, text, source in rows:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0D]+", text)
        fails = [len(words) < 50, 100 * len(set(words)) < 65 * len(words),
                 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), bool(re.search(r"[#$%&*|]", text)), text in seen]
        seen.add(text)
        parts.setdefault(source or "", []).append(({c for c, f in zip("ABCDE", fails, strict=True) if f}, *judged.get(i, (0, 0))))
    want = {}
    for part, of_part in parts.items():
        removals, own = Counter(), {}
        for order in permutations("ABCDE"):
            left = of_part
            for step, c in enumerate(order, 1):
                gone, left = [d for d in left if c in d[0]], [d for d in left if c not in d[0]]
                removals[c] += len(gone)
                own[part, "".join(order), step] = [
                    len(left), len(gone), sum(c in d[0] for d in of_part) - len(gone), sum({c} == d[0] for d in of_part),
                    sum(d[1] for d in gone), sum(d[2] for d in gone)]
        want |= {k: tuple(v + [removals[k[1][k[2] - 1]]]) for k, v in own.items()}
    assert {tuple(r[:3]): tuple(r[3:]) for r in found.collect()} == want


def test_filter_audit_of_odd_rows(spark, docs):
    labels = spark.createDataFrame([(1, 0, 1), (1, 1, 0)], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(docs.limit(0), labels).count() == 0
    twice = spark.createDataFrame([(1, "x", "s"), (1, "x", "s"), (2, "x", "s"), (None, "y", "s"), (None, None, "s")],
                                  "doc_id long, text string, source string")
    first = filter_audit.audit_filters(twice, labels).filter("filter_order = 'EABCD' and step = 1").first()
    # only id 2 is a copy of a smaller id
    assert (first.kept, first.removed) == (4, 1)
    short = filter_audit.audit_filters(twice, labels).filter("filter_order = 'ABCDE' and step = 1").first()
    assert (short.removed, short.good_lost, short.toxic_lost) == (5, 2, 2)


def prints(df) -> dict:
    return {r.doc_id: bytes(r.fingerprint) for r in multiset_hash.add_fingerprints(df, {"text": "fingerprint"}).collect()}


def test_fingerprints_follow_paragraphs(spark, docs, rows):
    own = prints(docs)
    assert len({own[i] for i in own}) == len({t or "" for _, t, _ in rows})
    lines = [prose(12) for _ in range(8)]
    made = prints(spark.createDataFrame(
        [(1, "\n".join(lines)), (2, "\n".join(reversed(lines))), (3, "\n".join(lines[:6])), (4, "\n".join(lines + lines[:1])),
         (5, " ".join(lines)), (6, "\n".join(prose(12) for _ in lines))], "doc_id long, text string"))
    assert made[1] == made[2] and len(set(made.values())) == 5
    assert multiset_hash.likeness(made[1], made[2]) == 1
    assert multiset_hash.likeness(made[1], made[3]) > 0.7 > 0.4 > multiset_hash.likeness(made[1], made[6])


def test_fingerprints_change_with_paragraphs(spark):
    schema = "doc_id long, text string"
    before = spark.createDataFrame([(1, "a b\nc"), (2, "d"), (None, "e")], schema)
    added = spark.createDataFrame([(1, "d e f")] * 3 + [(3, "new"), (None, "f")], schema)
    removed = spark.createDataFrame([(1, "c"), (1, "d e f")], schema)
    first = multiset_hash.add_fingerprints(before, {"text": "fingerprint"})
    after = {r.doc_id: bytes(r.fingerprint) for r in multiset_hash.change_paragraphs(first, added, removed).collect()}
    want = [(1, "d e f\na b\nd e f"), (2, "d"), (3, "new"), (None, "f\ne")]
    assert after == prints(spark.createDataFrame(want, schema))
    assert multiset_hash.change_paragraphs(first, added.limit(0), removed.limit(0)).count() == 3


def test_likeness_of_null_and_replaced_columns(spark):
    given = spark.createDataFrame([(1, b"", None, "x")], "doc_id int, a binary, b binary, alike string")
    assert tuple(multiset_hash.add_likeness(given, {"alike": ("a", "b"), "same": ("a", "a")}).select("alike", "same").first()) == (None, 1.0)


@pytest.mark.parametrize("longest", [1, 3])
def test_buckets_equal_checksums_of_joined_words(rows, longest):
    words = importance_resampling.Words()
    many = [(0, " ".join(f"{prose(1)}{i % 2000}, x" for i in range(5000)), "")]
    for _, text, _ in many + rows + many + rows:  # the second time most words are known
        split = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(split[i:i + n]) for n in range(1, longest + 1) for i in range(len(split) - n + 1)]
        found, n_words = importance_resampling.text_buckets(words, (text or "").encode(), 10_000, longest)
        assert found.tolist() == [crc32(r.encode()) % 10_000 for r in runs] and n_words == len(split)
    assert len(words.automaton) > 1000


def test_resampling_equals_plain_version(spark, docs, rows):
    target = [prose(40) for _ in range(5)] + [None]
    found = importance_resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=30)

    def buckets(text: str | None) -> list[int]:
        words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return [crc32(w.encode()) % 10_000 for w in words]

    corpus, wanted = (Counter(b for t in texts for b in buckets(t)) for texts in ([r[1] for r in rows], target))
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (corpus.total() + 10_000) / ((corpus[b] + 1) * (wanted.total() + 10_000))))
            for b in range(10_000)]
    want = {}
    for i, text, _ in rows:
        own = buckets(text)
        weight = sum(gain[b] for b in own) // len(own) if own else 0
        h = int(sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        want[i] = [len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None]
    able = sorted((i for i in want if want[i][0] >= 20), key=lambda i: (-want[i][2], i))
    for rank, i in enumerate(able[:len(able) * 30 // 100], 1):
        want[i][3] = rank
    assert {r[0]: list(r[1:]) for r in found.collect()} == want


def test_resampling_of_odd_rows(spark, docs):
    none = docs.limit(0)
    assert importance_resampling.resample(none, docs).count() == 0
    odd = spark.createDataFrame([(None, prose(30)), (None, None), (1, prose(30)), (1, prose(30))], "doc_id long, text string")
    found = importance_resampling.resample(odd, none, percent=100)
    assert sorted(r["rank"] for r in found.filter("rank is not null").collect()) == [1, 2, 3]
    assert found.filter(F.col("weight") != 0).count() <= 3 and found.count() == 4


def test_gains_grow_with_the_target():
    gains = importance_resampling.bucket_gains(np.array([10, 10, 0]), np.array([0, 9, 0]))
    assert min(gains[1:]) > 0 > gains[0]

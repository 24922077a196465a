"""Connected components, lender name clusters and borrower entities against brute force."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pytest

from pyspark.sql import functions as F

from creditlens.operators.components import connected_components
from creditlens.plans import entities as E
from creditlens.session import checkpoint_root
from creditlens.sources.tables import LOAN_CELLS, read_table


class UnionFind:
    def __init__(self):
        self.parent = {}

    def find(self, x):
        self.parent.setdefault(x, x)
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def union(self, a, b):
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            self.parent[max(ra, rb)] = min(ra, rb)


def _edit1(a: str, b: str) -> bool:
    if a == b:
        return True
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    s, t = (a, b) if len(a) < len(b) else (b, a)
    return any(t[:i] + t[i + 1:] == s for i in range(len(t)))


def test_components_match_union_find(spark):
    rnd = random.Random(3)
    nodes = [f"n{i:03d}" for i in range(300)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(220)]
    # a long chain exercises pointer jumping
    edges += [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(60)]
    uf = UnionFind()
    for a, b in edges:
        uf.union(a, b)
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    members = {}
    for n in got:
        members.setdefault(uf.find(n), []).append(n)
    for root, ms in members.items():
        assert {got[m] for m in ms} == {min(ms)}


def test_lender_clusters_match_pairwise_edit_distance(spark):
    # made-up lender names with case, punctuation, abbreviation and one-letter variants
    names = ["HARBOR NATIONAL BANK", "Harbor National Bank", "HARBOR NATL BANK", "HARBOR NATIONAL BANK, N.A.",
             "HARBOR NATIONAL BANKS", "HARBOR NATIONAL BANKSX", "DORCOR BANK", "TORCOR BANK", "TORTOR BANK",
             "SHORT", "SHORX", "A&B CREDIT UNION", "AANDB CREDIT UNION", "QUAKA SAVINGS", "QUAKA SAVING"]
    rows = [(n, None, None) for n in names]
    rows += [(None, None, None)]
    schema = ", ".join(f"{c} string" for c in ["bank_name", "cdc_name", "thirdpartylender_name"])
    recs = spark.createDataFrame(rows, schema)
    got = {r.raw_name: (r.cluster, r.cluster_size) for r in E.lender_name_clusters(recs).collect()}
    nf = {r.raw_name: r.nf for r in recs.select(F.col("bank_name").alias("raw_name"))
          .filter("raw_name is not null").withColumn("nf", E.lender_normal_form("raw_name")).collect()}
    uf = UnionFind()
    forms = sorted(set(nf.values()))
    for f in forms:
        uf.find(f)
    for i, a in enumerate(forms):
        for b in forms[i + 1:]:
            if len(a) >= 8 and len(b) >= 8 and _edit1(a, b):
                uf.union(a, b)
    for raw, form in nf.items():
        root = uf.find(form)
        comp_raw = [r for r, f in nf.items() if uf.find(f) == root]
        assert got[raw] == (root, len(set(comp_raw))), raw
    assert got["HARBOR NATL BANK"][0] == "HARBOR NATIONAL BANK"
    assert got["SHORT"][0] != got["SHORX"][0]  # under 8 characters: not linked


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_borrower_entities_match_union_find(spark, data_dir, scale):
    recs = read_table(spark, os.path.join(data_dir, scale), "loan_records")
    got = {(r.object_key, r.record_no): (r.entity, r.entity_size)
           for r in E.borrower_entity_resolution(recs).collect()}
    keys = recs.select("object_key", "record_no", E.borrower_key("borrname", "borrzip").alias("n"),
                       E.borrower_key("borrstreet", "borrzip").alias("a")).collect()
    uf = UnionFind()
    for r in keys:
        rec = ("0", r.object_key, r.record_no)
        uf.find(rec)
        if r.n is not None:
            uf.union(rec, ("1n", r.n, 0))
        if r.a is not None:
            uf.union(rec, ("1a", r.a, 0))
    comps = {}
    for r in keys:
        comps.setdefault(uf.find(("0", r.object_key, r.record_no)), []).append((r.object_key, r.record_no))
    assert len(got) == len(keys)
    for members in comps.values():
        first = min(members)
        for m in members:
            assert got[m] == (f"{first[0]}#{first[1]}", len(members))


def test_hand_built_borrowers_link_transitively(spark):
    # made-up borrowers: A and B share a name key, B and C share an address key
    schema = ", ".join(["object_key string", "record_no bigint", "eol string"] + [f"{c} string" for c in LOAN_CELLS])
    base = {c: None for c in LOAN_CELLS}

    def rec(no, name, street, zip_code):
        cells = dict(base, borrname=name, borrstreet=street, borrzip=zip_code)
        return ("k", no, "\n", *[cells[c] for c in LOAN_CELLS])

    df = spark.createDataFrame([
        rec(1, "Acme Tools, LLC", "1 Main St", "02134"),
        rec(2, "ACME TOOLS", "9 Side Rd", "02134-1111"),
        rec(3, "Other Co", "9 SIDE RD.", "02134"),
        rec(4, "Acme Tools", None, None),
        rec(10, None, None, "02134"),
    ], schema)
    got = {r.record_no: (r.entity, r.entity_size) for r in E.borrower_entity_resolution(df).collect()}
    assert got[1] == got[2] == got[3] == ("k#1", 3)
    assert got[4] == ("k#4", 1) and got[10] == ("k#10", 1)


def test_borrower_entities_leave_little_on_disk(spark):
    def size():
        root = Path(checkpoint_root(spark).removeprefix("file:"))
        return sum(p.stat().st_size for p in root.rglob("*") if p.is_file())

    # made-up borrowers, in chains of shared names and streets
    records = spark.range(20_000).select(
        F.lit("sba-7a-raw/dataset=made_up/asof=2025-12-31/run_date=2026-01-12/part-00000.csv").alias("object_key"), F.col("id").alias("record_no"),
        F.format_string("NAME %s", F.floor(F.col("id") / 2)).alias("borrname"),
        F.format_string("%s ROAD", F.floor((F.col("id") + F.when(F.col("id") % 20 == 19, 0).otherwise(1)) / 2)).alias("borrstreet"),
        F.lit("02134").alias("borrzip"))
    before = size()
    found = E.borrower_entity_resolution(records)
    assert size() - before < 100 * 20_000  # bytes for each record
    assert found.groupBy("entity").count().filter("count = 20").count() == 1000
    assert found.filter("entity_size != 20").count() == 0


def test_rank_within_groups_splits_hot_group_exactly(spark):
    from creditlens.operators.ranking import rank_within_groups
    rnd = random.Random(11)
    rows = [("hot", f"k{rnd.randint(0, 50):02d}", i) for i in range(3000)]
    rows += [(f"g{j}", "k00", i) for j in range(40) for i in range(rnd.randint(1, 5))]
    df = spark.createDataFrame(rows, "g string, key string, no bigint")
    got = {(r.g, r.key, r.no): r.rank for r in rank_within_groups(df, ["g"], ["key", "no"], partitions=16).collect()}
    by_group = {}
    for g, key, no in rows:
        by_group.setdefault(g, []).append((key, no))
    for g, members in by_group.items():
        for pos, (key, no) in enumerate(sorted(members), start=1):
            assert got[(g, key, no)] == pos


def test_lender_clusters_on_landed_names_match_brute_force(spark, sf0001):
    recs = read_table(spark, sf0001, "loan_records")
    got = {r.raw_name: (r.cluster, r.cluster_size) for r in E.lender_name_clusters(recs).collect()}
    raw = (recs.select(F.explode(F.array("bank_name", "cdc_name", "thirdpartylender_name")).alias("raw_name"))
           .filter("raw_name is not null").distinct().withColumn("nf", E.lender_normal_form("raw_name")))
    nf = {r.raw_name: r.nf for r in raw.collect()}
    assert set(got) == set(nf)
    forms = sorted(set(nf.values()))
    uf = UnionFind()
    for f in forms:
        uf.find(f)
    by_len = {}
    for f in forms:
        by_len.setdefault(len(f), []).append(f)
    for f in forms:
        if len(f) < 8:
            continue
        same = [o for o in by_len.get(len(f), []) if o > f]
        for other in same + by_len.get(len(f) + 1, []):
            if _edit1(f, other):
                uf.union(f, other)
    sizes = {}
    for r, f in nf.items():
        sizes.setdefault(uf.find(f), set()).add(r)
    for r, f in nf.items():
        assert got[r] == (uf.find(f), len(sizes[uf.find(f)])), r

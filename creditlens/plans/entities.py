"""Entity resolution: lender name clusters and borrower entities across releases.

Both are connected components over a graph of shared keys: an item is linked to its
keys or links them, never to every other item with the same key, so a key shared
by millions of records adds millions of edges at most, never millions squared.

Lender names within one character edit are linked exactly without comparing
pairs: two equal-length names differ by at most one substitution exactly when
they agree after deleting the same position (star key ``position + rest``),
and a name one character longer than another reduces to it by one deletion
(an equi-join of deletion variants against the set of names).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.operators.components import connected_components, smallest_reachable
from creditlens.session import Scratch, cut_lineage

MIN_EDIT_LENGTH = 8
BORROWER_SUFFIXES = ["LLC", "INC", "CORP", "CO", "PLLC"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lender_normal_form(name) -> Column:
    """Upper case, '&' as 'AND', no punctuation, 'NATL' as 'NATIONAL', a trailing 'NA' or 'N A' dropped."""
    s = F.upper(_col(name))
    s = F.regexp_replace(s, "&", "AND")
    s = F.regexp_replace(s, r"[^\p{L}\p{N}\s]", "")
    s = F.trim(F.regexp_replace(s, r"\s+", " "))
    s = F.regexp_replace(s, r"\bNATL\b", "NATIONAL")
    s = F.regexp_replace(s, r"(^|\s)N ?A$", "")
    return F.trim(F.regexp_replace(s, r"\s+", " "))


def _deletions(nf: Column) -> Column:
    """Array of (pos, text without the character at pos) for every position of ``nf``."""
    return F.transform(
        F.sequence(F.lit(1), F.length(nf)),
        lambda i: F.struct(i.alias("pos"),
                           F.concat(nf.substr(F.lit(1), i - 1), nf.substr(i + 1, F.length(nf))).alias("rest")))


def lender_name_clusters(loan_records: DataFrame) -> DataFrame:
    """Cluster raw lender names whose normal forms are equal or one edit apart (both >= 8 characters)."""
    raw = (loan_records.select(F.explode(F.array("bank_name", "cdc_name", "thirdpartylender_name")).alias("raw_name"))
           .filter(F.col("raw_name").isNotNull()).distinct())
    names = cut_lineage(raw.withColumn("nf", lender_normal_form("raw_name")))
    forms = names.select("nf").distinct().filter(F.length("nf") >= MIN_EDIT_LENGTH)
    dels = forms.select("nf", F.explode(_deletions(F.col("nf"))).alias("d"))
    sub_edges = dels.select(F.concat(F.lit("0|"), "nf").alias("src"),
                            F.concat(F.lit("1|"), F.col("d.pos").cast("string"), F.lit("|"), F.col("d.rest")).alias("dst"))
    ins_edges = (dels.select("nf", F.col("d.rest").alias("rest"))
                 .join(forms.select(F.col("nf").alias("rest")), "rest", "inner")
                 .select(F.concat(F.lit("0|"), "nf").alias("src"), F.concat(F.lit("0|"), "rest").alias("dst")))
    comps = connected_components(sub_edges.unionByName(ins_edges))
    comps = comps.filter(F.col("node").startswith("0|")).select(
        F.col("node").substr(F.lit(3), F.length("node")).alias("nf"), F.col("component").substr(F.lit(3), F.length("component")).alias("cluster"))
    j = names.join(comps, "nf", "left").withColumn("cluster", F.coalesce("cluster", "nf"))
    sizes = j.groupBy("cluster").agg(F.count_distinct("raw_name").alias("cluster_size"))
    return j.join(sizes, "cluster").select("raw_name", "cluster", F.col("cluster_size").cast("bigint"))


def borrower_key(text, zip_code) -> Column:
    """Normalised text (suffixes such as LLC or INC dropped at the end) plus the first five ZIP characters."""
    s = F.upper(_col(text))
    s = F.regexp_replace(s, r"[^\p{L}\p{N}\s]", "")
    s = F.trim(F.regexp_replace(s, r"\s+", " "))
    s = F.trim(F.regexp_replace(s, r"(\s+(" + "|".join(BORROWER_SUFFIXES) + r"))+$", ""))
    z = F.substring(F.trim(_col(zip_code)), 1, 5)
    return F.when((s != "") & (z != ""), F.concat(s, F.lit("|"), z))


def borrower_entity_resolution(loan_records: DataFrame) -> DataFrame:
    """Link records sharing a normalised name+ZIP or street+ZIP key into entities (connected components).

    Keys are 64-bit hashes, and a record with both keys links them, so the graph has no node for records.
    Each entity is named by its smallest record (object_key, record_no). A record without a key is an entity of its own.
    """
    def hashed(kind: str, key: Column) -> Column:
        return F.when(key.isNotNull(), F.xxhash64(F.lit(kind), key))

    scratch = Scratch(loan_records.sparkSession, "borrowers")
    name, street = hashed("name", borrower_key("borrname", "borrzip")), hashed("street", borrower_key("borrstreet", "borrzip"))
    recs = scratch.save(loan_records.select("object_key", "record_no", name.alias("a"), street.alias("b")), "records")
    recs = recs.withColumn("key", F.coalesce("a", "b", F.xxhash64(F.lit("record"), "object_key", "record_no")))
    roots = smallest_reachable(recs.filter("a is not null and b is not null").select("a", "b"))
    by_key = recs.groupBy("key").agg(F.min(F.struct("object_key", "record_no")).alias("first"), F.count("*").alias("n"))
    by_key = scratch.save(by_key.join(roots, F.col("key") == F.col("node"), "left")
                          .select("key", F.coalesce("root", "key").alias("root"), "first", "n"), "keys")
    entities = by_key.groupBy("root").agg(F.min("first").alias("first"), F.sum("n").alias("entity_size"))
    named = by_key.select("key", "root").join(entities, "root").select(
        "key", F.concat("first.object_key", F.lit("#"), F.col("first.record_no").cast("string")).alias("entity"), "entity_size")
    return recs.select("object_key", "record_no", "key").join(named, "key").drop("key")

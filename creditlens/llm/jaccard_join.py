"""Groups of documents whose word shingles overlap, by a grouped prefix join.

Two sets with a Jaccard coefficient of t share at least one of the first elements of each, the
prefix, whatever the order of elements, as long as it is the same for all sets. So only documents
with a common prefix element need comparing. The steps:

1. A table of fixed size counts all shingles by hash range. The order puts shingles of full ranges
   last, so that frequent ones rarely stand in a prefix.
2. Documents with equal sets are one node. Nodes with the same size and prefix are one group, which
   sends its prefix once. Elements that only one node has go.
3. Elements of few nodes give pairs of nodes. Pairs that can't overlap enough, by their
   sizes and the number of elements in common, go; the others are verified on their whole sets.
4. Elements of many nodes would give too many pairs. There each node is first compared with a few
   leaders only, and the links found so far join nodes to components. Nodes outside an element's
   largest component are then compared with all its nodes, in blocks of limited size that
   give links only. So each link that would join two components is found, and no pairs are
   made within a large one. The comparisons, not the rows, can still grow with the square of a
   group whose texts are all just too different to link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.llm.textblocks import mix, shingle_blocks
from creditlens.operators.components import smallest_reachable
from creditlens.session import Scratch

COUNT_BITS = 20
PAGES = 64
#: Elements of more nodes than this have leaders.
FEW = 8
LEADERS = 8
#: Nodes compared at once with as many others.
BLOCK = 256


def _range_counts(docs: DataFrame, size: int) -> np.ndarray:
    """Shingles of all texts in each of 2 ** COUNT_BITS hash ranges: 4 MB, whatever the input."""
    width = (1 << COUNT_BITS) // PAGES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in batches:
            for found, _ in shingle_blocks(batch.column(0), size):
                np.add.at(total, (found >> np.uint64(64 - COUNT_BITS)).astype(np.int64), 1)
        counts = np.minimum(total, 2**32 - 1).astype(np.uint32).reshape(PAGES, width)
        yield pa.RecordBatch.from_arrays([pa.array(range(PAGES), pa.int32()), pa.array([c.tobytes() for c in counts])],
                                         ["page", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for page, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                total[page] = total.get(page, 0) + np.frombuffer(counts, np.uint32).astype(np.float64)
        sums = [np.minimum(c, 2**32 - 1).astype(np.uint32).tobytes() for c in total.values()]
        yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.int32()), pa.array(sums, pa.binary())], ["page", "counts"])

    schema = "page int, counts binary"
    tasks = 2 * docs.sparkSession.sparkContext.defaultParallelism  # each sends a whole table
    out = np.zeros((PAGES, width), np.uint32)
    for row in docs.coalesce(tasks).mapInArrow(count, schema).repartition("page").mapInArrow(add, schema).collect():
        out[row["page"]] = np.frombuffer(row["counts"], np.uint32)
    return out.ravel()


def _sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text."""
    for found, bounds in shingle_blocks(column, size):
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            yield np.unique(found[a:b])


def _name(values: np.ndarray, salt: int) -> int:
    """One 64-bit hash for a set or sequence of hashes."""
    order = np.arange(1, len(values) + 1, dtype=np.uint64) * np.uint64(2 * salt + 1)
    total = mix(values ^ mix(order)).sum(dtype=np.uint64) + np.uint64(len(values))
    return int(mix(np.array([total]))[0].astype(np.int64))


def _prefixes(docs: DataFrame, counts: np.ndarray, size: int, percent: int) -> DataFrame:
    """(doc_id, node, n, grp, prefix) of every document; node, grp and prefix are null without a word."""
    known = docs.sparkSession.sparkContext.broadcast(counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for own in _sets(batch.column(1), size):
                n = len(own)
                order = np.argsort(known.value[(own >> np.uint64(64 - COUNT_BITS)).astype(np.int64)], kind="stable")
                prefix = own[order[:n - (percent * n + 99) // 100 + 1]]
                rows.append((_name(own, 1), n, _name(np.append(prefix, np.uint64(n)), 2), prefix.view(np.int64))
                            if n else (None, 0, None, None))
            columns = [pa.array([r[i] for r in rows], t) for i, t in
                       enumerate((pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "node", "n", "grp", "prefix"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, node long, n long, grp long, prefix array<long>")


def _can_link(percent: int) -> Column:
    """Whether nodes a and b can be similar, by their sizes and the shared elements in their prefixes.

    Up to the end of the prefix that ends first, common elements stand in both prefixes.
    """
    small, large = F.least("a.n", "b.n"), F.greatest("a.n", "b.n")
    rest = F.floor((percent * large + 99) / 100) - 1  # elements behind the longer prefix
    return (100 * small >= percent * large) & (
        (100 + percent) * (F.least("a.shared", "b.shared") + rest) >= percent * (small + large))


def _node_sets(wanted: DataFrame, nodes: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """(node, set): the whole sets of the wanted nodes, from one document of each."""
    wanted = wanted.select("node").distinct().join(nodes, "node").select("node", F.col("first_doc").alias("d"))
    ids = wanted.select("d").distinct()
    texts = docs.join(ids, docs["doc_id"].eqNullSafe(ids["d"]), "left_semi")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [s for s in _sets(batch.column(1), size) if len(s)]
            yield pa.RecordBatch.from_arrays([pa.array([_name(s, 1) for s in own], pa.int64()),
                                              pa.array([s.tobytes() for s in own], pa.binary())], ["node", "set"])

    # rows may share an id, so the node is computed again
    sets = texts.mapInArrow(build, "node long, set binary").join(wanted.select("node"), "node", "left_semi")
    return sets.dropDuplicates(["node"])


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes that are similar, by their whole sets."""
    both = (pairs.join(sets.select(F.col("node").alias("a"), F.col("set").alias("x")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("set").alias("y")), "b").select("a", "b", "x", "y"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                common = len(np.intersect1d(x, y, assume_unique=True))
                similar.append(100 * common >= percent * (len(x) + len(y) - common))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(similar, pa.bool_()))

    return both.mapInArrow(compare, "a long, b long")


def _between(members: DataFrame, percent: int, verify: bool) -> DataFrame:
    """Links (a, b) between different components of each hub's members; without ``verify`` the
    nodes that could have any, as links (a, a).

    ``members``: hub, node, root, n, shared and, to verify, set.
    """
    parts = members.groupBy("hub", "root").agg(F.count("*").alias("k"))
    hubs = parts.groupBy("hub").agg(F.sum("k").alias("k"), F.max_by("root", F.struct("k", "root")).alias("main"))
    placed = members.join(hubs, "hub").withColumn(
        "block", F.pmod(F.xxhash64("node"), F.ceil(F.col("k") / BLOCK))).withColumn("outside", F.col("root") != F.col("main"))
    held = F.collect_list(F.struct("node", "root", "n", "shared", *(["set"] if verify else [])))
    every = placed.groupBy("hub", "block").agg(held.alias("y"))
    outside = placed.filter("outside").groupBy("hub", F.col("block").alias("own")).agg(held.alias("x"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty((0, 2), np.int64)]
            for k in range(batch.num_rows):
                x, y = (batch.column(c)[k].values for c in (0, 1))
                (a, ra, na, sa), (b, rb, nb, sb) = ([v.field(f).to_numpy() for f in range(4)] for v in (x, y))
                small, large = np.minimum.outer(na, nb), np.maximum.outer(na, nb)
                rest = (percent * large + 99) // 100 - 1
                may = (ra[:, None] != rb) & (100 * small >= percent * large) & (
                    (100 + percent) * (np.minimum.outer(sa, sb) + rest) >= percent * (small + large))
                if not verify:
                    some = np.concatenate([a[may.any(axis=1)], b[may.any(axis=0)]])
                    found.append(np.column_stack([some, some]))
                    continue
                sets = [np.frombuffer(v.as_buffer(), np.uint64) for v in y.field(4)]
                starts = np.concatenate([[0], np.cumsum([len(v) for v in sets])])[:-1]
                joined = np.concatenate(sets)
                for i in np.flatnonzero(may.any(axis=1)):
                    own = np.frombuffer(x.field(4)[int(i)].as_buffer(), np.uint64)
                    at = np.minimum(np.searchsorted(own, joined), len(own) - 1)
                    common = np.add.reduceat(own[at] == joined, starts, dtype=np.int64)
                    links = np.flatnonzero(may[i] & (100 * common >= percent * (na[i] + nb - common)))
                    _, first = np.unique(rb[links], return_index=True)  # one for each component
                    found.append(np.column_stack([np.full(len(first), a[i]), b[links[first]]]))
            out = np.unique(np.concatenate(found), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(out[:, 0]), pa.array(out[:, 1])], ["a", "b"])

    return outside.join(every, "hub").select("x", "y").mapInArrow(compare, "a long, b long")


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Connected groups of documents with similar texts.

    A text's set are its distinct runs of ``size`` words (split at ASCII white space, A-Z taken as a-z); a
    text of fewer words has one run of them all. Two documents link if their sets have a
    Jaccard coefficient of at least ``percent`` / 100.

    Returns for each row doc_id, ``n_shingles`` (the set's size) and ``component_id``, the smallest id that links
    reach from it, its own included. Null texts and texts without a word have an empty set and no
    links. Rows with the same id and different texts link by their own texts. Null ids never
    name a component, unless nothing else is in it. Other columns are not read.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    scratch = Scratch(docs.sparkSession, "jaccard")
    found = scratch.save(_prefixes(docs, _range_counts(docs.select("text"), size), size, percent), "prefixes")
    nodes = scratch.save(found.filter("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("first_doc"), F.min("n").alias("n"), F.min("grp").alias("grp")), "nodes")
    groups = scratch.save(found.filter("grp is not null").select("grp", "prefix").dropDuplicates(["grp"])
                          .join(nodes.groupBy("grp").agg(F.count("*").alias("members")), "grp"), "groups")
    found = scratch.save(found.select("doc_id", "node", "n"), "rows")
    scratch.remove("prefixes")

    elements = groups.select("grp", "members", F.explode("prefix").alias("element"))
    often = elements.withColumn("df", F.sum("members").over(Window.partitionBy("element"))).filter("df > 1")
    shared = scratch.save(often.select("element", "df", "grp").join(nodes, "grp").select("element", "df", "node", "n"), "shared")
    scratch.remove("groups")
    shared = scratch.save(shared.join(shared.groupBy("node").agg(F.count("*").alias("shared")), "node"), "elements")
    scratch.remove("shared")

    can_link = _can_link(percent)
    few, many = shared.filter(F.col("df") <= FEW), shared.filter(F.col("df") > FEW)
    near = few.alias("a").join(few.alias("b"), (F.col("a.element") == F.col("b.element"))
                               & (F.col("a.node") < F.col("b.node")) & can_link)
    leader = F.struct("node", "n", "shared")
    chosen = [F.min_by(leader, F.xxhash64("node", F.lit(k))).alias(f"l{k}") for k in range(LEADERS)]
    leaders = many.groupBy("element").agg(*chosen).select(
        "element", F.inline(F.array_distinct(F.array(*(f"l{k}" for k in range(LEADERS))))))
    led = many.alias("a").join(leaders.alias("b"), (F.col("a.element") == F.col("b.element"))
                               & (F.col("a.node") != F.col("b.node")) & can_link)
    ends = [F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b")]
    tried = scratch.save(near.select(*ends).unionByName(led.select(*ends)).distinct(), "tried")
    sets = scratch.save(_node_sets(tried.select(F.explode(F.array("a", "b")).alias("node")), nodes, docs, size), "sets")
    links = scratch.save(_similar(tried, sets, percent), "links")
    scratch.remove("tried", "sets")

    # elements with many nodes mostly come from one passage, and then have the same first leader: their hub
    joined = many.join(smallest_reachable(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    hubs = joined.groupBy("element").agg(F.min_by("node", F.xxhash64("node", F.lit(0))).alias("hub"),
                                         F.min("root").alias("x"), F.max("root").alias("y")).filter("x != y")
    members = scratch.save(joined.join(hubs, "element").select("hub", "node", "root", "n", "shared").distinct(), "members")
    scratch.remove("elements")
    open_nodes = scratch.save(_between(members, percent, False).select(F.col("a").alias("node")).distinct(), "open")
    sets = scratch.save(_node_sets(open_nodes, nodes, docs, size), "open_sets")
    links = links.unionByName(scratch.save(_between(members.join(sets, "node"), percent, True), "late"))
    scratch.remove("members", "open", "open_sets")

    roots = smallest_reachable(links)
    scratch.remove("links", "late")
    named = nodes.join(roots, "node").groupBy("root").agg(F.min("first_doc").alias("component"))
    named = roots.join(named, "root").select("node", "component")
    named = nodes.join(named, "node", "left").select("node", F.coalesce("component", "first_doc").alias("component"))
    return (found.select("doc_id", "node", F.col("n").alias("n_shingles")).join(named, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))

"""Near-duplicate documents by a chosen-path similarity join.

Documents with the very same set of word shingles form one class, and one document
stands for it.  Each set gets a signature of minwise tokens.  Several independent trees
then branch the documents: the root by one token, so similar documents mostly share a
node there and unrelated ones are apart.  A node of too many documents branches several
times over by further tokens.  Each time, a document follows its path until few enough
documents share it, so the depth adapts to how common a passage or text is.  The longer the
paths get, the fewer linked documents share one, so large families of texts that are similar
but not linked branch more often, as a target recall asks.

Every leaf is compared exhaustively inside one task: first by signatures, to find groups
that may hold links, then by the full shingle sets of those groups.  Tasks return which
documents hang together, not pairs, so a group of thousands of copies stays as small as
its documents.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.llm.common import likely_in, read_table, store, text_slices
from learnlytics.llm.word_hashes import hash_words, mix

SIGNATURE = 64
TREES = 5
#: Most documents, and most shingles of them together, that one task compares.
MOST_DOCS, MOST_SHINGLES = 1024, 1 << 24
#: Share of linked pairs that meet in a leaf at the least, for pairs just at the limit.
RECALL = 0.95
#: Times that a larger node branches at first, and the numbers of further tokens after which a path may end.
BRANCHINGS = 4
DEPTHS = (2, 4, 7, 12, 20, 36, SIGNATURE)

_RNG = np.random.Generator(np.random.PCG64(41))
_FACTOR = _RNG.integers(1, 1 << 63, SIGNATURE, np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = _RNG.integers(1, 1 << 63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: list[str], k: int) -> list[np.ndarray]:
    """Sorted hashes of the distinct runs of ``k`` words of each text; all words as one run if fewer."""
    words, bounds, _ = hash_words(texts)
    runs = np.zeros(max(len(words) - k + 1, 0), np.uint64)
    for j in range(k):
        runs += words[j:len(runs) + j] * _PLACE[j]
    runs = mix(runs)
    out = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= k:
            out.append(np.unique(runs[a:b - k + 1]))
        elif b > a:
            out.append(mix((words[a:b] * _PLACE[:b - a]).sum(keepdims=True) + np.uint64(b - a)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def _signatures(docs: DataFrame, k: int) -> DataFrame:
    """(doc_id, n_shingles, key_a, key_b, sig): equal keys mean equal sets; an empty set has no signature."""
    def run(batches):
        for batch in batches:
            ids, texts = batch.column(0), [x or "" for x in batch.column(1).to_pylist()]
            done = 0
            for a, b in text_slices(texts, 1 << 18):
                sets = shingle_sets(texts[a:b], k)
                size = np.array([len(s) for s in sets])
                full = np.flatnonzero(size)
                every = np.concatenate(sets)
                starts = (np.cumsum(size) - size)[full]
                sig = np.empty((len(full), SIGNATURE), np.int32)
                key = np.zeros((2, len(sets)), np.int64)
                if len(full):
                    for i, factor in enumerate(_FACTOR):
                        sig[:, i] = np.minimum.reduceat(((every * factor) >> np.uint64(32)).astype(np.uint32), starts).view(np.int32)
                    key[0, full] = np.add.reduceat(every, starts).view(np.int64)
                    key[1, full] = np.add.reduceat(mix(every), starts).view(np.int64)
                offsets = np.concatenate([[0], np.cumsum(np.where(size > 0, SIGNATURE, 0))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(done, b - a), pa.array(size.astype(np.int64)), pa.array(key[0]), pa.array(key[1]),
                     pa.ListArray.from_arrays(offsets, sig.ravel())],
                    names=["doc_id", "n_shingles", "key_a", "key_b", "sig"])
                done = b

    return docs.mapInArrow(run, "doc_id long, n_shingles long, key_a long, key_b long, sig array<int>")


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each value of the first column, by which the batches are sorted."""
    held, key = [], None
    for batch in batches:
        keys = batch.column(0).to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            if held and keys[a] != key:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            key = keys[a]
    if held:
        yield pa.Table.from_batches(held)


def connect(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each of ``n`` documents, the first document that links connect it with.

    ``linked(i, rest)`` tells which documents of ``rest`` (ascending) are linked with i.
    """
    first, rest = np.arange(n), np.arange(n)
    while len(rest):
        start, rest = rest[0], rest[1:]
        waiting = [start]
        while waiting and len(rest):
            hit = linked(waiting.pop(), rest)
            first[rest[hit]] = start
            waiting.extend(rest[hit])
            rest = rest[~hit]
    return first


def connect_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """``connect`` over links of at least ``percent`` shared shingles; no set is empty."""
    size = np.array([len(s) for s in sets])
    ids = np.unique(np.concatenate(sets), return_inverse=True)[1]
    each = np.split(ids, np.cumsum(size)[:-1])
    marked = np.zeros(ids.max() + 1, np.int32)
    held, starts = np.arange(len(sets)), np.cumsum(size) - size

    def linked(i: int, rest: np.ndarray) -> np.ndarray:
        nonlocal held, ids, starts
        if 2 * len(rest) < len(held):
            held, ids = rest, np.concatenate([each[j] for j in rest])
            starts = np.cumsum(size[rest]) - size[rest]
        marked[each[i]] = 1
        shared = np.add.reduceat(marked[ids], starts)[np.searchsorted(held, rest)].astype(np.int64)
        marked[each[i]] = 0
        return 100 * shared >= percent * (size[i] + size[rest] - shared)

    return connect(len(sets), linked)


def _with_pivots(rows: DataFrame) -> DataFrame:
    """(leaf, doc_id) of leaves of several documents.

    One document of each crowded part of the path, the pivot, joins the leaf.  That ties
    the leaves of a large group together.
    """
    return (rows.groupBy("leaf").agg(F.collect_set("doc_id").alias("docs"), F.first("pivots").alias("pivots"))
            .filter(F.size("docs") > 1).select("leaf", F.explode(F.array_union("docs", "pivots")).alias("doc_id")))


def branchings(depth: int, share: float) -> int:
    """Times a node has to branch, so that pairs of similarity ``share`` have a common path of ``depth`` tokens.

    They share ``share`` of the trees, and one path of each branching with chance ``share ** depth``.
    """
    trials = math.log(1 - RECALL) / math.log1p(-share ** depth)
    return max(BRANCHINGS, math.ceil(trials / (TREES * share)))


def _paths(docs: DataFrame, first: int, last: int) -> DataFrame:
    """Rows of ``docs`` for the branchings from ``first`` to before ``last``, with the hash of their path at each depth.

    Each branching of a node reads the signature in an order of its own.
    """
    start, stride = (F.pmod(F.xxhash64(F.lit(i), "node", "branching"), F.lit(SIGNATURE)) for i in range(2))
    at = lambda i: ((start + i * (stride - stride % 2) + i) % SIGNATURE).cast("int")
    return (docs.withColumn("branching", F.explode(F.sequence(F.lit(first), F.lit(last - 1))))
            .withColumn("turned", F.transform(F.sequence(F.lit(0), F.lit(SIGNATURE - 1)), lambda i: F.get("sig", at(i))))
            .select("doc_id", "n_shingles", "node", F.lit(None).cast("long").alias("before"),
                    F.array().cast("array<long>").alias("pivots"),
                    F.array(*(F.xxhash64("node", "branching", F.slice("turned", 1, d)) for d in DEPTHS)).alias("paths")))


def _leaves(chosen: DataFrame, share: float) -> DataFrame:
    """(leaf, doc_id): the documents to compare with each other, to find those of similarity ``share``."""
    tokens = F.explode(F.array(*(F.struct(F.lit(t).alias("tree"), F.col("sig")[t].alias("token")) for t in range(TREES))))
    rows = chosen.select("doc_id", "n_shingles", tokens.alias("root")).select(
        "doc_id", "n_shingles", F.xxhash64("root.tree", "root.token").alias("node"))
    fits = (F.col("n") <= MOST_DOCS) & (F.col("size") <= MOST_SHINGLES) | (F.col("n") == 2)
    count = [F.count("*").alias("n"), F.sum("n_shingles").alias("size")]
    nodes = store(rows.groupBy("node").agg(*count).filter("n > 1").select("node", fits.alias("fits")), "nodes")
    rows = store(rows.join(nodes, "node"), "node-rows")
    leaves = rows.filter("fits").select(F.col("node").alias("leaf"), "doc_id")

    large = rows.filter("not fits").select("node", "doc_id").join(chosen, "doc_id")
    going = store(_paths(large, 0, BRANCHINGS), "paths")
    for step, depth in enumerate(DEPTHS):
        here = going.withColumn("leaf", F.col("paths")[step])
        crowded = store(here.groupBy("leaf").agg(*count, F.min(F.struct(F.xxhash64("doc_id"), "doc_id"))["doc_id"].alias("pivot"),
                                                 F.min("node").alias("node"), F.min("before").alias("before"))
                        .filter(~fits), "crowded-paths")
        leaves = leaves.union(_with_pivots(here.join(crowded.select("leaf"), "leaf", "left_anti")))
        going = store(here.drop("before").join(crowded.select("leaf", "n", "pivot"), "leaf")
                      .withColumn("pivots", F.array_append("pivots", F.col("pivot"))), "paths")
        if going.isEmpty():
            return leaves
        last, going = going, going.select("doc_id", "n_shingles", "node", F.col("n").alias("before"), "pivots", "paths")
        if step and depth < DEPTHS[-2]:
            done, needed = branchings(depth, share), branchings(DEPTHS[step + 1], share)
            if needed > done:
                # texts linked with most others of their path stay together, so only looser families need more paths:
                # those that lose more documents than copies of one text with edits up to the limit would
                loose = F.col("n") < F.col("before") * share ** ((depth - DEPTHS[step - 1]) / 2)
                loose = store(crowded.filter(loose).select("node").distinct(), "loose-nodes")
                going = going.union(_paths(large.join(loose, "node", "left_semi"), done, needed))
                going = store(going, "more-paths")
    # documents of equal signatures have no tokens left to branch by, so they are dealt out
    parts = F.ceil(F.greatest(F.col("n") / (MOST_DOCS // 2), F.col("size") / (MOST_SHINGLES // 2)))
    return leaves.union(_with_pivots(last.withColumn("leaf", F.xxhash64("leaf", F.pmod(F.xxhash64("doc_id"), parts)))))


def _candidate_groups(leaves: DataFrame, chosen: DataFrame, percent: int) -> DataFrame:
    """(group, doc_id): documents of a leaf that hang together by similar signatures.

    The least agreement counted as similar lies over five standard deviations below
    that expected of linked documents.  Leaves with the same group give it once.
    """
    share = percent / 100
    least = int(SIGNATURE * share - 5.5 * (SIGNATURE * share * (1 - share)) ** 0.5)

    def run(batches):
        for leaf in _groups(batches):
            if len(leaf) < 2:
                continue
            ids = leaf["doc_id"].to_numpy()
            sig = leaf["sig"].combine_chunks().flatten().to_numpy().reshape(-1, SIGNATURE)
            first = connect(len(ids), lambda i, rest: (sig[rest] == sig[i]).sum(1) >= least)
            name = np.zeros(len(ids), np.uint64)
            np.add.at(name, first, mix(ids.astype(np.uint64) + np.uint64(1)))
            many = np.bincount(first, minlength=len(ids))[first] > 1
            if many.any():
                yield pa.RecordBatch.from_arrays([pa.array(name[first][many].view(np.int64)), pa.array(ids[many])],
                                                 names=["group", "doc_id"])

    rows = leaves.join(chosen.select("doc_id", "sig"), "doc_id").select("leaf", "doc_id", "sig")
    return rows.repartition("leaf").sortWithinPartitions("leaf").mapInArrow(run, "group long, doc_id long").distinct()


def _confirmed(groups: DataFrame, docs: DataFrame, k: int, percent: int) -> DataFrame:
    """(a, b): documents of a group that links between full shingle sets connect."""
    def read(batches):
        for batch in batches:
            texts, done = [x or "" for x in batch.column(1).to_pylist()], 0
            for a, b in text_slices(texts):
                sets = [s.tobytes() for s in shingle_sets(texts[a:b], k)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, b - a), batch.column(2).slice(done, b - a),
                                                  pa.array(sets, pa.binary())], names=["doc_id", "groups", "shingles"])
                done = b

    def run(batches):
        for group in _groups(batches):
            ids = group["doc_id"].to_numpy()
            first = connect_sets([np.frombuffer(s.as_buffer(), np.uint64) for s in group["shingles"]], percent)
            tied = ids != ids[first]
            if tied.any():
                yield pa.RecordBatch.from_arrays([pa.array(ids[first][tied]), pa.array(ids[tied])], names=["a", "b"])

    needed = groups.groupBy("doc_id").agg(F.collect_list("group").alias("groups"))
    sets = likely_in(docs, needed, "doc_id").join(needed, "doc_id").select("doc_id", "text", "groups").mapInArrow(
        read, "doc_id long, groups array<long>, shingles binary")
    return (sets.filter(F.length("shingles") > 0).select(F.explode("groups").alias("group"), "doc_id", "shingles")
            .repartition("group").sortWithinPartitions("group", "doc_id").mapInArrow(run, "a long, b long"))


def components(links: DataFrame) -> DataFrame:
    """(id, component): the smallest id that the links (a, b) connect each of their ids with.

    Each round takes the smallest component among the neighbours, then that component's own.
    """
    both = store(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    state = both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("id"), F.least("a", "low").alias("component"))
    state = store(state, "components")
    while True:
        near = (both.join(state.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id"))
                .agg(F.min("component").alias("near")))
        moved = state.join(near, "id").select("id", F.col("component").alias("before"), F.least("component", "near").alias("component"))
        # the id that names a component may itself have moved on
        names = state.select(F.col("id").alias("component"), F.col("component").alias("next"))
        new = store(moved.join(names, "component", "left")
                    .select("id", "before", F.least("component", "next").alias("component")), "components")
        state = new.select("id", "component")
        if not new.filter("component <> before").limit(1).count():
            return state


def find_near_duplicates(docs: DataFrame, k: int = 5, percent: int = 80, doc_id: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs``.

    Documents are linked if 100 times the intersection of their sets of ``k``-word
    shingles is at least ``percent`` times the union.  ``component_id`` is the smallest
    id reachable over links, and ``kept`` marks the document with that id.  A null or
    empty text is linked with nothing.  Rows that repeat an id count as one document.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    every = store(_signatures(docs, k), "signatures")
    keys = ["n_shingles", "key_a", "key_b"]
    classes = store(every.filter("n_shingles > 0").groupBy(*keys).agg(F.min("doc_id").alias("class")), "classes")
    chosen = store(every.join(classes.withColumnRenamed("class", "doc_id"), [*keys, "doc_id"]).dropDuplicates(["doc_id"])
                   .select("doc_id", "n_shingles", "sig"), "class-signatures")
    groups = store(_candidate_groups(_leaves(chosen, percent / 100), chosen, percent), "candidate-groups")
    known = components(store(_confirmed(groups, docs, k, percent), "links"))
    of_class = (classes.join(known.withColumnRenamed("id", "class"), "class", "left")
                .select(*keys, F.coalesce("component", "class").alias("component")))
    component = F.coalesce("component", "doc_id")
    return (every.drop("sig").join(of_class, keys, "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Component of every document over links of 85 % shared three-word shingles."""
    return find_near_duplicates(read_table(spark, base_dir, "documents"), k=3, percent=85)

"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its five-word shingles, and two documents are linked when their sets have a
Jaccard similarity of 0.75 or more.  Documents with equal sets are one class from the start.

In each of several independent trees, a node's classes branch by the value of one minwise token (the
smallest of their shingles under that level's hash), which similar sets share with a probability equal to
their similarity.  A node stops branching when it is small; one that stays large along the whole path, as
many near copies of one text do, is cut into blocks.  Nodes are compared exhaustively on short sketches, and
every link is confirmed on the full sets.

The target is to compare at least 99.9 % of the pairs at the lowest similarity, whatever the size of their group.
Paths are short for that: all trees miss a pair of similarity 0.75 with a chance of (1 - 0.75^3)^20, about 0.002 %.

Comparing takes three passes.  The first tries each class's nearest neighbour in its node, which joins most
groups; the second, for each class left outside, its nearest neighbours in other components.  The third tries
every pair whose ends are still in different components, and does so inside the tasks, on full sets.  So no pair
that can change a component is left out, and a group of n near copies costs about n links, not n squared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.graphs import connected_components
from cadence.llm.numbering import small_side, stored
from cadence.llm.text import NON_SPACE, blocks, mix64, split_words

SHINGLE_WORDS = 5
TREES = 20
DEPTH = 3
#: Classes that a node may hold to be compared without branching further, and the size of a block.
SMALL_NODE = 128
#: Classes on each side of a cell when components are compared; larger cells repeat fewer rows.
CROSSING_BLOCK = 512
#: Share of equal minwise tokens from which a pair is confirmed on its full sets.  At a similarity of 0.75,
#: one pair in some ten thousand has fewer.
SKETCH_SHARE = 0.55

_random = np.random.default_rng(5)
_SALTS = _random.integers(0, 1 << 32, TREES * DEPTH, dtype=np.uint32)
_FACTORS = _random.integers(0, 1 << 31, TREES * DEPTH, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_WORD_FACTORS = _random.integers(0, 1 << 62, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text as sorted 64-bit hashes, and each text's bounds.

    Texts of fewer than five words have one shingle, the whole text; those without words have none.
    """
    words = split_words(texts, NON_SPACE)
    sums = np.zeros(len(words.hashes), np.uint64)
    for k in range(min(SHINGLE_WORDS, len(sums))):
        sums[:len(sums) - k] += words.hashes[k:] * _WORD_FACTORS[k]
    sets = []
    for first, last in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
        if last - first >= SHINGLE_WORDS:
            sets.append(np.unique(sums[first:last - SHINGLE_WORDS + 1]))
        else:
            own = words.hashes[first:last] * _WORD_FACTORS[:last - first]
            sets.append(own.sum(keepdims=True, dtype=np.uint64) + np.uint64(last - first) if len(own) else own)
    return mix64(np.concatenate(sets)) if sets else sums, np.append(0, np.cumsum([len(s) for s in sets])).astype(np.int64)


_SIGNATURES = "doc_id long, text_id long, n_shingles long, set_id long, tokens array<int>"


def signatures(docs: DataFrame) -> DataFrame:
    """Size, identity and minwise tokens of each document's set (the last two are null for an empty one)."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            shingles, bounds = shingle_sets(block.column("text"))
            counts = np.diff(bounds)
            full = np.flatnonzero(counts)
            tokens = np.zeros((len(counts), len(_SALTS)), np.uint32)
            identity = np.zeros(len(counts), np.uint64)
            if len(full):
                short = (shingles >> np.uint64(32)).astype(np.uint32)
                starts = bounds[full]
                for k in range(len(_SALTS)):
                    tokens[full, k] = np.minimum.reduceat((short ^ _SALTS[k]) * _FACTORS[k], starts)
                identity[full] = mix64(np.add.reduceat(shingles, starts) + counts[full].astype(np.uint64))
            lists = pa.ListArray.from_arrays(np.arange(0, tokens.size + 1, len(_SALTS), dtype=np.int32), tokens.view(np.int32).ravel())
            yield pa.record_batch([block.column("doc_id"), block.column("text_id"), pa.array(counts),
                                   pa.array(identity.view(np.int64), mask=counts == 0), lists],
                                  names=["doc_id", "text_id", "n_shingles", "set_id", "tokens"])

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_id"), "text").mapInArrow(sign, _SIGNATURES)


def tree_nodes(classes: DataFrame) -> DataFrame:
    """The nodes at which the trees stop, with more than one class: ``node``, ``set_id`` and the node's size ``n``."""
    def path(tree: int) -> Column:
        tokens = [F.col("tokens")[level * TREES + tree] for level in range(DEPTH)]
        return F.array(*[F.xxhash64(F.lit(tree), *tokens[:level + 1]) for level in range(DEPTH)])

    rows = classes.select("set_id", F.explode(F.array(*[path(t) for t in range(TREES)])).alias("path"))
    ended = []
    for level in range(DEPTH):
        here = rows.withColumn("node", F.col("path")[level])
        sizes = here.groupBy("node").agg(F.count("*").alias("n")).filter("n > 1")
        here = stored(here.join(sizes, "node"))
        last = level == DEPTH - 1
        ended.append((here if last else here.filter(F.col("n") <= SMALL_NODE)).select("node", "set_id", "n"))
        rows = here.filter(F.col("n") > SMALL_NODE).select("set_id", "path")
        if last or rows.isEmpty():
            break
    nodes = ended[0]
    for other in ended[1:]:
        nodes = nodes.union(other)
    return nodes


class _Side:
    """The classes of one side of a cell."""

    def __init__(self, column: pa.ListArray, row: int):
        own = column[row].values
        self.ids, self.roots = own.field("set_id").to_numpy(), own.field("root").to_numpy()
        self.sketches = np.frombuffer(b"".join(own.field("sketch").to_pylist()), np.uint8).reshape(len(self.ids), -1)


def _agreement(members: _Side, others: _Side) -> np.ndarray:
    """Equal minwise tokens of every member (row) and other (column); 0 if they have one root or too few are equal."""
    equal = np.zeros((len(members.ids), len(others.ids)), np.uint8)
    for k in range(len(_SALTS)):
        equal += members.sketches[:, k, None] == others.sketches[None, :, k]
    equal[(members.roots[:, None] == others.roots[None, :]) | (equal < SKETCH_SHARE * len(_SALTS))] = 0
    return equal


def _nearest(batches: Iterator[pa.RecordBatch], earlier: bool) -> Iterator[pa.RecordBatch]:
    """For each of a cell's others the most similar member, if asked only among those of smaller id."""
    for batch in batches:
        pairs = [np.zeros((0, 2), np.int64)]
        for row in range(batch.num_rows):
            members, others = _Side(batch.column("members"), row), _Side(batch.column("others"), row)
            equal = _agreement(members, others)
            if earlier:
                equal[members.ids[:, None] >= others.ids[None, :]] = 0
            best = equal.argmax(axis=0)
            found = np.flatnonzero(equal[best, np.arange(len(best))])
            pairs.append(np.stack([members.ids[best[found]], others.ids[found]], axis=1))
        yield _pairs(np.concatenate(pairs))


def _pairs(found: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"a": found.max(axis=1, initial=-1 << 63), "b": found.min(axis=1, initial=(1 << 63) - 1)})


def _involved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The members and others of each cell that are similar to any class of the other side."""
    for batch in batches:
        found = [np.zeros((0, 4), np.int64)]
        for row in range(batch.num_rows):
            members, others = _Side(batch.column("members"), row), _Side(batch.column("others"), row)
            equal = _agreement(members, others)
            for side, axis in ((members, 1), (others, 0)):
                some = np.flatnonzero(equal.any(axis=axis))
                found.append(np.stack([np.full(len(some), row), side.ids[some], side.roots[some], np.full(len(some), 1 - axis)], axis=1))
        row, ids, roots, other = np.concatenate(found).T
        yield pa.record_batch([*[batch.column(k).take(pa.array(row)) for k in ("node", "block", "part")],
                               pa.array(ids), pa.array(roots), pa.array(other.astype(bool))],
                              names=["node", "block", "part", "set_id", "root", "other"])


def shared_shingles(left: list[np.ndarray], right: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """Sizes of the intersections of every left set with every right one."""
    values, place, counts = np.unique(np.concatenate([*left, *right]), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(left) + len(right)), [len(s) for s in (*left, *right)])
    several = counts > 1
    place, row = (np.cumsum(several) - 1)[place[several[place]]], row[several[place]]
    order = np.argsort(place, kind="stable")
    place, row = place[order], row[order]
    shared = np.zeros((len(left), len(right)), np.float32)
    for first in range(0, int(several.sum()), columns):
        part = slice(*np.searchsorted(place, [first, first + columns]))
        holds = np.zeros((len(left) + len(right), columns), np.float32)
        holds[row[part], place[part] - first] = 1
        shared += holds[:len(left)] @ holds[len(left):].T
    return shared.astype(np.int64)


def _cells(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.collect_list(F.struct("set_id", "root", "sketch")).alias(name))


def nearest_pairs(nodes: DataFrame) -> DataFrame:
    """For each class its nearest one of smaller id in its node; in a large node, among its block and the smallest of all."""
    blocks_of = F.ceil(F.col("n") / SMALL_NODE).cast("int")
    large = nodes.filter(F.col("n") > SMALL_NODE)
    firsts = large.groupBy("node").agg(F.min("set_id").alias("set_id"))
    first = large.join(firsts, ["node", "set_id"])
    dealt = nodes.withColumn("block", F.pmod(F.xxhash64("set_id"), blocks_of).cast("int")).union(
        first.withColumn("block", F.explode(F.sequence(F.lit(0), blocks_of - 1))))
    cells = _cells(dealt.distinct(), ["node", "block"], "members").filter(F.size("members") > 1)
    return cells.select("members", F.col("members").alias("others")).mapInArrow(lambda x: _nearest(x, True), "a long, b long").distinct()


def crossing_cells(nodes: DataFrame) -> DataFrame:
    """Cells of classes to compare because they share a node but not a component (``root``).

    Only nodes with several components are compared, and there only the classes outside the component of
    the node's first class with all others.  Both sides come in blocks, so a cell is of bounded size.
    """
    home = nodes.groupBy("node").agg(F.min_by("root", "set_id").alias("home"), F.min("root").alias("_low"), F.max("root").alias("_high"))
    mixed = stored(nodes.join(home.filter("_low != _high").drop("_low", "_high"), "node"))
    outside = mixed.filter("root != home")
    counts = outside.groupBy("node").agg(F.ceil(F.count("*") / CROSSING_BLOCK).cast("int").alias("parts"))
    blocks_of = F.ceil(F.col("n") / CROSSING_BLOCK).cast("int")

    def spread(count: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), count - 1))

    member = F.pmod(F.xxhash64("set_id"), blocks_of).cast("int")
    members = mixed.join(counts, "node").withColumn("block", member).withColumn("part", spread(F.col("parts")))
    others = (outside.join(counts, "node").withColumn("part", F.pmod(F.xxhash64("set_id", F.lit(1)), F.col("parts")).cast("int"))
              .withColumn("block", spread(blocks_of)))
    keys = ["node", "block", "part"]
    return _cells(members, keys, "members").join(_cells(others, keys, "others"), keys)


def _texts_of(wanted: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """One ``text`` for each ``set_id``."""
    wanted = stored(classes.join(wanted.distinct(), "set_id").select("set_id", "text_id"))
    texts = docs.select(F.xxhash64("text").alias("text_id"), "text").join(small_side(wanted, 1_000_000), "text_id")
    return texts.groupBy("set_id").agg(F.first("text").alias("text"))


def confirmed(pairs: DataFrame, classes: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """The pairs of classes whose full shingle sets reach the similarity, compared on one text of each."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text_a"):
            (a, a_bounds), (b, b_bounds) = shingle_sets(block.column("text_a")), shingle_sets(block.column("text_b"))
            keep = []
            for row in range(block.num_rows):
                left, right = a[a_bounds[row]:a_bounds[row + 1]], b[b_bounds[row]:b_bounds[row + 1]]
                shared = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(100 * shared >= round(100 * similarity) * (len(left) + len(right) - shared))
            yield block.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    pairs = stored(pairs)
    texts = stored(_texts_of(pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")), classes, docs))
    joined = (pairs.join(texts.select(F.col("set_id").alias("a"), F.col("text").alias("text_a")), "a")
              .join(texts.select(F.col("set_id").alias("b"), F.col("text").alias("text_b")), "b"))
    return joined.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def crossing_links(nodes: DataFrame, classes: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """Links between components: every pair of a cell is compared on full sets.  Of a class's links into one component, one is returned."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            shingles, bounds = shingle_sets(block.column("text"))
            lists = pa.ListArray.from_arrays(bounds.astype(np.int32), shingles.view(np.int64))
            yield pa.record_batch([block.column("set_id"), lists], names=["set_id", "shingles"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [np.zeros((0, 2), np.int64)]
            for row in range(batch.num_rows):
                own = batch.column("classes")[row].values
                ids, roots, other = (own.field(k).to_numpy(zero_copy_only=False) for k in ("set_id", "root", "other"))
                bounds = own.field("shingles").offsets.to_numpy()
                values = own.field("shingles").values.to_numpy()
                every = [values[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                m, o = np.flatnonzero(~other), np.flatnonzero(other)
                shared = shared_shingles([every[k] for k in m], [every[k] for k in o])
                sizes = np.diff(bounds)
                union = sizes[m][:, None] + sizes[o][None, :] - shared
                i, j = np.nonzero((100 * shared >= round(100 * similarity) * union) & (roots[m][:, None] != roots[o][None, :]))
                _, one = np.unique(np.stack([o[j], roots[m[i]]], axis=1), axis=0, return_index=True)
                pairs.append(np.stack([ids[m[i[one]]], ids[o[j[one]]]], axis=1))
            yield _pairs(np.concatenate(pairs))

    rows = stored(crossing_cells(nodes).mapInArrow(_involved, "node long, block int, part int, set_id long, root long, other boolean"))
    full = stored(_texts_of(rows.select("set_id"), classes, docs).mapInArrow(sets, "set_id long, shingles array<long>"))
    cells = rows.join(full, "set_id").groupBy("node", "block", "part").agg(
        F.collect_list(F.struct("set_id", "root", "other", "shingles")).alias("classes"))
    return cells.select("classes").mapInArrow(link, "a long, b long").distinct()


def _grouped(docs: DataFrame, similarity: float) -> tuple[DataFrame, DataFrame]:
    """The signatures of every row of ``docs``, and for each ``set_id`` its ``first_id`` and its component's ``root``."""
    signed = stored(signatures(docs))
    sketch = F.unhex(F.array_join(F.transform("tokens", lambda t: F.lpad(F.hex(t.bitwiseAND(255)), 2, "0")), ""))
    classes = stored(signed.filter("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("first_id"), F.min_by(F.struct("text_id", "tokens"), "text_id").alias("one"))
        .select("set_id", "first_id", "one.text_id", "one.tokens"))
    nodes = stored(tree_nodes(classes).join(classes.select("set_id", sketch.alias("sketch")), "set_id"))
    links = stored(confirmed(nearest_pairs(nodes.withColumn("root", F.col("set_id"))), classes, docs, similarity))
    roots = stored(connected_components(links))

    def rooted(rows: DataFrame) -> DataFrame:
        return rows.join(roots.withColumnRenamed("vertex", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))

    near = crossing_cells(rooted(nodes)).select("members", "others").mapInArrow(lambda x: _nearest(x, False), "a long, b long").distinct()
    links = stored(links.union(confirmed(near, classes, docs, similarity)))
    roots = stored(connected_components(links))
    more = stored(crossing_links(rooted(nodes), classes, docs, similarity))
    if not more.isEmpty():
        roots = stored(connected_components(links.union(more)))
    return signed, rooted(classes.select("set_id", "first_id"))


def near_duplicate_groups(docs: DataFrame, similarity: float = 0.75) -> DataFrame:
    """Each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` linked to it over any path.

    Every row of ``docs`` (``doc_id``, ``text``) is returned, repeated ones too.  A null text, or one without
    words, is linked with nothing.  A null ``doc_id`` is never the smallest.
    """
    signed, members = _grouped(docs, similarity)
    smallest = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = members.join(smallest, "root").select("set_id", "component_id")
    return (signed.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left")
            .select("doc_id", "n_shingles", F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")))


def drop_near_duplicates(docs: DataFrame, similarity: float = 0.75) -> DataFrame:
    """One document of each group: the one of smallest ``doc_id``, once if its row is repeated.

    Documents are told apart by id and text together, so neither a missing nor a shared ``doc_id`` costs a text that
    has no near duplicate.
    """
    signed, members = _grouped(docs, similarity)
    rows = signed.select("doc_id", "text_id", "set_id")
    # A null id comes after all others.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_id")).alias("first")
    of_sets = rows.filter("set_id is not null").groupBy("set_id").agg(first)
    kept = (of_sets.join(members.select("set_id", "root"), "set_id").groupBy("root").agg(F.min("first").alias("first"))
            .select("first.doc_id", "first.text_id").union(rows.filter("set_id is null").select("doc_id", "text_id").distinct()))
    kept = stored(kept.select(F.col("doc_id").alias("_kept_id"), F.col("text_id").alias("_kept_text")))
    named = docs.withColumn("_text_id", F.xxhash64("text"))
    same = (F.col("_text_id") == F.col("_kept_text")) & F.col("doc_id").cast("long").eqNullSafe(F.col("_kept_id"))
    return named.join(kept, same, "left_semi").dropDuplicates(["doc_id", "_text_id"]).drop("_text_id")

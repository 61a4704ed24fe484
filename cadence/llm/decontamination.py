"""Finding benchmark passages in a training corpus with a positional inverted index.

The corpus is indexed in segments of about a megabyte of text: for each term, the places where it
stands.  A phrase is looked up by intersecting its terms' lists, each shifted by the term's offset,
starting from the term that is rarest in the segment.  Segments are independent, so a passage that
half the corpus shares is found by as many tasks as hold it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.numbering import stored
from cadence.llm.text import ALPHANUMERIC, blocks, split_words
from cadence.session import work_dir

#: Words of phrases that are searched for at once; more are searched block by block.
BLOCK_WORDS = 1_000_000

_INDEX = "segment long, term long, places array<int>, key long, words int"
_HITS = "segment long, row int, key long, n_words long, spans array<struct<first:int,last:int>>, items array<string>"


@dataclass
class Phrases:
    """Items to look for, each cut into all its runs of ``length`` words (a shorter item is one run)."""

    items: list[str]
    terms: np.ndarray
    bounds: np.ndarray
    length: int

    def runs(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Equally long runs together: a matrix with a run's terms in each row, and each run's item."""
        counts = np.diff(self.bounds)
        found = []
        for n in np.unique(np.minimum(counts, self.length)):
            own = np.flatnonzero((np.minimum(counts, self.length) == n) & (counts > 0))
            if n:
                starts = [np.arange(self.bounds[i], self.bounds[i + 1] - n + 1) for i in own]
                item = np.repeat(own, [len(s) for s in starts])
                found.append((self.terms[np.concatenate(starts)[:, None] + np.arange(n)], item))
        return found


def phrase_blocks(items: DataFrame, length: int, block_words: int = BLOCK_WORDS) -> Iterator[Phrases]:
    """Read ``item_id`` and ``text`` of the items a bounded number of words at a time."""
    names, terms, counts, held = [], [], [], 0
    for row in items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text").toLocalIterator():
        words = split_words(pa.array([row["text"]], pa.string()), ALPHANUMERIC)
        names.append(row["item_id"])
        terms.append(words.hashes.view(np.int64))
        counts.append(len(words.hashes))
        held += len(words.hashes)
        if held >= block_words:
            yield Phrases(names, np.concatenate(terms), np.append(0, np.cumsum(counts)), length)
            names, terms, counts, held = [], [], [], 0
    if names:
        yield Phrases(names, np.concatenate(terms), np.append(0, np.cumsum(counts)), length)


def write_index(docs: DataFrame, key: str, vocabulary: np.ndarray) -> DataFrame:
    """Store the places of the ``vocabulary`` terms in ``docs.text``, and a row for every document.

    A posting row has ``term`` and its ``places``, counted in words from the segment's start.  A document
    row has ``key`` and its number of ``words``; documents of a segment are in order of ``places``, which
    holds their first word and their number in the segment.
    """
    vocabulary = np.unique(vocabulary)

    def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = TaskContext.get().partitionId() << 32
        for number, block in enumerate(blocks(batches)):
            words = split_words(block.column("text"), ALPHANUMERIC)
            terms = words.hashes.view(np.int64)
            at = np.searchsorted(vocabulary, terms)
            at[at == len(vocabulary)] = 0
            places = np.flatnonzero(vocabulary[at] == terms) if len(vocabulary) else np.zeros(0, np.int64)
            places = places[np.argsort(at[places], kind="stable")]
            first = np.flatnonzero(np.diff(terms[places], prepend=~terms[places[:1]]))
            lists = pa.ListArray.from_arrays(np.append(first, len(places)).astype(np.int32), places.astype(np.int32))
            rows, n = block.num_rows, len(first)
            own = np.stack([words.bounds[:-1], np.arange(rows)], axis=1).astype(np.int32).ravel()
            documents = pa.ListArray.from_arrays(np.arange(0, 2 * rows + 1, 2, dtype=np.int32), own)
            yield pa.record_batch({
                "segment": np.full(n + rows, base + number),
                "term": pa.concat_arrays([pa.array(terms[places[first]]), pa.nulls(rows, pa.int64())]),
                "places": pa.concat_arrays([lists, documents]),
                "key": pa.concat_arrays([pa.nulls(n, pa.int64()), block.column("key").cast(pa.int64())]),
                "words": pa.concat_arrays([pa.nulls(n, pa.int32()), pa.array(words.counts.astype(np.int32))])})

    folder = work_dir(docs.sparkSession, "postings")
    docs.select(F.col(key).cast("long").alias("key"), "text").mapInArrow(postings, _INDEX).write.parquet(folder)
    return docs.sparkSession.read.schema(_INDEX).parquet(folder)


class Segment:
    """Postings of one segment, sorted by term and place."""

    def __init__(self, terms: np.ndarray, lists: np.ndarray, places: np.ndarray, size: int):
        order = np.argsort(terms)
        self.terms, self.counts, self.size = terms[order], lists[order], size + 1
        term_of = np.repeat(np.argsort(order), lists)
        self.postings = np.sort(term_of * self.size + places)
        self.first = np.append(0, np.cumsum(self.counts))

    def find(self, runs: np.ndarray, slop: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where the rows of ``runs`` stand: row number, first place and the place after the last.

        With ``slop``, up to that many other words may stand between the terms, which keep their order;
        each place of the rarest term is tried with the nearest places of the others.
        """
        none = np.zeros(0, np.int64)
        if not len(self.terms):
            return none, none, none
        at = np.minimum(np.searchsorted(self.terms, runs), len(self.terms) - 1)
        alive = np.flatnonzero((self.terms[at] == runs).all(axis=1))
        at = at[alive]
        if not len(at):
            return none, none, none
        rarest = np.argsort(self.counts[at], axis=1, kind="stable")
        row, anchor = np.arange(len(at)), rarest[:, 0]
        length = self.counts[at[row, anchor]]
        run = np.repeat(row, length)
        ordinal = np.arange(len(run)) - np.repeat(np.cumsum(length) - length, length)
        place = self.postings[self.first[at[run, anchor[run]]] + ordinal] % self.size
        if slop:
            return self._near(at, alive, run, anchor[run], place, slop)
        start = place - anchor[run]
        run, start = run[start >= 0], start[start >= 0]
        for k in range(1, runs.shape[1]):
            offset = rarest[run, k]
            wanted = at[run, offset] * self.size + start + offset
            inside = start + offset < self.size
            found = inside & (self.postings[np.minimum(np.searchsorted(self.postings, wanted), len(self.postings) - 1)] == wanted)
            run, start = run[found], start[found]
        return alive[run], start, start + runs.shape[1]

    def _near(self, at, alive, run, anchor, place, slop):
        first, last, good = place.copy(), place.copy(), np.ones(len(run), bool)
        for step in range(1, at.shape[1]):
            for side, edge in ((1, last), (-1, first)):
                offset = anchor + side * step
                has = (offset >= 0) & (offset < at.shape[1])
                term = at[run, np.where(has, offset, anchor)]
                wanted = term * self.size + edge
                index = np.searchsorted(self.postings, wanted, "right") if side > 0 else np.searchsorted(self.postings, wanted) - 1
                hit = self.postings[np.clip(index, 0, len(self.postings) - 1)]
                found = (index >= 0) & (index < len(self.postings)) & (hit // self.size == term)
                edge[has & found] = hit[has & found] % self.size
                good &= found | ~has
        good &= last - first + 1 <= at.shape[1] + slop
        return alive[run[good]], first[good], last[good] + 1


def search_index(index: DataFrame, phrases: Phrases, slop: int = 0) -> DataFrame:
    """One row per document: its ``key``, ``n_words``, the merged ``spans`` of words hit and the ``items`` found."""

    def search(table: pa.Table) -> pa.Table:
        document = np.asarray(table.column("term").is_null())
        lists = table.column("places").combine_chunks()
        own = lists.filter(pa.array(document)).flatten().to_numpy().reshape(-1, 2)
        order = np.argsort(own[:, 1])
        keys = table.column("key").filter(pa.array(document)).take(pa.array(order))
        counts = table.column("words").filter(pa.array(document)).to_numpy()[order].astype(np.int64)
        bounds = np.append(0, np.cumsum(counts))
        postings = lists.filter(pa.array(~document))
        segment = Segment(table.column("term").filter(pa.array(~document)).to_numpy(),
                          postings.value_lengths().to_numpy().astype(np.int64), postings.flatten().to_numpy(), int(bounds[-1]))
        change, pairs = np.zeros(bounds[-1] + 1, np.int64), [np.zeros((0, 2), np.int64)]
        for runs, item in phrases.runs():
            run, first, end = segment.find(runs, slop)
            row = np.searchsorted(bounds, first, "right") - 1
            whole = end <= bounds[row + 1]
            np.add.at(change, first[whole], 1)
            np.add.at(change, end[whole], -1)
            pairs.append(np.stack([row[whole], item[run[whole]]], axis=1))
        spans: list[list[dict]] = [[] for _ in counts]
        items: list[list[str]] = [[] for _ in counts]
        for row, item in np.unique(np.concatenate(pairs), axis=0):
            items[row].append(phrases.items[item])
        covered = np.cumsum(change[:-1]) > 0
        for row in np.unique(np.concatenate(pairs)[:, 0]):
            edges = np.flatnonzero(np.diff(covered[bounds[row]:bounds[row + 1]].astype(np.int8), prepend=0, append=0))
            spans[row] = [{"first": a, "last": b - 1} for a, b in edges.reshape(-1, 2).tolist()]
        return pa.table({
            "segment": pa.array(np.full(len(counts), table.column("segment")[0].as_py())),
            "row": pa.array(np.arange(len(counts), dtype=np.int32)), "key": keys, "n_words": pa.array(counts),
            "spans": pa.array(spans, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
            "items": pa.array(items, pa.list_(pa.string()))})

    return index.groupBy("segment").applyInArrow(search, _HITS)


def _words_hit(spans: Column) -> Column:
    """Number of words in a union of spans."""
    def add(state: Column, span: Column) -> Column:
        new = F.greatest(F.lit(0), span["last"] - F.greatest(span["first"] - 1, state["last"]))
        return F.struct((state["n"] + new).alias("n"), F.greatest(state["last"], span["last"]).alias("last"))
    begin = F.struct(F.lit(0).alias("n"), F.lit(-1).alias("last"))
    return F.aggregate(F.array_sort(spans), begin, add, lambda s: s["n"]).cast("long")


def benchmark_overlap(docs: DataFrame, items: DataFrame, key: str = "doc_id", length: int = 13, slop: int = 0,
                      block_words: int = BLOCK_WORDS) -> DataFrame:
    """How much of every document stands in the benchmark items, word for word.

    An item (``item_id``, ``text``) occurs where ``length`` of its words in a row do; an item of fewer words has
    to occur whole, one without words never does.  Returns a row for each row of ``docs``, repeated ones too:
    ``key`` (a long), ``n_words``, ``n_hit`` (words in any occurrence), ``items`` (ids as sorted strings) and
    ``spans``.  A null text has no words.  Items beyond ``block_words`` words are searched in further passes.
    """
    passes = []
    for phrases in phrase_blocks(items, length, block_words):
        passes.append(search_index(write_index(docs, key, phrases.terms), phrases, slop))
        if len(phrases.terms) >= block_words:
            passes[-1] = stored(passes[-1])
    if not passes:
        nothing = Phrases([], np.zeros(0, np.int64), np.zeros(1, np.int64), length)
        passes = [search_index(write_index(docs, key, nothing.terms), nothing)]
    found = passes[0]
    if len(passes) > 1:
        for other in passes[1:]:
            found = found.union(other)
        found = found.groupBy("segment", "row", "key", "n_words").agg(
            F.flatten(F.collect_list("spans")).alias("spans"), F.flatten(F.collect_list("items")).alias("items"))
    return found.select("key", "n_words", _words_hit(F.col("spans")).alias("n_hit"),
                        F.array_sort(F.array_distinct("items")).alias("items"), "spans")


def is_contaminated(least_share: float = 0.05) -> Column:
    """Whether at least ``least_share`` of a document's words, and at least one, were hit."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * round(1 / least_share) >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, items: DataFrame, **settings) -> DataFrame:
    """The documents that aren't contaminated, with their columns.  Texts are told apart by a 64-bit hash."""
    keyed = docs.withColumn("_text", F.xxhash64("text"))
    bad = benchmark_overlap(keyed, items, key="_text", **settings).filter(is_contaminated()).select(F.col("key").alias("_text"))
    return keyed.join(bad.distinct(), "_text", "left_anti").select(*docs.columns)

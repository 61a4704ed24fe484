"""Log-probability of whole texts by online logistic mixing of hashed-context bit predictors.

A text is coded byte by byte and each byte bit by bit.  Every bit has three predictors: two know the bytes just before, one
the word so far.  A predictor's opinion is the log-odds of the counts that its context has in all training texts.  Opinions
are added with weights chosen by what is known about the word, and each text refines the weights as it is coded: after every
part of ``PART`` bytes they follow the slope of that part's likelihood.

Counts stay distributed.  Texts are packed into blocks of bounded size.  A block sends each of its distinct *cells* (a context
and the byte after it) once, with how often its training texts have it, to the shard that owns the context.  The shard adds up
what all blocks sent and answers each of them with the cells' log-odds, and the block is scored with these answers.  So neither
the driver nor any task holds the corpus's contexts, and no count is left out.

A plain unigram model over words serves as a base for comparison.  Its exact counts come from the same exchange: a word occurs
as often as white space or a text's end follows the context of the whole word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.numbering import stored
from cadence.llm.text import LOWER, NON_SPACE, blocks, text_buffer, word_prefixes

#: Bytes before a place that the first predictors know; the last predictor knows the word's bytes up to there.
KNOWN_BYTES = (2, 4)
PREDICTORS = len(KNOWN_BYTES) + 1
WORD = PREDICTORS - 1
#: Stands before and after every text; UTF-8 never has this byte.
END = 255
IN_WORD = NON_SPACE & (np.arange(256) != END)
#: Log-odds are sent as whole sixteenths.
STEPS = 16.0
#: Added to both counts of a bit before taking their log-odds.
UNSEEN = 0.1
#: Weights that every text starts with, by how many of the two longer contexts were seen in training.
START_WEIGHTS = np.array([[1.0, 0.0, 0.0], [0.1, 0.7, 0.0], [0.0, 0.6, 0.3]], np.float32)
#: Bytes of a text between two refinements of its weights.
PART = 128
#: A refinement is the mean slope over all that the text has shown so far and this many bytes without any.
INERTIA = 300.0
#: No bit is held for surer than these log-odds.
SUREST = 10.0
#: Bytes of text whose contexts one numpy pass finds, and places that one pass scores.
PASS_BYTES, PASS_PLACES = 2 << 20, 1 << 15


def _spaced(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes with ends around each text; where each text starts, and its length with one end."""
    data, bounds = text_buffer(texts)
    gap, lengths = max(KNOWN_BYTES), np.diff(bounds)
    starts = bounds[:-1] + gap * np.arange(1, len(bounds))
    out = np.full(len(data) + gap * (len(lengths) + 1), END, np.uint8)
    out[np.arange(len(data)) + np.repeat(starts - bounds[:-1], lengths)] = LOWER[data]
    return out, starts, lengths + 1


def _runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places of runs that start at ``starts``, one run after the other."""
    return np.arange(int(lengths.sum())) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)


def _cells(data: np.ndarray, at: np.ndarray) -> Iterator[np.ndarray]:
    """For each predictor, a hash of the context of each place with the place's byte as its last eight bits."""
    window = np.zeros(len(data), np.uint64)
    for back in range(1, max(KNOWN_BYTES) + 1):
        window[back:] |= data[:-back].astype(np.uint64) << np.uint64(8 * back - 8)
        if back in KNOWN_BYTES:
            context = (window[at] | np.uint64(back << 32)) * np.uint64(0x9E3779B97F4A7C15)
            context ^= context >> np.uint64(29)
            yield (context * np.uint64(0xBF58476D1CE4E5B9)) & ~np.uint64(255) | data[at]
    yield word_prefixes(data, IN_WORD)[at] & ~np.uint64(255) | data[at]


def block_cells(texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """The length of each text with its end, and for each predictor the cells of all places."""
    _, bounds = text_buffer(texts)
    lengths = np.diff(bounds) + 1
    cells, done = [np.empty(int(lengths.sum()), np.uint64) for _ in range(PREDICTORS)], 0
    for part in blocks(iter([pa.record_batch({"text": texts})]), block_bytes=PASS_BYTES):
        data, starts, length = _spaced(part.column("text"))
        at = _runs(starts, length)
        for k, found in enumerate(_cells(data, at)):
            cells[k][done:done + len(at)] = found
        done += len(at)
    return lengths, cells


def count_cells(cells: np.ndarray, learned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct cells in order, and at how many of the ``learned`` places each stands."""
    some = np.sort(cells[learned])
    first = np.flatnonzero(np.append(True, some[1:] != some[:-1])[:len(some)])
    distinct, times = some[first], np.diff(np.append(first, len(some)))
    rest = np.sort(cells[~learned])
    every = np.sort(np.concatenate([distinct, rest[np.append(True, rest[1:] != rest[:-1])[:len(rest)]]]))
    every = every[np.append(True, every[1:] != every[:-1])[:len(every)]]
    n = np.zeros(len(every), np.uint32)
    n[np.searchsorted(every, distinct)] = times
    return every, n


def ends_word(cells: np.ndarray) -> np.ndarray:
    """Which of the word predictor's cells are the end of a word."""
    return ~IN_WORD[(cells & np.uint64(255)).astype(np.int64)] & (cells > np.uint64(255))


def cell_support(cells: np.ndarray, n: np.ndarray) -> np.ndarray:
    """For each of the distinct ``cells`` in order, the log-odds that its context gives to each of its byte's eight bits.

    ``n`` says how often each cell was seen.  Positive values speak for the bit that the byte has.
    """
    out, above = np.empty((8, len(cells)), np.int8), None
    for level in range(9):
        node = cells >> np.uint64(8 - level)
        first = np.flatnonzero(np.append(True, node[1:] != node[:-1])[:len(node)])
        same = np.repeat(np.add.reduceat(n, first), np.diff(np.append(first, len(n)))) if len(n) else n
        if level:
            odds = np.log((same + UNSEEN) / (above - same + UNSEEN)) * STEPS
            out[level - 1] = np.clip(np.rint(odds), -127, 127)
        above = same
    return out


def log10_probability(lengths: np.ndarray, places: list[np.ndarray], support: list[np.ndarray]) -> np.ndarray:
    """Of each text and its end.

    ``places`` says for each predictor which row of its ``support`` each place has, whose eight bytes are log-odds.
    """
    offset, total = np.cumsum(lengths) - lengths, np.zeros(len(lengths))
    refined, slopes = np.zeros((2, len(lengths), PREDICTORS), np.float32)
    live, done = np.arange(len(lengths)), 0
    while (live := live[lengths[live] > done]).size:
        for low in range(0, len(live), PASS_PLACES // PART):
            texts = live[low:low + PASS_PLACES // PART]
            part = np.minimum(lengths[texts] - done, PART)
            first, at = np.cumsum(part) - part, _runs(offset[texts] + done, part)
            rows = [s[p[at]] for s, p in zip(support, places, strict=True)]
            odds = [r.view(np.int8).reshape(-1, 8).T.astype(np.float32, order="C") for r in rows]
            known = sum((r != 0).astype(np.int8) for r in rows[1:])
            mixed = np.zeros((8, len(at)), np.float32)
            for k in range(PREDICTORS):
                mixed += odds[k] * ((START_WEIGHTS[:, k] / np.float32(-STEPS))[known] + np.repeat(refined[texts, k], part))
            wrong = np.exp(np.clip(mixed, -SUREST, SUREST, out=mixed), out=mixed)
            # One logarithm for the product over eight bits, which floats can hold.
            chance = 1 + wrong
            error = wrong / chance
            total[texts] += np.add.reduceat(np.log(np.prod(chance, axis=0)), first, dtype=np.float64)
            for k in range(PREDICTORS):
                slopes[texts, k] += np.add.reduceat(np.einsum("ij,ij->j", error, odds[k]), first)
            refined[texts] = slopes[texts] / np.float32(-STEPS * STEPS * (done + PART + INERTIA))
        done += PART
    return -total / np.log(10)


def _pack(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Rows of at most ``block_bytes`` of text, or one text, each with a number of its own."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, waiting, size = TaskContext.get().partitionId() << 32, [], 0

        def packed() -> pa.RecordBatch:
            table = pa.Table.from_batches(waiting).combine_chunks()
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                writer.write_table(table)
            learned = len(table) - pa.compute.sum(table.column("held_out")).as_py()
            return pa.record_batch({"block": pa.array([number], pa.int64()), "learned": pa.array([learned], pa.int64()),
                                    "docs": pa.array([sink.getvalue().to_pybytes()], pa.binary())})

        for part in blocks(batches, block_bytes=block_bytes // 8):
            more = part.column("text").nbytes
            if waiting and size + more > block_bytes:
                yield packed()
                number, waiting, size = number + 1, [], 0
            waiting.append(part)
            size += more
        if waiting:
            yield packed()

    return docs.mapInArrow(pack, "block long, learned long, docs binary")


def _unpack(docs: bytes) -> pa.Table:
    return pa.ipc.open_stream(docs).read_all().combine_chunks()


def _text(table: pa.Table) -> pa.Array:
    return pa.concat_arrays(table.column("text").chunks) if len(table) else pa.array([], pa.string())


def _planes(values: np.ndarray) -> bytes:
    """Compressed, with the values' first bytes before their second ones and so on."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T
    return zstandard.compress(planes.tobytes(), 1)


def _from_planes(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind)[:, 0]


def _ask(blocks_: DataFrame, shards: int) -> DataFrame:
    """For each block and each shard that owns some of its contexts, the block's cells there and their training counts.

    Shard ``PREDICTORS * s + k`` owns the ``s``-th range of predictor ``k``'s contexts.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, docs in zip(batch.column("block").to_pylist(), batch.column("docs"), strict=True):
                table = _unpack(docs.as_py())
                lengths, every = block_cells(_text(table))
                learned = np.repeat(~table.column("held_out").to_numpy(), lengths)
                for k in range(PREDICTORS):
                    cells, n = count_cells(every[k], learned)
                    every[k] = None
                    owner = ((cells >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)
                    bounds = np.searchsorted(owner, np.arange(shards + 1, dtype=np.uint64))
                    for s in np.flatnonzero(np.diff(bounds)):
                        own = slice(bounds[s], bounds[s + 1])
                        yield pa.record_batch({"shard": pa.array([PREDICTORS * s + k], pa.int64()), "block": pa.array([block], pa.int64()),
                                               "cells": pa.array([_planes(cells[own])], pa.binary()), "n": pa.array([_planes(n[own])], pa.binary())})

    return blocks_.select("block", "docs").mapInArrow(ask, "shard long, block long, cells binary, n binary")


def _answer(asked: DataFrame) -> DataFrame:
    """For each row of :func:`_ask` the cells' log-odds over all blocks, and how often each word of the block occurs.

    Each shard of words adds a row without log-odds: how many words it has, and how often they occur, under a
    block number below zero.
    """

    def answer(table: pa.Table) -> pa.Table:
        shard = table.column("shard")[0].as_py()
        cells = [_from_planes(x.as_py(), np.uint64) for x in table.column("cells")]
        bounds = np.cumsum([0, *map(len, cells)])
        n = np.concatenate([_from_planes(x.as_py(), np.uint32) for x in table.column("n")])
        which, distinct = pd.factorize(np.concatenate(cells))
        order = np.argsort(distinct)
        distinct, sums = distinct[order], np.bincount(which, n, len(distinct)).astype(float)[order]
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        which, support = place[which], cell_support(distinct, sums)
        blocks_, odds, counts = table.column("block").to_pylist(), [], []
        ends, each = np.zeros(len(distinct), bool), np.zeros(len(distinct), np.int64)
        if shard % PREDICTORS == WORD:
            ends = ends_word(distinct)
            word = distinct[ends] >> np.uint64(8)
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1])[:len(word)])
            times = np.add.reduceat(sums[ends], first) if len(first) else np.zeros(0)
            each[ends] = np.repeat(times, np.diff(np.append(first, len(word))))
        for low, high in zip(bounds[:-1], bounds[1:], strict=True):
            own = which[low:high]
            odds.append(zstandard.compress(support[:, own].tobytes(), 1))
            counts.append(_planes(each[own[ends[own]]]))
        if ends.any():
            blocks_, odds = [*blocks_, -1 - shard], [*odds, None]
            counts.append(_planes(np.array([np.count_nonzero(times), times.sum()], np.int64)))
        return pa.table({"block": pa.array(blocks_, pa.int64()), "shard": pa.array([shard] * len(blocks_), pa.int64()),
                         "odds": pa.array(odds, pa.binary()), "counts": pa.array(counts, pa.binary())})

    return asked.groupBy("shard").applyInArrow(answer, "block long, shard long, odds binary, counts binary")


_SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base double, score double"


def _score(packed: pa.Table, answers: pa.Table) -> pa.Table:
    """The rows of a block, or a shard's numbers of words (``n_known``) and of their occurrences (``n_tokens``)."""
    if not len(packed):
        words, times = _from_planes(answers.column("counts")[0].as_py(), np.int64)
        return pa.table({"doc_id": pa.array([None], pa.int64()), "held_out": pa.array([None], pa.bool_()), "n_tokens": [int(times)],
                         "n_known": [int(words)], "base": pa.array([None], pa.float64()), "score": pa.array([None], pa.float64())})
    table = _unpack(packed.column("docs")[0].as_py())
    lengths, every = block_cells(_text(table))
    answers = answers.select(["shard", "odds", "counts"]).sort_by("shard")
    owner, places, support = answers.column("shard").to_numpy() % PREDICTORS, [], []
    for k in range(PREDICTORS):
        which, distinct = pd.factorize(every[k])
        every[k] = None
        order, own = np.argsort(distinct), answers.filter(pa.array(owner == k))
        rows = np.empty(len(distinct), np.int64)
        rows[order] = np.concatenate([_from_planes(x.as_py(), np.int64) for x in own.column("odds")])
        places.append(which.astype(np.int32))
        support.append(rows)
        if k == WORD:
            times = np.full(len(distinct), -1)
            times[order[ends_word(distinct[order])]] = np.concatenate(
                [_from_planes(x.as_py(), np.int64) for x in own.column("counts")])
    times = times[places[WORD]]
    at = np.flatnonzero(times >= 0)
    text = np.repeat(np.arange(len(lengths)), lengths)[at]
    return pa.table({
        "doc_id": table.column("doc_id"), "held_out": table.column("held_out"), "n_tokens": np.bincount(text, minlength=len(lengths)) + 1,
        "n_known": np.bincount(text[times[at] > 0], minlength=len(lengths)),
        "base": np.bincount(text, np.log10(times[at] + 0.5), len(lengths)).astype(float), "score": log10_probability(lengths, places, support)})


def score_documents(docs: DataFrame, held_out: Column, block_bytes: int = 8 << 20) -> DataFrame:
    """Score every row of ``docs`` (``doc_id``, ``text``) with models learned from those that aren't ``held_out``.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (those seen in training),
    ``train_tokens``, ``base_score`` (unigram model with half a count added to every token and to one unknown)
    and ``score`` (the mixer), both as log10 of the text's probability.  A null text is empty; repeated rows and
    rows without an id are scored and learned each on its own; other columns are ignored.

    A task holds the distinct contexts of about ``block_bytes`` of text; a text beyond that is a block of its own.
    """
    chosen = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    packed = stored(_pack(chosen, block_bytes))
    sizes = packed.agg(F.count("*").alias("blocks"), F.coalesce(F.sum("learned"), F.lit(0)).alias("texts")).first()
    answers = _answer(_ask(packed, max(1, sizes.blocks)))
    found = stored(packed.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_score, _SCORES))
    words = found.filter("base is null").agg(F.coalesce(F.sum("n_known"), F.lit(0)), F.coalesce(F.sum("n_tokens"), F.lit(0))).first()
    # A text's end is a token too, seen once for each training text.
    total, distinct = words[1] + sizes.texts, words[0] + (sizes.texts > 0)
    norm = float(np.log10(total + 0.5 * (distinct + 1)))
    return found.filter("base is not null").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.lit(int(sizes.texts > 0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + float(np.log10(sizes.texts + 0.5)) - F.col("n_tokens") * norm).alias("base_score"), "score")

"""Periodic runs of words, such as a line or phrase that a broken page or a looping generator repeats many times.

A run is a stretch of words that repeats its first ``period`` words at least four times and can't be made longer on
either side.  Runs are found by recompression: rounds that replace blocks of one symbol and rounds that replace pairs of
symbols take turns, until each text is a few symbols.  Whether two neighbours are joined depends on these two alone, so
equal stretches are compressed alike, and comparing two places needs a few symbols a round, however far they agree.

For each period, places two periods apart are tried: every run holds one of them together with the next two periods.
Places whose words agree there are extended in both directions, which gives the run's exact ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cadence.llm.text import NON_SPACE, blocks, mix64, text_buffer, words_of

#: A run holds its period this often at least, and has this many words at least.
REPEATS = 4
SHORTEST_RUN = 6
#: Rounds end when no text has more symbols than this; the rest is compared one by one.
_TOP_SYMBOLS = 8
#: Places tried at once.
_PLACES = 1 << 21
_RUNS = "array<struct<start:long,length:long,period:long>>"


@dataclass
class Level:
    """The texts as symbols.  ``first`` is each symbol's first place in the level below, with the end of the last one.

    Equal symbols stand for equal words.  ``parent`` leads to the level above, once there is one.
    """

    symbols: np.ndarray
    first: np.ndarray
    blocks: bool
    parent: np.ndarray | None = None


def compress(words: np.ndarray, edges: np.ndarray) -> list[Level]:
    """The levels of a run-length grammar over ``words``, 64-bit hashes.

    ``edges`` marks words that are unlike all others; they stand first, last and between texts and are never joined.
    """
    levels = [Level(words, np.arange(len(words) + 1), False)]
    while np.diff(np.flatnonzero(edges)).max(initial=0) > _TOP_SYMBOLS + 1:
        below = levels[-1].symbols
        by_blocks = len(levels) % 2 == 1
        if by_blocks:
            joined = below[1:] == below[:-1]
        else:
            left = (mix64(below + np.uint64(len(levels))) & np.uint64(1)).astype(bool)
            joined = left[:-1] & ~left[1:] & ~edges[1:] & ~edges[:-1]
        begins = np.concatenate(([True], ~joined))
        first = np.append(np.flatnonzero(begins), len(below))
        size, symbols = np.diff(first), below[first[:-1]]
        more = np.flatnonzero(size > 1)
        added = size[more].astype(np.uint64) if by_blocks else mix64(below[first[more] + 1])
        symbols[more] = mix64(symbols[more] * np.uint64(0x9E3779B97F4A7C15) + added)
        levels[-1].parent = np.cumsum(begins) - 1
        levels.append(Level(symbols, first, by_blocks))
        edges = edges[first[:-1]]
    return levels


def common_extension(levels: list[Level], a: np.ndarray, b: np.ndarray, way: int) -> np.ndarray:
    """How many words from ``a`` on equal those from ``b`` on, to the right (``way`` 1) or to the left (-1).

    Two places go up while all symbols passed are equal, and come down around the first pair that differs.
    """
    here, there = a.copy(), b.copy()
    reached = np.full(len(a), len(levels) - 1)
    going = np.arange(len(a))

    def steps(place, above):
        """Symbols left in the parent from ``place`` on, and symbols of it that were passed."""
        own = levels[above - 1].parent[place]
        first, after = levels[above].first[own], levels[above].first[own + 1]
        return (after - place, place - first) if way > 0 else (place - first + 1, after - 1 - place)

    for height in range(len(levels) - 1):
        x, y, level = here[going], there[going], levels[height]
        (rest_x, passed_x), (rest_y, passed_y) = steps(x, height + 1), steps(y, height + 1)
        whole = (passed_x == 0) & (passed_y == 0)
        same = level.symbols[x] == level.symbols[y]
        step = np.where(same & ~whole, np.minimum(rest_x, rest_y), 0) * way
        x, y = x + step, y + step
        up = whole | (same & (rest_x == rest_y))
        reached[going[~up]] = height
        here[going], there[going] = np.where(up, level.parent[x], x), np.where(up, level.parent[y], y)
        going = going[up]
    while len(going):
        going = going[levels[-1].symbols[here[going]] == levels[-1].symbols[there[going]]]
        here[going] += way
        there[going] += way
    for height in range(len(levels) - 1, 0, -1):
        down = np.flatnonzero(reached >= height)
        first, below = levels[height].first, levels[height - 1].symbols
        x, y = here[down], there[down]
        step = np.minimum(first[x + 1] - first[x], first[y + 1] - first[y]) if levels[height].blocks else 1
        x, y = (first[x], first[y]) if way > 0 else (first[x + 1] - 1, first[y + 1] - 1)
        step = np.where(below[x] == below[y], step, 0) * way
        here[down], there[down] = x + step, y + step
    return np.abs(here - a)


def places(counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Text, place in it and period to try, for texts of ``counts`` words, in parts of bounded size."""
    periods = counts // REPEATS
    text = np.repeat(np.arange(len(counts)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    tried = (counts[text] - 1) // (2 * period)
    ends = np.cumsum(tried)
    first = 0
    while first < len(text):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] - tried[first] + _PLACES, side="right")))
        part, own = slice(first, last), tried[first:last]
        number = np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own)
        apart = np.repeat(period[part], own)
        yield np.repeat(text[part], own), number * 2 * apart, apart
        first = last


def find_runs(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """All runs of texts given as word hashes and each text's range: rows of text, start, length and period, sorted."""
    counts = np.diff(bounds)
    # One more word stands before the first text and after each one, unlike all others.
    at = np.arange(len(words)) + np.repeat(np.arange(1, len(bounds)), counts)
    edges = np.ones(len(words) + len(bounds), dtype=bool)
    edges[at] = False
    line = np.empty(len(edges), dtype=np.uint64)
    line[at] = words
    line[edges] = mix64(np.arange(len(bounds), dtype=np.uint64) + np.uint64(1 << 40))
    starts = bounds[:-1] + np.arange(1, len(bounds))

    tried = []
    for text, place, period in places(counts):
        place = starts[text] + place
        likely = np.flatnonzero(line[place] == line[place + period])
        likely = likely[line[place[likely]] == line[place[likely] + 2 * period[likely]]]
        tried.append((text[likely], place[likely], period[likely]))
    if not sum(len(t[0]) for t in tried):
        return np.zeros((0, 4), dtype=np.int64)
    text, place, period = (np.concatenate(part) for part in zip(*tried, strict=True))
    levels = compress(line, edges)
    end = place + period + common_extension(levels, place, place + period, 1)
    start = place + 1 - common_extension(levels, place, place + period, -1)
    runs = np.stack([text, start - starts[text], end - start, period], axis=1)
    runs = runs[runs[:, 2] >= np.maximum(SHORTEST_RUN, REPEATS * period)]
    runs = runs[np.lexsort(runs.T[[3, 2, 1, 0]])]
    # A stretch that has a period has its multiples too; the smallest one counts.
    new = np.ones(len(runs), dtype=bool)
    new[1:] = (runs[1:, :3] != runs[:-1, :3]).any(axis=1)
    return runs[new]


def collapse(data: np.ndarray, word_starts: np.ndarray, word_ends: np.ndarray, bounds: np.ndarray,
             runs: np.ndarray) -> pa.Array:
    """The texts without words that a run repeats, other words joined by one space."""
    repeated = np.zeros(len(word_starts) + 1, dtype=np.int64)
    np.add.at(repeated, bounds[runs[:, 0]] + runs[:, 1] + runs[:, 3], 1)
    np.add.at(repeated, bounds[runs[:, 0]] + runs[:, 1] + runs[:, 2], -1)
    kept = np.flatnonzero(np.cumsum(repeated[:-1]) == 0)
    ranges = np.searchsorted(kept, bounds)
    spaces = np.ones(len(kept), dtype=np.int64)
    spaces[ranges[1:][np.diff(ranges) > 0] - 1] = 0
    lengths = word_ends[kept] - word_starts[kept] + spaces
    ends = np.cumsum(lengths)
    out = np.append(data, np.uint8(32))[np.repeat(word_starts[kept] - (ends - lengths), lengths) + np.arange(lengths.sum())]
    out[(ends - 1)[spaces == 1]] = 32
    offsets = np.concatenate(([0], ends))[ranges]
    return pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(out)])


def _search(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches):
        data, text_bounds = text_buffer(batch.column("text"))
        words = words_of(data, text_bounds, NON_SPACE)
        runs = find_runs(words.hashes, words.bounds)
        fields = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in (1, 2, 3)], ["start", "length", "period"])
        ranges = np.searchsorted(runs[:, 0], np.arange(batch.num_rows + 1)).astype(np.int32)
        collapsed = collapse(data, words.starts, words.ends, words.bounds, runs)
        yield pa.record_batch([batch.column(key), pa.array(words.counts), pa.ListArray.from_arrays(ranges, fields), collapsed.cast(pa.string())],
                              names=[key, "n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Every row's ``key``, ``n_words``, ``runs`` (start, length and period in words, by start) and ``collapsed``.

    ``collapsed`` is the text with each run cut to its first period and words joined by one space.  Words are what
    white space separates, compared exactly.  A null or blank text has no words or runs and collapses to an empty
    text.  Each row stands for itself, so repeated rows and null keys are kept as they are; other columns are left out.
    """
    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, "text").mapInArrow(
        lambda batches: _search(batches, key), f"`{key}` {kind}, n_words long, runs {_RUNS}, collapsed string")

"""Spelling variants: words of a corpus that differ by one letter, grouped under their most frequent form.

Two words one edit apart agree on either the first or the second half of the shorter one's letters.  Words are dealt by
each half, so near words meet in one task.  There the words, with marks between them, form the text of an FM-index.
A search matches the shared half exactly and extends across the other, allowing one letter to be replaced or
added; all matches are ranges of sorted suffixes.  For the second half the same search reads words from their ends.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.numbering import small_side, stored

#: Letters of Latin scripts in Unicode's first 256 characters.
LETTERS = r"[A-Za-zÀ-ÿ]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words to an index; more words that share one half are cut into several indexes.
_INDEX_WORDS = 20_000
_END = 0


class SuffixRanks:
    """An FM-index of words, each read from its tag to an end mark."""

    def __init__(self, letters: np.ndarray, bounds: np.ndarray, tags: np.ndarray):
        """``letters`` are codes of all words in reading order; tags are codes above all letters."""
        # Backward search reads a text from its end, so words stand in it backwards: mark, last letter, ..., tag.
        counts = np.diff(bounds)
        self.word_starts = np.concatenate(([0], np.cumsum(counts + 2)))
        text = np.full(self.word_starts[-1], _END, dtype=np.int64)
        word = np.repeat(np.arange(len(counts)), counts)
        text[self.word_starts[word + 1] - 2 - (np.arange(len(letters)) - bounds[word])] = letters
        text[self.word_starts[1:] - 1] = tags
        self.size = len(text)
        self.alphabet = int(letters.max(initial=0)) + 1
        rank, width = np.unique(text, return_inverse=True)[1], 1
        while width < self.size:
            ranks, rank = np.unique(rank * self.size + np.roll(rank, -width), return_inverse=True)
            width *= 2
            if len(ranks) == self.size:
                break
        self.places = np.empty(self.size, dtype=np.int64)
        self.places[rank] = np.arange(self.size)
        self.before = text[self.places - 1]
        order = np.argsort(self.before, kind="stable")
        self.keys = self.before[order] * self.size + order

    def step(self, code, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes that begin with ``code`` and go on as those of the range from ``low`` to before ``high``."""
        return np.searchsorted(self.keys, code * self.size + low), np.searchsorted(self.keys, code * self.size + high)

    def letters(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The letters that can follow each range: index of the range, and letter."""
        count = high - low
        few, many = np.flatnonzero(count <= self.alphabet), np.flatnonzero(count > self.alphabet)
        own = np.repeat(few, count[few])
        rows = np.arange(len(own)) - np.repeat(np.cumsum(count[few]) - count[few], count[few]) + low[own]
        seen = np.unique(own * self.alphabet + self.before[rows] * (self.before[rows] < self.alphabet))
        every = (many[:, None] * self.alphabet + np.arange(self.alphabet)).ravel()
        which, letter = np.divmod(np.concatenate((seen, every)), self.alphabet)
        return which[letter != _END], letter[letter != _END]


def one_edit_apart(index: SuffixRanks, letters: np.ndarray, bounds: np.ndarray, tags: np.ndarray,
                   exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and an indexed word with its tag that has one letter replaced or added after ``exact`` letters."""
    length = np.diff(bounds)
    query = np.arange(len(length))
    low, high = index.step(tags, np.zeros(len(query), np.int64), np.full(len(query), index.size))
    edited = [(query[:0], low[:0], high[:0])]
    found = [(query[:0], query[:0])]

    def alive(query, low, high):
        keep = low < high
        return query[keep], low[keep], high[keep]

    for place in range(int(length.max(initial=-1)) + 1):
        open_ = np.flatnonzero(exact[query] <= place)
        which, letter = index.letters(low[open_], high[open_])
        which = open_[which]
        last = length[query[which]] == place
        other = last | (letter != letters[np.minimum(bounds[query[which]] + place, len(letters) - 1)])
        which, letter, last = which[other], letter[other], last[other]
        changed = alive(query[which], *index.step(letter, low[which], high[which]))
        replaced = length[changed[0]] > place
        pool = [np.concatenate(part) for part in zip(*edited, changed, strict=True)]

        done = length[pool[0]] == place
        ended = alive(pool[0][done], *index.step(_END, pool[1][done], pool[2][done]))
        found.append((ended[0], np.searchsorted(index.word_starts, index.places[ended[1]], side="right") - 1))

        def onward(query, low, high):
            going = length[query] > place
            query, low, high = query[going], low[going], high[going]
            return alive(query, *index.step(letters[bounds[query] + place], low, high))

        edited = [onward(*pool), tuple(part[replaced] for part in changed)]
        query, low, high = onward(query, low, high)
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def _near(table: pa.Table) -> pa.Table:
    """Pairs of near words of one cell, in both directions."""
    words, counts = table.column("word").to_pylist(), table.column("n").to_numpy()
    shared, backwards, block, asks, indexed = (
        table.column(name).to_numpy() for name in ("shared", "backwards", "block", "asks", "indexed"))
    text = "".join(word[::-1] if back else word for word, back in zip(words, backwards, strict=True))
    length = np.array([len(word) for word in words])
    alphabet, letters = np.unique(np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32), return_inverse=True)
    letters += 1
    tags = np.unique(np.stack([shared, backwards, block]), axis=1, return_inverse=True)[1].ravel() + len(alphabet) + 1
    own = np.repeat(np.arange(len(words)), length)

    def chosen(rows):
        return letters[rows[own]], np.concatenate(([0], np.cumsum(length[rows]))), tags[rows]

    index = SuffixRanks(*chosen(indexed))
    half = np.where(backwards, shared - shared // 2, shared // 2)[asks]
    a, b = one_edit_apart(index, *chosen(asks), half)
    a, b = np.flatnonzero(asks)[a], np.flatnonzero(indexed)[b]
    # A letter added to a run of its kind can lie in either half; the search from the front has found such a pair.
    new = np.array([not back or words[i][:k // 2] != words[j][:k // 2]
                    for i, j, k, back in zip(a.tolist(), b.tolist(), shared[a].tolist(), backwards[a].tolist(), strict=True)], dtype=bool)
    a, b = a[new], b[new]
    longer = length[b] > length[a]
    a, b = np.concatenate((a, b[longer])), np.concatenate((b, a[longer]))
    column = table.column("word").combine_chunks()
    return pa.table({"word": column.take(pa.array(a)), "near": column.take(pa.array(b)), "near_n": counts[b]})


def near_words(words: DataFrame, shortest: int = 5) -> DataFrame:
    """Every ordered pair of ``words`` (``word``, distinct, and ``n``) that are one inserted, deleted or replaced
    letter apart: ``word``, ``near`` and ``near_n``.  Words have ``shortest`` letters or more."""
    size = F.char_length("word")
    parts = F.explode(F.array(*(F.struct((size - less).alias("shared"), F.lit(back).alias("backwards")) for less in (0, 1) for back in (False, True))))
    dealt = words.select("word", "n", parts.alias("part")).select("word", "n", "part.*").filter(F.col("shared") >= shortest)
    half = F.floor(F.col("shared") / 2).cast("int")
    dealt = dealt.withColumn("half", F.when(F.col("backwards"), F.expr("right(word, shared - int(shared / 2))")).otherwise(F.substring("word", F.lit(1), half)))
    keys = ["shared", "backwards", "half"]
    large = dealt.groupBy(*keys).agg(F.ceil(F.count("*") / _INDEX_WORDS).cast("int").alias("blocks")).filter("blocks > 1")
    dealt = dealt.join(small_side(stored(large)), keys, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    # Each word is indexed in one block of its half, and asks in all of them.  The longer word of a pair needn't ask.
    own = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")
    asks = size == F.col("shared")
    visits = dealt.withColumn("block", F.explode(F.when(asks, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(own))))
    cells = 1 + 4 * words.count() // _INDEX_WORDS
    return visits.select(
        "word", "n", "shared", "backwards", "block", asks.alias("asks"), (F.col("block") == own).alias("indexed"),
        F.pmod(F.xxhash64(*keys, "block"), F.lit(cells)).alias("cell"),
    ).groupBy("cell").applyInArrow(_near, "word string, near string, near_n long")


def last_forms(links: DataFrame) -> DataFrame:
    """Follow ``form`` from every ``word`` of ``links`` to the last one: ``word`` and ``root``.  Links hold no circle.

    Each round doubles the links that one step follows.
    """
    steps = stored(links.select("word", F.col("form").alias("root")))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        if not further.join(steps, "root", "left_semi").take(1):
            return steps
        steps = stored(steps.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root")))


def word_counts(docs: DataFrame, shortest: int = 5, fewest: int = 3) -> DataFrame:
    """``word`` and ``n``: how often runs of Latin letters occur in ``text``, with A-Z in lower case."""
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("run"))
    words = runs.filter(F.char_length("run") >= shortest).select(F.translate("run", _UPPER, _LOWER).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= fewest)


def spelling_variants(docs: DataFrame, shortest: int = 5, fewest: int = 3, times: int = 2) -> DataFrame:
    """The words of ``text`` with their usual spelling: ``word``, ``n``, ``form``, ``form_n``, ``n_near`` and ``root``.

    Counted are words of ``shortest`` letters that occur ``fewest`` times.  ``n_near`` counts the words one letter
    away.  ``form`` is the most frequent of them (ties: the smallest) if it occurs ``times`` times as often as the
    word, else null; ``root`` is where following forms ends, the word itself if it has none.  Null texts have no words,
    repeated rows count again, and only ``text`` is read.
    """
    words = stored(word_counts(docs, shortest, fewest))
    best = F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))
    pairs = near_words(words, shortest).select("word", F.lit(None).cast("long").alias("n"), best.alias("best"))
    rows = pairs.unionByName(words.withColumn("best", F.lit(None).cast(pairs.schema["best"].dataType)))
    found = rows.groupBy("word").agg(F.max("n").alias("n"), F.count("best").alias("n_near"), F.min("best").alias("best"))
    usual = -F.col("best.less") >= times * F.col("n")
    found = stored(found.select("word", "n", "n_near", F.when(usual, F.col("best.form")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n")))
    roots = last_forms(found.filter("form is not null"))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))

"""Packing by binary decomposition: each document becomes pieces whose lengths are powers of two.

A document of 2,500 tokens gives pieces of 2048, 256, 128, 64 and 4.  Every piece is a sequence of its own, so no
sequence crosses documents, and none needs padding: batches are drawn from the pieces of one length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.numbering import cell_starts, stored
from cadence.llm.text import blocks

MAX_LENGTH = 2048
END_ID = 1
_PUNCTUATION = ".,;:!?#%&*()"


def binary_lengths(tokens: int, most: int = MAX_LENGTH) -> list[int]:
    """Powers of two that add up to ``tokens``, longest first; ``most``, a power of two, may repeat."""
    rest = tokens % most
    return [most] * (tokens // most) + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


class WordTokenizer(dict):
    """Token ids of texts, as unsigned 32-bit numbers, for vocabularies whose tokens never span white space and never
    join letters or digits with punctuation.

    Each distinct word is encoded when it is first met, and remembered; when the memory is full, it begins anew.
    """

    def __init__(self, vocabulary: str, most_words: int = 1_000_000):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        self.model, self.most_words = self.tokenizer.model, most_words
        self.spelling = self._spelling()
        self.letters = frozenset(map(chr, self.spelling))

    def _spelling(self) -> dict[int, str]:
        """How the model spells each letter below U+0100, or nothing where a word of letters can be more than one piece."""
        normalizer, cut = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer.pre_tokenize_str

        def pieces(text: str) -> list[str]:
            return [piece for piece, _ in cut(normalizer.normalize_str(text) if normalizer else text)]

        spelling = {code: "".join(pieces(chr(code))) for code in range(0x100) if chr(code).isalpha()}
        letters = 2 * "".join(map(chr, spelling))
        ordinary = all(token.special for token in self.tokenizer.get_added_tokens_decoder().values())
        return spelling if ordinary and pieces(letters) == [letters.translate(spelling)] else {}

    def __missing__(self, word: str) -> bytes:
        core = word.rstrip(_PUNCTUATION)
        if core != word and core[-1:].isalnum():
            # Punctuation after a letter or digit begins a new token.
            found = self[core] + self[word[len(core):]]
        elif self.letters.issuperset(word):
            # The model alone takes about a quarter of the whole tokenizer's time.
            found = np.array([token.id for token in self.model.tokenize(word.translate(self.spelling))], dtype="<u4").tobytes()
        else:
            found = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()
        if len(self) >= self.most_words:
            self.clear()
        self[word] = found
        return found

    def ids(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=1)
def word_tokenizer(vocabulary: str) -> WordTokenizer:
    """The process's tokenizer, so that later tasks find the words of earlier ones."""
    return WordTokenizer(vocabulary)


def _cut(batches: Iterator[pa.RecordBatch], key: str, vocabulary: str, most: int, end_id: int) -> Iterator[pa.RecordBatch]:
    tokenizer, end = word_tokenizer(vocabulary), np.array([end_id], dtype="<u4").tobytes()
    for batch in blocks(batches):
        texts = [text or "" for text in batch.column("text").to_pylist()]
        rows, starts, lengths, totals, ids = [], [], [], [], []
        for row, text in enumerate(texts):
            own, start = tokenizer.ids(text) + end, 0
            for length in binary_lengths(len(own) // 4, most):
                rows.append(row)
                starts.append(start)
                lengths.append(length)
                totals.append(len(own) // 4)
                ids.append(own[4 * start:4 * (start + length)])
                start += length
        columns = [batch.column(key).take(pa.array(rows, pa.int64())), *(pa.array(c, pa.int64()) for c in (starts, lengths, totals)), pa.array(ids, pa.binary())]
        yield pa.record_batch(columns, names=[key, "start", "length", "doc_tokens", "ids"])


def cut_documents(docs: DataFrame, vocabulary: str, key: str = "doc_id", most: int = MAX_LENGTH, end_id: int = END_ID) -> DataFrame:
    """The pieces of every document: ``key``, ``start`` and ``length`` in tokens, ``doc_tokens`` and ``ids``.

    ``vocabulary`` is the content of a tokenizer's JSON file, of the kind that :class:`WordTokenizer` reads; strings of
    its special tokens in a text are ordinary text.  ``end_id`` follows each document's last token.  ``ids`` holds unsigned 32-bit numbers, low byte first.
    A null or empty text is a piece of the end alone.  Repeated rows and null keys give pieces of their own; other
    columns are left out.
    """
    if most < 1 or most & (most - 1):
        raise ValueError("the longest piece must be a power of two")
    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, "text").mapInArrow(
        lambda batches: _cut(batches, key, vocabulary, most, end_id),
        f"`{key}` {kind}, start long, length long, doc_tokens long, ids binary")


def number_sequences(pieces: DataFrame, key: str = "doc_id", rows_per_cell: int = 20_000) -> DataFrame:
    """Add ``sequence_id`` to a stored table of pieces: gapless from 0, all pieces of one length in a row.

    Within a length the order is by a hash of the document and place, so any stretch of ids is a mixed batch.
    """
    cells = 1 + pieces.count() // rows_per_cell
    order = F.xxhash64(key, "start", F.lit(11))
    dealt = pieces.withColumn("_order", order).withColumn("_cell", F.pmod("_order", F.lit(cells)))
    begin = cell_starts(stored(dealt.groupBy("length", "_cell").agg(F.count("*").alias("rows"))), [], ["length"], "_cell")
    place = F.row_number().over(Window.partitionBy("length", "_cell").orderBy("_order", key, "start"))
    return (dealt.withColumn("_place", place).join(begin.select("length", "_cell", F.col("start").alias("_before")), ["length", "_cell"])
            .withColumn("sequence_id", F.col("_before") + F.col("_place") - 1).drop("_order", "_cell", "_place", "_before"))

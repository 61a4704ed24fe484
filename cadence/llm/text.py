"""Words of whole Arrow text columns as numpy arrays, without a Python object per word.

Texts stay in the UTF-8 buffer Arrow hands over.  A word is a maximal run of bytes of one class
inside one text, so it never crosses a text's end, and its identity is a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bytes of text that one numpy pass works on; a longer text is a pass of its own.
BLOCK_BYTES = 1 << 20

_BYTES = np.arange(256)
#: A-Z to a-z, every other byte as it is.
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: Everything but the ASCII white space characters.
NON_SPACE = ~np.isin(_BYTES, [32, 9, 10, 11, 12, 13])
#: ASCII digits and lower-case letters, and every byte of a non-ASCII character.
ALPHANUMERIC = ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)

_random = np.random.default_rng(20240229)
_BYTE_CODE = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = 1 << 16
_POWER = np.cumprod(np.full(_STEP, 0x9E3779B97F4A7C15, dtype=np.uint64))


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and its row bounds; a null is an empty text."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(bounds):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    buffer = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return buffer[bounds[0]:bounds[-1]], bounds - bounds[0]


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
           block_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows with at most ``block_bytes`` of text, or one row."""
    for batch in batches:
        _, bounds = text_buffer(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(bounds, bounds[first] + block_bytes, side="right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield batch.slice(first, last - first)
            first = last


@dataclass
class Words:
    """Words of several texts in order: hash, byte range, and each text's range of words."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def split_words(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """Lower-case A-Z and find the runs of ``word_bytes`` in every text."""
    data, bounds = text_buffer(texts)
    return words_of(LOWER[data], bounds, word_bytes)


def words_of(data: np.ndarray, bounds: np.ndarray, word_bytes: np.ndarray) -> Words:
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = word_bytes[data]
    first = np.zeros(len(data) + 1, dtype=bool)
    first[bounds] = True
    starts = np.flatnonzero(inside[:-1] & (first[:-1] | ~np.concatenate(([False], inside[:-2])))) if len(data) else \
        np.zeros(0, np.int64)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), starts, starts, np.zeros(len(bounds), np.int64))
    ends = np.flatnonzero(inside[:-1] & (first[1:] | ~inside[1:])) + 1
    tail = data[starts[0]:]
    code = _BYTE_CODE[tail]
    code[~inside[starts[0]:-1]] = 0
    place = np.arange(len(tail)) - np.repeat(starts - starts[0], np.diff(np.append(starts, len(data))))
    code *= _POWER[place & (_STEP - 1)]
    hashes = mix64(np.add.reduceat(code, starts - starts[0]) + (ends - starts).astype(np.uint64))
    return Words(hashes, starts, ends, np.searchsorted(starts, bounds))


def word_prefixes(data: np.ndarray, word_bytes: np.ndarray) -> np.ndarray:
    """For each place a 64-bit hash of the word's bytes before it; places after a word's end know no bytes."""
    inside, place = word_bytes[data], np.arange(len(data))
    begin = np.maximum.accumulate(np.where(inside, 0, place + 1))
    code = _BYTE_CODE[data] * _POWER[(place - begin) & (_STEP - 1)]
    code[~inside] = 0
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(code)))
    begin = np.concatenate(([0], begin[:-1]))[:len(data)]
    return mix64(sums[:-1] - sums[begin])


def fold(doc_id: Column) -> Column:
    """A document's cross-validation fold, 0 to 4: CRC-32 of its id as text, modulo 5 (a null id: 0)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5, F.lit(0))


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")

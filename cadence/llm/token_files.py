"""Document lengths in flat token files that have no index.

Such a file is one run of token ids of fixed width, with a separator id after every document.  Spark reads it in
splits, as lines that end at any byte 10, so files of any size are read by many tasks in little memory.  The lines' lengths give
their places.  They are joined again to blocks, each block is searched for separators at once, and tokens that lie
across two blocks are put together.  A prefix scan over the blocks' last separators and counts gives the documents
that cross a block's edge their start and every document its number.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Spark's reader drops these bytes at the start of a file.
BYTE_ORDER_MARK = b"\xef\xbb\xbf"
FOUND = pa.schema([("file", pa.string()), ("size", pa.int64()), ("first", pa.int64()), ("ends", pa.list_(pa.int64())), ("piece", pa.int64())])


def token_value(data: bytes, width: int) -> int:
    """A token as a signed 64-bit number."""
    return int.from_bytes(data, "little", signed=width == 8)


def search_block(data: bytes, at: int, separator: int, width: int) -> Iterator[tuple[int, np.ndarray | None, int | None]]:
    """The places of separators in a block from byte ``at``, after its first whole token, and the pieces of cut tokens at its edges."""
    head = min(-at % width, len(data))
    tail = (len(data) - head) % width
    if head:
        yield at // width, None, token_value((bytes(at % width) + data[:head]).ljust(width, b"\0"), width)
    if head + tail < len(data):
        first = (at + head) // width
        yield first, first + np.flatnonzero(np.frombuffer(data[head:len(data) - tail], dtype=f"<u{width}") == separator), None
    if tail:
        yield (at + len(data)) // width, None, token_value(data[-tail:].ljust(width, b"\0"), width)


def separator_places(batches: Iterator[pa.RecordBatch], separator: int, width: int, block_tokens: int) -> Iterator[pa.RecordBatch]:
    """Search lines in the order of their file; the end of each file is one more place."""
    split, at = None, 0
    for batch in batches:
        found = []
        rows = zip(*[batch.column(name).to_pylist() for name in ("file", "size", "begin", "marked", "line")], strict=True)
        for (file, size, begin, marked), lines in groupby(rows, key=lambda row: row[:4]):
            if size % width:
                raise ValueError(f"{file} ends within a token")
            data = b"".join(line[4] + b"\n" for line in lines)
            if split != (file, begin):
                split, at = (file, begin), begin
                data = BYTE_ORDER_MARK + data if marked and not begin else data
            data = data[:size - at]
            for start in range(0, len(data), block_tokens * width):
                block = data[start:start + block_tokens * width]
                found += [(file, size, *places) for places in search_block(block, at + start, separator, width)]
            at += len(data)
            if at == size:
                found.append((file, size, size // width, [size // width], None))
        yield pa.record_batch([pa.array(column, field.type) for column, field in zip(zip(*found), FOUND)], schema=FOUND) \
            if found else pa.RecordBatch.from_pylist([], FOUND)


def document_lengths(spark: SparkSession, folder: str, separator: int, width: int = 2, block_tokens: int = 1 << 20) -> DataFrame:
    """``file``, ``document`` (number in its file, from 0), ``start`` (in tokens) and ``n_tokens`` without the separator.

    ``width`` is 2, 4 or 8 bytes, the low one first.  Two separators in a row enclose an empty document; tokens
    after the last separator are a document too.  An empty file has none.  A length that isn't a multiple of
    ``width`` is an error.
    """
    lines = spark.read.text(folder, lineSep="\n").select(
        F.col("value").cast("binary").alias("line"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_size").alias("size"), F.col("_metadata.file_block_start").alias("split"))
    file = Window.partitionBy("file")
    before = file.orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = (lines.groupBy("file", "size", "split").agg(F.sum(F.octet_length("line") + F.lit(1)).alias("bytes"))
              .withColumn("marked", F.sum("bytes").over(file) < F.col("size"))
              .withColumn("begin", F.coalesce(F.sum("bytes").over(before) + F.when(F.col("marked"), len(BYTE_ORDER_MARK)).otherwise(0), F.lit(0))))
    placed = lines.join(F.broadcast(splits.select("file", "split", "marked", "begin")), ["file", "split"])
    found = placed.mapInArrow(lambda b: separator_places(b, separator, width, block_tokens),
                              "file string, size long, first long, ends array<long>, piece long")
    cut = F.when(F.col("piece") == token_value(separator.to_bytes(width, "little"), width), F.array("first"))
    blocks = (found.repartition("file").groupBy("file", "size", "first")
              .agg(F.first("ends", ignorenulls=True).alias("ends"), F.bit_or("piece").alias("piece"))
              .withColumn("ends", F.coalesce("ends", cut, F.array().cast("array<long>"))))
    earlier = file.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    stitched = (blocks.withColumn("before", F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0)))
                .withColumn("last", F.coalesce(F.max(F.array_max("ends")).over(earlier), F.lit(-1))))
    spans = F.transform("ends", lambda end, i: F.struct(
        (F.col("before") + i).alias("document"), (F.when(i == 0, F.col("last")).otherwise(F.get("ends", i - 1)) + 1).alias("start"), end.alias("end")))
    documents = stitched.select("file", "size", F.explode(spans).alias("span")).filter(F.col("span.start") * width < F.col("size"))
    return documents.select("file", "span.document", "span.start", (F.col("span.end") - F.col("span.start")).alias("n_tokens"))

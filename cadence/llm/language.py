"""Language identification by compression.

For each language a zstandard compressor starts from a raw-content dictionary: text of that language.
A text belongs to the language whose compressor needs the fewest bytes for it, upper and lower case being equal.  Where the second
language needs nearly as few, the answer is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.sampling import sample_by_label

#: Bytes compressed at a time.  Longer texts are cut into blocks of this size, all of which count: within
#: one, matches in the dictionary outweigh those in the text itself.
BLOCK_BYTES = 4096
LEVEL = 6
UNDETERMINED = "und"


def fit_dictionaries(docs: DataFrame, texts_per_language: int = 512, dictionary_bytes: int = 1 << 17) -> dict[str, bytes]:
    """Dictionaries by language from at most ``texts_per_language`` rows of each ``lang`` value.

    The rows are the ones of smallest hash of ``doc_id`` in that many slots, so the sample doesn't depend on
    partitioning.  From each comes a piece out of the text's middle, an equal share of ``dictionary_bytes``.
    Rows without text or ``lang`` teach nothing; without any others the result is empty.
    """
    piece = dictionary_bytes // texts_per_language
    begin = F.greatest(F.lit(1), F.floor((F.length("text") - piece) / 2) + 1).cast("int")
    pieces = (sample_by_label(docs, "lang", texts_per_language).filter(F.length("text") > 0)
              .select("lang", "_slot", F.lower(F.substring("text", begin, F.lit(piece))).alias("piece"))
              .groupBy("lang", "_slot").agg(F.min("piece").alias("piece")).orderBy("lang", "_slot"))
    found: dict[str, list[bytes]] = {}
    for row in pieces.collect():
        found.setdefault(row["lang"], []).append(row["piece"].encode())
    return {lang: b"\n".join(parts)[-dictionary_bytes:] for lang, parts in found.items()}


class CompressionClassifier:
    """Compressors primed with each language's dictionary."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self.languages = sorted(dictionaries)
        self.compressors = []
        for lang in self.languages:
            content = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=LEVEL)
            self.compressors.append(zstandard.ZstdCompressor(
                level=LEVEL, dict_data=content, write_content_size=False, write_dict_id=False))

    def classify(self, text: str) -> tuple[str, float]:
        """The language and its margin: the share of bytes saved against the second best language."""
        data = text.encode()
        parts = [data[i:i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
        sizes = sorted((sum(len(c.compress(p)) for p in parts), lang)
                       for c, lang in zip(self.compressors, self.languages, strict=True))
        margin = 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0
        return sizes[0][1], margin


def language_of(text: Column, dictionaries: dict[str, bytes], least_margin: float = 0.005) -> Column:
    """A struct for each text: ``lang``, ``margin`` (0 to 1) and ``rejected``.

    A text that is null or has no letter is ``und``, with margin 0, and rejected; so is every text if no
    language was learned.  Others get the best language, rejected if its margin is below ``least_margin``.
    """

    @F.pandas_udf("lang string, margin double")
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        classifier = CompressionClassifier(dictionaries)
        for texts in batches:
            found = [(UNDETERMINED, 0.0) if t is None else classifier.classify(t) for t in texts]
            yield pd.DataFrame(found, columns=["lang", "margin"])

    if not dictionaries:
        return F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("margin"), F.lit(True).alias("rejected"))
    found = classify(F.when(text.rlike(r"\p{L}"), F.lower(text)))
    return F.struct(found["lang"].alias("lang"), found["margin"].alias("margin"),
                    (found["margin"] < least_margin).alias("rejected"))


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes], least_margin: float = 0.005) -> DataFrame:
    """Add ``language`` (see :func:`language_of`) to every row; an existing column of that name is replaced."""
    return docs.withColumn("language", language_of(F.col("text"), dictionaries, least_margin))

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadence.llm import language_model, token_files, vector_search
from llm.brute_force import mixed_log10, unigram
from llm.texts import prose, table


@pytest.mark.parametrize("size", [1.0, 30_000.0])
def test_top_scores_equal_a_full_matrix_product(spark, size):
    r = np.random.default_rng(1)
    vectors = {i: (np.round(r.standard_normal(8), 1) * size).tolist() for i in range(300)}
    odd = [(None, [9.0] * 8), (900, None), (901, [1.0, None]), (902, [float("nan")] * 8), (903, [float("inf")] * 8)]
    rows = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<float>")
    terms = vector_search.quantised(rows)
    found = vector_search.top_k(terms, terms.filter("vec_id % 50 = 0")).collect()
    whole = {i: np.floor(256 * np.array(v, np.float32).astype(float)).astype(int) for i, v in vectors.items()}
    expected = {(q, rank, i, -score) for q in range(0, 300, 50) for rank, (score, i) in enumerate(
        sorted((-int(whole[q] @ whole[i]), i) for i in whole if i != q)[:5], 1)}
    assert {(r.query_id, r["rank"], r.vec_id, r.score) for r in found} == expected
    assert vector_search.top_k(terms.limit(0), terms).count() == 0


def test_scores_beyond_64_bits_are_an_error():
    with pytest.raises(OverflowError):
        vector_search.scores_of(np.full((2, 1), 1 << 31), np.full((2, 3), 1 << 31))


def _byte_score(texts: list[str], learned: list[str]) -> float:
    """Log-probability of texts when every byte is drawn by itself."""
    counts = np.bincount(np.frombuffer("\0".join(learned).encode(), np.uint8), minlength=256) + 0.5
    return float(np.log10(counts / counts.sum())[np.frombuffer("\0".join(texts).encode(), np.uint8)].sum())


def test_unigram_scores_equal_exact_counts_and_the_mixer_knows_contexts(spark):
    texts = {i: prose("en", 30 + i % 50, i) for i in range(400)} | {900: None, 901: "", 902: "never SEEN before", 903: prose("en", 20_000, 7)}
    found = language_model.score_documents(table(spark, texts), F.col("doc_id") % 5 == 1).collect()
    expected = unigram(texts, {i for i in texts if i % 5 != 1})
    assert len(found) == len(texts)
    for row in found:
        n_tokens, n_known, total, score = expected[row.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (n_tokens, n_known, total)
        assert row.base_score == pytest.approx(score, rel=1e-9)
        assert row.held_out == (row.doc_id % 5 == 1)
        assert row.score <= 0
    held = [r for r in found if r.held_out and r.doc_id < 900]
    learned = [t for i, t in texts.items() if t and i % 5 != 1]
    assert sum(r.score for r in held) > 0.6 * _byte_score([texts[r.doc_id] for r in held], learned)


def test_the_mixer_learns_every_context_of_texts_without_ids(spark):
    letters = np.random.default_rng(3).integers(97, 123, (300, 1000), dtype=np.uint8)
    texts = [row.tobytes().decode() for row in letters]
    docs = spark.createDataFrame([(None, t) for t in (*texts, *(f"{t} again" for t in texts))], "doc_id long, text string")
    scores = [r.score for r in language_model.score_documents(docs, F.lit(False), block_bytes=50_000).collect()]
    # Each text is known from its copy, so a letter costs much less than one of 26.
    assert len(scores) == 600 and sum(scores) > -0.1 * 2 * letters.size * np.log10(26)


def test_mixed_probabilities_equal_a_plain_version_in_blocks_of_any_size(spark):
    texts = {i: prose("de" if i % 2 else "en", 15 + 3 * i, i) for i in range(40)} | {50: "", 51: None, 52: "a\0b é\t  Ende "}
    expected = mixed_log10(texts, {i for i in texts if i % 5 != 1})
    for block_bytes in (1, 2000, 1 << 20):
        found = language_model.score_documents(table(spark, texts), F.col("doc_id") % 5 == 1, block_bytes).collect()
        assert {r.doc_id: r.score for r in found} == pytest.approx(expected, rel=1e-4)


def test_scores_of_no_texts_and_of_texts_without_any_to_learn_from(spark):
    docs = table(spark, {1: "two words", 2: None})
    assert language_model.score_documents(docs.limit(0), F.lit(False)).count() == 0
    rows = language_model.score_documents(docs.withColumn("block", F.lit("x")), F.lit(True)).collect()
    assert {(r.doc_id, r.n_tokens, r.n_known, r.train_tokens) for r in rows} == {(1, 3, 0, 0), (2, 1, 0, 0)}


def test_token_files_give_back_their_documents(spark, tmp_path):
    files = {"a": [[5, 6], [], [7] * 1000, [8]], "b": [[1]], "empty": [], "open": [[3, 4], [9]]}
    for name, documents in files.items():
        tokens = [t for d in documents for t in (*d, 0)]
        np.array(tokens[:-1] if name == "open" else tokens, "<u2").tofile(tmp_path / name)
    found = token_files.document_lengths(spark, str(tmp_path), 0, block_tokens=7).collect()
    lengths = {(r.file.rsplit("/", 1)[1], r.document): r.n_tokens for r in found}
    assert lengths == {(name, i): len(d) for name, documents in files.items() for i, d in enumerate(documents)}


def test_token_files_are_read_in_splits_of_any_size(spark, tmp_path):
    # The second file starts with the bytes of a byte order mark, the separator's bytes hold a line feed, and tokens lie across splits.
    rng = np.random.default_rng(5)
    for width, separator in ((2, 10), (4, 0x0A0A0A0A), (8, 0)):
        folder, expected = tmp_path / str(width), {}
        folder.mkdir()
        for name in ("a", "b"):
            tokens = rng.choice([separator, 10, 2560, 0x0A0A, 7, 0x0A00], 3000).astype(f"<u{width}")
            if name == "b":
                tokens[:2] = np.frombuffer((b"\xef\xbb\xbf" + b"\1" * 13)[:2 * width], f"<u{width}")
            tokens.tofile(folder / name)
            ends = np.flatnonzero(tokens == separator)
            ends = ends if ends[-1] == 2999 else np.append(ends, 3000)
            expected |= {(name, i): n for i, n in enumerate(np.diff(ends, prepend=-1) - 1)}
        # No file may be read as one value, as if it were larger than Spark allows for that.
        settings = {"spark.sql.files.maxPartitionBytes": "333b", "spark.sql.sources.binaryFile.maxLength": "1000"}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            found = token_files.document_lengths(spark, str(folder), separator, width).collect()
        finally:
            for name in settings:
                spark.conf.unset(name)
        assert {(r.file.rsplit("/", 1)[1], r.document): r.n_tokens for r in found} == expected

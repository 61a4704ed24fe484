import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from llm.texts import prose, table


def _prepared(spark, folder, docs):
    docs.write.parquet(f"{folder}/documents.parquet")
    quoted = [("a", prose("en", 40, 3)), ("b", None)]
    spark.createDataFrame(quoted, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return corpus_pipeline.run(spark, str(folder))


@pytest.fixture
def documents(spark):
    """Texts made up for the test: 60 in two languages, some without an id, with columns named as stages name theirs."""
    texts = {i: prose("en" if i % 2 else "de", 40, i) for i in range(60)} | {90: None, 91: "", 92: "12 34"}
    docs = table(spark, texts, lang=lambda i: "en" if i % 2 else "de", source=lambda i: "ab"[i % 2])
    docs = docs.withColumn("doc_id", F.when(F.col("doc_id") % 7 > 0, F.col("doc_id")))
    for name in ("start", "target", "language", "copies", "source_size", "text_id", "items"):
        docs = docs.withColumn(name, F.concat(F.lit(name), F.col("n_chars")))
    return docs.union(docs.limit(20))


def test_every_stage_takes_columns_of_any_name_and_rows_without_ids(spark, tmp_path, documents):
    found = _prepared(spark, tmp_path / "one", documents)
    assert found.columns == [*documents.columns, "shard"]
    known = {tuple(r) for r in documents.collect()}
    rows = [tuple(r) for r in found.collect()]
    assert rows and {r[:-1] for r in rows} <= known
    texts = {r[1] for r in rows}
    assert not texts & {None, "", "12 34", prose("en", 40, 3)}
    again = _prepared(spark, tmp_path / "two", documents.repartition(3))
    assert sorted(map(repr, rows)) == sorted(repr(tuple(r)) for r in again.collect())


def test_an_empty_table_stays_empty(spark, tmp_path, documents):
    assert _prepared(spark, tmp_path, documents.limit(0)).count() == 0

import re

from pyspark.sql import functions as F

from cadence.llm import mixing, sharding
from llm.texts import prose, table


def test_one_more_shard_takes_rows_only_into_itself(spark):
    keys = spark.range(20_000)
    found = keys.select(*(sharding.jump_shard(F.col("id"), n).alias(f"s{n}") for n in (1, 24, 25, 60, 61))).toPandas()
    assert set(found.s1) == {0}
    assert set(found.s24) == set(range(24))
    for few, more in ((24, 25), (60, 61)):
        moved = found[found[f"s{few}"] != found[f"s{more}"]]
        assert set(moved[f"s{more}"]) == {few}
        assert abs(len(moved) - 20_000 / more) < 5 * (20_000 / more) ** 0.5


def test_slots_have_no_gaps_with_repeated_and_null_keys(spark):
    docs = table(spark, {i: "x" for i in range(300)} | {None: None})
    docs = docs.union(docs)
    placed = sharding.number_slots(sharding.assign_shards(docs, "doc_id", 4)).toPandas()
    assert len(placed) == 602
    for _, own in placed.groupby("shard"):
        assert sorted(own.slot) == list(range(len(own)))
    assert sharding.number_slots(sharding.assign_shards(docs.limit(0))).count() == 0


def _sources(i):
    return None if i is None or i % 10 == 9 else "abc"[min(2, i % 10 // 3)]


def test_taken_words_come_near_the_targets(spark):
    texts = {i: prose("en", 1 + i * 37 % 90, i) for i in range(1500)} | {9000: None, 9001: "", 9002: " "}
    docs = table(spark, texts, source=_sources)
    taken = mixing.copies_to_take(docs)
    rows = taken.toPandas()
    assert len(rows) == len(texts)
    assert {r.doc_id: r.size for r in rows.itertuples()} == {i: len(re.findall(r"\S+", t or "")) for i, t in texts.items()}
    assert rows.copies.max() <= 2
    sizes = rows.groupby(rows.source.fillna("-"))
    assert abs(sizes.target.first().sum() - 1.5 * rows["size"].sum()) < 1e-6 * rows["size"].sum()
    for _, own in sizes:
        assert abs((own.copies * own["size"]).sum() - own.target.iloc[0]) <= 2 * own["size"].max()
    again = mixing.copies_to_take(docs.repartition(3)).toPandas()
    assert dict(zip(again.doc_id, again.copies, strict=True)) == dict(zip(rows.doc_id, rows.copies, strict=True))
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == rows.copies.sum()
    assert mixing.mix_sources(docs.limit(0)).count() == 0

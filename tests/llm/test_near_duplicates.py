import random

import numpy as np

from cadence.llm import near_duplicates
from llm.brute_force import components, shingles
from llm.texts import prose, table


def _texts():
    r, texts = random.Random(4), {}
    for group in range(12):
        words = prose("en", 60, group).split()
        for _ in range(r.randint(1, 8)):
            own = list(words)
            for _ in range(r.randint(0, 4)):
                own[r.randrange(len(own))] = f"w{r.randrange(99)}"
            texts[len(texts) * 3 + 5] = " ".join(own)
    return texts | {1000: None, 1001: "", 1002: " \n\t", 1003: "One two", 1004: "one  TWO", 1005: "one two three", 1006: prose("de", 30_000, 1)}


def test_groups_equal_those_of_all_pairs(spark):
    texts = _texts()
    found = near_duplicates.near_duplicate_groups(table(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in found} == components(texts)
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(shingles(t)) for i, t in texts.items()}


def test_a_large_group_of_near_copies_stays_whole(spark):
    words = prose("en", 80, 9).split()
    texts = {i: " ".join([*words[:i % 79], f"w{i}", *words[i % 79 + 1:]]) for i in range(400)}
    found = near_duplicates.near_duplicate_groups(table(spark, texts)).select("component_id").distinct().collect()
    assert len(found) == 1


def test_repeated_rows_null_ids_and_empty_tables(spark):
    docs = table(spark, {3: "a b c d e f", 4: "a b c d e f", None: "a b c d e f", 5: None})
    docs = docs.union(docs)
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 5]
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_texts_without_an_own_id_are_kept(spark):
    rows = [(None, "a b c d e f"), (None, "g h i j k l"), (None, "g h i j k l"), (7, "m n o p q r"), (7, "s t u v w x"), (8, "s t u v w x")]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, "a b c d e f"), (0, "g h i j k l"), (7, "m n o p q r"), (7, "s t u v w x")]


def test_whole_paths_of_trees_bring_the_least_similar_pairs_together(spark):
    texts = {}
    for pair in range(3000):
        words = [f"w{pair}x{k}" for k in range(44)]
        # 30 and 40 shingles, of which 30 are shared.
        texts |= {2 * pair: " ".join(words[:34]), 2 * pair + 1: " ".join(words)}
    signed = near_duplicates.signatures(table(spark, texts)).select("doc_id", "tokens").toPandas().sort_values("doc_id")
    tokens = np.stack(signed["tokens"]).reshape(-1, 2, near_duplicates.DEPTH, near_duplicates.TREES)
    together = (tokens[:, 0] == tokens[:, 1]).all(axis=1).any(axis=1)
    assert together.mean() >= 0.999

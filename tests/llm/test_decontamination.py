from cadence.llm import decontamination
from llm.brute_force import overlap
from llm.texts import prose, table


def _items():
    return {"b1": prose("en", 40, 1), "b2": "Short item", "b3": None, "b4": "", "b5": prose("de", 13, 2), "b6": prose("en", 40, 1)}


def _texts():
    items = _items()
    first = items["b1"].split()
    return {1: items["b1"].upper(), 2: "x " + " ".join(first[5:18]) + " y", 3: " ".join(first[5:17]), 4: "a short, item; short item!",
            5: None, 6: "", 7: "...", 8: prose("es", 300, 5) + " " + items["b5"], 9: prose("es", 20_000, 6) + " " + items["b1"], 10: "short item " * 500}


def test_overlap_equals_a_search_of_every_place(spark):
    items, texts = _items(), _texts()
    benchmark = spark.createDataFrame(list(items.items()), "item_id string, text string")
    found = decontamination.benchmark_overlap(table(spark, texts), benchmark).collect()
    assert {r.key: (r.n_words, r.n_hit, list(r["items"])) for r in found} == {i: overlap(t, items) for i, t in texts.items()}


def test_only_contaminated_documents_go(spark):
    items, texts = _items(), _texts()
    benchmark = spark.createDataFrame(list(items.items()), "item_id string, text string")
    docs = table(spark, texts)
    kept = decontamination.drop_contaminated(docs.union(docs), benchmark)
    clean = [i for i, t in texts.items() for words, hit, _ in [overlap(t, items)] if not (hit and 20 * hit >= words)]
    assert sorted(r.doc_id for r in kept.collect()) == sorted(clean * 2)
    assert kept.columns == docs.columns
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == len(texts)
    assert decontamination.drop_contaminated(docs.limit(0), benchmark).count() == 0

from cadence.llm import language, toxicity
from llm.texts import LETTERS, prose, table

LANGUAGES = sorted(LETTERS)


def test_held_out_texts_get_their_language(spark):
    def lang(i):
        return LANGUAGES[(i or 0) % 3]
    learned = table(spark, {i: prose(lang(i), 60, i) for i in range(300)}, lang=lang)
    texts = {i: prose(lang(i), 40, i) for i in range(1000, 1060)}
    found = language.identify_language(table(spark, texts | {1: None, 2: "", 3: "12 !?", 4: prose("de", 20_000, 3)}), language.fit_dictionaries(learned))
    found = {r.doc_id: r.language for r in found.collect()}
    assert sum(found[i].lang == lang(i) for i in texts) >= 57
    assert found[4].lang == "de"
    assert all(found[i].lang == "und" and found[i].rejected for i in (1, 2, 3))


def test_without_labels_no_language_is_known(spark):
    docs = table(spark, {1: "text", 2: None}, lang=lambda i: None)
    found = language.identify_language(docs, language.fit_dictionaries(docs)).collect()
    assert [r.language.lang for r in found] == ["und", "und"]


def test_held_out_insults_are_found_anywhere_in_a_text(spark):
    """The insults are made-up words."""
    def text(i, words=80):
        own = prose("en", words, i).split()
        if i % 3 == 0:
            own[(i * 7) % words] = ["grobnik", "flumpert", "zwackel"][i % 9 // 3]
        return " ".join(own)
    docs = table(spark, {i: text(i) for i in range(900)})
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(900)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    texts = {i: text(i) for i in range(2000, 2150)} | {1: None, 2: "", 3: text(3, 5000)}
    found = {r.doc_id: r.score for r in toxicity.score_toxicity(table(spark, texts), model).collect()}
    assert sum((found[i] >= 0.5) == (i % 3 == 0) for i in range(2000, 2150)) >= 140
    assert found[1] == found[2] < 0.5 <= found[3]
    assert all(0 <= s <= 1 for s in found.values())


def test_toxicity_without_labels_still_scores_every_row(spark):
    docs, labels = table(spark, {1: "text", 2: None}), spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).count() == 2

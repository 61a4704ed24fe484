import random
import time

from cadence.llm import personal_data
from llm.brute_force import exact_values
from llm.texts import prose, table

PARTS = ["a", "b@", "@", ".", "1", "2", "55", "300", "+", "+1", " ", "-", "(", ")", "_", "é", "4111111111111111", "10.0.0.1", "c.d", "\n"]


def _texts():
    """Made-up addresses and numbers inside invented prose."""
    r, texts = random.Random(2), {}
    for i in range(200):
        value = [f"ann.{i}@mail{i % 9}.example.com", f"10.{i}.3.{i}", "4111 1111 1111 1111", f"+1 ({200 + i}) 555-{1000 + i}"][i % 4]
        texts[i] = f"{prose('en', r.randint(1, 20), i)} {value} {prose('en', r.randint(1, 20), i + 999)}"
    return texts


def test_exact_values_equal_those_of_the_plain_patterns():
    r = random.Random(5)
    for _ in range(5000):
        text = "".join(r.choices(PARTS, k=r.randint(0, 14)))
        assert personal_data.exact_spans(text)[0] == exact_values(text), text


def test_long_runs_take_time_in_proportion_to_their_length():
    begin = time.monotonic()
    for part in ("a", "1", "1 ", "1.", "@", "+1"):
        personal_data.exact_spans(part * 200_000)
    assert time.monotonic() - begin < 20


def test_values_in_another_form_are_added_and_exact_ones_stay(spark):
    texts = _texts() | {500: "call (415) 555-2671 now", 501: "card 4111111111111112 ok", 502: "on 2024-01-02 10:22:33 at", 503: None, 504: "",
                        505: "é +1 (415) 555-2671"}
    docs = table(spark, texts)
    found = {r.doc_id: r.found for r in personal_data.find_personal_data(docs, personal_data.fit_field(docs)).collect()}
    assert set(found) == set(texts)
    for i, text in texts.items():
        exact = [(s.start, s.end, personal_data.KINDS.index(s.kind)) for s in found[i] if s.exact]
        assert exact == exact_values(text or "")
    assert [(s.kind, texts[500][s.start:s.end]) for s in found[500]] == [("phone", "(415) 555-2671")]
    assert [(s.kind, texts[501][s.start:s.end]) for s in found[501]] == [("card", "4111111111111112")]
    assert found[502] == found[503] == found[504] == []


def test_an_empty_table_teaches_and_returns_nothing(spark):
    docs = table(spark, {1: "nothing"}).limit(0)
    assert personal_data.find_personal_data(docs, personal_data.fit_field(docs)).count() == 0

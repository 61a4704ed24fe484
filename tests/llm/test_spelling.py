import random
from collections import Counter

import pytest

from cadence.llm import spelling
from llm.texts import table


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[same + (len(a) == len(b)):] == b[same + 1:]


def _variants(counts: dict[str, int]) -> dict[str, tuple]:
    """Count, near words, form, its count and root of every word, by comparing all pairs."""
    near = {w: [v for v in counts if _one_edit(w, v)] for w in counts}
    form = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: f if f and counts[f] >= 2 * counts[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (n, len(near[w]), form[w], counts.get(form[w]), root(w)) for w, n in counts.items()}


def _words(letters: str, seed: int) -> dict[str, int]:
    r = random.Random(seed)
    return {"".join(r.choices(letters, k=r.randint(5, 8))): r.randint(3, 40) for _ in range(700)}


@pytest.mark.parametrize("most", [20_000, 40])
def test_variants_equal_those_of_all_pairs(spark, monkeypatch, most):
    monkeypatch.setattr(spelling, "_INDEX_WORDS", most)
    counts = _words("ab", 1) | _words("aéÿstr", 2) | {"x" * 300: 9, "x" * 299 + "y": 4, "x" * 301: 3}
    texts = dict(enumerate(" ".join([word] * n) for word, n in counts.items()))
    found = spelling.spelling_variants(table(spark, texts)).collect()
    assert len(found) == len(counts)
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in found} == _variants(counts)


def test_words_are_runs_of_latin_letters(spark):
    texts = {1: "Grüße, GRÜßE grüße 4grüße_ abcde", 2: None, 3: "", 4: "abcde-ABCDE abcd abcd abcd", None: "abcdé Ωabcdé abcdé"}
    docs = table(spark, texts)
    found = {r.word: r.n for r in spelling.word_counts(docs).collect()}
    assert found == Counter({"grüße": 3, "abcde": 3, "abcdé": 3})
    assert {r.word: r.n for r in spelling.word_counts(docs.union(docs)).collect()} == {w: 2 * n for w, n in found.items()}
    assert spelling.spelling_variants(docs.limit(0)).count() == 0

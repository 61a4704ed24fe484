import random
import re

from cadence.llm.periodic_runs import periodic_runs
from llm.brute_force import WORD
from llm.texts import prose, table


def _runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run, by walking along each period."""
    found = {}
    for period in range(len(words) // 4, 0, -1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(6, 4 * period):
                    found[start, end - start] = period
                start = end - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def _collapsed(words: list[str]) -> str:
    repeated = {i for start, length, period in _runs(words) for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in repeated)


def _texts() -> dict[int | None, str | None]:
    r, texts = random.Random(7), {}
    for i in range(400):
        words = r.choices("a b c é".split()[:r.randint(1, 4)], k=r.choice([0, 3, 5, 6, 7, 20, 60, 150]))
        if words and i % 2:
            start, period = r.randrange(len(words)), r.randint(1, 9)
            words[start:] = (words[start:start + period] * len(words))[:len(words) - start]
        texts[i] = r.choice([" ", "\n", " \t "]).join(words)
    return texts | {900: None, 901: "", 902: " \n ", 903: "A a " * 5, None: "x " * 9}


def test_runs_equal_those_of_a_plain_search(spark):
    texts = _texts()
    docs = table(spark, texts)
    found = periodic_runs(docs.union(docs)).collect()
    assert len(found) == 2 * len(texts)
    for row in found:
        words = WORD.findall(texts[row.doc_id] or "")
        assert row.n_words == len(words)
        assert [tuple(run) for run in row.runs] == _runs(words)
        assert row.collapsed == _collapsed(words)
    assert periodic_runs(docs.limit(0)).count() == 0


def test_a_text_without_runs_keeps_its_words(spark):
    text = "One  two\nthree\ttwo one "
    assert periodic_runs(table(spark, {1: text})).first().collapsed == re.sub(r"\s+", " ", text).strip()


def test_a_line_repeated_in_a_very_long_text(spark):
    line, rest = (" ".join(f"{kind}{i}" for i in range(n)) for kind, n in (("line", 30), ("rest", 200_000)))
    found = periodic_runs(table(spark, {1: f"{line}\n" * 3000 + rest})).first()
    assert [tuple(run) for run in found.runs] == [(0, 90_000, 30)]
    assert found.collapsed == f"{line} {rest}"

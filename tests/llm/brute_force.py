"""Plain versions of the operators' definitions, for small inputs."""

from __future__ import annotations

import re
from collections import Counter
from math import exp, log, log10

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = WORD.findall(lower(text))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(texts: dict[int, str | None]) -> dict[int, int]:
    """Smallest id reachable over links of similarity 0.75 or more."""
    sets, root = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def overlap(text: str | None, items: dict[str, str | None], length: int = 13) -> tuple[int, int, list[str]]:
    """Words, words inside shared runs, and the items they come from."""
    words, hit, found = TERM.findall(lower(text)), set(), set()
    for item, other in items.items():
        terms = TERM.findall(lower(other))
        n = min(len(terms), length)
        for i in range(len(terms) - n + 1 if n else 0):
            for j in range(len(words) - n + 1):
                if words[j:j + n] == terms[i:i + n]:
                    hit.update(range(j, j + n))
                    found.add(item)
    return len(words), len(hit), sorted(found)


def unigram(texts: dict[int, str | None], learned: set[int]) -> dict[int, tuple[int, int, int, float]]:
    """Tokens, known tokens, training tokens and log-probability of every text."""
    tokens = {i: [*WORD.findall(lower(t)), None] for i, t in texts.items()}
    counts = Counter(t for i in learned for t in tokens[i])
    total = sum(counts.values())
    return {i: (len(own), sum(counts[t] > 0 for t in own), total,
                sum(log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in own)) for i, own in tokens.items()}


def exact_values(text: str) -> list[tuple[int, int, int]]:
    """Personal data by the plain patterns: start, end and kind."""
    found = [(*m.span(), 0) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(*m.span(), 1) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(d) for d in re.sub("[^0-9]", "", m[0])]
        doubled = [d * 2 - 9 * (d > 4) if i % 2 else d for i, d in enumerate(reversed(digits))]
        if 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0:
            found.append((*m.span(), 2))
    found += [(*m.span(), 3) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], s[2]))


def mixed_log10(texts: dict[int, str | None], learned: set[int]) -> dict[int, float]:
    """Log-probability of each text by mixing what 2 bytes, 4 bytes and the word before each bit predict, one bit at a time."""
    def places(text):
        data = b"\xff" * 4 + bytes(b + 32 if 65 <= b <= 90 else b for b in (text or "").encode()) + b"\xff"
        word = b""
        for i in range(4, len(data)):
            yield (("2", data[i - 2:i]), ("4", data[i - 4:i]), ("word", word)), format(data[i], "08b")
            word = b"" if data[i] in b" \t\n\v\f\r" else word + data[i:i + 1]

    seen = Counter((context, bits[:n]) for i in learned for contexts, bits in places(texts[i]) for context in contexts for n in range(9))
    out = {}
    for i, text in texts.items():
        total, refined, slope = 0.0, [0.0] * 3, [0.0] * 3
        for place, (contexts, bits) in enumerate(places(text)):
            if place and place % 128 == 0:
                refined = [s / (place + 300) for s in slope]
            odds = [[round(16 * log((seen[c, bits[:n + 1]] + 0.1) / (seen[c, bits[:n]] - seen[c, bits[:n + 1]] + 0.1))) / 16
                     for n in range(8)] for c in contexts]
            odds = [[max(-127 / 16, min(127 / 16, x)) for x in row] for row in odds]
            start = ((1.0, 0.0, 0.0), (0.1, 0.7, 0.0), (0.0, 0.6, 0.3))[any(odds[1]) + any(odds[2])]
            for n in range(8):
                mixed = sum((start[k] + refined[k]) * odds[k][n] for k in range(3))
                wrong = 1 / (1 + exp(max(-10, min(10, mixed))))
                total += log10(1 - wrong)
                for k in range(3):
                    slope[k] += wrong * odds[k][n]
        out[i] = total
    return out

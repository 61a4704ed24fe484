"""Personal data in whole texts: e-mail and network addresses, card and phone numbers.

Strict patterns find the values in their exact form.  A semi-Markov conditional random field adds those written another
way, such as a phone number without its country or a mistyped card number.  It scores whole spans of tokens by what
they hold and what stands beside them, and a dynamic program chooses boundaries and kinds of all spans of a text together.
It learns from exact values in the texts themselves, so no labels are needed.

A null text holds nothing.  Repeated rows each get their own result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.text import blocks, text_buffer

KINDS = ("email", "ip", "card", "phone")
#: Tokens that a span can have, unless it has an exact form.
LONGEST = 20
#: Characters kept on each side of a value when the field is trained.
CONTEXT = 40

_DIGITS = re.compile("[0-9]+")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]*")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Made-up numbers that aren't personal; texts may lack such forms, and the field has to know them.
OTHER_NUMBERS = ("on 2024-01-02 10:22:33 the", "from 2019-2021 and 1998-12-31 to", "rows 9 10 11 12 13 14 15 of", "at 12.05.2023 18.30 in",
                 "about 1.234.567.890 or 12 500 000 more", "build 2024.10.3.1187 for", "numbers 3-14 15-92 65-35 are", "since 31-12-1999 23 59 59")

Span = tuple[int, int, int]


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Goes from one @ to the next, so a long run of letters is read once and not from each of its places."""
    free, at = 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        local = len(_LOCAL_END.match(text[free:at][::-1])[0]) if domain else 0
        if local:
            yield at - local, domain.end(), 0
        free = domain.end() if local else at + 1
        at = text.find("@", free)


def _chains(text: str, runs: list[tuple[int, int]], between: str, most: int) -> Iterator[list[tuple[int, int]]]:
    """Neighbouring runs of digits with nothing but one character of ``between`` from each to the next."""
    chain = []
    for run in runs:
        if chain and (len(chain) == most or run[0] != chain[-1][1] + 1 or text[run[0] - 1] not in between):
            yield chain
            chain = []
        chain.append(run)
    if chain:
        yield chain


def exact_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Values in their exact form as (start, end, kind), and card-like numbers whose check digit is wrong."""
    found, doubtful = list(_emails(text)), []
    runs = [m.span() for m in _DIGITS.finditer(text)]
    for chain in _chains(text, runs, ".", 4):
        parts = [text[a:b].lstrip("0") for a, b in chain]
        if len(chain) == 4 and all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            found.append((chain[0][0], chain[-1][1], 1))
    for chain in _chains(text, runs, " -", len(runs)):
        if 14 <= sum(b - a for a, b in chain) <= 19:
            digits = "".join(text[a:b] for a, b in chain)
            (found if passes_luhn(digits) else doubtful).append((chain[0][0], chain[-1][1], 2))
    for m in _PHONE.finditer(text):
        if 10 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append((*m.span(), 3))
    return sorted(found, key=lambda s: (s[0], s[2])), doubtful


_BYTES = np.arange(256)
#: Kinds of tokens: 0 digits, 1 letters, then single characters: 2 white space, 3 to 9 as listed, 10 any other, 11 the end of a text.
_CLASS = np.full(256, 10, np.int8)
_CLASS[48:58] = 0
_CLASS[((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122) | (_BYTES >= 128)] = 1
_CLASS[[32, 9, 10, 11, 12, 13]] = 2
for _place, _sign in enumerate(".-()+@_"):
    _CLASS[ord(_sign)] = 3 + _place
DIGITS, LETTERS, SPACE, DOT, DASH, OPEN, CLOSE, PLUS, AT = range(9)
OTHER, END = 10, 11


class Spans:
    """All spans of tokens in some texts that could be personal data, with their features."""

    def __init__(self, texts: pa.Array):
        data, bounds = text_buffer(texts)
        kinds = _CLASS[data]
        first = np.ones(len(data), bool)
        first[1:] = (kinds[1:] != kinds[:-1]) | (kinds[1:] > LETTERS)
        first[bounds[:-1][bounds[:-1] < len(data)]] = True
        starts = np.flatnonzero(first)
        text = np.searchsorted(bounds, starts, side="right") - 1
        # An end token after each text keeps spans inside it.
        place = np.arange(len(starts)) + text + 1
        self.kind = np.full(len(starts) + len(bounds), END, np.int8)
        self.kind[place] = kinds[starts]
        self.size = np.zeros(len(self.kind), np.int64)
        self.size[place] = np.diff(np.append(starts, len(data)))
        self.byte = np.zeros(len(self.kind), np.int64)
        self.byte[place] = starts
        self.text = np.zeros(len(self.kind), np.int64)
        self.text[place] = text
        self.characters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
        self.bounds = bounds
        self.begin, self.end = self._candidates()

    def _sum(self, values: np.ndarray) -> np.ndarray:
        return np.concatenate(([0], np.cumsum(values, dtype=np.int64)))

    def _candidates(self) -> tuple[np.ndarray, np.ndarray]:
        kind = self.kind
        self.digits = self._sum(np.where(kind == DIGITS, self.size, 0))
        self.counts = {k: self._sum(kind == k) for k in (DIGITS, LETTERS, SPACE, DOT, DASH, OPEN, CLOSE, PLUS, AT, OTHER, END)}
        last = np.minimum(np.arange(len(kind)) + LONGEST, len(kind))
        near = (self.digits[last] - self.digits[:-1] >= 4) | (self.counts[AT][last] > self.counts[AT][:-1])
        start = np.flatnonzero(near & np.isin(kind, (DIGITS, LETTERS, OPEN, PLUS)))
        begins, ends = [], []
        for tokens in range(1, LONGEST + 1):
            a = start[start + tokens < len(kind)]
            b = a + tokens
            digits, count = self.digits[b] - self.digits[a], {k: c[b] - c[a] for k, c in self.counts.items()}
            number = (count[LETTERS] == 0) & ((digits >= 7) | ((count[DOT] == 3) & (count[DIGITS] == 4)))
            address = (count[AT] == 1) & (count[SPACE] <= 2)
            keep = (kind[b - 1] <= LETTERS) & (count[END] == 0) & (count[OTHER] == 0) & (number | address)
            begins.append(a[keep])
            ends.append(b[keep])
        return np.concatenate(begins), np.concatenate(ends)

    def features(self) -> np.ndarray:
        """One row of zeros and ones for each span."""
        a, b, kind = self.begin, self.end, self.kind
        digits, count = self.digits[b] - self.digits[a], {k: c[b] - c[a] for k, c in self.counts.items()}
        before, after, beyond = kind[a - 1], kind[b], kind[np.minimum(b + 1, len(kind) - 1)]
        columns = [np.ones(len(a), bool), kind[a] == PLUS, kind[a] == OPEN, kind[a] == LETTERS, kind[b - 1] == LETTERS,
                   count[OPEN] != count[CLOSE], count[PLUS] > 0, count[AT] > 0, count[LETTERS] > 0,
                   before <= LETTERS, np.isin(before, (PLUS, AT, DOT, DASH, 9)), (before == SPACE) & (kind[a - 2] == DIGITS),
                   after <= LETTERS, after == AT, np.isin(after, (DOT, DASH, 9)) & (beyond <= LETTERS), (after == SPACE) & (beyond == DIGITS),
                   (count[SPACE] > 0) & (count[AT] > 0), (count[AT] > 0) & (count[DOT] > 0)]
        for values, edges in ((digits, (7, 9, 10, 11, 12, 14, 16, 17, 20)), (count[DIGITS], (1, 2, 3, 4, 5)), (count[DOT], (1, 2, 3, 4)),
                              (count[SPACE], (1, 2, 3, 4)), (count[DASH], (1, 2, 3, 4))):
            level = np.searchsorted(edges, values, side="right")
            columns += [level == k for k in range(len(edges) + 1)]
        return np.stack(columns, axis=1).astype(np.float32)

    def places(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, first character and end of some spans."""
        text, last = self.text[self.begin[rows]], self.end[rows] - 1
        origin = self.characters[self.bounds[text]]
        return (text, self.characters[self.byte[self.begin[rows]]] - origin,
                self.characters[self.byte[last] + self.size[last]] - origin)


@dataclass
class Field:
    """Weights by feature and kind."""

    weights: np.ndarray


def _expected(scores: np.ndarray, slot: np.ndarray, row: np.ndarray, begin: np.ndarray, end: np.ndarray, rows: int, width: int) -> np.ndarray:
    """Probability of every span and kind, by sums over all ways to divide each passage (``row``) into spans and single tokens."""
    table = np.full((rows, width + 1, LONGEST), -np.inf)
    table[row, end, slot] = np.logaddexp.reduce(scores, axis=1)
    ahead = np.zeros((rows, width + 1))
    for t in range(1, width + 1):
        n = min(t, LONGEST)
        ways = ahead[:, t - n:t][:, ::-1] + table[:, t, :n]
        ahead[:, t] = np.logaddexp(ahead[:, t - 1], np.logaddexp.reduce(ways, axis=1))
    back = np.zeros((rows, width + 1))
    for t in range(width - 1, -1, -1):
        n = np.arange(min(width - t, LONGEST))
        ways = back[:, t + 1 + n] + table[:, t + 1 + n, n]
        back[:, t] = np.logaddexp(back[:, t + 1], np.logaddexp.reduce(ways, axis=1))
    return np.exp(scores + (ahead[row, begin] + back[row, end] - ahead[row, width])[:, None])


def train(passages: list[str], steps: int = 150, rate: float = 0.2, decay: float = 0.002) -> Field:
    """Fit the field to the exact values of ``passages`` by gradient ascent on their likelihood.

    Each phone number with a country is learned once more without it.
    """
    texts, gold = [], []
    for passage in [*passages, *OTHER_NUMBERS * 5]:
        exact, _ = exact_spans(passage)
        texts.append(passage)
        gold.append(set(exact))
        if len(exact) == 1 and exact[0][2] == 3 and " " in passage[exact[0][0]:exact[0][1]]:
            start, end, kind = exact[0]
            cut = passage.index(" ", start) + 1
            texts.append(passage[:start] + passage[cut:])
            gold.append({(start, end - (cut - start), kind)})
    spans = Spans(pa.array(texts, pa.string()))
    features = spans.features()
    weights = np.zeros((features.shape[1], len(KINDS)))
    if not len(features):
        return Field(weights)
    row, start, end = spans.places(np.arange(len(features)))
    truth = np.array([[(a, b, k) in gold[t] for k in range(len(KINDS))] for t, a, b in zip(row.tolist(), start.tolist(), end.tolist())], float)
    origin = np.flatnonzero(spans.kind == END)[:len(texts)] + 1
    begin, finish = spans.begin - origin[row], spans.end - origin[row]
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        expected = _expected(features @ weights - 1e-9, finish - begin - 1, row, begin, finish, len(texts), int(finish.max()))
        slope = features.T @ (truth - expected) / len(texts) - decay * weights
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope * slope - square)
        weights += rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return Field(weights)


def _best(candidates: list[tuple[int, int, int, float]]) -> list[Span]:
    """The spans of greatest total score that don't overlap; all scores are above that of no span, 0."""
    candidates.sort(key=lambda c: c[1])
    ends = np.array([c[1] for c in candidates])
    total, taken = [0.0], []
    for i, (start, _, _, score) in enumerate(candidates):
        before = int(np.searchsorted(ends[:i], start, side="right"))
        taken.append(total[before] + score > total[i])
        total.append(max(total[i], total[before] + score))
    chosen, i = [], len(candidates)
    while i:
        start, end, kind, _ = candidates[i - 1]
        if taken[i - 1]:
            chosen.append((start, end, kind))
            i = int(np.searchsorted(ends[:i - 1], start, side="right"))
        else:
            i -= 1
    return chosen


def find_spans(field: Field, texts: pa.Array) -> list[list[tuple[int, int, int, bool]]]:
    """For each text its spans in order: start, end, kind, and whether the form is exact.  Exact spans always stay."""
    exact = [exact_spans(t)[0] if t else [] for t in texts.to_pylist()]
    spans = Spans(texts)
    scores = spans.features() @ field.weights
    kind = scores.argmax(axis=1)
    score = scores[np.arange(len(kind)), kind]
    likely = np.flatnonzero(score > 0)
    candidates: dict[int, list] = {}
    for text, start, end, k, s in zip(*(x.tolist() for x in (*spans.places(likely), kind[likely], score[likely]))):
        candidates.setdefault(text, []).append((start, end, k, s))
    found = []
    for i, own in enumerate(exact):
        added = []
        if i in candidates:
            # Exact spans are sorted by start; the greatest end so far tells whether any of them reaches a candidate.
            begins, reach = np.array([s[0] for s in own]), np.maximum.accumulate(np.array([s[1] for s in own], int))
            free = []
            for c in candidates[i]:
                before = int(np.searchsorted(begins, c[1]))
                if not before or reach[before - 1] <= c[0]:
                    free.append(c)
            added = _best(free)
        found.append(sorted([(*s, True) for s in own] + [(*s, False) for s in added], key=lambda s: (s[0], s[2])))
    return found


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces of text around each exact value, and around digits and @ signs that belong to none."""
    for batch in batches:
        kinds, pieces = [], []
        for text in batch.column("text").to_pylist():
            exact, doubtful = exact_spans(text or "")
            values = exact + doubtful
            covered = 0
            for start, end, kind in sorted(values + [(*m.span(), len(KINDS)) for m in re.finditer("[0-9]+|@", text or "")]):
                if kind == len(KINDS) and start < covered:
                    continue
                left = text.find(" ", max(0, start - CONTEXT), start) + 1 if start > CONTEXT else 0
                right = text.rfind(" ", end, end + CONTEXT)
                piece = text[left or start:right if right >= 0 else end]
                covered = max(covered, end if kind < len(KINDS) else end + CONTEXT)
                if len(piece) <= 4 * CONTEXT and not exact_spans(piece)[1]:
                    kinds.append(kind)
                    pieces.append(piece)
        yield pa.record_batch([pa.array(kinds, pa.int32()), pa.array(pieces, pa.string())], names=["kind", "piece"])


def fit_field(docs: DataFrame, pieces_per_kind: int = 300) -> Field:
    """Train on a bounded sample of passages of ``docs``: for each kind, and for other numbers, one for each of so many hash slots."""
    pieces = docs.select("text").filter("text rlike '[0-9@]'").mapInArrow(_passages, "kind int, piece string")
    sample = (pieces.withColumn("hash", F.xxhash64("piece")).groupBy("kind", F.pmod("hash", F.lit(pieces_per_kind)).alias("slot"))
              .agg(F.min_by("piece", F.struct("hash", "piece")).alias("piece")).orderBy("kind", "slot"))
    return train([row.piece for row in sample.collect()])


def find_personal_data(docs: DataFrame, field: Field) -> DataFrame:
    """``doc_id`` and ``found`` of every row: spans by start and kind, in characters, and whether the form is ``exact``."""
    shared = docs.sparkSession.sparkContext.broadcast(field)
    entry = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("exact", pa.bool_())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found = [[(KINDS[k], start, end, exact) for start, end, k, exact in own] for own in find_spans(shared.value, block.column("text"))]
            yield pa.record_batch([block.column("doc_id"), pa.array(found, pa.list_(entry))], names=["doc_id", "found"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        find, "doc_id long, found array<struct<kind string, start long, end long, exact boolean>>")

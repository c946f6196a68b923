"""Personal data in texts: e-mail addresses, IP addresses, payment cards and phone numbers.

Plain forms are found by fixed rules and always count.  Other candidates, such
as `name [at] host [dot] org` or numbers without a country prefix, are judged by
weak supervision: labelers for form, gazetteer and context vote on every
candidate, expectation maximisation estimates from all votes how reliable each
labeler is, and a classifier of spans learns from the estimated labels.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frota.llm.batches import map_texts, text_slices
from frota.llm.logistic import fit_logistic, sigmoid

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9]){15,}+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Forms that the fixed rules leave out, one for each kind.
_WIDER = (
    re.compile(r"[A-Za-z0-9._%+-]{1,64}+ ?[\[({] ?(?:at|AT|@) ?[\])}] ?[A-Za-z0-9-]{1,63}+"
               r"(?: ?(?:\.|[\[({] ?(?:dot|DOT|\.) ?[\])}]) ?[A-Za-z0-9-]{1,63}+){1,4}+"),
    re.compile(r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])"),
    re.compile(r"(?<![0-9.])[0-9]{4}(?:[._/][0-9]{4}){3}(?![0-9.])"),
    re.compile(r"(?<![0-9A-Za-z.+-])(?:00[1-9][0-9 ]|\([0-9]{2,4}\)|0[1-9][0-9]{1,3}[ ./-])[0-9 .-]{5,14}[0-9](?![0-9A-Za-z-])"),
)

#: Top-level domains, prefixes of countries and card issuers that occur often.
_DOMAINS = frozenset("com org net edu gov io info biz eu de fr es it uk us nl ch at be pt pl se br mx".split())
_COUNTRIES = tuple("1 7 27 30 31 32 33 34 39 41 43 44 45 46 47 48 49 52 55 61 81 86 91 351 353 358".split())
_ISSUERS = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65")

#: Words before a span that speak for its kind, and words that speak against personal data.
_CUES = tuple(re.compile(rf"\b(?:{words})\b[^\n]{{0,20}}$", re.I) for words in (
    "e-?mail|mail|contact|write|correo|courriel|schreib\\w*",
    "ip|host|server|client|addr\\w*",
    "card|visa|mastercard|amex|credit|karte|carte|tarjeta",
    "tel|phone|call|mobile|fax|telefon|téléphone|teléfono|handy",
))
_COUNTER_CUES = re.compile(r"(?:\b(?:version|isbn|issn|order|invoice|page|figure|part|id|total)\b[^\n]{0,4}|[$€£#])$", re.I)

_VOTERS = 4
_SHAPES = 12


class Span(NamedTuple):
    """A place in a text, in characters; `pattern` holds kind, votes and shape as one number."""

    kind: int
    start: int
    end: int
    plain: bool
    pattern: int


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        host = _HOST.match(text, at + 1) if start < at else None
        if host:
            free = host.end()
            yield start, free
        at = text.find("@", max(free, at + 1))


def _small(number: str) -> bool:
    number = number.lstrip("0")
    return len(number) < 4 and int(number or 0) <= 255


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of all plain forms, by kind, then start."""
    found = [(0, start, end) for start, end in _emails(text)]
    found += [(1, *match.span()) for match in _IP.finditer(text) if all(map(_small, match.group().split(".")))]
    for match in _CARD.finditer(text):
        digits = _digits(match.group())
        if len(digits) <= 19 and passes_luhn(digits):
            found.append((2, *match.span()))
    found += [(3, *match.span()) for match in _PHONE.finditer(text) if 8 <= len(_digits(match.group())) <= 15]
    return found


def _votes(kind: int, text: str, start: int, end: int) -> tuple[int, ...]:
    """Votes of the labelers for form, gazetteer, context and counter-context: 1 for, -1 against, 0 no opinion."""
    span, before = text[start:end], text[max(0, start - 40):start]
    digits = _digits(span)
    if kind == 0:
        form = 1 if re.search(r"[A-Za-z]{2,}$", span) else -1
        known = 1 if re.split(r"[^A-Za-z0-9-]+", span.lower())[-1] in _DOMAINS else 0
    elif kind == 1:
        form = -1 if re.search(r"(?:^|\.)0[0-9]", span) else 1
        known = -1 if span.startswith(("0.", "127.")) else 0
    elif kind == 2:
        form = 1 if passes_luhn(digits) else -1
        known = 1 if digits.startswith(_ISSUERS) else -1
    else:
        form = 1 if 9 <= len(digits) <= 14 and len(set(digits)) > 3 else -1
        known = 1 if digits.lstrip("0").startswith(_COUNTRIES) and span[0] in "+0" and span[:2] != "01" else 0
    return form, known, int(bool(_CUES[kind].search(before))), -int(bool(_COUNTER_CUES.search(before)))


def _pattern(kind: int, text: str, start: int, end: int) -> int:
    number = kind
    for vote in _votes(kind, text, start, end):
        number = number * 3 + vote + 1
    signs = len(re.findall(r"[^0-9A-Za-z]", text[start:end]))
    return number * _SHAPES + min(signs, 5) * 2 + (end < len(text) and text[end].isalnum())


def candidates(text: str) -> list[Span]:
    """All plain and wider forms, by kind, then start; wider forms never overlap plain ones or each other."""
    plain = plain_spans(text)
    taken = sorted((start, end) for _, start, end in plain)
    found = [Span(kind, start, end, True, _pattern(kind, text, start, end)) for kind, start, end in plain]
    wider = sorted((match.start(), match.end(), kind) for kind, form in enumerate(_WIDER) for match in form.finditer(text))
    at = free = 0
    for start, end, kind in wider:
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if start >= free and (at == len(taken) or taken[at][0] >= end):
            found.append(Span(kind, start, end, False, _pattern(kind, text, start, end)))
            free = end
    return sorted(found)


def _unpack(patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Kinds, votes (0 against, 1 no opinion, 2 for) and shapes of patterns."""
    rest, shape = np.divmod(patterns, _SHAPES)
    votes = np.stack([rest // 3 ** (_VOTERS - 1 - i) % 3 for i in range(_VOTERS)], axis=1)
    return rest // 3 ** _VOTERS, votes, shape


def estimate_labels(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Chance of personal data for each combination of votes, by expectation maximisation.

    Labelers are independent given the truth; the first guess is the majority.
    """
    chance = 0.5 + 0.4 * np.sign((votes - 1).sum(axis=1))
    for _ in range(rounds):
        logs = np.zeros((len(votes), 2))
        for truth, weight in enumerate((counts * (1 - chance), counts * chance)):
            logs[:, truth] = np.log(weight.sum() + 1)
            for voter in range(votes.shape[1]):
                tally = np.bincount(votes[:, voter], weight, 3) + 1
                logs[:, truth] += np.log(tally / tally.sum())[votes[:, voter]]
        chance = sigmoid(logs[:, 1] - logs[:, 0])
    return chance


def accepted_patterns(counts: dict[int, int], least: float = 0.9) -> frozenset[int]:
    """The patterns that the span classifier takes for personal data with a chance of `least`."""
    if not counts:
        return frozenset()
    patterns = np.array(sorted(counts))
    weight = np.array([counts[pattern] for pattern in patterns.tolist()], float)
    kinds, votes, shapes = _unpack(patterns)
    labels = np.zeros(len(patterns))
    for kind in np.unique(kinds):
        own = kinds == kind
        labels[own] = estimate_labels(votes[own], weight[own])
    features = [kinds[:, None] == np.arange(len(KINDS)), shapes[:, None] == np.arange(_SHAPES)]
    features += [votes[:, [voter]] == np.arange(3) for voter in range(_VOTERS)]
    rows = np.concatenate(features, axis=1).astype(np.float32)
    weights, offset = fit_logistic(rows, labels, penalty=1e-4, counts=weight)
    supported = (votes == 2).sum(axis=1) > (votes == 0).sum(axis=1)
    return frozenset(patterns[(sigmoid(rows @ weights + offset) >= least) & supported].tolist())


def train(docs: DataFrame) -> frozenset[int]:
    """Learns from the candidates of all documents which patterns are personal data.

    Candidates come to the driver as counts per pattern, of which there are
    at most a few thousand, whatever the number of documents.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[int] = Counter()
        for batch in batches:
            for part in text_slices(batch):
                counts.update(span.pattern for text in part.column("text").to_pylist() if text for span in candidates(text))
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.int64()), pa.array(list(counts.values()), pa.int64())],
                                         ["pattern", "n"])

    rows = docs.select("text").mapInArrow(run, "pattern long, n long").groupBy("pattern").agg(F.sum("n").alias("n")).collect()
    return accepted_patterns({row.pattern: row.n for row in rows})


def find(docs: DataFrame, accepted: frozenset[int], keep: Sequence[str] | None = None) -> DataFrame:
    """Adds `spans`: kind, start and end (in characters, end exclusive) and whether it is a plain form.

    Spans are ordered by kind as in KINDS, then by start.  NULL and empty texts have none.
    """
    def run(texts: list[str]) -> list:
        return [[[{"kind": KINDS[span.kind], "start": span.start, "end": span.end, "plain": span.plain}
                  for span in candidates(text) if span.plain or span.pattern in accepted] for text in texts]]

    return map_texts(docs, run, "spans array<struct<kind: string, start: int, end: int, plain: boolean>>", keep=keep)


def mask_text(text: str, accepted: frozenset[int]) -> str:
    """The text with each span replaced by its kind in angle brackets; of overlapping spans the first one counts."""
    parts, free = [], 0
    for span in sorted(candidates(text), key=lambda span: (span.start, -span.end)):
        if span.end > free and (span.plain or span.pattern in accepted):
            if span.start >= free:
                parts += [text[free:span.start], f"<{KINDS[span.kind]}>"]
            free = span.end
    return "".join([*parts, text[free:]])


def mask(docs: DataFrame, accepted: frozenset[int]) -> DataFrame:
    """Adds `masked`, each whole text without its personal data; NULL becomes the empty text."""
    return map_texts(docs, lambda texts: [[mask_text(text, accepted) for text in texts]], "masked string")

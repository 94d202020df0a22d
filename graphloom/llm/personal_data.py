"""E-mail addresses, IP addresses, card numbers and phone numbers in texts.

Strict patterns find what is plainly personal data.  They miss some of it: two
card numbers in a row look like one that is too long, phone numbers often lack
their country code, and some addresses have spaces around the ``@``.  So generous
generators also propose every span that could be meant, overlaps included, and
boosted trees decide which of them to add.  The trees learned from the strict
matches, as they stand and rewritten in those looser ways.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.llm.arrow_text import map_texts
from graphloom.llm.boosted_trees import BoostedTrees, fit
from graphloom.llm.samples import hash_sample

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

# The lookbehinds only skip starts inside a run of digits, which match no better
# than the run's first digit; they keep long runs linear.
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_END = re.compile(r"[^A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_NUMBER_RUN = re.compile(r"\+?\(?[0-9](?:[ ().+-]{0,3}[0-9])+")
_GROUP = re.compile(r"[0-9]+")
_LOOSE_EMAIL = re.compile(r" ?@ ?([A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*)")

_COUNTRY_CODE = re.compile(r"\+\(?[0-9]{1,3}\)?[ .-]+")
_CALL = re.compile(r"(?i)(?:\btel|phon|fon|fax|mobil|móvil|handy|\bcell|\bcall|whatsapp)[^\W\d]{0,6}[^\w(+]{1,3}$")

#: Common ways to write phone numbers and addresses, and numbers of other kinds,
#: so that the trees know them even if a corpus has no strict match to learn
#: from.  All are made up.
_KNOWN = (
    "or +1 (202) 555-0143 if",
    "or +44 20 7946 0958 if",
    "or +49 30 2312 5007 if",
    "or +33 1 99 00 12 34 if",
    "or jo.doe@mail.example.org if",
    "or info@example.com if",
    "or al@ex.org if",
    "or sam1@web.example.net if",
    "or a.very.long.name@example.com if",
    "or 1 2 3 4 5 6 7 8 9 10 11 12 if",
    "or 2019 2020 2021 2022 if",
    "or 978-3-16-148410-0 if",
    "or 2024-01-15 if",
)
_KNOWN_WEIGHT = 20


def _number(digits: str) -> int:
    """``int`` without its limit on leading zeros."""
    return int(digits.lstrip("0") or 0)


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    """The check-sum rule of card numbers."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _local_start(text: str, at: int, least: int) -> int:
    """Where the run of local-part characters that ends before ``at`` begins."""
    start = at
    while start > least and not _LOCAL_END.match(text, start - 1):
        start -= 1
    return start


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        if domain and (start := _local_start(text, at, done)) < at:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def strict_matches(text: str) -> Iterator[tuple[Span, bool]]:
    """Each kind's leftmost, non-overlapping matches, and whether their numbers are valid.

    An address has parts of at most 255, a card number 12 to 19 digits that
    pass the Luhn check, a phone number 9 to 15 digits.
    """
    for start, end in _emails(text):
        yield ("email", start, end), True
    if not _GROUP.search(text):
        return
    for m in _IP.finditer(text):
        yield ("ip", *m.span()), all(len(part.lstrip("0")) <= 3 and _number(part) <= 255 for part in m[0].split("."))
    for m in _CARD.finditer(text):
        digits = _digits(m[0])
        yield ("card", *m.span()), 12 <= len(digits) <= 19 and passes_luhn(digits)
    for m in _PHONE.finditer(text):
        yield ("phone", *m.span()), 9 <= len(_digits(m[0])) <= 15


def candidates(text: str) -> Iterator[Span]:
    """All spans that could be personal data, overlapping ones too."""
    for m in _LOOSE_EMAIL.finditer(text):
        if (start := _local_start(text, m.start(), 0)) < m.start():
            yield "email", start, m.end()
    if not _GROUP.search(text):
        return
    for run in _NUMBER_RUN.finditer(text):
        groups = [m.span() for m in _GROUP.finditer(text, *run.span())]
        plus = None
        for i, (start, _) in enumerate(groups):
            after_code = plus is not None
            plus = start - 1 if text[start - 1 : start] == "+" else start - 2 if text[max(start - 2, 0) : start] == "+(" else None
            digits = 0
            for j in range(i, len(groups)):
                between = text[groups[j - 1][1] : groups[j][0]] if j > i else ""
                digits += groups[j][1] - groups[j][0]
                if digits > 19 or "+" in between:
                    break
                if digits >= 12 and not re.search(r"[^0-9 -]|[ -]{2}", text[start : groups[j][1]]):
                    yield "card", start, groups[j][1]
                if plus is not None and 9 <= digits <= 15:
                    yield "phone", plus, groups[j][1]
                if plus is None and not after_code and 7 <= digits <= 15:
                    yield "phone", start - (text[start - 1 : start] == "("), groups[j][1]
                if j == i + 3 and digits <= 12 and text.count(".", start, groups[j][1]) == 3:
                    yield "ip", start, groups[j][1]


def _neighbour(char: str) -> int:
    return 0 if not char or char.isspace() else 1 if char.isalpha() else 2 if char.isdigit() else 3


def span_features(text: str, span: Span) -> list[float]:
    """Numbers that describe a span's format and what stands around it."""
    kind, start, end = span
    inside = text[start:end]
    groups = [len(g) for g in _GROUP.findall(inside)] or [0]
    digits = _digits(inside)
    labels = inside.rpartition("@")[2].split(".")
    return [
        KINDS.index(kind),
        len(inside),
        len(digits),
        len(groups),
        min(groups),
        max(groups),
        groups[0],
        groups[-1],
        inside.count(" "),
        inside.count("-"),
        inside.count("."),
        inside.count("("),
        inside.count("(") - inside.count(")"),
        inside.startswith("+"),
        passes_luhn(digits) if kind == "card" else 0,
        max(_number(g) for g in _GROUP.findall(inside)) if kind == "ip" else 0,
        len(labels) if kind == "email" else 0,
        labels[-1].isalpha() if kind == "email" else 0,
        " @" in inside,
        "@ " in inside,
        bool(_CALL.search(text[max(start - 20, 0) : start])) if kind == "phone" else 0,
        _neighbour(text[max(start - 1, 0) : start]),
        _neighbour(text[end : end + 1]),
    ]


@dataclass(frozen=True)
class PersonalDataModel:
    """Boosted trees and, per kind, the probability from which a span is taken."""

    trees: BoostedTrees
    thresholds: dict[str, float]


class _Cover:
    """The characters of a text that some spans cover."""

    def __init__(self, text: str, spans: list[Span]):
        self.marks = bytearray(len(text))
        for span in spans:
            self.add(span)

    def add(self, span: Span) -> None:
        self.marks[span[1] : span[2]] = b"\1" * (span[2] - span[1])

    def touches(self, span: Span) -> bool:
        return self.marks.find(1, span[1], span[2]) >= 0


def _rewritten(text: str, span: Span) -> Iterator[list[float]]:
    """Labelled examples of how else the data of a strict match could be written.

    Phone numbers lose their country code; without any separator they count only
    after a word such as "phone", since any number could look like that.
    Addresses get spaces around the ``@``; a word before a name like
    ``@host.org``, before a price or before a single word is no address.
    """
    kind, start, end = span
    before, inside, after = text[max(start - 20, 0) : start], text[start:end], text[end : end + 1]

    def example(label: int, written: str, before: str = before) -> list[float]:
        place = (kind, len(before), len(before) + len(written))
        return [float(label), *map(float, span_features(before + written + after, place))]

    if kind == "email":
        local, _, domain = inside.partition("@")
        if domain.rpartition(".")[2].isalpha():
            yield from (example(1, f"{local}{at}{domain}") for at in (" @ ", "@ "))
            no_address = (f"{local} @{domain}", f"{local} @ {domain.partition('.')[0]}", f"{local} @ 1.50")
            yield from (example(0, written) for written in no_address)
    if kind == "phone" and (code := _COUNTRY_CODE.match(inside)):
        national = inside[code.end() :]
        groups = _GROUP.findall(national)
        if len("".join(groups)) >= 7:
            if len(groups) > 1:
                joined = [separator.join(groups) for separator in " -."]
                yield from (example(1, written) for written in (national, *joined, *("0" + j for j in joined)))
            yield example(1, "".join(groups), "phone: ")
            yield example(0, "".join(groups), " ")


def _looks(features: list[float]) -> tuple:
    """What a phone number looks like, whatever text is around it."""
    *form, called, before, after = features
    return (*form, called and form[3] == 1, before in (1, 2), after in (1, 2))


def _examples(text: str) -> list[list[float]]:
    """Labelled candidates: 1 for a valid strict match, 0 for another span.

    Strict matches also count as :func:`_rewritten`.  Spans inside a match with
    too many digits are left out, since it may hide real data, and so are
    addresses with a space after the ``@``, which may be real.
    """
    matches = list(strict_matches(text))
    valid = {span for span, ok in matches if ok}
    most = {"card": 19, "phone": 15}
    hidden = _Cover(
        text,
        [
            (kind, start, end)
            for (kind, start, end), ok in matches
            if not ok and kind in most and len(_digits(text[start:end])) > most[kind]
        ],
    )

    def doubtful(span: Span) -> bool:
        _, spaced, domain = text[span[1] : span[2]].partition("@ ")
        return hidden.touches(span) or bool(spaced and "." in domain and domain.rpartition(".")[2].isalpha())

    found = [
        [float(span in valid), *span_features(text, span)]
        for span in dict.fromkeys([*candidates(text), *valid])
        if span in valid or not doubtful(span)
    ]
    return found + [example for span in sorted(valid) for example in _rewritten(text, span)]


def train_personal_data_model(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    sample: int = 20_000,
    examples: int = 50_000,
    precision: float = 0.99,
) -> PersonalDataModel:
    """Learn what personal data looks like from the strict matches in a sample.

    A few common ways to write numbers and addresses are always learned too.
    Uses at most ``examples`` candidate spans from at most ``sample``
    documents, chosen by the hash of their ids.  Half of them grow the trees.
    With the others each kind gets the lowest threshold at which ``precision``
    of the taken spans are right; a kind that never gets there takes none.
    """

    def start():
        return lambda texts: [[_examples(text) for text in texts]]

    chosen = docs.join(F.broadcast(hash_sample(docs, id_col, sample)), id_col, "left_semi")
    found = map_texts(chosen, id_col, text_col, "examples array<array<double>>", start)
    # In order of a hash, so that reruns pick the same ones.
    spans = found.select(F.explode("examples").alias("example")).orderBy(F.xxhash64("example")).limit(examples)
    rows = [r["example"] for r in spans.collect()]
    known = [example for text in _KNOWN for example in _examples(text)]
    phone = KINDS.index("phone")
    numbers = {_looks(row[1:]) for row in [*known, *rows] if row[0] and row[1] == phone}
    # What looks just like a phone number is no example of something else.
    known, data = (
        np.array([row for row in part if row[0] or row[1] != phone or _looks(row[1:]) not in numbers], dtype=float)
        for part in (known, rows)
    )
    data = data.reshape(-1, known.shape[1])
    data = data[np.lexsort(data.T)]  # the same model whatever the order of rows
    grown, held = np.concatenate([data[::2], *[known] * _KNOWN_WEIGHT]), np.concatenate([data[1::2], known])
    trees = fit(grown[:, 1:], grown[:, 0])
    p = trees.probability(held[:, 1:])
    thresholds = {}
    for i, kind in enumerate(KINDS):
        mine = held[:, 1] == i
        order = np.argsort(-p[mine], kind="stable")
        right = np.cumsum(held[mine, 0][order]) / np.arange(1, mine.sum() + 1)
        enough = np.flatnonzero(right >= precision)
        # Halfway to the next span, since data from elsewhere may score a little lower.
        ranked = np.append(p[mine][order], 0.0)
        thresholds[kind] = max(0.5, float(ranked[enough[-1] :][:2].mean())) if len(enough) else 2.0
    return PersonalDataModel(trees, thresholds)


def find_spans(text: str, model: PersonalDataModel) -> tuple[list[Span], list[Span]]:
    """The strict spans of a text, and these together with what the model adds.

    Added spans overlap neither strict ones nor each other; likelier ones come
    first.  Both lists are in order of start and then of kind.
    """
    strict = [span for span, valid in strict_matches(text) if valid]
    taken, cover = list(strict), _Cover(text, strict)
    open_spans = [span for span in candidates(text) if not cover.touches(span)]
    if open_spans:
        p = model.trees.probability(np.array([span_features(text, span) for span in open_spans], dtype=float))
        for i in np.argsort(-p, kind="stable"):
            if p[i] >= model.thresholds[open_spans[i][0]] and not cover.touches(open_spans[i]):
                taken.append(open_spans[i])
                cover.add(open_spans[i])
    by_place = lambda span: (span[1], KINDS.index(span[0]), span[2])
    return sorted(strict, key=by_place), sorted(taken, key=by_place)


_SPANS = "array<struct<kind: string, start: int, end: int>>"


def find_personal_data(
    docs: DataFrame, model: PersonalDataModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(doc_id, strict_spans, spans)`` of every row's whole text.

    Spans are ``(kind, start, end)`` in code points, the end exclusive.
    ``spans`` holds the strict ones and those that the model adds.  NULL and
    empty texts have none.
    """

    def start():
        return lambda texts: list(zip(*(find_spans(text, model) for text in texts)))

    return map_texts(docs, id_col, text_col, f"strict_spans {_SPANS}, spans {_SPANS}", start)


def redact(text: str, spans: list[Span]) -> str:
    """The text with ``[KIND]`` in place of each span."""
    out, done = [], 0
    for kind, start, end in spans:
        if end > done:
            out += [text[done : max(start, done)], f"[{kind.upper()}]"]
            done = end
    return "".join([*out, text[done:]])

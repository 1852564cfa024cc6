"""Personal data in texts: fixed patterns, and a skip-chain conditional random field that adds inconsistent repeats.

The patterns find well-formed e-mail addresses, IP addresses, payment cards and phone numbers. People repeat such data
in other forms ("0049 30 ..." after "+49 30 ...", or an address without its domain). The random field labels those
weaker mentions: neighbouring mentions are linked in a chain, and distant mentions of the same address or number are
linked to a well-formed one, if there is any, by skip edges that favour equal labels. Loopy message passing then decides for each document as a whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
#: Label 0 is "no personal data", label i + 1 is KINDS[i].
LABELS = 1 + len(KINDS)
SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"

#: Share of weak mentions whose training label (none) is taken to be wrong.
LABEL_NOISE = 0.02
#: Log-potential by which a skip edge favours equal labels at its ends.
CONSISTENCY = 8.0
#: Chain potentials stay within this of 0.
CHAIN_LIMIT = 0.5
#: Each kind has at least this share of the label noise, however rare it is among mentions of the same form. A skip edge
#: to a settled mention then outweighs the form and both neighbours:
#: LABEL_NOISE * LEAST_SHARE * exp(CONSISTENCY) > (1 - LABEL_NOISE) * exp(4 * CHAIN_LIMIT).
LEAST_SHARE = 0.125
ROUNDS = 8
#: Mentions further apart than this many characters are not linked in the chain.
CHAIN_GAP = 40
MIN_NUMBER_DIGITS = 7

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"(?<![A-Za-z0-9_])[0-9](?:[ ().-]{0,2}[0-9])++(?![A-Za-z0-9_])")
_DIGIT = re.compile("[0-9]")
_NOT_DIGIT = re.compile("[^0-9]+")

Span = tuple[int, int, int]  # start, kind, end


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Address spans; each @ is tried with the whole run of name characters before it."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Well-formed personal data by (start, kind, end); of one kind, spans do not overlap."""
    spans = [(start, 0, end) for start, end in _emails(text)]
    if _DIGIT.search(text):
        spans += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
                  if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = _NOT_DIGIT.sub("", m[0])
            if 12 <= len(digits) <= 19 and _luhn(digits):
                spans.append((m.start(), 2, m.end()))
        if "+" in text:
            spans += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text)
                      if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return sorted(spans)


@dataclass
class Mention:
    """A place that may hold personal data. ``label`` is None if the patterns leave it open."""

    start: int
    end: int
    label: int | None
    feature: str
    key: str


def _number_key(text: str) -> str:
    return _NOT_DIGIT.sub("", text).lstrip("0")


def _address_key(text: str) -> str:
    """The parts of an IP address, kept apart: 19.216.81.1 and 1.92.168.11 have the same digits."""
    return ".".join(part.lstrip("0") or "0" for part in _NOT_DIGIT.split(text.strip(" ().-")))


def mentions(text: str, found: list[Span]) -> list[Mention]:
    """The pattern spans, other long numbers, and repeats of the names of found addresses, by start."""
    taken = sorted((start, end) for start, _, end in found)
    out, names, addresses = [], set(), set()
    for start, kind, end in found:
        place = text[start:end]
        key = place[:place.index("@")].lower() if kind == 0 else _address_key(place) if kind == 1 else _number_key(place)
        if kind == 1:
            addresses.add(key)
        out.append(Mention(start, end, kind + 1, _feature(text[start:end]), key))
        if kind == 0 and len(key) >= 5 and not key.isalpha():
            names.add(key)
    open_places = [(m.start(), m.end()) for m in _NUMBER.finditer(text)
                   if len(_NOT_DIGIT.sub("", m[0])) >= MIN_NUMBER_DIGITS] if _DIGIT.search(text) else []
    if names:
        places = re.compile(r"(?<![A-Za-z0-9._%+-])(?:" + "|".join(map(re.escape, sorted(names, reverse=True))) + r")(?![A-Za-z0-9_%+-])", re.I | re.A)
        open_places += [m.span() for m in places.finditer(text)]
    at, last = 0, 0
    for start, end in sorted(open_places):
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if start >= last and (at == len(taken) or taken[at][0] >= end):
            place = text[start:end]
            if not place[0].isdigit() or place.lower() in names:
                key = place.lower()
            else:
                key = parts if (parts := _address_key(place)) in addresses else _number_key(place)
            out.append(Mention(start, end, None, _feature(place), key))
            last = end
    return sorted(out, key=lambda m: m.start)


def _feature(place: str) -> str:
    """The mention's outer form, without the signs by which the patterns tell kinds apart."""
    digits = len(_NOT_DIGIT.sub("", place))
    letters = any(c.isalpha() for c in place)
    return f"{'word' if letters else 'number'}{min(digits, 20) if not letters else ''}"


@dataclass
class SkipChainField:
    """Log-potentials: ``unary`` of open mentions by feature, ``chain`` for neighbours, ``consistency`` for skip edges."""

    unary: dict[str, np.ndarray]
    chain: np.ndarray
    consistency: float = CONSISTENCY

    @classmethod
    def fit(cls, features: list[tuple[str, int, int]], transitions: list[tuple[int, int, int]]) -> SkipChainField:
        """Piecewise maximum likelihood from counted (feature, label, n) and (label, next label, n), smoothed.

        An open mention is none of the kinds, save for the label noise; that share goes to the kinds that settled
        mentions of the same form have, none less than ``LEAST_SHARE``. Chain potentials are kept small, so only skip
        edges can outweigh this, and one to a settled mention always does.
        """
        kinds: dict[str, np.ndarray] = {"": np.ones(len(KINDS))}
        for feature, label, n in features:
            if label:
                kinds.setdefault(feature, np.ones(len(KINDS)))[label - 1] += n
        shares = {feature: LEAST_SHARE + (1 - len(KINDS) * LEAST_SHARE) * counts / counts.sum() for feature, counts in kinds.items()}
        unary = {feature: np.log(np.array([1 - LABEL_NOISE, *(LABEL_NOISE * share)])) for feature, share in shares.items()}
        pairs = np.ones((LABELS, LABELS))
        for label, following, n in transitions:
            pairs[label, following] += n
        pairs /= pairs.sum()
        chain = np.log(pairs / pairs.sum(1, keepdims=True) / pairs.sum(0, keepdims=True))
        return cls(unary, np.clip(chain, -CHAIN_LIMIT, CHAIN_LIMIT))

    def labels(self, places: list[Mention]) -> np.ndarray:
        """Most probable label of each mention after loopy sum-product message passing."""
        local = np.array([self.unary.get(m.feature, self.unary[""]) if m.label is None
                          else np.where(np.arange(LABELS) == m.label, 0.0, -np.inf) for m in places])
        edges = [(i - 1, i, 0) for i in range(1, len(places)) if places[i].start - places[i - 1].end <= CHAIN_GAP]
        twin = {m.key: i for i, m in enumerate(places) if m.label is not None}
        for i, m in enumerate(places):
            if m.label is None:
                if m.key in twin:
                    edges.append((twin[m.key], i, 1))
                else:
                    twin[m.key] = i
        if not edges:
            return local.argmax(1)
        tail, head, skip = np.array(edges).T
        factor = np.where(skip[:, None, None] == 1, self.consistency * np.eye(LABELS), self.chain)
        source, target = np.concatenate([tail, head]), np.concatenate([head, tail])
        factor = np.exp(np.concatenate([factor, factor.transpose(0, 2, 1)]))
        back = np.concatenate([np.arange(len(tail)) + len(tail), np.arange(len(tail))])
        messages = np.zeros((len(source), LABELS))
        for _ in range(min(ROUNDS, 2 * len(places))):
            belief = local.copy()
            np.add.at(belief, target, messages)
            sent = belief[source] - messages[back]
            sent = np.exp(sent - sent.max(1, keepdims=True))
            messages = np.log(np.einsum("ei,eij->ej", sent, factor))
            messages -= messages.max(1, keepdims=True)
        belief = local.copy()
        np.add.at(belief, target, messages)
        return belief.argmax(1)


def fit_field(documents: DataFrame, text_column: str = "text") -> SkipChainField:
    """Fit the field on the pattern labels of all documents; tasks return counts only."""

    @F.arrow_udf("array<string>")
    def observe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = []
            for text in texts:
                places = mentions(text := text.as_py() or "", pattern_spans(text))
                rows.append([f"{m.feature} {m.label or 0}" for m in places]
                            + [f"> {a.label or 0} {b.label or 0}" for a, b in zip(places, places[1:]) if b.start - a.end <= CHAIN_GAP])
            yield pa.array(rows, pa.list_(pa.string()))

    counts = documents.select(F.explode(observe(F.col(text_column))).alias("seen")).groupBy("seen").count().collect()
    seen = [(row["seen"].split(" "), row["count"]) for row in sorted(counts)]
    return SkipChainField.fit([(s[0], int(s[1]), n) for s, n in seen if s[0] != ">"],
                              [(int(s[1]), int(s[2]), n) for s, n in seen if s[0] == ">"])


def personal_spans(text: str, field: SkipChainField) -> tuple[list[Span], list[Span]]:
    """Pattern spans, and the spans that the field adds to them."""
    found = pattern_spans(text)
    if not found:
        return [], []  # with no settled mention, every open one keeps its own best label, which is none
    places = mentions(text, found)
    if all(m.label is not None for m in places):
        return found, []
    added = [(m.start, int(label) - 1, m.end) for m, label in zip(places, field.labels(places)) if m.label is None and label]
    return found, added


def find_personal_data(text: Column | str, field: SkipChainField) -> Column:
    """Struct of ``base`` (pattern spans) and ``added`` (spans from the field), in code points, end exclusive.

    NULL and empty texts have no spans. Whole texts are read; time grows with their length.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    @F.arrow_udf(f"struct<base:{SPANS_TYPE},added:{SPANS_TYPE}>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = [personal_spans(text.as_py() or "", field) for text in texts]
            yield pa.StructArray.from_arrays([
                pa.array([[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in row[i]] for row in rows], pa.list_(span))
                for i in range(2)], ["base", "added"])

    return find(F.col(text) if isinstance(text, str) else text)

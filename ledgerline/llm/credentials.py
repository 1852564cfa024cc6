"""Secrets in texts: fixed patterns, and weaker credential parts that count only beside their complement.

A user name, a short password or a host address alone proves nothing. Together within a few lines they are a working
credential. Weak parts are therefore joined with the other parts of the same text by position, and only those with a
complementary part in reach are reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import fresh_name, stored

KINDS = ("assign", "access", "hex")
IDENTIFIER, SECRET, ENDPOINT = ROLES = ("identifier", "secret", "endpoint")
#: The role that a pattern match plays for the weak parts around it.
ROLE_OF_KIND = {"assign": SECRET, "access": IDENTIFIER, "hex": SECRET}
#: Roles of which one must be in reach before a weak part is reported.
COMPLEMENTS = {IDENTIFIER: [SECRET], SECRET: [IDENTIFIER, ENDPOINT], ENDPOINT: [SECRET]}
#: Parts further apart than this many characters do not belong together.
SCOPE = 200
MASK = "[secret]"
SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"

_ASSIGN = re.compile(r"""(?ai:(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+))""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_WEAK = {
    IDENTIFIER: re.compile(r"""(?ai:\b(?:user(?:_?name)?|login|account|client_?id|access_?key_?id)["']?\x20?[:=]\x20?["']?[a-z0-9@+/_.-]{3,})"""),
    SECRET: re.compile(r"""(?ai:\b(?:pass|pwd|pin|auth|credentials?|private_?key|client_?key)["']?\x20?[:=]\x20?["']?[a-z0-9+/_.=-]{4,})"""),
    ENDPOINT: re.compile(r"""(?ai:\b(?:(?:jdbc:)?[a-z][a-z0-9+]{1,15}://[a-z0-9._-]+(?::[0-9]{1,5})?|(?:host|server|endpoint)["']?\x20?[:=]\x20?["']?[a-z0-9._-]{4,}))"""),
}

Span = tuple[int, str, int]  # start, kind, end


def pattern_spans(text: str) -> list[Span]:
    """Matches that are secrets by themselves, by start, then in the order of ``KINDS``."""
    assigned = _ASSIGN.finditer(text) if ":" in text or "=" in text else ()
    spans = [(m.start(), 0, m.end()) for m in assigned if m.end(1) - m.start(1) >= 6]
    spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return [(start, KINDS[kind], end) for start, kind, end in sorted(spans)]


def weak_parts(text: str, found: list[Span]) -> list[Span]:
    """Credential parts outside the given spans, by start; of overlapping ones the first stays."""
    if ":" not in text and "=" not in text:
        return []
    parts = sorted((m.start(), role, m.end()) for role, pattern in _WEAK.items() for m in pattern.finditer(text))
    out, at, last = [], 0, 0
    taken = sorted((start, end) for start, _, end in found)
    for start, role, end in parts:
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if start >= last and (at == len(taken) or taken[at][0] >= end):
            out.append((start, role, end))
            last = end
    return out


def _scan(text: Column) -> Column:
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    @F.arrow_udf(f"struct<base:{SPANS_TYPE},weak:{SPANS_TYPE}>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = [(found := pattern_spans(text := t.as_py() or ""), weak_parts(text, found)) for t in texts]
            yield pa.StructArray.from_arrays([
                pa.array([[{"kind": k, "start": s, "end": e} for s, k, e in row[i]] for row in rows], span)
                for i in range(2)], ["base", "weak"])

    return scan(text)


def find_secrets(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", scope: int = SCOPE) -> DataFrame:
    """One row for each input row: the id column, ``text_hash``, ``base`` (pattern spans) and ``linked`` (weak parts kept).

    Spans are in code points, end exclusive. NULL and empty texts have none; repeated rows stay repeated; an empty
    table gives an empty result. Texts are read once. The parts found are written as a table of their own and joined
    by text and interval: parts are cut into cells as long as the scope, and each cell keeps just the first and last
    start of each role, which decides the reach from neighbouring cells exactly. A text full of parts therefore joins
    three rows with each part, not all pairs.
    """
    found = stored(documents.select(
        F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash"), _scan(F.col(text_column)).alias("s"),
    ).select("id", "text_hash", "s.*").withColumn("row", F.monotonically_increasing_id()), "secrets")
    weak = found.filter(F.size("weak") > 0)
    role = F.create_map(*(F.lit(x) for pair in (ROLE_OF_KIND | {r: r for r in ROLES}).items() for x in pair))
    cells = (weak.select("row", F.explode(F.concat("base", "weak")).alias("part"))
             .groupBy("row", role[F.col("part.kind")].alias("role"), F.floor(F.col("part.start") / scope).alias("cell"))
             .agg(F.min("part.start").alias("first"), F.max("part.start").alias("last")))
    needed = F.create_map(*(x for r in ROLES for x in (F.lit(r), F.array(*map(F.lit, COMPLEMENTS[r])))))
    parts = weak.select("row", F.explode("weak").alias("part")).withColumn("cell", F.floor(F.col("part.start") / scope))
    reach = parts.withColumn("cell", F.explode(F.array(F.col("cell") - 1, F.col("cell"), F.col("cell") + 1)))
    reach = reach.withColumn("role", F.explode(needed[F.col("part.kind")]))
    linked = (reach.join(cells, ["row", "role", "cell"])
              .filter((F.col("first") <= F.col("part.start") + scope) & (F.col("last") >= F.col("part.start") - scope))
              .groupBy("row").agg(F.array_sort(F.collect_set(F.struct("part.start", "part.kind", "part.end"))).alias("linked")))
    linked = linked.withColumn("linked", F.transform("linked", lambda p: F.struct(p["kind"].alias("kind"), p["start"].alias("start"), p["end"].alias("end"))))
    return found.join(linked, "row", "left").select(
        F.col("id").alias(id_column), "text_hash", "base", F.coalesce("linked", F.array().cast(SPANS_TYPE)).alias("linked"))


def mask_secrets(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 length_column: str | None = "n_chars", mask: str = MASK) -> DataFrame:
    """``documents`` with every found secret replaced by ``mask``; all rows and columns are kept.

    Endpoints stay readable: an address is evidence for the parts beside it, not a secret. The length column, if any,
    is set to the new length of changed texts. Only texts with findings are changed; they are matched by id and hash.
    """
    found = find_secrets(documents, id_column, text_column)
    hidden = F.filter(F.concat("base", "linked"), lambda s: s["kind"] != ENDPOINT)
    found = stored(found.select(F.col(id_column).alias("id"), "text_hash", hidden.alias("spans"))
                   .filter(F.size("spans") > 0).dropDuplicates(["id", "text_hash"]), "secrets")

    @F.arrow_udf("string")
    def masked(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for texts, spans in batches:
            yield pa.array([_masked(t.as_py(), s.as_py(), mask) for t, s in zip(texts, spans)], pa.string())

    hits = fresh_name(documents, "secret_spans")
    same = documents[id_column].eqNullSafe(found["id"]) & (F.xxhash64(documents[text_column]) == found["text_hash"])
    joined = documents.join(found, same, "left").select(*(documents[c] for c in documents.columns), found["spans"].alias(hits))
    text = F.when(F.col(hits).isNotNull(), masked(F.col(text_column), F.col(hits))).otherwise(F.col(text_column))
    changed = joined.withColumn(text_column, text)
    if length_column:
        changed = changed.withColumn(length_column, F.when(F.col(hits).isNotNull(), F.char_length(text_column).cast(
            documents.schema[length_column].dataType)).otherwise(F.col(length_column)))
    return changed.drop(hits)


def _masked(text: str | None, spans: list[dict] | None, mask: str) -> str | None:
    """The text with each run of overlapping spans replaced by one mask."""
    if not text or not spans:
        return text
    pieces, at = [], 0
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if start >= at:
            pieces += [text[at:start], mask]
        at = max(at, end)
    return "".join([*pieces, text[at:]])

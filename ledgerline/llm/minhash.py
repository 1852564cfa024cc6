"""Document fingerprints by MinHash, their likeness, and near duplicates by signature bands with a Jaccard check."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.components import connected_components
from ledgerline.llm.tables import stored, utf8

SHINGLE_WORDS = 5
PERMUTATIONS = 128
#: Bands of four values find a pair of similarity 0.8 with probability 1 - 5e-8.
BANDS = 32
MIN_SIMILARITY = 0.8
_VALUE = np.dtype(">u2")
_MIXER = 0x9E3779B97F4A7C15
_SHINGLES_AT_ONCE = 2048

_rng = np.random.default_rng(1)
_MULTIPLIERS = _rng.integers(0, 1 << 63, PERMUTATIONS, np.uint64)[:, None] * np.uint64(2) + np.uint64(1)
_OFFSETS = _rng.integers(0, 1 << 63, PERMUTATIONS, np.uint64)[:, None]


def shingle_hashes(text: bytes, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """64-bit hashes of a text's runs of ``shingle_words`` words; a shorter text is one run, one without words has none."""
    words = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    size = min(shingle_words, len(words))
    runs = np.zeros(len(words) - size + 1 if words else 0, np.uint64)
    for i in range(size):
        runs = (runs ^ hashes[i:i + len(runs)]) * np.uint64(_MIXER)
        runs ^= runs >> np.uint64(29)
    return runs


def signature(text: bytes, shingle_words: int = SHINGLE_WORDS) -> bytes:
    """The smallest value of each of the universal hash functions a x + b over all shingles, 16 bits of each.

    A text without words has the largest values, which two such texts share.
    """
    hashes = shingle_hashes(text, shingle_words)
    smallest = np.full(PERMUTATIONS, np.iinfo(np.uint64).max)
    for start in range(0, len(hashes), _SHINGLES_AT_ONCE):
        permuted = hashes[start:start + _SHINGLES_AT_ONCE] * _MULTIPLIERS + _OFFSETS
        np.minimum(smallest, permuted.min(axis=1), out=smallest)
    # The top bits of a minimum are nearly all zero, so the kept ones come from further down.
    return (smallest >> np.uint64(16) & np.uint64(0xFFFF)).astype(_VALUE).tobytes()


def signature_column(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The signature of a text column as binary; NULL counts as an empty text."""

    @F.arrow_udf("binary")
    def signatures(texts: pa.Array) -> pa.Array:
        return pa.array([signature(t.as_py(), shingle_words) for t in texts], pa.binary())

    return signatures(utf8(text))


def replace_by_signatures(df: DataFrame, text_columns: Sequence[str], shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``df`` with the named text columns turned into their signatures; the other columns stay.

    Rows stream through Python whole, so texts are never held back on disk until their signatures return. A text that
    follows in the next row is not worked out again.
    """
    kept = [c for c in df.columns if c not in text_columns]
    schema = T.StructType([*(df.schema[c] for c in kept), *(T.StructField(c, T.BinaryType()) for c in text_columns)])
    recent = max(2, len(text_columns))

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = lru_cache(recent)(lambda text: signature(text, shingle_words))
        for batch in batches:
            rows = [[of(text.as_py()) for text in row] for row in zip(*(batch.column(c) for c in text_columns))]
            signatures = [pa.array([row[i] for row in rows], pa.binary()) for i in range(len(text_columns))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *signatures], [*kept, *text_columns])

    return df.select(*kept, *(utf8(c).alias(c) for c in text_columns)).mapInArrow(replace, schema)


def likeness_column(left: Column | str, right: Column | str) -> Column:
    """Share of equal values of two signatures (0 to 1), an estimate of the shingles' Jaccard similarity."""

    @F.arrow_udf("double")
    def likeness(lefts: pa.Array, rights: pa.Array) -> pa.Array:
        matrices = [np.frombuffer(b"".join(s.to_pylist()), _VALUE).reshape(-1, PERMUTATIONS) for s in (lefts, rights)]
        return pa.array((matrices[0] == matrices[1]).mean(axis=1), pa.float64())

    return likeness(left, right)


def _distinct_texts(rows: DataFrame, shingle_words: int) -> tuple[DataFrame, DataFrame]:
    """Of rows (id, text): each different text with words as (id, signature), its smallest id, and who has which (id, text_id)."""
    members = stored(rows.select("id", F.sha2("text", 256).alias("digest"), signature_column("text", shingle_words).alias("signature")), "minhash")
    texts = stored(members.groupBy("digest").agg(F.min("id").alias("id"), F.min("signature").alias("signature")), "minhash")
    members = members.select("id", "digest").join(texts.select("digest", F.col("id").alias("text_id")), "digest").select("id", "text_id")
    return texts.filter(F.col("signature") != F.lit(signature(b""))).select("id", "signature"), members


def _bands(texts: DataFrame) -> DataFrame:
    width = 2 * PERMUTATIONS // BANDS
    bands = F.array(*(F.substring("signature", 1 + i * width, width) for i in range(BANDS)))
    return texts.select("id", F.posexplode(bands).alias("band", "values"))


def _similar(pairs: DataFrame, rows: DataFrame, min_similarity: float, shingle_words: int) -> DataFrame:
    """The pairs (left, right) whose whole shingle sets are similar enough. Only texts with a partner are read again."""

    @F.arrow_udf("array<long>")
    def shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([np.unique(shingle_hashes(t.as_py(), shingle_words)).view(np.int64) for t in texts], pa.list_(pa.int64()))

    pairs = stored(pairs.select(F.least("left", "right").alias("left"), F.greatest("left", "right").alias("right")).distinct(), "minhash")
    paired = stored(pairs.select("left").union(pairs.select("right")).distinct().toDF("id"), "minhash")
    sets = stored(rows.join(paired, "id").dropDuplicates(["id"]).select("id", shingles(F.col("text").cast("binary")).alias("shingles")), "minhash")
    both = (pairs.join(sets.withColumnsRenamed({"id": "left", "shingles": "a"}), "left")
            .join(sets.withColumnsRenamed({"id": "right", "shingles": "b"}), "right"))
    shared = F.size(F.array_intersect("a", "b"))
    links = both.select("left", "right", (shared / (F.size("a") + F.size("b") - shared)).alias("similarity"))
    return links.filter(F.col("similarity") >= min_similarity)


def _rows(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))


def near_duplicate_links(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         min_similarity: float = MIN_SIMILARITY, shingle_words: int = SHINGLE_WORDS) -> tuple[DataFrame, DataFrame]:
    """Links between different texts whose shingle sets have at least the given Jaccard similarity, and who has which text.

    Returns (links, members): links has left, right (the smallest ids of two texts) and similarity; members has the id
    of every input row and ``text_id``, the smallest id with the same text. Copies are thus never expanded into pairs, but
    the links within a group of different texts are as many as its pairs; ``near_duplicate_groups`` needs far fewer.
    Candidates share one of the signature's bands; their whole shingle sets are then compared. NULL and empty texts
    are one text, linked to no other.
    """
    rows = _rows(documents, id_column, text_column)
    texts, members = _distinct_texts(rows, shingle_words)
    left, right = (_bands(texts).withColumnRenamed("id", side) for side in ("left", "right"))
    return _similar(left.join(right, ["band", "values"]).filter("left < right"), rows, min_similarity, shingle_words), members


def near_duplicate_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          min_similarity: float = MIN_SIMILARITY, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row for each input row: the id column and ``component_id``, the smallest id of its group of near duplicates.

    The groups are those of all links, without making the links inside a group. Texts that share a band are first compared
    with one of them, the band's head. Then only texts that are still in another group than their head are compared with
    the others of their band, except those of their own group. Any link between two groups has such a text at one end.
    """
    rows = _rows(documents, id_column, text_column)
    texts, members = _distinct_texts(rows, shingle_words)
    # A few orders of the ids, so that one odd text does not head all bands of a group.
    place = F.xxhash64(F.col("band") % 4, "id")
    bands, key = _bands(texts), ["band", "values"]
    heads = bands.groupBy(*key).agg(F.min_by("id", place).alias("left"), F.count("*").alias("n")).filter("n > 1")
    links = stored(_similar(bands.join(heads, key).filter("id != left").select("left", F.col("id").alias("right")),
                            rows, min_similarity, shingle_words).select("left", "right"), "minhash")
    groups = connected_components(links).withColumnRenamed("node", "id")
    grouped = stored(bands.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id")), "minhash")
    mixed = grouped.groupBy(*key).agg(
        F.min_by("component", place).alias("main"), (F.min("component") != F.max("component")).alias("mixed")).filter("mixed")
    apart = grouped.join(mixed, key).filter("component != main").select(*key, F.col("id").alias("left"), F.col("component").alias("other"))
    across = apart.join(grouped.withColumnRenamed("id", "right"), key).filter("component != other").select("left", "right")
    links = links.union(_similar(across, rows, min_similarity, shingle_words).select("left", "right"))
    groups = connected_components(links).withColumnRenamed("node", "text_id")
    return members.join(groups, "text_id", "left").select(
        F.col("id").alias(id_column), F.coalesce("component", "text_id").alias("component_id"))

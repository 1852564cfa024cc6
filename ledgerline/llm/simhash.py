"""Near-duplicate documents by SimHash fingerprints: pigeonhole blocks, a join on blocks, a bit-distance check."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.tables import stored, utf8

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
#: Seven blocks leave three equal ones (27 or 28 bits) in every pair within four bits.
BLOCKS = 7
_SHINGLES_AT_ONCE = 1 << 16


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a UTF-8 text: a bit is set when more than half of its shingles' hashes have it set.

    Shingles are runs of words after lower-casing A-Z, repeats included; a text with fewer words is one shingle and
    a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(HASH_SEED)), "<u8", count)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, count, _SHINGLES_AT_ONCE):
        block = hashes[start:start + _SHINGLES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def simhash_column(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a signed long; NULL counts as an empty text."""

    @F.arrow_udf("long")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            values = np.fromiter((simhash(t.as_py(), shingle_words) for t in batch), np.uint64, len(batch))
            yield pa.array(values.view(np.int64))

    return fingerprints(utf8(text))


def _block_masks(blocks: int) -> list[int]:
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    return [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def near_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE, blocks: int = BLOCKS) -> DataFrame:
    """All pairs (left, right) of the distinct longs in ``prints.fingerprint`` that differ in at most ``max_distance`` bits.

    Split into ``blocks`` parts, two such fingerprints agree in at least ``blocks - max_distance`` of them. Each
    fingerprint gets one key for every choice of that many parts; keys are joined and the bit distance is checked
    inside the join, which passes a pair only for the first parts that it agrees in, so no pair comes out twice.
    """
    if not 0 <= max_distance < blocks <= BITS:
        raise ValueError("blocks must exceed max_distance and be at most 64")
    masks = _block_masks(blocks)
    choices = list(combinations(range(blocks), blocks - max_distance))
    fingerprint = F.col("fingerprint")
    keys = prints.select(fingerprint, F.posexplode(F.array(*(
        fingerprint.bitwiseAND(F.lit(_signed(sum(masks[b] for b in choice)))) for choice in choices
    ))).alias("choice", "key"))
    left, right = keys.alias("l"), keys.alias("r")
    difference = F.col("l.fingerprint").bitwiseXOR(F.col("r.fingerprint"))
    agreed = sum((F.when(difference.bitwiseAND(F.lit(_signed(mask))) == 0, 1 << b).otherwise(0)
                  for b, mask in enumerate(masks)), F.lit(0))
    first_choice = F.array(*(F.lit(_first_choice(agreement, choices)) for agreement in range(1 << blocks)))
    return left.join(
        right,
        (F.col("l.choice") == F.col("r.choice")) & (F.col("l.key") == F.col("r.key"))
        & (F.col("l.fingerprint") < F.col("r.fingerprint"))
        & (F.bit_count(difference) <= max_distance)
        & (F.get(first_choice, agreed) == F.col("l.choice")),
    ).select(F.col("l.fingerprint").alias("left"), F.col("r.fingerprint").alias("right"))


def _first_choice(agreement: int, choices: list[tuple[int, ...]]) -> int:
    """Position of the first choice whose blocks are all set in ``agreement``; -1 if there is none."""
    return next((i for i, choice in enumerate(choices) if all(agreement >> b & 1 for b in choice)), -1)


def near_duplicate_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others, at ``max_distance`` bits or fewer.

    Returns one row for each input row: the id column, ``fingerprint`` (long) and ``component_id``, the smallest id
    of its group (its own if it is alone). NULL and empty texts have fingerprint 0 and are linked like any other;
    repeated rows stay repeated; an empty table gives an empty result; other columns do not matter. Equal
    fingerprints are folded into one before the join, so a group of exact copies costs one row however large it is.
    """
    prints = stored(documents.select(F.col(id_column).alias("id"),
                                     simhash_column(text_column, shingle_words).alias("fingerprint")), "simhash")
    classes = prints.groupBy("fingerprint").agg(F.min("id").alias("id"))
    members = connected_components(near_fingerprints(classes.select("fingerprint"), max_distance))
    groups = classes.join(members.withColumnRenamed("node", "fingerprint").hint("merge"), "fingerprint", "left")
    groups = groups.withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = groups.groupBy("component").agg(F.min("id").alias("component_id"))
    groups = stored(groups.select("fingerprint", "component").join(smallest.hint("merge"), "component")
                    .select("fingerprint", "component_id"), "simhash")
    return prints.join(groups.hint("merge"), "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")


def keep_one_of_each_group(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The rows of ``documents``, all columns kept, without near copies: the smallest id of each group stays.

    Rows that repeat that smallest id stay too, and so do rows without an id, of which no copy could be named.
    """
    groups = near_duplicate_groups(documents, id_column, text_column, shingle_words, max_distance)
    copies = groups.filter(F.col(id_column) != F.col("component_id")).select(id_column).distinct()
    return documents.join(copies, documents[id_column] == copies[id_column], "left_anti")

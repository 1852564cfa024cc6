"""Runnable corpus jobs: each takes (spark, tables_dir), runs one operator over a whole table and returns its report."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import credentials, inner_products, mixing, personal_data, phrases, quality, simhash, urls, vantage_trees, warc
from ledgerline.llm.pieces import PieceTable, decode_column, encode_column
from ledgerline.llm.tables import read_table
from ledgerline.session import new_run_dir

#: Weights that sources take in turn, in the order of their names.
SOURCE_WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
URL_RULES = [
    ("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"), ("com", "/de/", "block"),
]
#: Every so many embeddings one is a query of the search, by id.
QUERY_STEP = 20
NEIGHBOURS = 20
PIECE_MODEL = "piece_bpe_32k.model"


def piece_table(path: str | None = None) -> PieceTable:
    """The vocabulary file at ``path``, by default the public one in the folder that TOKENIZER_DIR names."""
    return PieceTable.load(path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def is_held_out(id_column: Column) -> Column:
    """A fifth of the ids, set aside to measure a model on labels that it has not seen."""
    return F.crc32(id_column.cast("string").cast("binary")) % 5 == 0


def _listed(spans: Column, kinds: tuple[str, ...]) -> Column:
    """Spans as kind:start:end, comma-joined, by start and then by the order of ``kinds``."""
    order = F.array(*map(F.lit, kinds))
    placed = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], F.array_position(order, s["kind"]), s["end"], s["kind"].alias("kind"))))
    return F.array_join(F.transform(placed, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _counted(spans: Column, kinds: tuple[str, ...]) -> list[Column]:
    """Number of spans of each kind, as n_<kind>."""
    found = F.transform(spans, lambda s: s["kind"])
    return [(F.size(found) - F.size(F.array_remove(found, kind))).cast("long").alias(f"n_{kind}") for kind in kinds]


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document go into a mix as large as the corpus, sources weighted in turn."""
    mixed = mixing.mix(read_table(spark, tables_dir, "documents"), SOURCE_WEIGHTS, MAX_REPEATS)
    return mixed.withColumn("taken", F.col("size") * F.col("copies"))


def near_copies_by_simhash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest document id of its group of near copies."""
    groups = simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's host, path, deciding rule and verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"), rules).drop("url")


def top_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 embeddings with the largest inner product with every twentieth embedding, in 64ths."""
    vectors = read_table(spark, tables_dir, "embeddings").select(
        F.col("vec_id").alias("id"), inner_products.integer_vector("embedding").alias("vector"))
    return inner_products.top_inner_products(vectors, vectors.filter(F.col("id") % QUERY_STEP == 0), NEIGHBOURS)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, from a classifier fitted on the labels that are not held out."""
    documents = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").filter(~is_held_out(F.col("doc_id")))
    model = quality.fit_quality_model(documents, labels)
    scored = documents.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), quality.quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.KEEP_SCORE).cast("int"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's personal data: counts by kind, a digest of the pattern spans, and all spans."""
    documents = read_table(spark, tables_dir, "documents")
    field = personal_data.fit_field(documents)
    found = documents.select("doc_id", personal_data.find_personal_data("text", field).alias("s")).select("doc_id", "s.*")
    kinds = personal_data.KINDS
    return found.select("doc_id", *_counted(F.col("base"), kinds),
                        F.sha2(_listed(F.col("base"), kinds), 256).alias("base_sha256"),
                        _listed(F.concat("base", "added"), kinds).alias("spans"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's secrets: counts by kind, a digest of the pattern spans, and all spans with linked parts."""
    found = credentials.find_secrets(read_table(spark, tables_dir, "documents"))
    kinds = credentials.KINDS
    return found.select("doc_id", *_counted(F.col("base"), kinds),
                        F.sha2(_listed(F.col("base"), kinds), 256).alias("base_sha256"),
                        _listed(F.concat("base", "linked"), kinds + credentials.ROLES).alias("spans"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's piece ids, and whether decoding them gives back its text."""
    table = piece_table()
    encoded = read_table(spark, tables_dir, "documents").select("doc_id", "text", encode_column(spark, table, "text").alias("pieces"))
    restored = decode_column(spark, table, "pieces") == F.coalesce("text", F.lit(""))
    return encoded.select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", restored.alias("restored"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to WARC archives and report each record as it is read back."""
    folder = new_run_dir(spark, "corpus/archives")
    warc.write_archives(read_table(spark, tables_dir, "pages"), folder)
    records = warc.read_archives(spark, folder, with_payload=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About the 20 embeddings with the largest inner product with every twentieth embedding."""
    vectors = read_table(spark, tables_dir, "embeddings").select(
        F.col("vec_id").alias("id"), vantage_trees.usable_vector("embedding").alias("vector"))
    return vantage_trees.nearest_neighbours(vectors, vectors.filter(F.col("id") % QUERY_STEP == 0), NEIGHBOURS)


def language_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of two or three words in each language whose words keep company most."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"))

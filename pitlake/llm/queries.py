"""The operators of this package over whole tables of a data folder, with production settings.

Each function takes ``(spark, root)``, where ``root`` holds the Parquet tables
``documents``, ``pages``, ``embeddings`` and ``benchmark``.  Tokenizer files come
from a folder that the environment variable ``TOKENIZER_DIR`` names by default.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlake.llm.alignment import align_texts, count_links
from pitlake.llm.decontaminate import benchmark_passages
from pitlake.llm.html_text import extract_text
from pitlake.llm.language import languages_of
from pitlake.llm.line_dedup import remove_repeated_lines
from pitlake.llm.manifest import dataset_proofs, digest_of, fold
from pitlake.llm.mixing import mix_sources
from pitlake.llm.near_dups import near_duplicates
from pitlake.llm.neighbours import nearest
from pitlake.llm.pieces import decode_texts, encode_texts
from pitlake.llm.substring_dedup import remove_earlier_passages
from pitlake.llm.suffix_dedup import remove_repeated_strings
from pitlake.llm.url_filter import judge_urls

# Whole sites, by host and start of path, and words that mark unwanted addresses.
SITE_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
BLOCKED_WORDS = ("ads-track", "spam-farm", "casino", "click-bait", "free-download", "link-farm", "malware", "phishing", "porn", "torrent", "xxx")


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """Size, cuts and digest of every document without byte strings of 200 that occur more than once."""
    return remove_repeated_strings(spark, read(spark, root, "documents")).drop("kept")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all sources, weighted 5, 2, 1 in turn, takes from every document."""
    return mix_sources(read(spark, root, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source")


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without later copies of three lines in a row."""
    return remove_repeated_lines(spark, read(spark, root, "documents"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document."""
    return languages_of(spark, read(spark, root, "documents"))


def page_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(read(spark, root, "pages"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to keep every page, judged by its address."""
    return judge_urls(spark, read(spark, root, "pages"), SITE_RULES, BLOCKED_WORDS)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash and near-duplicate group of every document."""
    return near_duplicates(spark, read(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, and where."""
    return benchmark_passages(spark, read(spark, root, "documents"), read(spark, root, "benchmark"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return nearest(spark, read(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Size, cuts and digest of every document without 50-word passages of earlier documents."""
    return remove_earlier_passages(spark, read(spark, root, "documents")).drop("kept")


def tokenizer(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_digests(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text that they decode to."""
    model = tokenizer("piece_bpe_32k.model", folder)
    tokens = decode_texts(spark, encode_texts(spark, read(spark, root, "documents"), model), model)
    return tokens.select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def manifest_proofs(spark: SparkSession, root: str) -> DataFrame:
    """Leaf, proof and roots of every document in a Merkle manifest, and whether a fifth of them, altered, still pass.

    The altered texts have their capitals A-Z lower-cased; only a text without
    capitals should pass after that.
    """
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    small = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    leaves = read(spark, root, "documents").select(
        F.col("source").alias("tree"), "doc_id", digest_of(*fields, F.col("text")).alias("digest"),
        F.when(altered, digest_of(*fields, small)).alias("altered"))
    found = dataset_proofs(spark, leaves, ["doc_id", "digest"])
    found = found.withColumn("folded_root", fold(F.coalesce("altered", "digest"), F.col("steps")))
    others = F.array_join(F.transform("steps", lambda s: F.concat(s["before"], s["after"])), "")
    return found.select(
        "doc_id", F.col("digest").alias("leaf"), F.col("top").alias("subroot"), "root",
        F.sha2(others, 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def token_alignment(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how usual its matches are in all of them."""
    aligned = align_texts(spark, read(spark, root, "documents"), tokenizer("byte_bpe_50k.json", folder), tokenizer("piece_bpe_32k.model", folder))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    found = count_links(spark, aligned.withColumn("groups_sha256", digest).drop("groups"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")

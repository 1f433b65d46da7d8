"""Jobs over the document and embedding tables of one folder: ``(spark, root) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import (context_mixing, credentials, exact_topk, importance_sampling, jaccard_join,
               license_scan, line_runs, one_bit_search, packing, quality_rules, source_mix, token_alignment)
from .store import stored


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every text scored by a byte model learned from the training folds, beside a word unigram."""
    return context_mixing.score(read_table(spark, root, "documents"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "lang", "source", "text")
    measured = stored(quality_rules.measure(docs).drop("text"), "quality-measures")
    return quality_rules.judge(measured, quality_rules.fences(measured)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the mix takes, sources weighing 5, 2, 1 in turn."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    return source_mix.mix(docs).select("doc_id", "size", "source_size", "target", "taken")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best rows by inner product for every twentieth vector, against all others."""
    vectors = read_table(spark, root, "embeddings")
    return exact_topk.top_k(vectors, F.col("vec_id") % 20 == 0).select(
        "query_id", "rank", "vec_id", "score")


def credential_findings(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts, a digest of the plain findings, and all spans with the linked ones."""
    found = credentials.find_credentials(read_table(spark, root, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(kind) for kind in credentials.BASE],
                        F.sha2(credentials.listed(F.col("base")), 256).alias("base_sha256"),
                        credentials.listed(F.concat("base", "linked")).alias("spans"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in all documents."""
    return license_scan.scan(read_table(spark, root, "documents"))


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """All documents tokenized and packed into windows of 1024 tokens."""
    return packing.pack(read_table(spark, root, "documents"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Shingle-set size and near-duplicate component of every document."""
    return jaccard_join.near_duplicates(read_table(spark, root, "documents"))


def repeated_line_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs of lines that occurred before, with their place in the document."""
    runs = line_runs.repeated_runs(read_table(spark, root, "documents"))
    return runs.select(F.col("doc.id").alias("doc_id"), "first_line", "last_line", "n_lines", "n_words")


def token_alignment_counts(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document."""
    return token_alignment.align_tokens(read_table(spark, root, "documents"))


def target_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents weighed by their likeness to the benchmark texts, and the ranks of those drawn."""
    return importance_sampling.importance_sample(
        read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def nearest_by_cosine(spark: SparkSession, root: str) -> DataFrame:
    """The 5 nearest rows by cosine for every fiftieth vector, against all others."""
    return one_bit_search.nearest(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)

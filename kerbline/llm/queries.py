"""Queries that run each corpus operator on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.llm.decontamination import find_contamination
from kerbline.llm.embeddings import find_similar_vectors
from kerbline.llm.language import fit_language_identifier, identify_languages
from kerbline.llm.licenses import scan_licenses
from kerbline.llm.minhash import SimilarityConfig, find_near_duplicates
from kerbline.llm.mixing import fit_domain_classifier, fit_mixture
from kerbline.llm.quality import fit_quality_model, score_quality
from kerbline.llm.shards import compute_checksums, read_documents, write_shards
from kerbline.llm.tables import default_vocabulary, read_corpus_table
from kerbline.storage.workspace import new_temp_path

# Confidence assigned to a literal phrase match, used unless a rule match scores higher.
_PHRASE_CONFIDENCE = 0.5


def _in_fold(fold: int, num_folds: int) -> Column:
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == fold, F.lit(False)
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license phrase positions, license labels and maximum confidence."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(phrase_starts)) AS n_base",
        "array_min(phrase_starts) AS first_word",
        "array_max(phrase_starts) AS last_word",
        "array_join(sort_array(array_distinct(phrase_labels)), ',') AS base_labels",
        "array_join(sort_array(array_union(phrase_labels, detections.label)), ',') AS labels",
        f"greatest(array_max(detections.confidence), if(size(phrase_starts) > 0, {_PHRASE_CONFIDENCE}D, 0D)) AS score",
        "bigint(size(detections)) AS n_detections",
    )


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as compressed token shards, read them back and return per-document checksums."""
    path = new_temp_path(spark, "token-shards")
    write_shards(
        read_corpus_table(spark, data_dir, "documents"), path, default_vocabulary()
    )
    return compute_checksums(read_documents(spark, path))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label matches (cosine similarity >= 0.98) and whether it is kept."""
    return find_similar_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def minhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate cluster (Jaccard >= 0.85 on three-word shingles) and whether it is kept."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), SimilarityConfig(3, 85)
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding one of four folds (``held_out``) from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    predictions = identify_languages(
        docs, fit_language_identifier(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, excluding one of three folds (``held_out``) from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(1, 3)
    labels = (
        read_corpus_table(spark, data_dir, "labels")
        .filter(~held_out)
        .selectExpr("doc_id", "quality AS label")
    )
    scores = score_quality(docs, fit_quality_model(docs, labels))
    predicted = F.expr("int(score >= 0.5) AS predicted")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, *scores.columns[2:]
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 10-grams and a digest of the matched item ids."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def domain_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document sampling rates and copy counts that flatten the token distribution over ``lang`` domains."""
    docs = read_corpus_table(spark, data_dir, "documents")
    mixture = fit_mixture(
        docs,
        fit_domain_classifier(docs.selectExpr("text", "lang AS domain")),
        default_vocabulary(),
    )
    max_posterior = F.array_max("posteriors")
    domain_idx = F.array_position("posteriors", max_posterior).cast("int") - 1
    domain = F.get(F.lit(mixture.domains).cast("array<string>"), domain_idx)
    return mixture.rates.select(
        "doc_id",
        "n_tokens",
        domain.alias("domain"),
        max_posterior.alias("membership"),
        "posteriors",
        "rate",
        "copies",
    )

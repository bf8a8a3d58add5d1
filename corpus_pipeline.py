"""Build training tokens from raw documents: language filtering, deduplication, decontamination, mixing and sharding.

Each stage consumes the full output of the previous stage. All stages except the last preserve the input schema.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from kerbline.llm.decontamination import drop_contaminated
from kerbline.llm.language import fit_language_identifier, keep_known_languages
from kerbline.llm.minhash import SimilarityConfig, drop_near_duplicates
from kerbline.llm.mixing import (
    MixtureTargets,
    apply_mixture,
    fit_domain_classifier,
    fit_mixture,
)
from kerbline.llm.shards import compute_checksums, read_documents, write_shards
from kerbline.llm.tables import default_vocabulary, read_corpus_table
from kerbline.session import build_session
from kerbline.storage.workspace import ScratchSpace, new_temp_path


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or matches none of the languages in ``lang``.

    Classification uses only the text, so a document with a null ``lang`` is kept if its text matches.
    """
    return keep_known_languages(docs, fit_language_identifier(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest id in each cluster.

    Duplicate ids are reduced to one row. Rows with no id or no words are not clustered and are kept.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing a word 10-gram from a benchmark item, or a shorter item in full. Null texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 60% of the tokens without replacement, weighting each domain by the square root of its size.

    A domain smaller than its quota is kept in full, and the shortfall is redistributed to the others. Domains come
    from the ``lang`` labels, and the classifier assigns a domain to unlabelled rows. With fewer than two labels there
    is nothing to balance, so all rows are kept.
    """
    classifier = fit_domain_classifier(docs.selectExpr("text", "lang AS domain"))
    return apply_mixture(
        docs,
        fit_mixture(
            docs,
            classifier,
            default_vocabulary(),
            MixtureTargets(temperature=2, max_rate=1),
        ),
    )


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write token shards to ``output``, then read them back and return per-document checksums.

    ``output`` defaults to a new shared directory. A null or empty text is written as just the end-of-document token.
    """
    output = output or new_temp_path(spark, "token-shards")
    write_shards(docs, output, default_vocabulary())
    return compute_checksums(read_documents(spark, output))


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_domains),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return one row per document in the shards.

    Intermediate results are written as Parquet to the shared checkpoint directory and deleted once the next stage
    has consumed them. An empty input produces an empty result at every stage.
    """
    *filter_stages, (_, write_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_checkpoint = None
    with ScratchSpace() as scratch:
        for name, stage in filter_stages:
            checkpoint = scratch.store(stage(spark, docs, sf_dir), name)
            if previous_checkpoint:
                previous_checkpoint.discard()
            docs, previous_checkpoint = checkpoint.frame, checkpoint
        return write_stage(spark, docs, sf_dir, output)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data", help="folder with the Parquet tables documents and benchmark"
    )
    parser.add_argument("output", help="new folder for the token shards")
    args = parser.parse_args()
    with build_session("kerbline corpus pipeline") as spark:
        run(spark, args.data, args.output).selectExpr(
            "count(*) AS documents", "sum(n_tokens) AS tokens"
        ).show()


if __name__ == "__main__":
    main()

"""Read corpus tables from a data directory. Table ``t`` is the Parquet file or directory ``<data_dir>/t.parquet``.

``documents``: doc_id, text, lang and any extra columns. ``benchmark``: item_id, text. ``labels``: doc_id, quality.
``embeddings``: vec_id, embedding, label.
"""

from pyspark.sql import DataFrame, SparkSession

from kerbline.llm.tokens import Vocabulary


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a full table, inferring the schema from its files."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def default_vocabulary() -> Vocabulary:
    """Return the byte-level BPE vocabulary in the ``TOKENIZER_DIR`` directory."""
    return Vocabulary.named("byte_bpe_50k.json")

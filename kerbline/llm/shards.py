"""Store a corpus as one ordered stream of token ids in grammar-compressed shards.

The ``shards`` directory has one row per shard: the ``part`` (partition id) that wrote it, its token ``offset`` in
that partition, its ``n_tokens``, its ``doc_ids`` and ``doc_lengths``, and its binary ``grammar``. The ``parts``
directory holds each partition's start offset in the stream; it is written last, so it also marks the output as
complete. Both are Parquet, so Spark's commit protocol handles file system differences and task retries.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.llm.arrays import to_binary_column, lengths_to_offsets
from kerbline.llm.grammar import Grammar, compress
from kerbline.llm.tasks import Batches, Columns, rebatch_texts, map_partitions
from kerbline.llm.tokens import ENCODING_SLICE_BYTES, Vocabulary
from kerbline.operators.cumulative import running_total
from kerbline.operators.joins import Size, for_join

_SHARD_SCHEMA = "part int, offset long, n_tokens long, doc_ids array<long>, doc_lengths array<long>, grammar binary"
_PART_SCHEMA = "part int, part_start long"
_PARTS_PER_BLOCK = 4096

# Shard rows are unusually large. Small row groups, size-checked after every row, bound writer and reader memory.
_WRITER_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")


def write_shards(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    eos_token_id: int = 0,
    shard_bytes: int = ENCODING_SLICE_BYTES,
) -> None:
    """Write each row's token ids, followed by ``eos_token_id``, to a new directory in ascending ``doc_id`` order.

    A shard holds about ``shard_bytes`` of text; documents are never split, however long. A null or empty text
    produces only the EOS token. Null ids sort first. Rows with duplicate ids are all written, with ties broken by
    a hash of the text. Empty input produces an output with no shards.
    """

    def compress_partition(batches: Batches) -> Iterator[Columns]:
        offset = 0
        for batch in rebatch_texts(batches, shard_bytes):
            token_ids, doc_offsets = vocabulary.encode(batch["text"])
            token_ids = np.insert(token_ids, doc_offsets[1:], eos_token_id)
            yield {
                "part": [TaskContext.get().partitionId()],
                "offset": [offset],
                "n_tokens": [len(token_ids)],
                "doc_ids": [batch["doc_id"].to_pylist()],
                "doc_lengths": [np.diff(doc_offsets) + 1],
                "grammar": [compress(token_ids).to_bytes()],
            }
            offset += len(token_ids)

    keyed_docs = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "text", "xxhash64(text) AS tie"
    )
    sorted_docs = keyed_docs.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    map_partitions(sorted_docs, compress_partition, _SHARD_SCHEMA).write.options(
        **_WRITER_OPTIONS
    ).parquet(f"{path}/shards")

    part_sizes = (
        _read_shards(docs.sparkSession, path)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    part_ends = running_total(
        part_sizes, [], "part", "n_tokens", "part_end", _PARTS_PER_BLOCK
    )
    part_ends.selectExpr("part", "part_end - n_tokens AS part_start").write.parquet(
        f"{path}/parts"
    )


def _read_shards_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Read the shards and add ``start``, each shard's global offset in the token stream."""
    parts = spark.read.schema(_PART_SCHEMA).parquet(f"{path}/parts")
    shards = _read_shards(spark, path).join(for_join(parts, Size.of(parts)), "part")
    return shards.withColumn("start", F.col("part_start") + F.col("offset"))


def _iter_shards(batches: Batches) -> Iterator[dict[str, pa.Scalar]]:
    for batch in batches:
        for row_index in range(batch.num_rows):
            yield {name: batch[name][row_index] for name in batch.schema.names}


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Return each document's ``doc_id``, ``start`` offset, ``n_tokens`` and ``ids`` (little-endian uint32)."""

    def decompress_partition(batches: Batches) -> Iterator[Columns]:
        for shard in _iter_shards(batches):
            doc_offsets = lengths_to_offsets(shard["doc_lengths"].values.to_numpy())
            token_ids = Grammar.from_bytes(shard["grammar"].as_py()).expand()
            yield {
                "doc_id": shard["doc_ids"].values,
                "start": shard["start"].as_py() + doc_offsets[:-1],
                "n_tokens": np.diff(doc_offsets),
                "ids": to_binary_column(
                    token_ids.astype("<u4", copy=False), doc_offsets
                ),
            }

    shards = _read_shards_with_offsets(spark, path).select(
        "start", "doc_ids", "doc_lengths", "grammar"
    )
    return map_partitions(
        shards,
        decompress_partition,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens in ``[start, stop)``, as one row of ``start`` and ``ids`` per overlapping shard."""

    def decompress_partition(batches: Batches) -> Iterator[Columns]:
        for shard in _iter_shards(batches):
            shard_start = shard["start"].as_py()
            token_ids = Grammar.from_bytes(shard["grammar"].as_py()).expand(
                max(start - shard_start, 0), stop - shard_start
            )
            yield {"start": [max(start, shard_start)], "ids": [token_ids]}

    overlapping = _read_shards_with_offsets(spark, path).filter(
        f"greatest(start, {start}) < least(start + n_tokens, {stop})"
    )
    return map_partitions(
        overlapping.select("start", "grammar"),
        decompress_partition,
        "start long, ids array<long>",
    )


def compute_checksums(documents: DataFrame) -> DataFrame:
    """Replace ``ids`` in the output of :func:`read_documents` with its unsigned CRC-32 checksum."""
    return documents.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )

"""Count tokens per document in flat files of little-endian token ids, delimited by an end-of-document (EOD) token.

These files have no index, so a block can start anywhere in a document. Each block is scanned for EOD tokens
independently. A prefix scan over small per-block summaries then gives each block the number of preceding
documents and the start offset of its first document.
"""

from collections.abc import Iterator

import numpy as np
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbline.llm.tasks import Batches, Columns, map_partitions
from kerbline.storage.workspace import store

_BLOCKS_PER_TASK = 8


def list_token_files(
    spark: SparkSession, path: str, pattern: str = "*.bin"
) -> DataFrame:
    """Recursively list the URI (``file``) and size (``n_bytes``) of matching files without opening them."""
    files = spark.read.format("binaryFile").load(
        path, pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return files.selectExpr("_metadata.file_path AS file", "length AS n_bytes")


def _split_into_blocks(
    files: DataFrame, token_bytes: int, block_tokens: int
) -> DataFrame:
    """Return each block's starting token offset (``first``), repartitioned to spread large files across tasks."""
    file_sizes = (
        files.filter("file IS NOT NULL AND n_bytes > 0")
        .groupBy("file")
        .agg(F.max("n_bytes").alias("n_bytes"))
    )
    manifest = store(
        file_sizes,
        "token-files",
        blocks=F.sum(F.ceil(F.col("n_bytes") / (token_bytes * block_tokens))),
        torn=F.min(F.when(F.col("n_bytes") % token_bytes != 0, F.col("file"))),
    )
    if manifest.measured["torn"]:
        raise ValueError(
            f"{manifest.measured['torn']} does not hold a whole number of {token_bytes}-byte tokens"
        )
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        (manifest.measured["blocks"] or 0) // _BLOCKS_PER_TASK, parallelism
    )
    return (
        manifest.frame.selectExpr("file", f"n_bytes div {token_bytes} AS file_tokens")
        .withColumn(
            "first", F.expr(f"explode(sequence(0L, file_tokens - 1, {block_tokens}L))")
        )
        .repartition(num_partitions, "file", "first")
    )


def count_tokens(
    files: DataFrame, end_id: int, token_bytes: int = 2, block_tokens: int = 1 << 22
) -> DataFrame:
    """Return each document's ``file``, zero-based ``ordinal`` and ``start`` within it, ``n_tokens`` and ``terminated``.

    ``files`` is the output of :func:`list_token_files`; tasks read byte ranges through Arrow filesystems.
    Counts include the EOD token ``end_id``, so an empty document has one token. A document may span any number of
    blocks. Tokens after a file's last EOD token form a document with ``terminated`` set to false. Empty files and
    rows with a null name or size are skipped, and duplicate file entries are read once. Raises ``ValueError`` if a
    file's size is not a multiple of ``token_bytes``.
    """
    if (
        token_bytes not in (1, 2, 4, 8)
        or not 0 <= end_id < 256**token_bytes
        or block_tokens < 1
    ):
        raise ValueError(
            "tokens take 1, 2, 4 or 8 bytes, end_id must fit in them, and blocks must not be empty"
        )

    def scan_block(file: str, first: int, file_tokens: int) -> Columns:
        size = min(block_tokens, file_tokens - first)
        filesystem, path = FileSystem.from_uri(file)
        with filesystem.open_input_file(path) as stream:
            tokens = np.frombuffer(
                stream.read_at(size * token_bytes, first * token_bytes),
                f"<u{token_bytes}",
                size,
            )
        is_doc_end = tokens == end_id
        is_doc_end[-1] |= first + size == file_tokens
        end_positions = np.flatnonzero(is_doc_end)
        return {
            "file": [file] * len(end_positions),
            "first": np.full(len(end_positions), first),
            "number": np.arange(len(end_positions)),
            "stop": first + end_positions + 1,
            "inside": np.diff(end_positions, prepend=-1),
            "terminated": tokens[end_positions] == end_id,
        }

    def scan_partition(batches: Batches) -> Iterator[Columns]:
        return (scan_block(**block) for batch in batches for block in batch.to_pylist())

    schema = "file string, first long, number long, stop long, inside long, terminated boolean"
    doc_ends = store(
        map_partitions(
            _split_into_blocks(files, token_bytes, block_tokens), scan_partition, schema
        ),
        "document-ends",
    ).frame

    preceding_blocks = (
        Window.partitionBy("file")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summaries = doc_ends.groupBy("file", "first").agg(
        F.count("*").alias("documents"), F.max("stop").alias("last_stop")
    )
    block_offsets = summaries.select(
        "file",
        "first",
        F.coalesce(F.sum("documents").over(preceding_blocks), F.lit(0)).alias(
            "documents_before"
        ),
        F.coalesce(F.max("last_stop").over(preceding_blocks), F.lit(0)).alias(
            "open_since"
        ),
    )
    return (
        doc_ends.join(
            store(block_offsets, "block-carries").for_join(), ["file", "first"]
        )
        .withColumn("start", F.expr("if(number = 0, open_since, stop - inside)"))
        .selectExpr(
            "file",
            "documents_before + number AS ordinal",
            "start",
            "stop - start AS n_tokens",
            "terminated",
        )
    )

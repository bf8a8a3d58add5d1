"""Run vectorised Python functions over DataFrame partitions in size-bounded slices of text."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import starmap
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbline.executors import ship_library
from kerbline.llm.arrays import factorise

Batches = Iterable[pa.RecordBatch]
Columns = Mapping[str, Any]

# Intermediate arrays take tens of bytes per byte of text, so slices of this size roughly fit in the CPU cache.
SLICE_BYTES = 512 << 10
# A batch sent to Python exists in several copies, all outside the heap that Spark manages.
BATCH_BYTES = 2 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BUFFERED_COUNTS = 1 << 20


def _prepare_session(spark: SparkSession) -> None:
    """Ship the library to executors and limit Arrow batches to ``BATCH_BYTES`` unless a limit is already configured.

    Spark reads the setting only at query execution time, so it must remain set on the session.
    """
    ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def _as_array(values: Any, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )


def map_partitions(
    df: DataFrame,
    partition_fn: Callable[[Batches], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields mappings of column name to list, NumPy array or Arrow array."""
    _prepare_session(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in partition_fn(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(
                [_as_array(columns[field.name], field.type) for field in arrow_schema],
                schema=arrow_schema,
            )

    return df.mapInArrow(process_partition, schema)


def slice_text_batches(
    batches: Batches, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices of at most ``slice_bytes`` of ``text`` plus one more row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        _, starts = np.unique(
            (np.cumsum(sizes) - sizes) // slice_bytes, return_index=True
        )
        for start, stop in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, stop - start)


def rebatch_texts(batches: Batches, slice_bytes: int) -> Iterator[pa.RecordBatch]:
    """Like :func:`slice_text_batches`, but a slice can span input batches and so may be larger than one batch."""
    remainder: list[pa.RecordBatch] = []
    for batch in batches:
        *full_slices, last_slice = slice_text_batches(
            [pa.concat_batches([*remainder, batch])], slice_bytes
        )
        yield from full_slices
        remainder = [last_slice]
    yield from remainder


def map_texts(
    docs: DataFrame,
    derive_columns: Callable[[pa.Array], Columns],
    schema: str,
    keep_columns: Sequence[str] = ("doc_id",),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return one row per document: ``keep_columns``, then the columns that ``derive_columns`` computes from its text.

    A derived column replaces a passthrough column of the same name.
    """
    derived_schema = StructType.fromDDL(schema)
    passthrough = [
        name for name in keep_columns if name.lower() not in derived_schema.names
    ]

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for batch in slice_text_batches(batches, slice_bytes):
            yield {
                **{name: batch[name] for name in passthrough},
                **derive_columns(batch["text"]),
            }

    input_df = docs.select(
        *(f"`{name}`" for name in dict.fromkeys([*passthrough, "text"]))
    )
    return map_partitions(
        input_df,
        process_partition,
        StructType([*(input_df.schema[name] for name in passthrough), *derived_schema]),
    )


def apply_text_udf(
    spark: SparkSession, score_fn: Callable[[pa.Array], np.ndarray]
) -> Column:
    """Apply ``score_fn`` to ``text`` as an Arrow UDF. Only the text is sent to Python and only scores are returned."""
    _prepare_session(spark)

    @F.arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        slices = slice_text_batches([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate(
                [np.zeros(0), *(score_fn(batch["text"]) for batch in slices)]
            )
        )

    return score_texts("text")


def count_keys(
    df: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], Iterable[tuple[int, np.ndarray]]],
) -> DataFrame:
    """Return the ``count`` of each 64-bit ``key`` per ``table`` id, across all rows.

    ``extract_keys`` yields ``(table id, keys)`` pairs for a slice of rows. Each task pre-aggregates its counts in
    a bounded buffer before the shuffle.
    """

    def merge_counts(
        table_id: int, key_counts: list[tuple[np.ndarray, np.ndarray]]
    ) -> Columns:
        keys, counts = map(np.concatenate, zip(*key_counts))
        unique_keys, codes = factorise(keys)
        totals = np.bincount(codes, counts).astype(np.int64)
        return {
            "table": np.full(len(unique_keys), table_id),
            "key": unique_keys.view(np.int64),
            "count": totals,
        }

    def count_partition(batches: Batches) -> Iterator[Columns]:
        buffer, buffer_size = defaultdict(list), 0
        for batch in slice_text_batches(batches):
            for table_id, keys in extract_keys(batch):
                buffer[table_id].append(np.unique(keys, return_counts=True))
                buffer_size += len(buffer[table_id][-1][0])
            if buffer_size > _MAX_BUFFERED_COUNTS:
                yield from starmap(merge_counts, buffer.items())
                buffer, buffer_size = defaultdict(list), 0
        yield from starmap(merge_counts, buffer.items())

    partial_counts = map_partitions(
        df, count_partition, "table long, key long, count long"
    )
    return partial_counts.groupBy("table", "key").agg(F.sum("count").alias("count"))


def collect_class_labels(df: DataFrame, column: str, max_classes: int) -> list[str]:
    """Collect the sorted, distinct, non-null labels of a string column. Raise if there are over ``max_classes``."""
    labels = sorted(
        label
        for (label,) in df.select(column)
        .dropna()
        .distinct()
        .limit(max_classes + 1)
        .collect()
    )
    if len(labels) > max_classes:
        raise ValueError(f"{column} has more than {max_classes} different values")
    return labels

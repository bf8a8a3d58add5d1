"""Tests for the size of Arrow batches sent to Python workers. All texts are synthetic."""

import pytest

from kerbline.llm.shards import write_shards
from kerbline.llm.tables import default_vocabulary
from kerbline.llm.tasks import map_partitions

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def long_texts(spark):
    """Yield 12 MB of text in a single partition, with the session's Arrow batch byte limit unset."""
    spark.conf.unset(MAX_BATCH_BYTES_KEY)
    yield spark.range(0, 1200, 1, 1).selectExpr(
        "7L AS doc_id", "repeat('word ', 2000) AS text"
    )
    spark.conf.unset(MAX_BATCH_BYTES_KEY)


def collect_batch_sizes(docs) -> list:
    def measure_batches(batches):
        return (
            {"rows": [batch.num_rows], "bytes": [batch.nbytes]} for batch in batches
        )

    return map_partitions(docs, measure_batches, "rows long, bytes long").collect()


def test_all_rows_are_processed_in_size_limited_batches(long_texts):
    batches = collect_batch_sizes(long_texts)
    assert sum(batch.rows for batch in batches) == 1200
    assert max(batch.bytes for batch in batches) < 3 << 20


def test_text_exceeding_batch_size_is_not_split(long_texts):
    (batch,) = collect_batch_sizes(
        long_texts.limit(1).selectExpr("repeat(text, 500) AS text")
    )
    assert batch.rows == 1 and batch.bytes >= 5_000_000


def test_session_batch_size_is_respected(spark, long_texts):
    spark.conf.set(MAX_BATCH_BYTES_KEY, 32 << 20)
    assert [batch.rows for batch in collect_batch_sizes(long_texts)] == [1200]


def test_shard_can_exceed_batch_size(spark, long_texts, tmp_path):
    write_shards(long_texts, str(tmp_path), default_vocabulary(), shard_bytes=5_000_000)
    shards = (
        spark.read.parquet(f"{tmp_path}/shards").selectExpr("size(doc_ids)").collect()
    )
    assert sorted(size for (size,) in shards) == [200, 500, 500]

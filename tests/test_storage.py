from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbline.storage import versioned, workspace
from kerbline.storage.files import Folder
from kerbline.storage.versioned import (
    DELETED,
    BatchFolder,
    VersionedTable,
    replace_by_key,
)
from kerbline.storage.workspace import ScratchSpace, new_temp_path, store
from tests.support import capture_explain, frame, rows_of

ROW_SCHEMA = "key bigint, value bigint"


def make_keyed_table(spark, path, **options):
    return VersionedTable(
        spark,
        str(path),
        StructType.fromDDL(ROW_SCHEMA),
        replace_by_key(["key"]),
        **options,
    )


def make_failing_df(spark):
    return spark.range(4).selectExpr(
        "id AS key", "bigint(if(id = 3, raise_error('lost'), id)) AS value"
    )


def test_workspace_uses_session_checkpoint_dir(spark):
    stored = store(spark.range(5), "numbers", largest=F.max("id"))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert stored.path.startswith(checkpoint_dir)
    assert (stored.size.rows, stored.measured, stored.frame.count()) == (
        5,
        {"largest": 4},
        5,
    )
    stored.discard()
    assert not Folder(spark, stored.path).exists(".")


def test_metrics_are_recomputed_when_observation_is_missing(spark, monkeypatch):
    monkeypatch.setattr(workspace, "_observed", lambda _: None)
    stored = store(
        spark.range(5).withColumn("name", F.lit("äb")), "numbers", largest=F.max("id")
    )
    assert (stored.size, stored.measured) == ((5, 15), {"largest": 4})


def test_scratch_tables_are_deleted_on_exception(spark):
    with pytest.raises(ZeroDivisionError), ScratchSpace() as scratch:
        folder = Folder(spark, scratch.store(spark.range(5), "numbers").path)
        assert folder.exists(".")
        raise ZeroDivisionError
    assert not folder.exists(".")


def test_broadcast_eligibility_accounts_for_string_size(spark):
    assert store(
        spark.range(5000).selectExpr("repeat('x', 10) AS id"), "short-ids"
    ).size.fits_broadcast
    assert not store(
        spark.range(5000).selectExpr("repeat('x', 10000) AS id"), "long-ids"
    ).size.fits_broadcast


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_temp_path(SimpleNamespace(conf={}, sparkContext=spark_context), "anything")


def test_upserts_update_insert_and_delete(spark, tmp_path, compaction_share):
    table = make_keyed_table(spark, tmp_path)
    assert table.read().count() == 0
    table.publish(spark.range(20_000).selectExpr("id AS key", "id AS value"), "start")
    batches = [
        [(1, 10, False), (None, 11, False), (2, 0, True)],
        [(None, 12, False), (1, 0, True)],
        [(2, 13, False)],
    ]
    for batch_id, changes in enumerate(batches):
        assert table.upsert(
            frame(spark, changes, f"{ROW_SCHEMA}, {DELETED} boolean"), "feed", batch_id
        )

    snapshot = make_keyed_table(spark, tmp_path).read()
    assert rows_of(snapshot.filter("key IS NULL OR key < 4")) == [
        (None, 12),
        (0, 0),
        (2, 13),
        (3, 3),
    ]
    input_dirs = {Path(file).parent for file in snapshot.inputFiles()}
    assert len(input_dirs) == (4 if compaction_share else 1)


def test_pending_changes_are_compacted_above_threshold(spark, tmp_path):
    table = make_keyed_table(spark, tmp_path)
    table.publish(spark.range(20_000).selectExpr("id AS key", "id AS value"), "start")
    table.upsert(
        spark.range(10_000, 30_000).selectExpr("id AS key", "-id AS value"), "feed"
    )
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1
    assert table.read().selectExpr("count(*)", "count_if(value < 0)").first() == (
        30_000,
        20_000,
    )


def test_unchanged_buckets_are_not_rewritten_or_joined(
    spark, tmp_path, without_broadcasts
):
    table = make_keyed_table(spark, tmp_path, bucket_by="key % 3")
    table.publish(spark.range(60_000).selectExpr("id AS key", "id AS value"), "start")
    base_files = [set(table.read([bucket]).inputFiles()) for bucket in range(3)]
    table.upsert(
        spark.range(60_000)
        .filter("id % 3 = 0 OR id = 1")
        .selectExpr("id AS key", "-1L AS value"),
        "feed",
    )

    compacted, pending, unchanged = (
        set(table.read([bucket]).inputFiles()) for bucket in range(3)
    )
    assert (
        not compacted & base_files[0]
        and pending > base_files[1]
        and unchanged == base_files[2]
    )
    plan = capture_explain(table.read())
    assert plan.count("bucket=2") == 1 and plan.index("bucket=2") < plan.index(
        "Exchange"
    ) < plan.index("bucket=1")
    assert table.read().selectExpr("count(*)", "count_if(value < 0)").first() == (
        60_000,
        20_001,
    )
    with pytest.raises(ValueError, match="key % 3"):
        make_keyed_table(spark, tmp_path, bucket_by="key % 4").read()


def test_many_small_batches_do_not_rewrite_base_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "MOST_WAITING_FOLDERS", 4)
    table = make_keyed_table(spark, tmp_path)
    table.publish(spark.range(50_000).selectExpr("id AS key", "id AS value"), "start")
    base_files = set(table.read().inputFiles())
    for batch_id in range(8):
        table.upsert(
            frame(spark, [(batch_id % 3, -batch_id)], ROW_SCHEMA), "feed", batch_id
        )
    assert base_files < set(table.read().inputFiles())
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 4
    assert rows_of(table.read().filter("key < 4")) == [
        (0, -6),
        (1, -7),
        (2, -5),
        (3, 3),
    ]


def test_batch_writes_are_idempotent_per_source(spark, tmp_path):
    assert make_keyed_table(spark, tmp_path).upsert(
        frame(spark, [(1, 1)], ROW_SCHEMA), "a", 5
    )
    reopened = make_keyed_table(spark, tmp_path)
    assert not reopened.upsert(make_failing_df(spark), "a", 5)
    assert not reopened.publish(make_failing_df(spark), "a", 4)
    assert reopened.upsert(frame(spark, [(2, 2)], ROW_SCHEMA), "b", 0)
    assert rows_of(reopened.read()) == [(1, 1), (2, 2)]


def test_failed_write_is_not_visible_and_can_be_retried(spark, tmp_path):
    table = make_keyed_table(spark, tmp_path / "table")
    folder = BatchFolder(
        spark, str(tmp_path / "folder"), StructType.fromDDL(ROW_SCHEMA)
    )
    for write, read in (
        (lambda df, batch_id: table.upsert(df, "feed", batch_id), table.read),
        (folder.append, folder.read),
    ):
        assert write(frame(spark, [(7, 7)], ROW_SCHEMA), 0)
        with pytest.raises(Exception, match="lost"):
            write(make_failing_df(spark), 1)
        assert read().collect() == [(7, 7)]
        assert write(frame(spark, [(8, 8)], ROW_SCHEMA), 1)
        assert not write(frame(spark, [(9, 9)], ROW_SCHEMA), 1)
        assert rows_of(read()) == [(7, 7), (8, 8)]


def test_writer_expires_only_its_own_old_versions(spark, tmp_path):
    make_keyed_table(spark, tmp_path).publish(
        frame(spark, [(0, 0)], ROW_SCHEMA), "feed", 0
    )
    existing_paths = set(tmp_path.glob("*/*"))
    table = make_keyed_table(spark, tmp_path)
    for batch_id in range(1, 14):
        table.publish(frame(spark, [(0, batch_id)], ROW_SCHEMA), "feed", batch_id)
    assert existing_paths <= set(tmp_path.glob("*/*"))
    assert (
        len(list(tmp_path.glob("data/*")))
        == len(list(tmp_path.glob("_versions/*.json")))
        == 11
    )
    assert table.read().collect() == [(0, 13)]
    assert set(table.superseded_paths()) == {
        str(path) for path in existing_paths if path.suffix != ".crc"
    }

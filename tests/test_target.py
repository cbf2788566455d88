"""Tests for publishing: atomicity, write conflicts and preservation of existing files."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit

from tests.comparison import bag, read_all_files
from tillhouse.sources import scratch
from tillhouse.sources.target import PublishConflict, Target


def test_readers_have_snapshot_isolation(spark, target):
    target.store("numbers", spark.range(1))
    snapshot = target.published()
    draft = target.draft()
    draft.replace("numbers", spark.range(2))
    draft.append("more", spark.range(3))
    assert list(target.published()) == ["numbers"]

    draft.publish()
    assert {name: df.count() for name, df in target.published().items()} == {
        "numbers": 2,
        "more": 3,
    }
    assert (
        snapshot["numbers"].count()
        == target.published(version=1)["numbers"].count()
        == 1
    )


def test_publishing_stale_draft_raises_conflict(spark, target):
    stale_draft = target.draft()
    stale_draft.replace("numbers", spark.range(5))
    target.store("numbers", spark.range(1))
    with pytest.raises(PublishConflict):
        stale_draft.publish()
    assert target.published()["numbers"].count() == 1


def test_discard_removes_only_draft_files(spark, target):
    target.store("numbers", spark.range(1))
    Path(target.folder / "numbers/note.txt").write_text("left here by a colleague")
    files_before = read_all_files(target.folder.path)
    draft = target.draft(resume_id="night run")
    draft.append("numbers", spark.range(2))
    draft.discard()
    assert read_all_files(target.folder.path) == files_before


def test_resume_restores_only_unpublished_writes_with_existing_files(spark, target):
    interrupted = target.draft(resume_id="monday")
    interrupted.replace("kept", spark.range(1))
    interrupted.replace("cleaned_up", spark.range(1))
    shutil.rmtree(*interrupted.paths("cleaned_up"))
    assert not target.draft(resume_id="tuesday").written

    resumed = target.draft(resume_id="monday")
    assert resumed.written == set(resumed.publish()) == {"kept"}
    assert not target.draft(resume_id="monday").written


def test_published_draft_cannot_be_discarded(spark, target):
    draft = target.draft()
    draft.replace("numbers", spark.range(1))
    draft.publish()
    with pytest.raises(RuntimeError):
        draft.discard()


def test_target_rejects_glob_pattern_in_path(spark, tmp_path):
    with pytest.raises(ValueError):
        Target(spark, str(tmp_path / "load[1]"))


def test_append_rejects_schema_mismatch(spark, target):
    target.store("numbers", spark.range(1))
    with pytest.raises(ValueError):
        target.draft().append(
            "numbers", spark.range(1).select(col("id").cast("string"))
        )


def test_empty_partitioned_table_preserves_schema(spark, target):
    empty_df = spark.range(0).withColumn("part", lit("a"))
    assert (
        target.store("numbers", empty_df, partition_by="part").dtypes == empty_df.dtypes
    )


def test_superseded_and_abandoned_writes_are_listed_as_unused(spark, target):
    for row_count in range(3):
        target.store("numbers", spark.range(row_count))
    abandoned = target.draft()
    abandoned.replace("numbers", spark.range(9))
    unused = target.published(version=1).paths("numbers") + abandoned.paths("numbers")
    assert sorted(target.unused_folders(versions_kept=2)) == sorted(unused)


def test_materialize_uses_checkpoint_dir_and_cleans_up_temporary_files(spark):
    stored = scratch.materialize(spark.range(3))
    assert all(
        scratch.get_checkpoint_dir(spark) in file for file in stored.inputFiles()
    )
    with scratch.briefly_materialized(stored) as temp_df:
        assert bag(temp_df) == bag(stored)
        files = [Path(file.removeprefix("file://")) for file in temp_df.inputFiles()]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert scratch.get_checkpoint_dir(session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))

"""Storage guarantees that restarts rely on: markers, staged folders, committed snapshots."""

from __future__ import annotations

import os

import pytest

from retailscope.sources import storage


def test_markers_are_published_once(spark):
    root = storage.work_dir(spark, "test-markers")
    path = storage.join(root, "_done", "clean")
    assert storage.read_text(spark, path) is None
    storage.publish_marker(spark, path, "attempt-1")
    assert storage.read_text(spark, path) == "attempt-1"
    with pytest.raises(RuntimeError):
        storage.publish_marker(spark, path, "attempt-2")
    assert storage.read_text(spark, path) == "attempt-1"
    names = storage.list_names(spark, storage.join(root, "_done"))
    leftovers = [n for n in names if n.endswith(".tmp")]
    assert leftovers == []


def test_only_staged_folders_are_removed(spark):
    keep = storage.work_dir(spark, "test-keep")
    spark.range(3).write.parquet(keep)
    created: list[str] = []
    staged = storage.stage_table(spark.range(5), "test-staged", created)
    assert staged.count() == 5 and len(created) == 1
    storage.remove_created(spark, created)
    assert created == []
    assert storage.exists(spark, keep)
    assert spark.read.parquet(keep).count() == 3

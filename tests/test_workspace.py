"""Run folders: fresh, distinct and below the session's checkpoint folder."""

import os

from fleetlens.workspace import checkpoint_root, run_folder


def test_each_run_gets_its_own_empty_folder_below_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    first, second = run_folder(spark, "job"), run_folder(spark, "job")
    assert first != second
    for folder in (first, second):
        assert folder.startswith(root)
        local = folder.removeprefix("file:")
        assert os.path.isdir(local) and os.listdir(local) == []

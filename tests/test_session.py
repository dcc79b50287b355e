"""Work folders live under the session's shared checkpoint folder."""

import os

from tableprofile.session import checkpoint_root, new_work_dir


def test_work_dirs_are_new_and_under_checkpoint_root(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir")
    first, second = new_work_dir(spark, "probe"), new_work_dir(spark, "probe")
    assert first != second
    for path in (first, second):
        local = path.replace("file:", "", 1)
        assert local.startswith(root.replace("file:", "", 1))

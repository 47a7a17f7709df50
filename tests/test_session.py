"""Session helpers: the shared work folder and spreading small inputs."""

from __future__ import annotations

import os

from settlekit.session import fresh_path, work_dir


def test_work_dir_is_the_sessions_checkpoint_folder(spark):
    folder = work_dir(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    expected = configured or spark.sparkContext.getCheckpointDir()
    assert folder == expected.rstrip("/")
    a, b = fresh_path(spark, "x"), fresh_path(spark, "x")
    assert a != b and a.startswith(os.path.join(folder, "x"))

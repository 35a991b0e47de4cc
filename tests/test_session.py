"""Where jobs write when a session names no shared folder."""

from __future__ import annotations

import os

from tidewell.session import shared_root


def test_a_local_session_keeps_one_folder(spark):
    root = shared_root(spark)
    assert root == shared_root(spark) and root.endswith("/tidewell")
    named = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert root == named.rstrip("/") + "/tidewell"
    assert os.path.isdir(named.removeprefix("file:"))

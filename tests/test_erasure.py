"""Erasing customers leaves no trace of them in stored tables, and sales as they were."""

from __future__ import annotations

import tempfile

from storeloom.functions.text import norm


def test_scratch_folder_is_deleted_with_what_it_holds(spark):
    from pathlib import Path

    from storeloom.sources.tables import scratch_folder

    with scratch_folder(spark) as folder:
        spark.range(3).write.parquet(folder)
        local = Path(folder.removeprefix("file:"))
        assert local.exists()
    assert not local.exists() and Path(tempfile.gettempdir()).exists()

from __future__ import annotations

import os
import sys
from pathlib import Path

import pytest

from hoopmart.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "2",
        "spark.driver.memory": "6g",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.buffer.pageSize": "2m",
        # Hadoop spawns a subprocess for many local file operations. These settings reduce their number and cost.
        "spark.driver.extraJavaOptions": (
            "-Djdk.lang.Process.launchMechanism=vfork"
            if sys.platform == "linux"
            else ""
        ),
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
        "spark.log.level": "OFF",
        # Results must not depend on the session time zone, so test in one with a fractional-hour UTC offset.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    return build_session("local[*]", spark_conf)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def small_windows(monkeypatch):
    """Treat any window partition with more than five rows as too large for a single task."""
    monkeypatch.setattr("hoopmart.operators.ordered.MAX_WINDOW_ROWS", 5)
    monkeypatch.setattr("hoopmart.operators.ordered.MAX_BLOCKS", 24)

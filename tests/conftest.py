from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from meterwatch.session import start_session
from meterwatch.storage.folders import Folder
from meterwatch.storage.workspace import OUTPUT_FOLDER_SETTING
from tests.awkward import write_edge_case_tables
from tests.support import override_block_size, get_sample_data_dir, setting


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Start a session in a time zone with DST transitions. Results must not depend on the session time zone."""
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "out"))


@pytest.fixture
def outputs(spark, folder):
    """Configure and yield the output folder for this test's queries."""
    with setting(spark, OUTPUT_FOLDER_SETTING, folder.path):
        yield folder


@pytest.fixture(params=[100_000, 64], ids=["whole", "split"])
def any_blocks(request, spark):
    """Run a test once with each series in a single block, and once with series split across many blocks."""
    with override_block_size(spark, request.param):
        yield


@pytest.fixture(scope="session")
def small_tables() -> str:
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory, small_tables) -> str:
    """Write empty copies of the sample tables. Only ``stored_models`` keeps its rows."""
    folder = tmp_path_factory.mktemp("empty")
    for path in Path(small_tables).glob("*.parquet"):
        table = pq.read_table(path)
        pq.write_table(
            table if path.stem == "stored_models" else table[:0], folder / path.name
        )
    return str(folder)

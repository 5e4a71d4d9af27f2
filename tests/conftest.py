import os
import sys
from pathlib import Path

import pytest

from tallyhouse.session import build_session, clone_session
from tallyhouse.sources.inputs import Inputs
from tallyhouse.streaming.warehouse import RunMode, Warehouse
from tests import awkward
from tests.support import FEW_PARTITIONS_CONF, InputFolder

# With thousands of tiny jobs, runtime is dominated by GC and by the process Hadoop spawns for each local file.
JVM_OPTIONS = "-XX:+UseParallelGC -Xms3g -Xmn1g -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m"
if sys.platform == "linux":
    JVM_OPTIONS += (
        " -XX:+UseTransparentHugePages -Djdk.lang.Process.launchMechanism=vfork"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_dir / "checkpoints"))
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return a function that maps a scale factor to its sample data directory, e.g. ``sample_dir("sf0.01")``."""
    root = Path(os.environ["TEST_DATA_DIR"])
    return lambda scale: str(root / scale)


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return awkward.populate_inputs(InputFolder(tmp_path_factory.mktemp("awkward"))).path


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, sample_dir, awkward_dir):
    """Parametrize a test over the sample and edge-case datasets."""
    return sample_dir("sf0.01") if request.param == "sample" else awkward_dir


@pytest.fixture
def inputs(spark, tmp_path):
    """Return empty input tables for the test to populate."""
    return InputFolder(tmp_path / "inputs")


@pytest.fixture
def warehouse(spark, inputs, tmp_path):
    """Return a factory that reopens the test's warehouse on each call, simulating an application restart."""

    def open_warehouse(
        mode=RunMode.FINISH, files_per_batch=Inputs.files_per_batch, **options
    ):
        tables = Inputs(
            clone_session(spark, FEW_PARTITIONS_CONF),
            inputs.path,
            files_per_batch=files_per_batch,
        )
        return Warehouse(tables, str(tmp_path / "warehouse"), mode=mode, **options)

    return open_warehouse

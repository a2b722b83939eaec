import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf_dir(data_root) -> str:
    return os.path.join(data_root, os.environ.get("TEST_SCALE", "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("contrail-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="contrail-ckpt-"))
    yield session
    session.stop()


@pytest.fixture()
def warehouse(spark, tmp_path):
    """A warehouse with its own namespaces and folder, so tests never share tables."""
    from contrail.sources.tables import Warehouse

    tag = tmp_path.name.replace("-", "_").lower()
    layers = {k: f"{k}_{tag}" for k in ("bronze", "silver", "gold", "quarantine")}
    return Warehouse(spark, str(tmp_path / "wh"), layers)

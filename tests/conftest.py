import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from crowdlens.session import ensure_checkpoint_dir


REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if os.path.basename(REPO) == "_checks":
    REPO = os.path.dirname(REPO)


@pytest.fixture(scope="session")
def spark():
    # Python workers import the package from the repository checkout.
    os.environ["PYTHONPATH"] = os.pathsep.join([REPO, *[p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p]])
    scratch = tempfile.mkdtemp(prefix="crowdlens-tests-")
    session = (SparkSession.builder.master("local[*]")
               .appName("crowdlens-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.variant.allowDuplicateKeys", "true")
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    # Use the cluster's checkpoint folder when one is configured; else a scratch one.
    ensure_checkpoint_dir(session, os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")

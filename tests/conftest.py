import os
import sys
import tempfile
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))

DATA_DIR = Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    from cardlake.session import build_session

    scratch = tempfile.mkdtemp(prefix="cardlake-tests-")
    session = build_session(
        app_name="cardlake-tests", master="local[4]", shuffle_partitions=4,
        conf={"spark.sql.warehouse.dir": f"{scratch}/warehouse",
              "spark.driver.extraJavaOptions": f"-Dderby.system.home={scratch}/derby"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small_dir():
    return str(DATA_DIR / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return str(DATA_DIR / "odd")


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="cardlake-test-")

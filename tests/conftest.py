import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent.parent))

from starledger.session import create_session


@pytest.fixture(scope="session")
def spark():
    session = create_session(
        "starledger-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="starledger-tests-"))
    yield session


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="starledger-test-")

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from cohortia.session import build_session

    scratch = tempfile.mkdtemp(prefix="cohortia-test-")
    session = build_session("local[4]", shuffle_partitions=4, extra={
        "spark.checkpoint.dir": f"{scratch}/ckpt",
        "spark.cohortia.output.dir": f"{scratch}/out",
    })
    yield session


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01():
    return os.path.join(data_root(), "sf0.01")

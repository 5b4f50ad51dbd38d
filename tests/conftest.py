import os

import pytest

from migrakit.session import local_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    session = local_session(8, shuffle_partitions=8, app="migrakit-tests")
    yield session


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.001")

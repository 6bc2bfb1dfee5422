import os

import pytest

from acervo.session import local_session


def pytest_configure(config):
    config.addinivalue_line("markers", "data: needs the table folders named by TEST_DATA_DIR")


@pytest.fixture(scope="session")
def spark():
    session = local_session("acervo-tests", cores=4, partitions=4)
    yield session


@pytest.fixture(scope="session")
def data_dir():
    root = os.environ["TEST_DATA_DIR"]
    return root


@pytest.fixture(scope="session")
def sf_small(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def sf_tiny(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_dir):
    path = os.path.join(data_dir, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows folder next to the scale folders")
    return path

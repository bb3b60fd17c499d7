import os

import pytest

from firmlake.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", 8, app_name="firmlake-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01, sf0.1 and the odd-rows copy of the tables."""
    return os.environ["TEST_DATA_DIR"]

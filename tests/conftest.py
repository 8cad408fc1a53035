import os

import pytest

from shelfline.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]", app="shelfline-tests", shuffle_partitions=8, **{"spark.ui.showConsoleProgress": "false"}
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1, named by TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]

import pytest


@pytest.fixture(scope="session")
def corpus_dir(data_root, pytestconfig):
    """Return the directory of test tables used to compare results."""
    return str(data_root / pytestconfig.getoption("tables"))


@pytest.fixture(scope="session")
def labelled_dir(data_root):
    """Return a directory of test tables with enough labels to measure accuracy."""
    return str(data_root / "sf0.01")

import pytest

from tests.conftest import data_dir


@pytest.fixture(scope="session")
def data_at_0_1():
    return data_dir("sf0.1")

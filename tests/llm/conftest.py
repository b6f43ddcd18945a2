import pytest
from hypothesis import settings

from tests.support import get_sample_data_dir

# Disable deadlines: lazy imports slow down the first example, regardless of the code under test.
settings.register_profile("untimed", deadline=None)
settings.load_profile("untimed")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return get_sample_data_dir("sf0.1")

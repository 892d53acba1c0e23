import pytest


@pytest.fixture(scope="session")
def large_dir(samples) -> str:
    """Return the path to a dataset with enough labelled documents to evaluate a text classifier."""
    return f"{samples}/sf0.1"

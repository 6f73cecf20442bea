import pytest

from perkmart.llm.tokenization import load_transducer


@pytest.fixture(scope="session")
def sample(test_data) -> str:
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def transducer(spark):
    return load_transducer(spark)

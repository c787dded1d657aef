import pytest

from tests.llm.corpora import Corpus


@pytest.fixture(scope="session")
def corpus(spark, data_dir):
    """Return a 1,000-document corpus that includes duplicates, boilerplate and benchmark passages."""
    return Corpus(spark, str(data_dir / "sf0.01"))

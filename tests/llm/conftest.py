import pytest

from tests.llm.support import Corpus


@pytest.fixture(scope="session")
def corpus(spark, tmp_path_factory):
    """Return a factory that writes documents to a new directory as a ``Corpus``."""
    return lambda table_rows: Corpus(
        spark, tmp_path_factory.mktemp("corpus"), table_rows
    )

import os

import pytest

from pricetide.llm.queries import read_corpus


@pytest.fixture(scope="session")
def corpus_folder() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def sample_documents(spark, corpus_folder):
    return read_corpus(spark, corpus_folder)

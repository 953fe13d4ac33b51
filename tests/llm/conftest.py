"""Shared fixtures and Hypothesis settings for the corpus tests."""

import pytest
from hypothesis import HealthCheck, settings

from matchcast.llm.corpus import Corpus
from tests.llm.corpora import create_documents_df

settings.register_profile(
    "corpus",
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=[*HealthCheck],
)
settings.load_profile("corpus")


@pytest.fixture(scope="session")
def corpus(sample):
    """The generated documents, labels and benchmark."""
    return Corpus(sample.spark, sample.folder)


@pytest.fixture
def no_documents(spark):
    return create_documents_df(spark, [])

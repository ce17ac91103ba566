"""Data and vocabulary fixtures for the corpus tests. TOKENIZER_DIR holds the vocabulary files."""

import pytest

from crowdgauge.llm import queries, vocabularies
from tests.llm.corpus import make_edge_case_rows, write_corpus


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    labels = [
        (7, 1, 0),
        (7, 1, 0),
        (8, 0, 1),
        (8, 1, 0),
        (9, None, None),
        (None, 1, 1),
        (99, 0, 1),
    ]
    return write_corpus(tmp_path_factory.mktemp("odd"), make_edge_case_rows(), labels)


@pytest.fixture(scope="session")
def bare_dir(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("bare"), [])


@pytest.fixture(scope="session")
def ranks():
    return vocabularies.read_ranks(
        vocabularies.resolve_vocabulary_path(queries.BPE_FILE)
    )

import pytest

from tests.llm.samples import CORPORA
from tests.support import read_table_rows


@pytest.fixture(params=CORPORA)
def corpus_rows(request):
    return CORPORA[request.param]


@pytest.fixture(scope="session")
def realistic_rows(medium_dir):
    return [
        (row["doc_id"], row["text"]) for row in read_table_rows(medium_dir, "documents")
    ]

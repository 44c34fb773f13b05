import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from martline.llm.queries import BPE_FILE, tokenizer_path
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df


@pytest.fixture(scope="session")
def word_bpe() -> str:
    return tokenizer_path(BPE_FILE)


@pytest.fixture(scope="session")
def corpus(medium_tables) -> dict[int, str]:
    """Return the sample corpus as a mapping from ``doc_id`` to text."""
    table = pq.read_table(f"{medium_tables}/documents.parquet").to_pydict()
    return {doc_id: text or "" for doc_id, text in zip(table["doc_id"], table["text"])}


@pytest.fixture
def odd_docs(spark) -> DataFrame:
    return make_documents_df(spark, EDGE_CASE_ROWS)


@pytest.fixture
def no_docs(spark) -> DataFrame:
    return make_documents_df(spark, [])

import os

import pyarrow.parquet as pq
import pytest

from macropanel.llm.queries import TOKENIZER_NAME


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sample(sample_dir):
    """Load the sample corpus as a list of dicts."""
    return pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)

import os

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer


@pytest.fixture(scope="session")
def empty_dir(sample_tables, tmp_path_factory):
    """Return a directory of empty input tables."""
    data_dir = tmp_path_factory.mktemp("empty")
    for name in ("documents", "labels", "pages", "embeddings"):
        schema = pq.read_schema(sample_tables / "sf0.001" / f"{name}.parquet")
        pq.write_table(schema.empty_table(), data_dir / f"{name}.parquet")
    return data_dir


@pytest.fixture(scope="session")
def tokenizer():
    """Load the tokenizer used by the built-in jobs."""
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )

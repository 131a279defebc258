import os

import pytest

SCHEMA = "doc_id long, text string, id string, score double"


@pytest.fixture()
def documents(spark):
    """Build documents whose other columns have names that operators also use."""

    def build(rows):
        return spark.createDataFrame([(i, t, "other", 9.0) for i, t in rows], SCHEMA)

    return build


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

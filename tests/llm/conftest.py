import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder that holds the vocabulary files",
            pytrace=False,
        )
    return os.environ["TOKENIZER_DIR"]

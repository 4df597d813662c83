import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from farestage.llm.tokenizing import DEFAULT_TOKENIZER, load_vocabulary


@pytest.fixture(scope="session")
def tokenizer_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


@pytest.fixture(scope="session")
def vocabulary(spark, tokenizer_file):
    return load_vocabulary(spark, str(tokenizer_file))


@pytest.fixture(scope="session")
def plain_ids(tokenizer_file):
    """Return a reference encoder that calls the tokenizer directly and appends the EOS token ID."""
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]

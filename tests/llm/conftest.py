import os

import pytest
from tokenizers import Tokenizer

from funnelmill.llm.tokens import DEFAULT_TOKENIZER


@pytest.fixture(scope="session")
def corpus(medium_crm):
    """Return the CRM data folder, which also contains documents, labels, pages and a benchmark."""
    return medium_crm


@pytest.fixture(scope="session")
def token_ids():
    """Return a function that encodes a full text to token IDs by calling the tokenizer directly."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids

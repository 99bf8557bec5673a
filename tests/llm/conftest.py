import pytest
from tokenizers import Tokenizer

from holdfast.llm.tokens import Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture(scope="session")
def encode(vocabulary):
    """Return a reference encoder that gets the token IDs of a full text directly from the tokenizer."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids

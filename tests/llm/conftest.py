"""Fixtures that load the standard tokenizer with casewright and with the tokenizers library."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from casewright.llm.bpe import STANDARD_TOKENIZER, Vocabulary

pytest.register_assert_rewrite("tests.llm.helpers")


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture
def tokenizer():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], STANDARD_TOKENIZER))
    )

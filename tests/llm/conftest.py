import os

import pytest

from pairline.llm.vocabulary import Vocabulary


@pytest.fixture(scope="session")
def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def settings(vocabulary_path) -> str:
    with open(vocabulary_path, encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="session")
def vocabulary(settings) -> Vocabulary:
    return Vocabulary(settings)

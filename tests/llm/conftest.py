import pytest
from tokenizers import Tokenizer

from tollbook.llm.queries import WORD_TOKENIZER
from tollbook.llm.vocabularies import VocabularyFile


@pytest.fixture(scope="session")
def word_file():
    return VocabularyFile.read(WORD_TOKENIZER)


@pytest.fixture(scope="session")
def word_ids(word_file):
    """A reference encoder that returns the token ids from `tokenizers` for an unchunked text."""
    tokenizer = Tokenizer.from_buffer(word_file.content)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def scattered_spark(strained_spark):
    """Like `strained_spark`, with AQE coalescing off so small shuffles span multiple tasks."""
    session = strained_spark.newSession()
    for key in ("spark.sql.autoBroadcastJoinThreshold", "spark.tollbook.hotKeyRows"):
        session.conf.set(key, strained_spark.conf.get(key))
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    return session

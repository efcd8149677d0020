from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import (
    create_documents_df,
    generate_boundary_sensitive_text,
    generate_prose,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support.results import in_order, rows_of
from tests.support.tables import read_rows
from tollbook.llm.chunking import Chunking
from tollbook.llm.queries import WORD_TOKENIZER, document_token_counts
from tollbook.llm.token_counts import count_tokens
from tollbook.llm.vocabularies import (
    PieceCache,
    VocabularyFile,
    load_tokenizer,
    pack_ids,
)


def load_reference_encoder(vocab_file: VocabularyFile):
    if vocab_file.name.endswith(".model"):
        return SentencePieceProcessor(model_proto=vocab_file.content).encode
    tokenizer = Tokenizer.from_buffer(vocab_file.content)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize(
    "name", [WORD_TOKENIZER, "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_chunked_counts_match_full_text_counts(spark, name):
    rng = Random(3)
    vocab_file = VocabularyFile.read(name)
    long_run_texts = [
        "x y " * 9 + "ab" * 200 + " y" * 40,
        "a" + " " * 200 + "b",
        "e" + "̣́" * 99,
    ]
    rows = with_edge_case_rows(
        [
            *(generate_boundary_sensitive_text(rng, 150) for _ in range(200)),
            generate_prose(rng, 99),
            *long_run_texts,
        ]
    )
    encode = load_reference_encoder(vocab_file)
    expected_counts = [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in rows
    ]
    counts_df = count_tokens(
        with_conflicting_columns(create_documents_df(spark, rows)),
        vocab_file,
        1,
        Chunking(64, 48),
    )
    assert rows_of(counts_df) == in_order(
        (*row, row[-1] > 1) for row in expected_counts
    )


def test_long_text_is_counted_without_truncation(spark, word_file, word_ids):
    text = generate_prose(Random(4), 200_000)
    counts_df = count_tokens(create_documents_df(spark, [(1, text)]), word_file)
    assert rows_of(counts_df) == [(1, len(text), len(word_ids(text)), True)]


def test_empty_input_returns_no_rows(spark, word_file):
    assert count_tokens(create_documents_df(spark, []), word_file).collect() == []


def test_counts_tokens_for_every_sample_document(spark, sample, word_ids):
    counts = rows_of(
        document_token_counts(spark, sample), "doc_id", "n_tokens", "over_limit"
    )
    expected_counts = [
        (row["doc_id"], len(word_ids(row["text"])))
        for row in read_rows(sample, "documents")
    ]
    assert counts == in_order(
        (doc_id, n_tokens, n_tokens > 2048) for doc_id, n_tokens in expected_counts
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text()
        | st.integers().map(
            lambda seed: generate_boundary_sensitive_text(Random(seed), 30)
        )
    )
)
def test_per_word_encoding_preserves_token_ids(word_file, word_ids, texts):
    encoded = load_tokenizer(word_file).encode(pa.array(["skipped", *texts])[1:])
    assert encoded.to_pylist() == [pack_ids(word_ids(text)) for text in texts]


def test_full_cache_retains_oldest_entries_and_returns_correct_values():
    cache = PieceCache(lambda pieces: map(str.encode, pieces), max_bytes=2000)
    for number in range(500):
        assert cache.look_up(2 * [str(number)]) == 2 * [b"%d" % number]
    assert len(cache) < 20 and "0" in cache


def test_rejects_overlap_larger_than_chunk_size():
    with pytest.raises(ValueError):
        Chunking(size=8, overlap=9)

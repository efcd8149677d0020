from base64 import b64decode
from hashlib import sha256
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tiktoken import Encoding

from tests.llm.corpus import (
    create_documents_df,
    generate_boundary_sensitive_text,
    generate_prose,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support.results import in_order, rows_of
from tests.support.tables import read_rows
from tollbook.llm.byte_bpe import (
    decode_documents,
    encode_and_decode,
    encode_documents,
    merge_bytes,
    pre_tokeniser,
)
from tollbook.llm.chunking import Chunking
from tollbook.llm.queries import BYTE_RANKS, bpe_round_trip
from tollbook.llm.vocabularies import VocabularyFile, pack_ids
from tollbook.sources.tables import create_literal_table

PRE_TOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def file():
    return VocabularyFile.read(BYTE_RANKS)


@pytest.fixture(scope="module")
def ranks(file):
    return {
        b64decode(token): int(rank)
        for token, rank in map(bytes.split, file.content.splitlines())
    }


@pytest.fixture(scope="module")
def expected_ids(ranks):
    encoding = Encoding(
        "test", pat_str=PRE_TOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@settings(deadline=None, database=None)
@given(st.text() | st.text("ab' l\n"))
def test_pre_tokenise_and_merge_matches_tiktoken(ranks, expected_ids, text):
    pieces = pre_tokeniser()(text)
    assert sum(
        (merge_bytes(ranks, piece.encode()) for piece in pieces), []
    ) == expected_ids(text)


def test_chunked_encoding_matches_unchunked_and_round_trips(spark, file, expected_ids):
    rng = Random(1)
    long_run_texts = [
        "x " + "ab" * 150 + " y" * 40,
        "a" + " " * 90 + "b",
        "'l" * 70 + "l",
    ]
    rows = with_edge_case_rows(
        [
            *(generate_boundary_sensitive_text(rng, 60) for _ in range(300)),
            *long_run_texts,
        ]
    )
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    chunking = Chunking(16, 12)
    expected = in_order(
        (
            doc_id,
            pack_ids(expected_ids(text)),
            len(expected_ids(text)),
            (text or "").encode(),
        )
        for doc_id, text in rows
    )
    assert (
        rows_of(decode_documents(encode_documents(docs, file, chunking), file))
        == expected
    )
    assert rows_of(encode_and_decode(docs, file, chunking)) == expected


def test_encodes_long_text_without_truncation(spark, file, expected_ids):
    text = generate_prose(Random(2), 250_000)
    encoded_df = encode_documents(create_documents_df(spark, [(1, text)]), file)
    assert rows_of(encoded_df, "ids") == [(pack_ids(expected_ids(text)),)]


def test_decode_preserves_partial_utf8_and_rejects_unknown_ids(spark, file, ranks):
    def decode(*values):
        encoded_df = create_literal_table(spark, {"ids": "BINARY"}, zip(values))
        return rows_of(decode_documents(encoded_df, file), "decoded")

    assert decode(pack_ids([ranks[b"\xf0"], ranks[b"a"]]), None) == [
        (b"",),
        (b"\xf0a",),
    ]
    with pytest.raises(PythonException, match="token id is not in"):
        decode(pack_ids([len(ranks)]))


def test_empty_input_returns_no_rows(spark, file):
    assert (
        decode_documents(
            encode_documents(create_documents_df(spark, []), file), file
        ).collect()
        == []
    )
    assert encode_and_decode(create_documents_df(spark, []), file).collect() == []


def test_round_trip_digests_match_reference_on_sample(spark, sample, expected_ids):
    def sha256_hex(data: bytes) -> str:
        return sha256(data).hexdigest()

    texts = {row["doc_id"]: row["text"] for row in read_rows(sample, "documents")}
    token_ids = {doc_id: expected_ids(text) for doc_id, text in texts.items()}
    assert rows_of(bpe_round_trip(spark, sample)) == [
        (
            doc_id,
            len(token_ids[doc_id]),
            sha256_hex(pack_ids(token_ids[doc_id])),
            sha256_hex(text.encode()),
        )
        for doc_id, text in sorted(texts.items())
    ]

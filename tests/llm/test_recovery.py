"""Check that results are unchanged when a task fails partway through its input and is retried."""

from random import Random

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tests.llm.corpus import create_documents_df, generate_prose
from tests.support.results import rows_of
from tollbook.llm import (
    byte_bpe,
    embedding_dedup,
    language_id,
    line_dedup,
    nearest_neighbours,
    prefix_trie,
    quality,
    queries,
    simhash,
    token_counts,
    url_filter,
    warc,
    whitening,
)
from tollbook.llm.chunking import Chunking
from tollbook.llm.vocabularies import VocabularyFile
from tollbook.sources.scratch import materialize, new_scratch_path


def with_first_attempt_failure(df: DataFrame) -> DataFrame:
    """Return the same rows, making each task that reads them fail partway on its first attempt."""

    def inject_failure(batches):
        for batch in batches:
            yield batch[: len(batch) // 2]
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("a failure made up for the test")
            yield batch[len(batch) // 2 :]

    return df.mapInArrow(inject_failure, df.schema)


def archive(docs: DataFrame) -> DataFrame:
    archive_dir = new_scratch_path(docs.sparkSession, "archives")
    pages_df = docs.selectExpr(
        "doc_id AS page_id", "'http://a.example/' AS url", "text AS html"
    )
    warc.write_archives(
        warc.build_page_records(pages_df, revisit_bytes=1, chunk_bytes=64), archive_dir
    )
    return warc.index_pages(warc.read_archives(docs.sparkSession, archive_dir))


def encode(docs: DataFrame) -> DataFrame:
    ranks = VocabularyFile.read(queries.BYTE_RANKS)
    return byte_bpe.encode_documents(docs, ranks, Chunking(64, 48))


def count_tokens(docs: DataFrame) -> DataFrame:
    tokenizer = VocabularyFile.read(queries.WORD_TOKENIZER)
    return token_counts.count_tokens(docs, tokenizer, chunking=Chunking(96, 64))


def identify_languages(docs: DataFrame) -> DataFrame:
    labelled_df = docs.selectExpr("*", "IF(doc_id % 2 = 0, 'en', 'de') AS lang")
    return language_id.identify_languages(
        docs, language_id.fit_language_model(labelled_df)
    )


def link_vectors(docs: DataFrame) -> DataFrame:
    unit_vector_expr = "array(cos(hash(text)), sin(hash(text))) AS embedding"
    return embedding_dedup.find_near_duplicate_vectors(
        docs.selectExpr("doc_id AS vec_id", unit_vector_expr)
    )


def to_grid_embeddings(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(
        "doc_id AS vec_id", "array(hash(text) % 9, length(text)) AS embedding"
    )


def search_vectors(docs: DataFrame) -> DataFrame:
    return nearest_neighbours.find_nearest_neighbours(
        to_grid_embeddings(docs), to_grid_embeddings(docs)
    )


def whiten_vectors(docs: DataFrame) -> DataFrame:
    whitened_df = whitening.whiten(
        to_grid_embeddings(docs), whitening.fit_whitening(to_grid_embeddings(docs))
    )
    return whitened_df.selectExpr("vec_id", "transform(whitened, x -> round(x, 8))")


def build_trie(docs: DataFrame) -> DataFrame:
    turns_expr = r"posexplode(split(text, '\n')) AS (turn, text)"
    return prefix_trie.build_trie(
        docs.selectExpr("doc_id AS conv_id", "'' AS role", turns_expr)
    ).nodes


def judge_urls(docs: DataFrame) -> DataFrame:
    url_expr = "concat('http://', left(text, 2), IF(doc_id % 5 = 0, 'casino', ''), '.example/') AS url"
    pages_df = docs.selectExpr(
        "doc_id", url_expr, "text || IF(doc_id % 5 = 0, ' poker', '') AS html"
    )
    urls_df = url_filter.segment_urls(pages_df, url_filter.count_words(pages_df))
    labelled_df = url_filter.with_host_labels(
        urls_df, url_filter.label_by_page_text(pages_df)
    )
    model = url_filter.fit_url_model(labelled_df)
    return url_filter.classify_urls(urls_df, model, {}).select(
        "doc_id", "verdict", "block_log_odds"
    )


@pytest.mark.parametrize(
    "operator",
    [
        archive,
        encode,
        count_tokens,
        identify_languages,
        link_vectors,
        search_vectors,
        whiten_vectors,
        build_trie,
        judge_urls,
        quality.quality_ledger,
        line_dedup.remove_repeated_lines,
        simhash.drop_near_duplicates,
        queries.packing_plan,
    ],
)
def test_task_retry_does_not_drop_or_duplicate_rows(spark, operator):
    rng = Random(21)
    texts = ["\n".join(generate_prose(rng, 10) for _ in range(4)) for _ in range(20)]
    docs = materialize(
        create_documents_df(spark, enumerate(2 * texts)).repartition(2), "documents"
    )
    assert rows_of(operator(with_first_attempt_failure(docs))) == rows_of(
        operator(docs)
    )

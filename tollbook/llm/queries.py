"""Queries that run each corpus operator over a full table with production settings.

A source is a directory containing the Parquet tables `documents`, `pages`, `embeddings` and
`conversations`. Tokenizer files are read from `tokenizer_dir`, which defaults to the
`TOKENIZER_DIR` environment variable.
"""

from pyspark.sql import DataFrame, SparkSession

from tollbook.functions.columns import with_columns, aliased_columns
from tollbook.llm import (
    byte_bpe,
    embedding_dedup,
    language_id,
    line_dedup,
    nearest_neighbours,
    packing,
    prefix_trie,
    quality,
    simhash,
    token_counts,
    url_filter,
    warc,
    whitening,
)
from tollbook.llm.vocabularies import VocabularyFile
from tollbook.sources.scratch import new_scratch_path

BYTE_RANKS = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
INSTRUCTION_LIMITS = packing.Limits(tokens=2048, segments=16, loss_tokens=1792)
URL_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}


def read_corpus(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{source}/{table_name}.parquet")


def bpe_round_trip(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning SHA-256 digests of the ids and decoded bytes."""
    ranks_file = VocabularyFile.read(BYTE_RANKS, tokenizer_dir)
    round_trip_df = byte_bpe.encode_and_decode(
        read_corpus(spark, source, "documents"), ranks_file
    )
    digest_cols = aliased_columns(
        ids_sha256="sha2(ids, 256)", decoded_sha256="sha2(decoded, 256)"
    )
    return round_trip_df.select("doc_id", "n_tokens", *digest_cols)


def simhash_groups(spark: SparkSession, source: str) -> DataFrame:
    """Fingerprint documents by 3-word shingles and group those within Hamming distance 2."""
    return simhash.find_near_duplicate_groups(read_corpus(spark, source, "documents"))


def warc_round_trip(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write pages to WARC archives in `output` or scratch space, then read and index them."""
    archive_dir = output or new_scratch_path(spark, "archives")
    warc.write_archives(
        warc.build_page_records(read_corpus(spark, source, "pages")), archive_dir
    )
    return warc.index_pages(warc.read_archives(spark, archive_dir))


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, excluding the 25% `held_out` split from training."""
    held_out_expr = "crc32(binary(string(doc_id))) % 4 <=> 2"
    docs = with_columns(read_corpus(spark, source, "documents"), held_out=held_out_expr)
    model = language_id.fit_language_model(docs.filter("NOT held_out"))
    predictions_df = language_id.identify_languages(docs, model)
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score")


def embedding_groups(spark: SparkSession, source: str) -> DataFrame:
    """Find each vector's matches and near-duplicate group at cosine similarity >= 0.95."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_corpus(spark, source, "embeddings")
    )


def document_token_counts(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents over 2048 tokens."""
    tokenizer_file = VocabularyFile.read(WORD_TOKENIZER, tokenizer_dir)
    return token_counts.count_tokens(
        read_corpus(spark, source, "documents"), tokenizer_file
    )


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's main metrics, failed rules and verdict under the default policy."""
    ledger_df = quality.quality_ledger(read_corpus(spark, source, "documents"))
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    verdict_cols = ["base_failed", "kept", "failed_rules"]
    return quality.apply_policy(ledger_df).select("doc_id", *metric_cols, *verdict_cols)


def quality_rule_ablation(spark: SparkSession, source: str) -> DataFrame:
    """For each quality rule, report documents that fail it and those decided by it alone."""
    return quality.rule_ablation(
        quality.quality_ledger(read_corpus(spark, source, "documents"))
    )


def deduplicated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Remove from each document any three-line passages that occur earlier in the corpus."""
    deduplicated_df = line_dedup.remove_repeated_lines(
        read_corpus(spark, source, "documents")
    )
    return deduplicated_df.select("doc_id", "text", "n_removed_lines")


def packed_documents(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece after packing into 2048-token sequences."""
    return packing_plan(read_corpus(spark, source, "documents"), tokenizer_dir)


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Assign document pieces to sequences, replacing each piece's token ids with their CRC-32."""
    tokenizer_file = VocabularyFile.read(WORD_TOKENIZER, tokenizer_dir)
    pieces_df = packing.split_oversized_examples(
        packing.tokenize_examples(docs, tokenizer_file, END_OF_DOCUMENT_ID)
    )
    packed_df = packing.pack_pieces(
        with_columns(pieces_df, ids_crc32="crc32(ids)").drop("ids")
    )
    return packed_df.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def packed_conversations(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack prompt/response pairs into training sequences, masking prompts from the loss.

    A segment's `doc_id` contains the conversation id and the position of the assistant turn.
    """
    turns_df = read_corpus(spark, source, "conversations")
    turns_df = prefix_trie.number_turns(
        turns_df, is_answer="role = 'assistant'", text="text"
    )
    pair_key_expr = "struct(conv_id, IF(is_answer, depth, depth + 1) AS depth)"
    pair_aggs = aliased_columns(
        question="max(IF(is_answer, NULL, text))", text="max(IF(is_answer, text, NULL))"
    )
    pairs_df = (
        turns_df.groupBy(*aliased_columns(doc_id=pair_key_expr))
        .agg(*pair_aggs)
        .filter("text IS NOT NULL")
    )
    tokenizer_file = VocabularyFile.read(WORD_TOKENIZER, tokenizer_dir)
    limits = INSTRUCTION_LIMITS
    examples_df = packing.tokenize_examples(
        pairs_df, tokenizer_file, END_OF_DOCUMENT_ID, prompt="question"
    )
    packed_df = packing.pack_pieces(
        packing.split_oversized_examples(examples_df, limits), limits
    )
    return packing.assemble_sequences(packed_df, limits)


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Classify each page by `URL_RULES`, falling back to a URL model trained on content labels."""
    urls_df, labelled_df = _segment_and_label_urls(read_corpus(spark, source, "pages"))
    classified_df = url_filter.classify_urls(
        urls_df, url_filter.fit_url_model(labelled_df), URL_RULES
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_log_odds"
    )


def url_model_quality(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate the URL model's precision and recall on held-out hosts."""
    _, labelled_df = _segment_and_label_urls(read_corpus(spark, source, "pages"))
    return url_filter.cross_validate(labelled_df)


def _segment_and_label_urls(pages_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    urls_df = url_filter.segment_urls(
        pages_df.select("page_id", "url"), url_filter.count_words(pages_df)
    )
    return urls_df, url_filter.with_host_labels(
        urls_df, url_filter.label_by_page_text(pages_df)
    )


def embedding_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """Find each vector's top five neighbours by inner product, excluding itself."""
    embeddings_df = read_corpus(spark, source, "embeddings")
    return nearest_neighbours.find_nearest_neighbours(embeddings_df, embeddings_df)


def whitened_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Project each vector onto all principal components, each scaled to unit variance."""
    embeddings_df = read_corpus(spark, source, "embeddings")
    return whitening.whiten(
        embeddings_df, whitening.fit_whitening(embeddings_df)
    ).select("vec_id", "whitened")


def conversation_trie(spark: SparkSession, source: str) -> DataFrame:
    """Return each distinct conversation prefix with its members and shared bytes."""
    return prefix_trie.build_trie(read_corpus(spark, source, "conversations")).nodes


QUERIES = {
    query.__name__: query
    for query in (
        warc_round_trip,
        url_verdicts,
        url_model_quality,
        document_languages,
        document_quality,
        quality_rule_ablation,
        deduplicated_lines,
        simhash_groups,
        embedding_groups,
        embedding_neighbours,
        whitened_embeddings,
        conversation_trie,
        bpe_round_trip,
        document_token_counts,
        packed_documents,
        packed_conversations,
    )
}

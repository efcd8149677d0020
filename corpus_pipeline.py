"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage, and the corpus directory. All
but the last return the columns of `documents`; extra input columns are ignored. Every stage
accepts an empty DataFrame and processes texts of any length without truncation.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tollbook.functions.columns import with_columns
from tollbook.llm import language_id, line_dedup, quality, queries, simhash
from tollbook.sources.scratch import materialize_with_cleanup

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MIN_LANGUAGE_SCORE = 0.05


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has a low language score.

    The model is trained on the documents' own labels, which are left unchanged. A null label does
    not exclude a document. If no document is labelled, only texts without letters are dropped.
    """
    model = language_id.fit_language_model(docs)
    if not model.families:
        return docs.filter(language_id.HAS_LETTER).select(*COLUMNS)
    predictions_df = language_id.identify_languages(docs, model)
    return predictions_df.filter(f"score >= {MIN_LANGUAGE_SCORE}").select(*COLUMNS)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter on `text` alone using the default quality policy. Null and empty texts are dropped."""
    return (
        quality.apply_policy(quality.quality_ledger(docs))
        .filter("kept")
        .select(*COLUMNS)
    )


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate three-line passages, keeping the first, and update `n_chars` for changed rows.

    No rows are dropped, even if the text is null or becomes empty. Duplicate rows stay identical.
    """
    deduped_df = line_dedup.remove_repeated_lines(docs.select(*COLUMNS))
    updated_df = with_columns(
        deduped_df, n_chars="IF(n_removed_lines > 0, length(text), n_chars)"
    )
    return updated_df.select(*COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each SimHash near-duplicate group.

    Texts with no words form a single group.
    """
    return simhash.drop_near_duplicates(docs.select(*COLUMNS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row's token pieces to sequences. A null or empty text yields only an EOS token."""
    return queries.packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("line_dedup", remove_repeated_passages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, materializing each result to shared storage."""
    docs = queries.read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_with_cleanup(
            spark, partial(stage, spark, docs, sf_dir), name
        )
    return docs

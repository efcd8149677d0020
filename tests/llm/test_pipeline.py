from random import Random

import pytest

import corpus_pipeline
from tests.llm.corpus import generate_prose, with_conflicting_columns
from tests.support.results import rows_of
from tests.support.tables import read_rows
from tollbook.llm.quality import apply_policy, quality_ledger
from tollbook.llm.queries import read_corpus
from tollbook.sources.scratch import materialize
from tollbook.sources.tables import create_literal_table

COLUMN_TYPES = dict(
    zip(corpus_pipeline.COLUMNS, ["BIGINT", "STRING", "STRING", "STRING", "BIGINT"])
)


def test_each_stage_processes_previous_stage_output(spark, word_ids):
    rng = Random(19)
    passage = "\n".join(generate_prose(rng, 12) for _ in range(3))
    long_text = generate_prose(rng, 200_000)
    unique_text = generate_prose(rng, 40)
    duplicate_row = (8, generate_prose(rng, 40), "en", None, None)
    rows = [
        *(
            (doc_id, text, "en", "web", 0)
            for doc_id, text in enumerate([None, "", "1 2 3", "ba ko ti"])
        ),
        (4, f"{passage}\n{generate_prose(rng, 40)}", "en", "web", 0),
        (5, f"{unique_text}\n{passage}", None, "web", 0),
        (6, long_text, "en", "web", 0),
        (7, f"{long_text} ba", "en", "web", 0),
        duplicate_row,
        duplicate_row,
        (None, generate_prose(rng, 40, "le que oi eau ré"), "fr", "web", 0),
    ]
    expected_ids_by_stage = [
        [3, 4, 5, 6, 7, 8, 8, None],
        [4, 5, 6, 7, 8, 8, None],
        [4, 5, 6, 7, 8, 8, None],
        [4, 5, 6, 8, None],
    ]
    docs = create_literal_table(spark, COLUMN_TYPES, rows)
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for (name, stage), expected_ids in zip(
        filter_stages, expected_ids_by_stage, strict=True
    ):
        docs = materialize(stage(spark, with_conflicting_columns(docs), ""), name)
        assert docs.dtypes == [
            (column, dtype.lower()) for column, dtype in COLUMN_TYPES.items()
        ]
        assert [doc_id for (doc_id,) in rows_of(docs, "doc_id")] == expected_ids
    assert rows_of(docs.filter("doc_id IN (5, 8)")) == [
        (5, unique_text, None, "web", len(unique_text)),
        duplicate_row,
    ]

    token_counts_df = (
        packing_stage(spark, with_conflicting_columns(docs), "")
        .groupBy("doc_id")
        .sum("length")
    )
    texts = rows_of(docs, "doc_id", "text")
    assert rows_of(token_counts_df) == [
        (doc_id, len(word_ids(text)) + 1) for doc_id, text in texts
    ]


@pytest.mark.parametrize(
    ("name", "survivors"),
    [
        ("language_id", [4, 4, None]),
        ("quality_rules", [4, 4, None]),
        ("line_dedup", [1, 2, 3, 4, 4, None, None]),
        ("simhash_near_dedup", [1, 4, None]),
        ("packing", [1, 2, 3, 4, 4, None, None]),
    ],
)
def test_each_stage_handles_edge_case_and_unlabelled_rows_in_isolation(
    spark, name, survivors
):
    rng = Random(26)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        *2 * [(4, generate_prose(rng, 40))],
        (None, None),
    ]
    rows.append((None, generate_prose(rng, 40)))
    docs = with_conflicting_columns(
        create_literal_table(
            spark, COLUMN_TYPES, [(*row, None, None, None) for row in rows]
        )
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, "")
    assert [doc_id for (doc_id,) in rows_of(result_df, "doc_id")] == survivors


def test_filters_retain_clean_documents_on_sample(spark, sample):
    docs = read_corpus(spark, sample, "documents")
    clean_ids = {row["doc_id"] for row in read_rows(sample, "labels") if row["quality"]}
    base_passed_df = apply_policy(quality_ledger(docs)).filter("NOT base_failed")
    expected_ids = clean_ids & {
        doc_id for (doc_id,) in rows_of(base_passed_df, "doc_id")
    }
    for name, stage in corpus_pipeline.STAGES[:2]:
        docs = materialize(stage(spark, docs, sample), name)
    assert len(
        expected_ids - {doc_id for (doc_id,) in rows_of(docs, "doc_id")}
    ) < 0.005 * len(expected_ids)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    create_literal_table(spark, COLUMN_TYPES, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.isEmpty() and "sequence_id" in packed_df.columns

from pathlib import Path

from tests.llm.corpus import create_documents_df
from tests.support.results import rows_of
from tollbook.llm.__main__ import main
from tollbook.sources.scratch import get_application_folder


def test_writes_query_output_and_cleans_up_scratch_data(spark, tmp_path, output):
    docs = create_documents_df(spark, [(1, "a\nb\nc"), (2, "a\nb\nc\nd")])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    paths_before = set(Path(get_application_folder(spark)).glob("*"))
    main(["deduplicated_lines", "--input", str(tmp_path), "--output", output])
    assert rows_of(spark.read.parquet(output)) == [(1, "a\nb\nc", 0), (2, "d", 3)]
    assert set(Path(get_application_folder(spark)).glob("*")) == paths_before

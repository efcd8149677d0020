"""Check that each corpus query with reference SQL returns exactly the same result as that SQL."""

from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose
from tests.support.results import in_order, rows_of
from tollbook.catalog import get_reference_sql
from tollbook.llm.queries import QUERIES


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory):
    rng = Random(22)
    data_dir = tmp_path_factory.mktemp("corpus")
    lines = ["", " \r", "• a b", "C D...", "# | #", "\ta ", "a", generate_prose(rng, 9)]
    texts = ["\n".join(rng.choices(lines, k=size % 30)) for size in range(120)]
    # Skip the last edge case: it contains letters defined only in recent Unicode versions.
    texts += 2 * [*EDGE_CASE_TEXTS[:-1], "é" * 500, "x" * 999]
    ids = pa.array(range(len(texts)))
    pages = {"page_id": ids, "url": pa.nulls(len(ids), pa.string()), "html": texts}
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts}), data_dir / "documents.parquet"
    )
    pq.write_table(pa.table(pages), data_dir / "pages.parquet")
    return str(data_dir)


@pytest.mark.parametrize("data", ["sample", "odd_corpus"])
@pytest.mark.parametrize(
    "query", [query for query in QUERIES.values() if get_reference_sql(query)]
)
def test_query_matches_reference_sql(request, spark, query, data):
    data_dir = request.getfixturevalue(data)
    result_df = query(spark, data_dir)
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.register(table, pq.read_table(f"{data_dir}/{table}.parquet"))
        expected = connection.sql(get_reference_sql(query))
        assert result_df.columns == expected.columns
        assert rows_of(result_df) == in_order(expected.fetchall())

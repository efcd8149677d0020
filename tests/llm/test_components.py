from itertools import pairwise
from random import Random

from tests.llm.corpus import compute_component_ids
from tests.support.results import rows_of
from tollbook.llm.components import with_component_ids
from tollbook.sources.tables import create_literal_table


def test_finds_components_of_chain_star_and_random_graphs_across_partitions(
    scattered_spark,
):
    rng = Random(8)
    chain_edges = pairwise(range(150))
    star_edges = ((299, leaf) for leaf in range(150, 299))
    random_edges = (
        (rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(120)
    )
    edges = [*chain_edges, *star_edges, *random_edges]
    ids = rng.sample(range(1000), 500)
    rows = [*enumerate(ids), (None, -1), (None, -2)]
    components_df = with_component_ids(
        create_literal_table(scattered_spark, {"node": "BIGINT", "id": "BIGINT"}, rows),
        "id",
        create_literal_table(scattered_spark, {"a": "BIGINT", "b": "BIGINT"}, edges),
    )
    expected = [*zip(ids, compute_component_ids(ids, edges)), (-1, -1), (-2, -2)]
    assert rows_of(components_df, "id", "component_id") == sorted(expected)

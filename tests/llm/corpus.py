"""Synthetic texts and DataFrame builders for the tests."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession

from tollbook.sources.tables import create_literal_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two WORDS",
    "it's we'll they've I'M 12345 ... \n\n  tail  ",
    "naïve İstanbul ΟΔΟΣ 漢字かな 😀𝒳 ẹ́ 한  \u0085 \x1c\x00",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|>",
    "\U00010940\U0001e6c0x ࢏7",
]

# Names that the operators use internally for columns and lambda variables.
CONFLICTING_COLUMNS = [
    *(
        "row",
        "key",
        "node",
        "label",
        "spans",
        "words",
        "lines",
        "body",
        "i",
        "ids",
        "count",
    ),
    *(
        "start",
        "stop",
        "place",
        "size",
        "digest",
        "chunk_no",
        "n_words",
        "KEPT",
        "score",
        "host",
    ),
    *("rule", "word", "name", "offset", "sequence_id", "row_no", "copies", "a.b"),
    *(
        "x",
        "vector",
        "cell",
        "is_query",
        "rank",
        "depth",
        "lineage",
        "tokens",
        "has_turn",
    ),
]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of document ids and texts."""
    return create_literal_table(spark, {"doc_id": "BIGINT", "text": "STRING"}, rows)


def create_embeddings_df(
    spark: SparkSession, rows: Iterable[tuple], element_type: str = "FLOAT"
) -> DataFrame:
    """Create a DataFrame of vector ids and embeddings."""
    return create_literal_table(
        spark, {"vec_id": "BIGINT", "embedding": f"ARRAY<{element_type}>"}, rows
    )


def create_conversations_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of conversation turns."""
    schema = {"conv_id": "BIGINT", "turn": "BIGINT", "role": "STRING", "text": "STRING"}
    return create_literal_table(spark, schema, rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns named like the operators' internal ones, to expose name collisions."""
    extra_columns = (
        f"'x' AS `{name}`" for name in CONFLICTING_COLUMNS if name not in df.columns
    )
    return df.selectExpr("*", *extra_columns)


def with_edge_case_rows(texts: Iterable[str]) -> list[tuple]:
    """Number the given and edge-case texts, then add a duplicate row, duplicate id and null ids."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (0, rows[1][1]),
        (None, rows[2][1]),
        (None, "no id"),
        (None, None),
    ]


def generate_prose(
    rng: Random, n_words: int, syllables: str = "ba ko ti ne su ra lo mi de fa"
) -> str:
    """Generate a text of random words, each with one to four syllables."""
    pool = syllables.split()
    return " ".join(
        "".join(rng.choices(pool, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def generate_boundary_sensitive_text(rng: Random, n_fragments: int) -> str:
    """Generate a text with many positions where a split would change its tokenisation."""
    pool = [
        "'",
        "l",
        "'ll",
        "'re",
        "s",
        " ",
        "  ",
        "\n",
        "ab",
        "Q",
        "1",
        "!",
        "é",
        "́",
        "😀",
    ]
    pool += ["̣", "ᄒ", "ᅡ", "<|endoftext|>", "|>", " word", "　"]
    return "".join(rng.choices(pool, k=n_fragments))


def compute_component_ids(ids: list, edges: Iterable[tuple[int, int]]) -> list:
    """Return the lowest id in each row's connected component. Edges are pairs of row indices."""
    components = [{node} for node in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for node in merged:
                components[node] = merged
    return [
        min((ids[i] for i in component if ids[i] is not None), default=None)
        for component in components
    ]

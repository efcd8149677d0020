"""SQL expression and join helpers shared by the corpus operators."""

from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollbook.operators.skew import lookup_join
from tollbook.sources.scratch import materialize

# Identifies a document even if ids are null or duplicated. Joins compare struct fields null-safely.
DOCUMENT_KEY = (
    "named_struct('unnamed', doc_id IS NULL, 'id', doc_id, 'hash', xxhash64(text))"
)


def sanitize_text(column: str = "text") -> str:
    """Return SQL that replaces null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return f"make_valid_utf8(coalesce(`{column}`, ''))"


def let(body: str, /, **bindings: str) -> str:
    """Wrap a SQL expression in bindings, each evaluated once per row and visible to later ones.

    An intermediate column is not enough: the optimizer may inline its expression into a filter or
    into a lambda, where it is re-evaluated for every element.
    """
    for name, expr in reversed(bindings.items()):
        body = f"transform(array({expr}), {name} -> {body})[0]"
    return body


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, evaluating it once regardless of downstream filters."""
    fields = F.inline(F.array(struct))
    field_names = {name.lower() for name in df.select(fields).columns}
    passthrough_columns = (
        quoted_column(name) for name in df.columns if name.lower() not in field_names
    )
    return df.select(*passthrough_columns, fields)


def unpack_row(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Expand the `row` struct into top-level columns, adding or replacing `extra_columns`.

    The struct holds the caller's columns so that they do not collide with internal ones.
    """
    row = F.col("row")
    for name in extra_columns:
        row = row.withField(name, F.col(name))
    return df.select(row.alias("row")).select("row.*")


def quoted_column(name: str) -> Column:
    """Return the column with exactly this name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def attach(
    df: DataFrame, lookup: DataFrame, on: list[str], how: str, spread_by: str
) -> DataFrame:
    """Materialize a lookup table and join it: broadcast if its measured size fits, else salted."""
    return lookup_join(df, materialize(lookup, "lookup"), on, how, spread_by=spread_by)


def salted_join(
    df: DataFrame, lookup: DataFrame, on: list[str], spread_by: str
) -> DataFrame:
    """Run a salted inner join. The lookup table grows with the corpus, so it is never broadcast."""
    materialized = materialize(lookup, "lookup").hint("merge")
    return lookup_join(df, materialized, on, spread_by=spread_by, lookup_bytes=inf)

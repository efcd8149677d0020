"""Exact distinct id counts using bitmaps, which merge like sums and can share a scan with them.

Rows are grouped into blocks of 64 consecutive ids, and each block's ids are stored as the bits of
one long. Negative ids are supported, and an isolated id costs only one word. Spark's built-in
bitmap aggregates use 4 KB per block and sort their input; these run in a hash aggregate.
"""

_BLOCK_BITS = 6


def bitmap_block_expr(id_col: str) -> str:
    """Return a SQL expression for an id's block number, or null for a null id."""
    return f"shiftright({id_col}, {_BLOCK_BITS})"


def bitmap_agg_expr(id_col: str) -> str:
    """Return a SQL aggregate that builds a bitmap of the non-null ids in one block."""
    return f"bit_or(shiftleft(1L, int({id_col} & {(1 << _BLOCK_BITS) - 1})))"


def bitmap_union_expr(bitmap: str) -> str:
    """Return a SQL aggregate that unions bitmaps from the same block."""
    return f"bit_or({bitmap})"


def bitmap_count_expr(bitmap: str) -> str:
    """Return a SQL aggregate that counts the ids in bitmaps from distinct blocks."""
    return f"coalesce(sum(bit_count({bitmap})), 0)"

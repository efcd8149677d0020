"""Strict parsing of individual CSV records.

Spark's CSV reader is lenient: it accepts stray quotes, parses "12,50" as 1250 and accepts a date
as a timestamp. A ledger must reject such records, so these expressions validate the exact format.
"""

from collections.abc import Iterable

from tollbook.functions.columns import case_by_key
from tollbook.model.schemas import DATE, FLAG, ID, TEXT, TIME

# RFC 4180 fields. The quantifiers are possessive, so matching takes linear time and no stack.
_UNQUOTED_FIELD = r'[^",\r\n]*+'
_OPEN_QUOTED_FIELD = '"[^"]*+(?:""[^"]*+)*+'
_FIELD = f'(?>{_OPEN_QUOTED_FIELD}"|{_UNQUOTED_FIELD})'

# Accepted formats by data type. Any unlisted type other than text is a decimal.
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_PATTERNS_BY_TYPE = {
    ID: r"[+-]?[0-9]++",
    FLAG: r"(?i:true|false)",
    DATE: _DATE_PATTERN,
    TIME: _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]++)?",
}
_PLAIN_DECIMAL = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
_ANY_DECIMAL = _PLAIN_DECIMAL + r"(?:[eE][+-]?[0-9]++)?"

# Sentinel for a malformed value: it is non-empty and fails every cast.
_MALFORMED_MARKER = "'?'"


def _matches(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'\A{pattern}\z'"


def is_simple_record(record: str, kinds: Iterable[str]) -> str:
    """Check for the common case: every field is well-formed, with no quotes or exponents."""
    patterns = _PATTERNS_BY_TYPE | {TEXT: _UNQUOTED_FIELD}
    return _matches(
        record,
        ",".join(f"(?:{patterns.get(dtype, _PLAIN_DECIMAL)})?+" for dtype in kinds),
    )


def has_valid_quotes(line: str, in_quotes: str) -> str:
    """Check that every quote in one line of a record opens a field, closes one or is doubled."""
    from_field_start = f"""concat(IF({in_quotes}, '"', ''), {line})"""
    return _matches(
        from_field_start, rf"(?:{_FIELD},)*+(?:{_FIELD}\r?|{_OPEN_QUOTED_FIELD})"
    )


def split_record(record: str, kinds: str, plain: str) -> str:
    """Split a record into unquoted fields for `cast_field`; null if its quoting is invalid.

    `kinds` is the array of field types. Records where `plain` is true are already validated as a
    whole and are simply split on commas; only the rest are parsed field by field.
    """
    unquoted_fields = f"""transform(
        regexp_extract_all(concat({record}, ','), r'({_FIELD}),', 1),
        field -> IF(startswith(field, '"'),
                    replace(substring(field, 2, length(field) - 2), '""', '"'), field))"""
    is_well_formed = case_by_key(
        "kind",
        {
            dtype: _matches("text", pattern)
            for dtype, pattern in _PATTERNS_BY_TYPE.items()
        },
    )
    # Handle extreme decimals before casting, because rescaling 1e-999999999 would take hours.
    validated_field = f"""
        CASE
            WHEN text = '' OR kind = '{TEXT}' OR {is_well_formed} THEN text
            WHEN kind NOT LIKE 'DECIMAL%' OR NOT {_matches("text", _ANY_DECIMAL)} THEN {_MALFORMED_MARKER}
            WHEN abs(DOUBLE(text)) < 1e-30 THEN '0'
            WHEN abs(DOUBLE(text)) > 1e30 THEN {_MALFORMED_MARKER}
            ELSE text
        END"""
    return f"""
        CASE
            WHEN {plain} THEN split({record}, ',')
            WHEN {_matches(record, f"{_FIELD}(?:,{_FIELD})*+")}
                THEN array_compact(zip_with({unquoted_fields}, {kinds}, (text, kind) -> {validated_field}))
        END"""


def cast_field(field: str, dtype: str) -> str:
    """Cast a field from `split_record`; null if it is empty, malformed, invalid or overflows."""
    return (
        f"IF({field} = '', NULL, {field})"
        if dtype == TEXT
        else f"try_cast({field} AS {dtype})"
    )

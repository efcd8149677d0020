"""A character-by-character reference CSV parser used to verify the loader."""

import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal, DecimalException

from tollbook.model import schemas


def split_fields(record: str) -> list[str]:
    """Split a CSV record into fields. Raise ValueError if its quoting is malformed."""
    fields, state = [""], "start"
    for character in record:
        if state == "quoted":
            if character == '"':
                state = "closed"
            else:
                fields[-1] += character
        elif character == ",":
            fields.append("")
            state = "start"
        elif character == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif state == "closed" or character in '"\r\n':
            raise ValueError(record)
        else:
            fields[-1] += character
            state = "plain"
    if state == "quoted":
        raise ValueError(record)
    return fields


def typed_value(text: str, kind: str):
    """Parse a field as the data type `kind`. Raise ValueError if it is invalid for that type."""

    def require_match(pattern: str) -> str:
        if not re.fullmatch(pattern, text, re.ASCII | re.IGNORECASE):
            raise ValueError(text)
        return text

    if text == "" or kind == schemas.TEXT:
        return text or None
    if kind == schemas.FLAG:
        return require_match("true|false").lower() == "true"
    if kind == schemas.DATE:
        return date.fromisoformat(require_match(r"\d{4}-\d\d-\d\d"))
    if kind == schemas.TIME:
        return datetime.fromisoformat(
            require_match(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?")
        )
    if kind == schemas.ID:
        if int(require_match(r"[+-]?\d+")) not in range(-(2**63), 2**63):
            raise ValueError(text)
        return int(text)
    precision, scale = map(int, re.findall(r"\d+", kind))
    try:
        number = Decimal(require_match(r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?"))
        return number.quantize(
            Decimal(1).scaleb(-scale), ROUND_HALF_UP, Context(precision)
        )
    except DecimalException as error:
        raise ValueError(text) from error


def parse_record(record: str, table: str) -> dict | None:
    """Parse a record into a dict keyed by column name, or return None if it is malformed."""
    columns = schemas.get_delivery_schema(table).items()
    try:
        fields = zip(columns, split_fields(record), strict=True)
        return {
            name: typed_value(text, data_type) for (name, data_type), text in fields
        }
    except ValueError:
        return None

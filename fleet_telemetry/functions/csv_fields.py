"""SQL expressions for splitting CSV lines and strictly parsing their fields. Malformed fields become null."""

from fleet_telemetry.functions.sql import text_literal

# Accepted format for each type. A plain cast would also accept a "T" in a timestamp or "1.5f" as a number.
_INTEGER_PATTERN = r"^[+-]?[0-9]++\z"
_TYPE_PATTERNS = {
    "timestamp_ntz": r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z",
    "bigint": _INTEGER_PATTERN,
    "int": _INTEGER_PATTERN,
    "double": r"^ *+(?:[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN) *+\z",
}

_QUOTED_TEXT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
BYTE_ORDER_MARK = "\ufeff"


def is_blank(line: str) -> str:
    """Check whether a line is empty or contains only spaces."""
    return f"(trim({line}) = '')"


def strip_bom(line: str) -> str:
    """Remove the leading byte-order mark from a line, if present."""
    return f"if(startswith({line}, '{BYTE_ORDER_MARK}'), substr({line}, 2), {line})"


def split_fields(line: str, separator: str = ",", keep_quotes: bool = False) -> str:
    """Split a line into fields, ignoring separators inside quotes. Enclosing quotes are stripped by default."""
    # Match a separator and the field after it. An opening quote counts only if the whole field is properly quoted.
    opening_quote_pattern = rf'"(?={_QUOTED_TEXT_PATTERN}"(?:{separator}|\z))'
    quoted_field_pattern = (
        rf'({opening_quote_pattern}{_QUOTED_TEXT_PATTERN}"'
        if keep_quotes
        else rf'(?:{opening_quote_pattern})?+((?<="){_QUOTED_TEXT_PATTERN}'
    )
    field_pattern = text_literal(f"{separator}{quoted_field_pattern}|[^{separator}]*+)")
    quote_aware_split = (
        f"regexp_extract_all('{separator}' || {line}, {field_pattern}, 1)"
    )
    return f"""if(contains({line}, '"'), {quote_aware_split}, split({line}, '{separator}'))"""


def parse_field(field: str, data_type: str) -> str:
    """Cast a field to ``data_type``, returning null if it is missing, empty, malformed or out of range."""
    return f"if({field} RLIKE {text_literal(_TYPE_PATTERNS[data_type])}, try_cast({field} AS {data_type}), NULL)"

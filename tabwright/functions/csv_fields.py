"""SQL expression builders for splitting CSV lines, detecting missing values and casting fields.

Fields are comma-separated. A field either contains no quotes or commas, or is fully enclosed in
double quotes with inner quotes doubled. Spark's built-in CSV parser and casts silently repair
malformed input, so they cannot report which lines are invalid. These expressions avoid lambdas,
which would exclude them from whole-stage code generation.
"""

from collections.abc import Mapping

# Tokens treated as missing in a column of any type, in addition to the empty string.
MISSING_TOKENS = (
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_UNQUOTED_TEXT = r'[^",]*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|{_UNQUOTED_TEXT})'
_VALID_LINE = rf"^{_FIELD}(?:,{_FIELD})*+\z"
_FIELD_TEXT = rf'"?((?<="){_QUOTED_TEXT}|{_UNQUOTED_TEXT})"?,'

_INTEGER = r"^ *+[+-]?[0-9]++ *+\z"
_DECIMAL = r"^ *+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_BOOLEAN = r"^ *+(?i:true|false) *+\z"
_FORMATS = {
    "int": _INTEGER,
    "bigint": _INTEGER,
    "double": _DECIMAL,
    "boolean": _BOOLEAN,
}
_NUMBER_CHARACTERS = r"^[0-9.eE +-]*+\z"


def split_fields(line: str) -> str:
    """Return SQL that splits a line into an array of fields, or null if its quoting is malformed.

    Enclosing quotes are removed, but inner quotes stay doubled; see :func:`unescape_quotes`.
    """
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN {line} RLIKE r'{_VALID_LINE}' THEN regexp_extract_all({line} || ',', r'{_FIELD_TEXT}')
        END"""


def has_unclosed_quote(line: str) -> str:
    """Return SQL that checks whether a line ends inside a quoted field."""
    closed_field = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+'
    return rf"""{line} RLIKE r'^(?:{closed_field},)*+"{_QUOTED_TEXT}\z'"""


def unescape_quotes(field: str) -> str:
    """Return SQL that unescapes doubled quotes in a field from :func:`split_fields`."""
    return f"""replace({field}, '""', '"')"""


def null_if_missing(field: str) -> str:
    """Return SQL that replaces an empty field or a missing-value token with null."""
    tokens = ", ".join(f"'{token}'" for token in ("", *MISSING_TOKENS))
    return f"if({field} IN ({tokens}), NULL, {field})"


def cast_field(field: str, data_type: str, is_safe_to_cast: str | None = None) -> str:
    """Return SQL that casts a field to ``data_type``, giving null if malformed or out of range.

    Pass the result of :func:`all_safe_to_cast` to skip the per-field format check.
    """
    if data_type == "string":
        return field
    if data_type not in _FORMATS:
        raise TypeError(f"a CSV column cannot have the type {data_type}")
    check = is_safe_to_cast or f"{field} RLIKE r'{_FORMATS[data_type]}'"
    return f"if({check}, try_cast({field} AS {data_type}), NULL)"


def is_valid_value(value: str, data_type: str) -> str:
    """Return SQL that checks whether :func:`cast_field` succeeded without overflow to infinity."""
    if data_type == "double":
        return f"(abs({value}) < double('inf')) IS TRUE"
    return f"{value} IS NOT NULL"


def all_safe_to_cast(field_types: Mapping[str, str]) -> str:
    """Return a single SQL predicate under which the casts of all of a record's fields are strict.

    Casts are only lenient about characters other than digits, signs, points, ``e`` and spaces.
    """
    numeric_fields = [
        field
        for field, dtype in field_types.items()
        if dtype not in ("string", "boolean")
    ]
    checks = [
        f"{field} RLIKE r'{_BOOLEAN}'"
        for field, dtype in field_types.items()
        if dtype == "boolean"
    ]
    if numeric_fields:
        checks.append(
            f"concat_ws('', {', '.join(numeric_fields)}) RLIKE r'{_NUMBER_CHARACTERS}'"
        )
    return " AND ".join(f"({check}) IS NOT FALSE" for check in checks) or "true"

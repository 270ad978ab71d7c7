"""Strict wrappers around ``from_json`` for validating responses.

By default, ``from_json`` accepts single quotes, ignores text after the first value, returns partial
results, keeps duplicate keys and cannot distinguish ``1`` from ``"1"`` in a map of strings.

The helpers take and return SQL expressions, since nested lambdas are more readable in SQL.
"""

from pricelake.functions.sharing import let

TEXT_MAP = "MAP<STRING, STRING>"

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_NUMBER_PATTERN = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'


def parse_strict(text: str, data_type: str) -> str:
    """Parse ``text`` as exactly one well-formed value of ``data_type``, or return null.

    The text is wrapped in a JSON envelope keyed by its own hash. Any content after the first
    value invalidates the envelope.
    """
    envelope_expr = (
        """concat('{"sealed":{"', seal, '":', content, ',"', seal, '":null}}')"""
    )
    envelope_schema = f"sealed MAP<STRING, {data_type}>, _corrupt_record STRING"
    parsed_expr = let(
        "parcel",
        f"from_json({envelope_expr}, '{envelope_schema}', {_STRICT_JSON_OPTIONS})",
        """IF(parcel._corrupt_record IS NULL AND map_keys(parcel.sealed) = array(seal, seal),
              map_values(parcel.sealed)[0], NULL)""",
    )
    return let("content", text, let("seal", "string(xxhash64(content))", parsed_expr))


def deduplicate_entries(map_expr: str) -> str:
    """Return the entries of a parsed object, keeping the last occurrence of each key."""
    deduplicated_expr = let(
        "from_end",
        "reverse(map_keys(members))",
        """filter(map_entries(members), (entry, index) ->
                  array_position(from_end, entry.key) = size(members) - index)""",
    )
    has_unique_keys = "size(array_distinct(map_keys(members))) = size(members)"
    return let(
        "members",
        map_expr,
        f"IF({has_unique_keys}, map_entries(members), {deduplicated_expr})",
    )


def parse_prefixed_entries(text: str) -> str:
    """Parse a JSON object into entries with string values, or return null for other input.

    Every key and string value, at any depth, is prefixed with ``s`` so that the first character
    of a value identifies its JSON type.
    """
    prefixed_json = f"""regexp_replace({text}, r'{_STRING_PATTERN}', '"s$1"')"""
    return deduplicate_entries(parse_strict(prefixed_json, TEXT_MAP))


def parse_nested_entries(value: str) -> str:
    """Parse an already prefixed object into entries, or return null if it is not an object."""
    return deduplicate_entries(
        f"from_json(IF(startswith({value}, '{{'), {value}, NULL), '{TEXT_MAP}')"
    )


def strip_prefix(key: str) -> str:
    """Remove the type prefix from a key or string value."""
    return f"substr({key}, 2)"


def get_json_type(value: str) -> str:
    """Return the JSON type of a prefixed value."""
    return f"""CASE left(coalesce({value}, 'null'), 1)
        WHEN 's' THEN 'string' WHEN '{{' THEN 'object' WHEN '[' THEN 'array' WHEN 'n' THEN 'null'
        WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' ELSE 'number' END"""


def parse_prefixed_number(value: str) -> str:
    """Cast a prefixed value to double if it is a JSON number, quoted or not; else return null."""
    unprefixed_value = f"IF(startswith({value}, 's'), {strip_prefix(value)}, {value})"
    return let(
        "digits",
        unprefixed_value,
        f"IF(digits RLIKE r'{_NUMBER_PATTERN}', double(digits), NULL)",
    )

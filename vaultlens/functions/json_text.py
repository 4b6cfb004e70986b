"""JSON text written the way the telemetry sender writes it, and raw JSON tokens.

The sender serialises each record as ``["a", "b", ...]``: elements separated
by a comma and one blank, quotes, backslashes and control characters escaped,
and every character outside printable ASCII written as ``\\uXXXX`` (a
surrogate pair for characters beyond the basic plane, lower-case hex).
Spark's ``to_json`` writes compact text and keeps non-ASCII characters, so
the text is assembled here from built-in string functions. Cells made only
of safe printable ASCII, nearly all of them, take a fast path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Printable ASCII without the quote and the backslash: needs no escaping.
_SAFE_TEXT = r'\A[ !#-\[\]-~]*\z'

# Short escapes JSON defines for control characters.
_SHORT_ESCAPES = {"\n": "\\n", "\r": "\\r", "\t": "\\t", "\b": "\\b", "\f": "\\f"}


def _escape_char(ch: Column) -> Column:
    units = F.lower(F.hex(F.encode(ch, "UTF-16BE")))
    unicode_escape = F.when(F.length(units) == 8,
                            F.concat(F.lit("\\u"), F.substring(units, 1, 4),
                                     F.lit("\\u"), F.substring(units, 5, 4))
                            ).otherwise(F.concat(F.lit("\\u"), units))
    out = F.when(ch == '"', F.lit('\\"')).when(ch == "\\", F.lit("\\\\"))
    for raw, escaped in _SHORT_ESCAPES.items():
        out = out.when(ch == raw, F.lit(escaped))
    return out.when(ch.rlike(_SAFE_TEXT), ch).otherwise(unicode_escape)


def escape_json_string(text: Column) -> Column:
    """The body of a JSON string literal for ``text`` (ASCII-only output)."""
    chars = F.regexp_extract_all(text, F.lit("(?s)."), 0)
    slow = F.array_join(F.transform(chars, _escape_char), "")
    return F.when(text.rlike(_SAFE_TEXT), text).otherwise(slow)


def json_string_array(cells: Column) -> Column:
    """``["a", "b"]`` text of an ``array<string>`` column (no null elements)."""
    body = F.array_join(F.transform(cells, escape_json_string), '", "')
    return F.when(F.size(cells) == 0, F.lit("[]")).otherwise(
        F.concat(F.lit('["'), body, F.lit('"]')))


# A flat JSON member: "key" : value, where value is a string, a number, or a
# literal. Group 1 is the raw key text, group 2 the raw value token. Possessive
# quantifiers keep strings of any length off the matcher's stack.
_STRING_BODY = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_MEMBER = rf'"({_STRING_BODY})"\s*:\s*("{_STRING_BODY}"|-?[0-9][0-9.eE+-]*|true|false|null)'
_NUMBER = r"\A-?[0-9][0-9.eE+-]*\z"


_STRING = f'"{_STRING_BODY}"'
# A list or object without others inside; strings are passed over as wholes.
_INNERMOST = rf'({_STRING})|[\[{{][^\[\]{{}}"]*+(?:{_STRING}[^\[\]{{}}"]*+)*+[\]}}]'


def _own_members(value: Column) -> Column:
    """The text between an object's braces, without the lists and objects inside it."""
    body = F.regexp_extract(value, r"(?s)\A\s*\{(.*)\}\s*\z", 1)
    nested = F.length(F.regexp_replace(F.regexp_replace(body, _STRING, ""), r"[^\[{]++", ""))
    # Each pass takes away the innermost ones, so as many passes as there are suffice.
    emptied = F.aggregate(F.sequence(F.lit(1), nested), body, lambda text, _: F.regexp_replace(text, _INNERMOST, "$1"))
    return F.when(nested > 0, emptied).otherwise(body)


def raw_number_tokens(value: Column) -> Column:
    """``array<struct<k, v>>`` of an object's plain members, with each value's
    text exactly as written.

    ``from_json`` re-renders numbers (``1e-05`` becomes ``1.0E-5``); these
    tokens keep the original text. Members whose value is a list or an object
    are left out, and so are the members inside those.
    """
    own = _own_members(value)
    keys = F.regexp_extract_all(own, F.lit(_MEMBER), 1)
    tokens = F.regexp_extract_all(own, F.lit(_MEMBER), 2)
    return F.arrays_zip(keys.alias("k"), tokens.alias("v"))


def raw_number(tokens: Column, key: Column) -> Column:
    """Number text of member ``key`` as written, or null when it is not a number.

    A repeated member counts by its last occurrence, as JSON readers keep
    the last value.
    """
    last = F.try_element_at(F.filter(tokens, lambda p: p["k"] == key), F.lit(-1))["v"]
    return F.when(last.rlike(_NUMBER), last)


def single_json_value(text: Column, schema: str) -> Column:
    """A list holding the one value of type ``schema`` that ``text`` is, else null.

    Wrapping the text in a list makes the parser read it to its end, so text
    after the value, a second value, single quotes and a bare ``NaN`` fail.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    values = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{schema}>", strict)
    # Tested inside a list, the value is parsed once; when() would parse it for its condition and again for its result.
    return F.get(F.filter(F.array(values), lambda found: F.size(found) == 1), 0)

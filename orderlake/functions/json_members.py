"""Parse the top-level members of a JSON object, preserving their original text.

When reading values as strings, ``from_json`` reformats numbers (a zip code ``12345678.0`` becomes
``1.2345678E7``) and makes a bare ``NaN``, a nested object and a string indistinguishable. To avoid
this, a regex first wraps every scalar in a string tagged with its original type:

=============  ================
JSON input     member
=============  ================
``"Ground"``   ``|Ground``
``725.50``     ``725.50|``
``NaN``        ``NaN|``
``null``       ``null|``
anything else  its JSON text
absent         SQL null
=============  ================

The regex stops at the first invalid JSON token, and ``from_json`` then rejects the value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.functions.values import cast_text

_STRING_BODY = r'(?>[^"\\]*)(?:\\.[^"\\]*)*+'
_BARE_SCALAR = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?|NaN|null"
_SCALAR_PREFIX = rf'(?:[\s,\[\]{{}}]+|"{_STRING_BODY}"\s*:|true|false)*+'
# Fast path, tried first: two scalars nearly always have only a separator and a key between them.
_UNESCAPED_KEY = r'[,{]"(?>[^"\\]*)":'
_NEXT_SCALAR = rf'\G({_UNESCAPED_KEY}|{_SCALAR_PREFIX})(?:"({_STRING_BODY})"|({_BARE_SCALAR}))(?=\s*[,\]}}])'

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def parse_object(value: Column, members_type: str) -> Column:
    """Parse a UTF-8 JSON object into a struct or map of tagged strings. Return null for any other input."""
    text = F.try_validate_utf8(value.cast("string"))
    # from_json ignores content after a complete value. Wrap the input in a two-element array to detect it.
    wrapped = F.concat(
        F.lit('{"frame":['),
        F.regexp_replace(text, _NEXT_SCALAR, '$1"$3|$2"'),
        F.lit(",null]}"),
    )
    parsed = F.from_json(
        wrapped, f"frame array<{members_type}>, broken string", _STRICT_JSON_OPTIONS
    )
    valid = F.filter(
        F.array(parsed), lambda x: x["broken"].isNull() & (F.size(x["frame"]) == 2)
    )
    return F.get(F.get(valid, 0)["frame"], 0)


def is_null_or_nan(member: Column) -> Column:
    """Return true if the member is a JSON ``null`` or a bare ``NaN``."""
    return member.isin("NaN|", "null|")


def parse_member(member: Column, field_type: str) -> Column:
    """Cast the text of a string or number member to ``field_type``. Return null for any other member."""
    return _cast_member_text(member, _extract_member_text(member), field_type)


def parse_members(members: Column, field_type: str) -> Column:
    """Parse each element of an array as ``parse_member`` does.

    Spark does not eliminate common subexpressions inside a lambda, so the texts are extracted first.
    """
    texts = F.transform(members, _extract_member_text)
    if field_type == "string":
        return texts
    return F.zip_with(
        members, texts, lambda member, text: _cast_member_text(member, text, field_type)
    )


def _extract_member_text(member: Column) -> Column:
    is_string = member.startswith("|")
    is_number = member.endswith("|") & ~is_null_or_nan(member)
    return F.when(is_string, F.substr(member, F.lit(2))).when(
        is_number, F.substring_index(member, "|", 1)
    )


def _cast_member_text(member: Column, text: Column, field_type: str) -> Column:
    return cast_text(text, field_type, is_json_number=~member.startswith("|"))

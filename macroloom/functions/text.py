"""String expressions for tokenization, HTML escaping, and CSV and JSON parsing."""

from __future__ import annotations

import string
import uuid

from macroloom.functions.sql import case_when, let, literal, is_in

# Whitespace code points, as defined by ECMAScript.
WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
    0xFEFF,
)

# Code points allowed in a word token.
WORD_CODE_POINTS = tuple(map(ord, string.ascii_letters + string.digits + "_'-"))

# Token types in order of precedence: a whitespace run, a TeX command, a word, any single code point.
_WHITESPACE_CHAR_CLASS = "".join(
    rf"\x{{{code_point:X}}}" for code_point in WHITESPACE_CODE_POINTS
)
TOKEN_PATTERN = rf"[{_WHITESPACE_CHAR_CLASS}]+|\\[A-Za-z@]+|[A-Za-z0-9_'-]+|(?s:.)"

# HTML entities; the ampersand must come first to avoid double-escaping the others.
HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#039;"}

BYTE_ORDER_MARK = "\N{BOM}"

# Matches one CSV field and its leading comma; commas inside quotes are part of the field.
CSV_FIELD_PATTERN = r',( *+"(?:[^"]++|"")*+" *+(?=,|\z)|[^,]*+)'
QUOTED_FIELD_PATTERN = r'(?s)^ *"(.*)" *\z'

# In multiline records, a field is quoted only if its first character is a quote, and a doubled quote is an escape.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_RECORD_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+'

_SENTINEL_NAME = f"n{uuid.uuid4().hex}"


def tokens(text: str) -> str:
    """Tokenize the text losslessly: concatenating the resulting array reproduces the input."""
    return f"regexp_extract_all({text}, {literal(TOKEN_PATTERN)}, 0)"


def token_kind(token: str) -> str:
    """Classify a token as 'word', 'space', 'command' or 'other' by its first character and length, without a regex."""
    return case_when(
        {
            is_in(f"ascii({token})", WORD_CODE_POINTS): "'word'",
            is_in(f"ascii({token})", WHITESPACE_CODE_POINTS): "'space'",
            f"length({token}) > 1": "'command'",
        },
        otherwise="'other'",
    )


def escape_html(text: str) -> str:
    """Escape the text for use in an HTML element or attribute."""
    for character, entity in HTML_ENTITIES.items():
        text = f"replace({text}, {literal(character)}, {literal(entity)})"
    return text


def default_if_empty(text: str, default: str) -> str:
    """Return the text, or the constant ``default`` if it is null or empty."""
    return f"if({text} != '', {text}, {literal(default)})"


def context_snippet(before: str, after: str, width: int = 140) -> str:
    """Build a snippet with up to ``width`` characters on each side of a ``[target]`` marker; null if both are empty."""
    snippet = (
        f"concat_ws('', right({before}, {width}), '[target]', left({after}, {width}))"
    )
    return f"if({before} != '' OR {after} != '', {snippet}, NULL)"


def strip_bom(text: str) -> str:
    """Remove a single leading byte-order mark, if present."""
    return (
        f"if(startswith({text}, {literal(BYTE_ORDER_MARK)}), substr({text}, 2), {text})"
    )


def non_empty_lines(text: str) -> str:
    """Split the text on LF or CRLF line endings and drop empty lines."""
    return (
        rf"array_remove(split(replace(concat({text}, '\n'), '\r\n', '\n'), '\n'), '')"
    )


def skip_to_line_with_prefix(text: str, prefix: str) -> str:
    """Drop everything before the first line that starts with ``prefix``; null if no line does."""
    line_start = literal("\n" + prefix)
    return rf"substr({text}, nullif(instr(concat('\n', {text}), {line_start}), 0))"


def split_csv_line(line: str) -> str:
    """Split a CSV line into unquoted fields. Lines without quotes use a plain split as a fast path."""
    fields = f"regexp_extract_all(concat(',', {line}), {literal(CSV_FIELD_PATTERN)}, 1)"
    unquoted = f"""transform({fields}, cell -> replace(regexp_replace(cell, {literal(QUOTED_FIELD_PATTERN)}, '$1'), '""', '"'))"""
    return f"""if(contains({line}, '"'), {unquoted}, split({line}, ','))"""


def has_unclosed_quote(text: str) -> str:
    """Check whether a partial CSV record ends inside a quoted field."""
    pattern = literal(rf'^(?:{_RECORD_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z')
    return f"""(contains({text}, '"') AND {text} RLIKE {pattern})"""


def parse_csv_record(text: str) -> str:
    """Parse a complete CSV record into fields, unquoted but otherwise verbatim. Empty fields are null unless quoted."""
    fields = f"""regexp_extract_all(concat(',', {text}), {literal(f',({_RECORD_FIELD_PATTERN}|"{_QUOTED_CONTENT_PATTERN})')}, 1)"""
    quoted_pattern = literal(f'^"({_QUOTED_CONTENT_PATTERN})"?')
    quoted_content = f"""replace(regexp_extract(cell, {quoted_pattern}), '""', '"')"""
    trailing_text = f"regexp_replace(cell, {quoted_pattern}, '')"
    value = f"""if(startswith(cell, '"'), concat({quoted_content}, {trailing_text}), nullif(cell, ''))"""
    return f"""transform(if(contains({text}, '"'), {fields}, split({text}, ',')), cell -> {value})"""


def parse_json_object(text: str, fields: str) -> str:
    """Parse the given fields from a well-formed JSON object; null for any other input.

    On its own, ``from_json`` returns the leading fields of a truncated document and ignores trailing text. To detect
    both cases, the input is wrapped in an array and followed by a sentinel. The array and the sentinel use a random key
    that the input cannot spoof, so the input is a single complete value if and only if the sentinel is the second element.
    """
    sentinel = _SENTINEL_NAME
    wrapped = f"""concat('{{"{sentinel}":[', {text}, ',{{"{sentinel}":true}}]}}')"""
    schema = literal(f"{sentinel} array<struct<{fields}, {sentinel}: boolean>>")
    parsed = f"from_json({wrapped}, {schema}, map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'))"
    return let(
        "items", f"{parsed}.{sentinel}", f"if(get(items, 1).{sentinel}, items[0], NULL)"
    )

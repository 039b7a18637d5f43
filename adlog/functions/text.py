"""Helpers for cleaning raw text."""

import re
from collections.abc import Iterable

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
TRADEMARK_SIGN = "\N{TRADE MARK SIGN}"


def literal(value: str) -> str:
    """Quote a Python string as a SQL literal, also escaping Spark's ``${variable}`` substitution."""
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", value) + "'"


def literal_list(values: Iterable[str]) -> str:
    """Format Python strings as comma-separated SQL literals."""
    return ", ".join(literal(value) for value in values)


def quote_identifier(name: str) -> str:
    """Quote an arbitrary column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` within ``body``.

    Spark interprets the body instead of generating code for it. This suits rarely taken branches: inlining them
    makes the generated method too large for the JVM to compile, which slows down every row.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def strip_carriage_return(line: str) -> str:
    """Remove one trailing carriage return. Slicing bytes avoids counting the line's characters."""
    return f"if(endswith({line}, chr(13)), string(substring(binary({line}), 1, octet_length({line}) - 1)), {line})"


def strip_byte_order_mark(line: str) -> str:
    """Remove one leading byte order mark."""
    return f"if(startswith({line}, '{BYTE_ORDER_MARK}'), substring({line}, 2), {line})"


def header_text(line: str) -> str:
    """Strip the byte order mark and trailing carriage return from a header line."""
    return strip_byte_order_mark(strip_carriage_return(line))


def split_fields(line: str) -> str:
    """Split a line into fields. The format has no quoting, so every comma is a delimiter."""
    return f"split({line}, ',', -1)"


def without_apostrophes(text: str) -> str:
    """Remove all apostrophes from the text."""
    return f"replace({text}, chr(39), '')"


def clean_referrer(text: str) -> str:
    """Remove apostrophes, the query string and session parameters from a URL."""
    return (
        f"substring_index(substring_index({without_apostrophes(text)}, '?', 1), ';', 1)"
    )


def clean_lookup_text(text: str) -> str:
    """Remove double quotes and trademark signs from lookup text."""
    return f"replace(replace({text}, chr(34), ''), '{TRADEMARK_SIGN}', '')"


def truncate_to_width(text: str, width: int) -> str:
    """Truncate the text to a column width of ``width`` code points."""
    return f"substring({text}, 1, {width})"


def percent_decode(text: str) -> str:
    """Decode ``%XX`` escapes in a path, or return null if any is malformed. Unlike form decoding, ``+`` is kept."""
    return f"try_url_decode(replace({text}, '+', '%2B'))"


def referrer_host(referrer: str) -> str:
    """Extract the lowercase host from an HTTP(S) URL. Return null for any other input."""
    return (
        f"lower(nullif(regexp_extract({referrer}, '^(?i)https?://([^/:#?]*)', 1), ''))"
    )


def normalize_user_id(user_id: str = "user_id") -> str:
    """Lowercase the case-insensitive browser id. An empty id means an unknown browser and becomes null."""
    return f"if({user_id} <> '', lower({user_id}), NULL)"

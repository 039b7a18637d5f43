"""Strict and lenient parsing of numbers from text."""

from dataclasses import dataclass

from adlog.functions.text import let

LEADING_NUMBER = r"^ *([+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"
INTEGER = r"^ *[+-]?[0-9]+ *\z"

# Magnitudes beyond these thresholds overflow every storage type, or round to zero at every supported scale.
OVERFLOW_THRESHOLD = "1e18"
UNDERFLOW_THRESHOLD = "1e-9"


@dataclass(frozen=True)
class Number:
    """A numeric storage type: its Spark type, range and scale."""

    sql_type: str
    lowest: str
    highest: str
    scale: int = 0


TINYINT = Number("TINYINT", "-128", "127")
MEDIUMINT = Number("INT", "-8388608", "8388607")
INT = Number("INT", "-2147483648", "2147483647")
MONEY = Number(
    "DECIMAL(19,4)", "-999999999999999.9999", "999999999999999.9999", scale=4
)


def is_integer(text: str) -> str:
    """Check whether the text consists of ASCII digits with an optional sign and surrounding spaces."""
    return f"({text} RLIKE r'{INTEGER}')"


def parse_strict_integer(text: str) -> str:
    """Parse the text as a 64-bit integer. Return null if it is malformed or out of range."""
    return f"if({is_integer(text)}, try_cast({text} AS BIGINT), NULL)"


def parse_digits(text: str, max_digits: int) -> str:
    """Parse a string of one to ``max_digits`` ASCII digits as an integer. Return null for any other input."""
    return rf"if({text} RLIKE r'^[0-9]{{1,{max_digits}}}\z', try_cast({text} AS INT), NULL)"


def parse_lenient_number(text: str, dtype: Number) -> str:
    """Parse the leading number, round half away from zero and clamp to ``dtype``. Return 0 if there is none."""
    return f"CAST(greatest(least({_round_leading_number(text, dtype)}, {dtype.highest}), {dtype.lowest}) AS {dtype.sql_type})"


def coercion_outcome(text: str, dtype: Number) -> str:
    """Return a label describing how ``parse_lenient_number`` coerces the text."""
    in_range = f"BETWEEN {dtype.lowest} AND {dtype.highest}"
    fallback = f"""CASE
        WHEN {text} = '' THEN 'empty'
        WHEN number = '' THEN 'no_number'
        WHEN {_round_to_scale("number", dtype)} NOT {in_range} THEN 'clamped'
        WHEN {_decimal_places("number")} > {dtype.scale} THEN 'rounded'
        WHEN trim({text}) <> number THEN 'trailing_text'
        ELSE 'clean' END"""
    is_well_formed, parsed = _parse_fast_path(text, dtype)
    return f"if({is_well_formed} AND {parsed} {in_range}, 'clean', {let('number', _extract_leading_number(text), fallback)})"


def _extract_leading_number(text: str) -> str:
    return f"regexp_extract({text}, r'{LEADING_NUMBER}', 1)"


def _parse_fast_path(text: str, dtype: Number) -> tuple[str, str]:
    """Return a predicate and a value expression for well-formed numbers, which make up nearly all input."""
    if dtype.scale:
        pattern = rf"^-?[0-9]{{1,15}}(\.[0-9]{{1,{dtype.scale}}})?\z"
        return (
            f"{text} RLIKE r'{pattern}'",
            f"try_cast({text} AS DECIMAL(28,{dtype.scale}))",
        )
    return f"string(try_cast({text} AS BIGINT)) = {text}", f"try_cast({text} AS BIGINT)"


def _round_leading_number(text: str, dtype: Number) -> str:
    """Round the leading number to the scale of ``dtype``."""
    is_well_formed, parsed = _parse_fast_path(text, dtype)
    fallback = let(
        "number", _extract_leading_number(text), _round_to_scale("number", dtype)
    )
    return f"CASE WHEN {text} = '' THEN 0 WHEN {is_well_formed} THEN {parsed} ELSE {fallback} END"


def _round_to_scale(number: str, dtype: Number) -> str:
    """Round a numeric string with exact decimal arithmetic. A double is used only to handle extreme exponents."""
    decimal_type = f"DECIMAL(28,{dtype.scale})"
    rounded = f"""if(abs(roughly) < {OVERFLOW_THRESHOLD} AND abs(roughly) > {UNDERFLOW_THRESHOLD},
        try_cast({number} AS {decimal_type}),
        CAST(greatest(least(roughly, {OVERFLOW_THRESHOLD}), -{OVERFLOW_THRESHOLD}) AS {decimal_type}))"""
    return let(
        "roughly",
        f"coalesce(try_cast({number} AS DOUBLE), 0)",
        rounded if dtype.scale else f"bigint({rounded})",
    )


def _decimal_places(number: str) -> str:
    """Return the position of the last non-zero digit relative to the decimal point, or null for zero."""
    integer_digits = f"length(regexp_extract({number}, '^[+-]?([0-9]*)', 1))"
    trimmed_mantissa = (
        f"nullif(regexp_extract({number}, '^[+-]?([0-9.]*[1-9])', 1), '')"
    )
    exponent = (
        f"coalesce(try_cast(regexp_extract({number}, '[eE](.+)', 1) AS DOUBLE), 0)"
    )
    return f"(length(replace({trimmed_mantissa}, '.', '')) - {integer_digits} - {exponent})"

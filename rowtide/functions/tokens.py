"""SQL expressions for handling JSON strings, field names and numbers that exceed Spark's parser limits.

Each runs a cheap check first, so only the rare documents containing such tokens are rewritten.
"""

from __future__ import annotations

from rowtide.schemas import UNAVAILABLE_VALUE

# Spark's parsers reject tokens that exceed these lengths.
MAX_STRING_LENGTH = 20_000_000
MAX_NAME_LENGTH = 50_000
MAX_NUMBER_LENGTH = 1000

# A number has at most three digit runs, so an oversized number must contain a run of this length.
_LONG_DIGIT_RUN_LENGTH = MAX_NUMBER_LENGTH // 3

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NON_NUMBER = f'[^"0-9-]++|{_STRING}'
_NON_LONG_NAME = (
    rf'[^"]++|{_STRING}(?!\s*+:)|"(?:[^"\\]|\\.){{0,{MAX_NAME_LENGTH // 4}}}+"'
)
_NUMBER_END = r"(?![-+.0-9eE])"
_VALID_NUMBER = rf"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?{_NUMBER_END}"
_VALID_STRING = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'


def enforce_parser_limits(json_text: str) -> str:
    """Replace oversized strings with `UNAVAILABLE_VALUE` and oversized numbers with infinity, preserving validity."""
    short_string = rf'[^"]++|"(?:[^"\\]|\\.){{0,{MAX_STRING_LENGTH // 2}}}+"'
    short_number = (
        rf"{_NON_NUMBER}|[-+.0-9eE]{{1,{_LONG_DIGIT_RUN_LENGTH}}}+{_NUMBER_END}"
    )
    sanitized = _replace_tokens(
        json_text, short_string, _VALID_STRING, f"'$1\"{UNAVAILABLE_VALUE}\"'"
    )
    sanitized = _replace_tokens(sanitized, short_number, _VALID_NUMBER, "'$1 1e999'")
    return f"IF({_may_exceed_limits(json_text)}, {_split_long_name_fields(sanitized, repr('#'))}, {json_text})"


def mask_marker(json_text: str) -> str:
    """Build a marker for `mask_tokens` that does not occur in the text; null if masking is clearly unnecessary."""
    long_fraction = r"[.eE](?<=[0-9].)(?:(?<=[eE])|[0-9]{8}|(?<=[0-9]{8}.))"
    may_need_masking = (
        f"{json_text} RLIKE r'{long_fraction}' OR {_may_exceed_limits(json_text)}"
    )
    return f"IF({may_need_masking}, concat('#', xxhash64({json_text}), '#'), NULL)"


def mask_tokens(json_text: str, marker: str) -> str:
    """Encode long field names, and numbers a double would round, as marked strings so parsing preserves them."""
    safe_number = rf"-?(?:[0-9]{{1,{_LONG_DIGIT_RUN_LENGTH}}}+|[.0-9]{{1,15}}+(?:[eE][-+]?[0-9]{{1,2}}+)?){_NUMBER_END}"
    quoted = _replace_tokens(
        json_text,
        f"{_NON_NUMBER}|{safe_number}",
        _VALID_NUMBER,
        f"""concat('$1"', {marker}, '$2"')""",
    )
    return (
        f"IF({marker} IS NULL, {json_text}, {_split_long_name_fields(quoted, marker)})"
    )


def unmask_tokens(json_text: str, marker: str) -> str:
    """Restore the original tokens in any JSON value taken from the output of `mask_tokens`."""
    number_pattern = f"""concat('"?', {marker}, '([-+.0-9eE]++)"?')"""
    name_pattern = (
        f"""concat('"', {marker}, r'name":({_STRING}),"', {marker}, 'value"')"""
    )
    restored = f"regexp_replace(regexp_replace({json_text}, {number_pattern}, '$1'), {name_pattern}, '$1')"
    return f"IF({marker} IS NULL, {json_text}, {restored})"


def _may_exceed_limits(json_text: str) -> str:
    size = f"octet_length({json_text})"
    has_long_name = f"""{size} > {MAX_NAME_LENGTH} AND {json_text} RLIKE r'^(?:{_NON_LONG_NAME})*+"'"""
    has_long_number = f"{size} > {MAX_NUMBER_LENGTH} AND {json_text} RLIKE '[0-9]{{{_LONG_DIGIT_RUN_LENGTH}}}'"
    return f"({size} > {MAX_STRING_LENGTH} OR {has_long_name} OR {has_long_number})"


def _split_long_name_fields(json_text: str, marker: str) -> str:
    """Split each field with a long name into two fields: one storing the name and one storing the value."""
    replacement = f"""concat('$1"', {marker}, 'name":$2,"', {marker}, 'value"')"""
    return _replace_tokens(json_text, _NON_LONG_NAME, _STRING, replacement)


def _replace_tokens(
    json_text: str, skip_pattern: str, token_pattern: str, replacement: str
) -> str:
    """Replace matching tokens, scanning from the start so string contents are never mistaken for tokens."""
    return rf"regexp_replace({json_text}, r'\G((?:{skip_pattern})*+)({token_pattern})', {replacement})"

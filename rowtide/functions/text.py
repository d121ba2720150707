"""SQL expressions that decode record bytes into text."""


def strict_text(data: str) -> str:
    """Decode bytes as UTF-8, returning null if any sequence is invalid."""
    return f"try_validate_utf8(CAST({data} AS STRING))"


def lenient_text(data: str) -> str:
    """Decode bytes as UTF-8, replacing each maximal invalid sequence with one U+FFFD."""
    return f"make_valid_utf8(CAST({data} AS STRING))"

"""Parse numbers from strings. Invalid input becomes null instead of raising an error."""

# A cast alone would also accept 'NaN', 'Infinity', '1f' and hexadecimal notation.
_DECIMAL_PATTERN = r"^\s*[+-]?(\d++\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
_INTEGER_PATTERN = r"^\s*[+-]?\d+\s*$"


def lenient_double(text: str) -> str:
    """Return SQL that parses `text` as a finite double, ignoring surrounding whitespace."""
    parsed = f"try_cast({text} AS DOUBLE)"
    return f"if({text} RLIKE r'{_DECIMAL_PATTERN}' AND abs({parsed}) < double('Infinity'), {parsed}, NULL)"


def lenient_int(text: str) -> str:
    """Return SQL that parses `text` as an int, ignoring surrounding whitespace. Overflow yields null."""
    return f"if({text} RLIKE r'{_INTEGER_PATTERN}', try_cast({text} AS INT), NULL)"

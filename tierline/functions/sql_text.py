"""Identifier validation and literal escaping for SQL statements that cannot bind parameters."""

import re


def identifier(name: str) -> str:
    """Validate that ``name`` is a plain, unquoted SQL identifier and return it."""
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(
            f"{name!r} must be a letter followed by letters, digits or underscores"
        )
    return name


def quoted(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

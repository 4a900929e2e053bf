"""Case-sensitive wildcard patterns, where ``*`` matches any sequence of characters."""

from __future__ import annotations

import re


def wildcard_regex(*patterns: str) -> str:
    """Build a Python- and Java-compatible regex that matches any of the wildcard patterns."""
    return "(?s)" + "|".join(
        ".*".join(map(re.escape, pattern.split("*"))) for pattern in patterns
    )

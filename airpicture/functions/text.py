"""Text expressions: callsign keys and command tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters kept in a callsign key: Unicode letters, digits and underscore.
_NOT_KEY_CHARS = r"[^\p{L}\p{N}_]+"

# White space as a Python ``str.split()`` sees it: the Unicode White_Space
# property plus the four information separators U+001C..U+001F.
WHITESPACE_CLASS = r"[\s\x1c-\x1f]"
_TOKEN = r"(?U)[^\s\x1c-\x1f]+"


def callsign_key(callsign: Column | str) -> Column:
    """Matching key of a callsign: drop runs of non-word characters, lower-case.

    ``'Kestrel 3-2'`` gives ``'kestrel32'``, ``'--'`` gives ``''`` and null
    stays null. Underscores and non-ASCII letters are kept.
    """
    c = F.col(callsign) if isinstance(callsign, str) else callsign
    return F.lower(F.regexp_replace(c, _NOT_KEY_CHARS, ""))


def tokens(text: Column | str) -> Column:
    """Split text on any Unicode white space (tabs, line breaks, no-break space)."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(c, F.lit(_TOKEN), 0)


def strip_whitespace(text: Column) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` keeps tabs)."""
    return F.regexp_replace(text, r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$", "")

"""Text clean-up: white-space stripping, error excerpts, error signatures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Longest stored excerpt of a tool's error text, per step.
EXCERPT_LIMITS = {"clone": 500, "codeql_db": 2000, "codeql_analyze": 2000}

# Longest failure signature and the signature of a missing message.
SIGNATURE_LIMIT = 120
NO_MESSAGE = "(none)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space as Python's str.strip() sees it: ASCII blanks and separators
# plus the Unicode space characters.
WHITESPACE_CHARS = (
    " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def strip_ws(text: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, newlines, Unicode spaces).

    ``trim`` with an explicit character set scans each end once, unlike an
    end-anchored regular expression, which rescans every inner run of blanks.
    """
    return F.trim(_col(text), F.lit(WHITESPACE_CHARS))


def error_excerpt(step_name: Column | str, message: Column | str) -> Column:
    """Excerpt of a step's error text as the scan ledger stores it.

    Clone errors are stripped and cut to 500 characters, CodeQL errors to
    2,000; other steps keep their message unchanged. Lengths count Unicode
    code points.
    """
    step, msg = _col(step_name), _col(message)
    expr = None
    for name, limit in EXCERPT_LIMITS.items():
        cut = F.substring(strip_ws(msg), 1, limit)
        expr = F.when(step == name, cut) if expr is None else expr.when(step == name, cut)
    return expr.otherwise(msg)


def error_signature(message: Column | str) -> Column:
    """First line of the stripped error, cut to 120 characters; '(none)' when empty."""
    first_line = F.substring_index(strip_ws(message), "\n", 1)
    sig = F.substring(first_line, 1, SIGNATURE_LIMIT)
    return F.when(sig.isNull() | (sig == ""), F.lit(NO_MESSAGE)).otherwise(sig)

"""Text expressions: tokens, e-mail exclusion, symbol shares, URL stripping and terms.

The patterns are Java regular expressions written to behave like the whitespace and word
classes of Python's ``str.split()`` and ``\\w``, which define tokens and terms for this data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Character-class bodies.
# White space as Python's str.split() sees it: tab to carriage return, the four information
# separators and the space, next line (U+0085), and every Unicode separator (Zs, Zl, Zp).
WS = "\\t-\\r\\x1c-\\x20\\x85\\p{Z}"
# Word characters: Unicode letters, Unicode numbers and underscore.
WORD = "\\p{L}\\p{N}_"

# A token is a maximal run of non-white-space characters.
TOKEN = f"[^{WS}]+"
# A token is an e-mail address when its start looks like local@domain.tld (anchored at the start only).
EMAIL = f"^[{WORD}.+-]+@[{WORD}-]+\\.[a-zA-Z]{{2,}}"
# A URL-like run: 'http' or 'www' followed by non-white-space, with no word boundary before it.
URL = f"(?:http|www)[^{WS}]+"
# White space at either end of a text.
EDGE = f"^[{WS}]+|[{WS}]+\\z"
# A term is a run of two or more word characters.
TERM = f"[{WORD}]{{2,}}"

# Output column and the case-sensitive substring it looks for in each token.
DEFAULT_SYMBOLS: dict[str, str] = {
    "url_share": "http",
    "mention_share": "@",
    "hashtag_share": "#",
}


def trim_ws(text: Column) -> Column:
    """Remove Unicode white space at both ends (``str.strip()``)."""
    return F.regexp_replace(text, F.lit(EDGE), F.lit(""))


def tokens_without_emails(text: Column) -> Column:
    """Array of white-space separated tokens, leaving out e-mail addresses."""
    tokens = F.regexp_extract_all(text, F.lit(TOKEN), 0)
    return F.filter(tokens, lambda t: ~t.rlike(EMAIL))


def symbol_share_columns(tokens: Column, symbols: dict[str, str] | None = None) -> dict[str, Column]:
    """Share of tokens containing each symbol, 0 when there is no token.

    ``tokens`` should be a column already holding :func:`tokens_without_emails`, so that the
    token array is built once per row and read by every share.
    """
    symbols = DEFAULT_SYMBOLS if symbols is None else symbols
    n = F.size(tokens)
    out = {}
    for name, symbol in symbols.items():
        hits = F.size(F.filter(tokens, _contains(symbol)))
        out[name] = F.when(n == 0, F.lit(0.0)).otherwise(F.try_divide(hits.cast("double"), n))
    return out


def _contains(symbol: str):
    # A one-argument lambda: Spark reads a second parameter as the element index.
    return lambda t: t.contains(symbol)


def strip_urls(text: Column) -> Column:
    """Remove URL-like runs anywhere in the text, then white space at both ends."""
    return trim_ws(F.regexp_replace(text, F.lit(URL), F.lit("")))


def post_terms(text: Column) -> Column:
    """Array of the terms of a text, lower-cased, in order of occurrence (URLs included)."""
    return F.regexp_extract_all(F.lower(text), F.lit(TERM), 0)

"""Column expressions shared by the operators. All run inside the JVM; none is a Python UDF."""

from botsift.functions.numeric import round_exact, round_scaled
from botsift.functions.parse import (
    MISSING_TOKENS,
    parse_count,
    parse_int,
    parse_time,
    parse_time_strict,
)
from botsift.functions.text import (
    DEFAULT_SYMBOLS,
    post_terms,
    strip_urls,
    symbol_share_columns,
    tokens_without_emails,
    trim_ws,
)

__all__ = [
    "DEFAULT_SYMBOLS",
    "MISSING_TOKENS",
    "parse_count",
    "parse_int",
    "parse_time",
    "parse_time_strict",
    "post_terms",
    "round_exact",
    "round_scaled",
    "strip_urls",
    "symbol_share_columns",
    "tokens_without_emails",
    "trim_ws",
]

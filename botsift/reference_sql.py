"""DuckDB statements that state what a query returns, kept beside the operators as ``sql/*.sql``.

Each file is named after the query it describes and reads the Parquet tables registered as
views under their table names (``post_log``, ``profiles``, ``feature_rows``, ...). The tests run
a query and its statement over the same tables and compare the results.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL, for every ``sql/*.sql`` file in the package."""
    out = {}
    for path in sorted(_PACKAGE.glob("*/sql/*.sql")):
        out[path.stem] = path.read_text()
    return out

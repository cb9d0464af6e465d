"""Predefined queries: each takes ``(spark, data_dir)``, runs one job on that snapshot and returns its result.

Snapshots are never modified. Jobs that write output use the shared checkpoint folder, and that output
is read back and returned; streaming jobs run until all available input is processed.

Where a result can be expressed in SQL, ``sql/<query>.sql`` holds a DuckDB reference query as an independent check.
"""

import re
from importlib.resources import files


def expand_parts(sql: str) -> str:
    """Replace each ``{{part}}`` placeholder with the subquery of that name in ``sql/parts/``."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"({expected_sql('parts/' + match[1])})", sql
    )


def expected_sql(name: str) -> str:
    """Return the reference SQL for the named query, with all placeholders expanded."""
    return expand_parts(
        files(__name__).joinpath(f"sql/{name}.sql").read_text(encoding="utf-8")
    )

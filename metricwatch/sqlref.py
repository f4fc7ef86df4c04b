"""Reference SQL shipped beside the queries it describes.

Some queries can be stated as one SQL statement over the four input tables
(registered as views under their table names).  Those statements live as
``.sql`` files next to the module that computes the query, and the test
suite runs them in DuckDB and compares the results with the Spark jobs.
Parameters appear as ``$AS_OF``, ``$START_DAY`` and ``$END_DAY`` and are
filled with the job defaults unless given.
"""

from __future__ import annotations

import re
from datetime import date, datetime
from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_INCLUDE = re.compile(r"\$INCLUDE\(([^)]+)\)")


def _expand(relpath: str) -> str:
    """File text with ``$INCLUDE(path)`` lines replaced by that file's CTEs
    (comment lines dropped)."""
    text = (_ROOT / relpath).read_text().strip()
    text = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    return _INCLUDE.sub(lambda m: _expand(m.group(1)), text)


def reference_sql(relpath: str, as_of: datetime | None = None, start_day: date | None = None,
                  end_day: date | None = None) -> str:
    from metricwatch.config import END_DAY, START_DAY
    from metricwatch.jobs import DEFAULT_AS_OF
    as_of = as_of or DEFAULT_AS_OF
    text = _expand(relpath)
    return (text.replace("$AS_OF", as_of.strftime("%Y-%m-%d %H:%M:%S"))
            .replace("$START_DAY", (start_day or START_DAY).isoformat())
            .replace("$END_DAY", (end_day or END_DAY).isoformat()))

"""DuckDB statements that state what the batch queries return.

Queries whose answer can be written in plain SQL have a ``<query>.sql`` file
beside the module that computes them (``sources/`` or ``plans/``). A file may
read the stored tables (``drive_day_rows``, ``telemetry_messages``,
``result_messages``) and two shared views written once, independently of the
Spark code:

* ``accepted``: the disk events the CSV ingest accepts (``accepted_events.sql``),
* ``decoded``: every telemetry message with its reason and typed fields
  (``decoded_messages.sql``).

:func:`reference_sql` returns a complete statement; the test-suite runs it in
DuckDB over the same Parquet tables and compares the rows with Spark's.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent
_FOLDERS = ("sources", "plans", "export", "streaming")
_SHARED = {"accepted": "accepted_events.sql", "decoded": "decoded_messages.sql"}


def _find(name: str) -> Path:
    for folder in _FOLDERS:
        path = _ROOT / folder / f"{name}.sql"
        if path.exists():
            return path
    raise KeyError(f"no reference SQL for {name!r}")


def has_reference_sql(name: str) -> bool:
    """True when ``name`` has a reference statement."""
    try:
        _find(name)
    except KeyError:
        return False
    return True


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for query ``name``."""
    return with_shared_views(_find(name).read_text())


def with_shared_views(body: str) -> str:
    """``body`` with the shared ``accepted``/``decoded`` views it reads prepended."""
    ctes = []
    for view, file in _SHARED.items():
        if f"FROM {view}" in body or f"JOIN {view}" in body:
            ctes.append((_ROOT / "sources" / file).read_text().strip())
    if not ctes:
        return body
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{body}\n) AS result"

"""Reference SQL (DuckDB dialect) for the queries over the stored tables.

The statements live beside the operators they describe; this module only
collects them by query name.
"""

from __future__ import annotations


def all_sql() -> dict[str, str]:
    from longstat.operators import audits_sql, history_sql, reconcile_sql, timelines_sql

    out: dict[str, str] = {}
    for module in (audits_sql, history_sql, reconcile_sql, timelines_sql):
        out.update(module.SQL_BY_QUERY)
    return out

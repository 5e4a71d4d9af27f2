"""DuckDB reference queries that compute expected results independently of the Spark code.

Each is stored in a ``.sql`` file next to the code it validates and reads the input tables by name. A query can
reference another by its file name, and can call the macros in ``_MACROS`` as ``$name(argument)``.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}

# The first five macros take a path in the JSON column ``doc``; the rest take epoch milliseconds. Dates are in UTC+8.
_MACROS = {
    "text": "(case when json_type(doc, '$.@') not in ('OBJECT', 'ARRAY') then json_extract_string(doc, '$.@') end)",
    "integer": "(case when regexp_full_match($text(@), '-?[0-9]+') then try_cast($text(@) as bigint) end)",
    "amount": "(case when regexp_full_match($text(@), '-?[0-9]+([.][0-9]+)?') "
    "then try_cast($text(@) as decimal(16, 2)) end)",
    "object": "(case when json_type(doc, '$.@') = 'OBJECT' then json_extract(doc, '$.@') end)",
    "list": "(case when json_type(doc, '$.@') = 'ARRAY' then json_extract(doc, '$.@[*]') end)",
    "day": "cast(epoch_ms(@ + 28800000) as date)",
    "label": "strftime(epoch_ms(@ + 28800000), '%Y-%m-%d %H:%M:%S')",
    "window": "$label(@ // 10000 * 10000) as stt, $label(@ // 10000 * 10000 + 10000) as edt, "
    "cast($day(@) as varchar) as cur_date",
}
_MACRO_CALL = re.compile(r"\$(\w+)\(([^()]*)\)")


def build_check_sql(name: str) -> str:
    """Build the full reference SQL for a query, including its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} as (\n{sql})"
        for cte_name, sql in _collect_statements(name).items()
    )
    return _expand_macros(f"with {ctes}\nselect * from {name}")


def _collect_statements(name: str) -> dict[str, str]:
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    statements: dict[str, str] = {}
    for table in re.findall(r"\b(?:from|join)\s+(\w+)", sql):
        if table in _SQL_FILES:
            statements |= _collect_statements(table)
    return statements | {name: sql}


def _expand_macros(sql: str) -> str:
    return _MACRO_CALL.sub(
        lambda match: _expand_macros(_MACROS[match[1]].replace("@", match[2])), sql
    )

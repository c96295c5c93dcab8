"""Jobs over the tables below a root folder: each reads the tables it needs,
runs the operators and returns a DataFrame (publishing tables where the job
owns one)."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
#: Steps that many statements begin with, each after those before it: ``{nearby}`` stands for the first three.
_SHARED = ["places", "facts", "nearby", "mart"]


def reference_sql(name: str) -> str | None:
    """DuckDB SQL stating what query ``name`` returns, when one is kept beside it."""
    path = _HERE / f"{name}.sql"
    if not path.exists():
        return None
    sql, steps = path.read_text(encoding="utf-8"), []
    for step in _SHARED:
        steps.append((_HERE / "shared" / f"{step}.sql").read_text(encoding="utf-8").rstrip())
        sql = sql.replace(f"WITH {{{step}}}", "WITH\n" + ",\n".join(steps))
    return sql


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))

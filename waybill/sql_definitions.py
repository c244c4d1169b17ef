"""Reference SQL (DuckDB dialect) defining each job's expected output.

A job's query lives in ``sql/<job name>.sql`` next to its module. It favours clarity over
scalability, reads the operational tables by name, and serves as the test oracle for the job. It can
reference another query's result as ``{{name}}``.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_PLACEHOLDER_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def get_sql_path(job: Callable) -> Path:
    """Return the path of a job's SQL file, which may not exist."""
    return Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"


def build_sql_query(job: Callable) -> str:
    """Build a job's query, prepending its dependencies as common table expressions."""
    sql_paths = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
    ctes: dict[str, str] = {}

    def resolve_references(path: Path) -> str:
        sql = path.read_text(encoding="utf-8")
        for name in _PLACEHOLDER_PATTERN.findall(sql):
            if name not in ctes:
                ctes[name] = resolve_references(sql_paths[name])
        return _PLACEHOLDER_PATTERN.sub(r"\1", sql)

    ctes["result"] = resolve_references(get_sql_path(job))
    cte_definitions = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {cte_definitions}\nSELECT * FROM result"

"""DuckDB SQL stating what the jobs return, used to test them.

Each job's SQL lives in ``sql/<job>.sql``; shared steps live in
``sql/cte/<step>.sql`` as the body of a common table expression.  A file's
first line may name the steps it reads (``-- with: step step ...``); the
steps, and the steps they read in turn, become one WITH clause in
dependency order.  The SQL runs over the input tables registered as views
under their own names.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
CTE_DIR = SQL_DIR / "cte"


def _read(path: Path) -> tuple[list[str], str]:
    text = path.read_text()
    first, _, rest = text.partition("\n")
    if first.startswith("-- with:"):
        return first[len("-- with:"):].split(), rest
    return [], text


@cache
def _step(name: str) -> tuple[tuple[str, ...], str]:
    deps, body = _read(CTE_DIR / f"{name}.sql")
    return tuple(deps), body.strip()


def _ordered(deps: list[str]) -> list[str]:
    seen: list[str] = []

    def visit(name: str) -> None:
        if name in seen:
            return
        for d in _step(name)[0]:
            visit(d)
        seen.append(name)

    for d in deps:
        visit(d)
    return seen


def assemble(path: Path) -> str:
    """The file's query with every step it reads as a WITH clause."""
    deps, body = _read(path)
    steps = _ordered(deps)
    if not steps:
        return body.strip()
    ctes = ",\n".join(f"{s} AS (\n{_step(s)[1]}\n)" for s in steps)
    return f"WITH {ctes}\n{body.strip()}"


def oracle_queries() -> dict[str, str]:
    """Job name -> DuckDB SQL for every job that has one."""
    return {p.stem: assemble(p) for p in sorted(SQL_DIR.glob("*.sql"))}

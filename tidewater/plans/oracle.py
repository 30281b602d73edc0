"""Reference SQL of the jobs, for checking them against an independent engine.

Each ``sql/<name>.sql`` file states in plain SQL (DuckDB dialect, over the
raw tables registered as views under their own names) what one job returns.
A file may start with ``-- needs: a, b`` to use the results of other files
as named tables; :func:`reference_sql` inlines those as common table
expressions.
"""

from __future__ import annotations

from importlib import resources

_PACKAGE = "tidewater.plans.sql"


def _files() -> dict[str, str]:
    out = {}
    for entry in resources.files(_PACKAGE).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out


def _needs(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- needs:"):
        return [n.strip() for n in first[len("-- needs:"):].split(",") if n.strip()]
    return []


def _compose(name: str, files: dict[str, str]) -> str:
    order: list[str] = []

    def visit(n: str, stack: tuple[str, ...]) -> None:
        if n in order:
            return
        if n in stack:
            raise ValueError(f"circular reference SQL: {' -> '.join(stack + (n,))}")
        for d in _needs(files[n]):
            visit(d, stack + (n,))
        order.append(n)

    for d in _needs(files[name]):
        visit(d, (name,))
    body = files[name].strip().rstrip(";")
    if not order:
        return body
    ctes = ",\n".join(f"{d} AS (\n{files[d].strip().rstrip(';')}\n)" for d in order)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"


def reference_sql(names: list[str] | None = None) -> dict[str, str]:
    """Composed reference SQL by job name (only jobs that have a file)."""
    files = _files()
    chosen = names if names is not None else [n for n in files if not n.startswith("_")]
    return {n: _compose(n, files) for n in chosen if n in files}

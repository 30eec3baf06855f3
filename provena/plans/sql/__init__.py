"""Reference SQL (DuckDB dialect) stating what each model and metric returns.

Each file is one SELECT over the raw tables or over other models named in its ``-- uses:``
header. :func:`standalone` inlines those models as CTEs, giving SQL that runs over the raw
tables alone. The tests run it with DuckDB and compare its rows with the Spark result. A used model
without a file of its own is left for the caller to supply as a view (see :func:`supplied`).
"""

from __future__ import annotations

from functools import cache
from importlib import resources


@cache
def text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


@cache
def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def uses(name: str) -> list[str]:
    for line in text(name).splitlines():
        if line.startswith("-- uses:"):
            return [u.strip() for u in line[len("-- uses:"):].split(",") if u.strip()]
    return []


def _ordered_deps(name: str, seen: list[str]) -> list[str]:
    for dep in uses(name) if name in names() else []:
        if dep not in seen:
            _ordered_deps(dep, seen)
            seen.append(dep)
    return seen


def _body(name: str) -> str:
    return "\n".join(l for l in text(name).splitlines() if not l.startswith("--")).strip().rstrip(";")


def supplied(name: str) -> list[str]:
    """Models that the named SQL needs as views beside the raw tables."""
    return [dep for dep in _ordered_deps(name, []) if dep not in names()]


def standalone(name: str) -> str:
    """The named SQL with every model it uses inlined as a CTE."""
    deps = [dep for dep in _ordered_deps(name, []) if dep in names()]
    body = _body(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_body(d)}\n)" for d in deps)
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"

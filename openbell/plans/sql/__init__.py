"""Reference SQL for the jobs, written for DuckDB over the landed tables
registered as views under their own names.

Each ``<name>.sql`` states what one job (or a shared intermediate) returns
in plain SQL; a ``-- requires: a, b`` line names the intermediates it reads,
which ``load`` inlines as common table expressions.  The test-suite runs the
composed SQL next to the Spark job and compares the results.
"""

from __future__ import annotations

import re
from pathlib import Path

_DIR = Path(__file__).parent
_REQUIRES = re.compile(r"^--\s*requires:\s*(.+)$", re.MULTILINE)


def available() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))


def _text(name: str) -> str:
    return (_DIR / f"{name}.sql").read_text()


def body(name: str) -> str:
    """The SQL of ``name`` alone, without its intermediates or comments."""
    return _body(_text(name))


def _body(text: str) -> str:
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def _requires(text: str) -> list[str]:
    out = []
    for m in _REQUIRES.finditer(text):
        out += [x.strip() for x in m.group(1).split(",") if x.strip()]
    return out


def _order(name: str, seen: list[str]) -> None:
    for dep in _requires(_text(name)):
        if dep not in seen:
            _order(dep, seen)
            seen.append(dep)


def load(name: str) -> str:
    """The self-contained SQL of ``name`` with its intermediates inlined."""
    deps: list[str] = []
    _order(name, deps)
    main = _body(_text(name))
    if not deps:
        return main
    ctes = ",\n".join(f"{d} AS (\n{_body(_text(d))}\n)" for d in deps)
    recursive = re.match(r"(?is)^WITH\s+RECURSIVE\s+", main)
    plain = re.match(r"(?is)^WITH\s+", main)
    if recursive:
        return f"WITH RECURSIVE {ctes},\n{main[recursive.end():]}"
    if plain:
        return f"WITH {ctes},\n{main[plain.end():]}"
    return f"WITH {ctes}\n{main}"

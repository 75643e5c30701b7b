"""What each query should return, stated a second time in plain DuckDB SQL. The tests compare the two.

A file may select from the raw tables and from any other file by its name. `@name(a; b; c)` stands for the
expression in `macros/name.sql`, with up to three arguments in place of `$x`, `$y` and `$z`.
"""

from __future__ import annotations

import re
from pathlib import Path
from string import Template

_FOLDER = Path(__file__).parent


def names() -> list[str]:
    return sorted(path.stem for path in _FOLDER.glob("*.sql"))


def build_statement(name: str) -> str:
    """One self-contained statement over the raw tables, with everything that the file builds on as a WITH clause."""
    steps: dict[str, str] = {}
    _collect_ctes(name, set(names()), steps)
    clauses = ",\n".join(
        f"{step} AS MATERIALIZED (\n{text})" for step, text in steps.items()
    )
    return f"WITH {clauses}\nSELECT * FROM {name}"


def _collect_ctes(name: str, known: set[str], steps: dict[str, str]) -> None:
    text = _expand_macros((_FOLDER / f"{name}.sql").read_text(encoding="utf-8"))
    for source in re.findall(r"\b(?:FROM|JOIN) (\w+)", text):
        if source in known and source not in steps:
            _collect_ctes(source, known, steps)
    steps[name] = text


def _expand_macros(text: str) -> str:
    def macro(call: re.Match) -> str:
        body = _expand_macros(
            (_FOLDER / "macros" / f"{call[1]}.sql").read_text(encoding="utf-8")
        )
        arguments = dict(zip("xyz", call[2].split("; ")))
        return f"({Template(body.strip()).safe_substitute(arguments)})"

    return re.sub(r"@(\w+)\(((?:[^()]|\([^()]*\))*)\)", macro, text)

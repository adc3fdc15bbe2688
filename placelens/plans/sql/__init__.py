"""Reference SQL (DuckDB dialect) stating what some queries return; tests
compare the Spark jobs with them over the same tables.

A file may use ``{{name}}`` to include the shared definition in
``_name.sql`` (for example the business table several queries start from).
"""

from __future__ import annotations

import os
import re

_HERE = os.path.dirname(__file__)


def _read(fname: str) -> str:
    with open(os.path.join(_HERE, fname), encoding="utf-8") as f:
        return f.read()


def expand(text: str) -> str:
    """Resolve ``{{name}}`` includes of shared definitions in any SQL text."""
    return _expand(text)


def _expand(text: str) -> str:
    pattern = re.compile(r"\{\{(\w+)\}\}")
    while pattern.search(text):  # includes may include others
        text = pattern.sub(lambda m: _read(f"_{m.group(1)}.sql").strip(), text)
    return text


def reference_sql(name: str) -> str:
    return _expand(_read(f"{name}.sql"))


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql") and not f.startswith("_"))

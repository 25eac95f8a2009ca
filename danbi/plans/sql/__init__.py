"""Reference SQL (DuckDB dialect) stating what each sales and forecast job returns.

Each ``<job>.sql`` is one SELECT over the tables registered as views under
their own names. ``{{fragment}}`` pulls in a shared ``_fragment.sql`` piece
(the merged sales rows, the date parser, the parsed forecast documents).
Tests run these in DuckDB and compare with the Spark jobs.
"""

from __future__ import annotations

import re
from importlib import resources

_FRAGMENT = re.compile(r"\{\{(\w+)\}\}")


def _read(name: str) -> str:
    return (resources.files(__package__) / f"{name}.sql").read_text(encoding="utf-8")


def load(name: str) -> str:
    """The SQL text of ``name`` with every fragment expanded."""
    text = _read(name)
    while _FRAGMENT.search(text):
        text = _FRAGMENT.sub(lambda m: _read("_" + m.group(1)).strip(), text)
    return text


def names() -> list[str]:
    """Every job that has reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))

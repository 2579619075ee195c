"""Reference SQL for the deterministic jobs, used as an independent check.

Each ``<name>.sql`` file beside this module states in plain SQL (DuckDB
dialect, tables as views under their names) what a job returns. A file may
build on another one by writing its name in double braces, for example
``{{clean_panel}}`` or ``{{feature_table}}``; it is expanded in place.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_PLACEHOLDER = re.compile(r"\{\{(\w+)\}\}")


def _body(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text().strip().rstrip(";")


def reference_sql(name: str) -> str:
    """The SQL of ``<name>.sql`` with every ``{{other}}`` expanded, recursively."""
    text = _body(name)
    while _PLACEHOLDER.search(text):
        text = _PLACEHOLDER.sub(lambda m: _body(m.group(1)), text)
    return text

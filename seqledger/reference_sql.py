"""Reference SQL for the queries, in DuckDB dialect over the raw tables.

Each ``sql/<query>.sql`` file beside the code of a query states what the query
returns as plain SQL over the raw tables (registered as views under their names).
Tests run both and compare. Files whose name starts with ``_`` are shared
fragments; a query includes one by writing ``@<fragment>@`` where a subquery goes.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent
_FOLDERS = [p for p in sorted(_PACKAGE.rglob("sql")) if p.is_dir()]
_INCLUDE = re.compile(r"@([a-z_]+)@")


def _files() -> dict[str, Path]:
    out: dict[str, Path] = {}
    for folder in _FOLDERS:
        for f in sorted(folder.glob("*.sql")):
            out[f.stem] = f
    return out


def _expand(text: str, files: dict[str, Path], depth: int = 0) -> str:
    if depth > 10:
        raise ValueError("fragment includes nest too deeply")

    def sub(m: re.Match) -> str:
        return _expand(files["_" + m.group(1)].read_text(), files, depth + 1)

    return _INCLUDE.sub(sub, text)


def reference_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL, fragments expanded."""
    files = _files()
    return {name: _expand(path.read_text(), files) for name, path in files.items() if not name.startswith("_")}

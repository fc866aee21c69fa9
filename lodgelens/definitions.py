"""Reference SQL definitions of the jobs, in the DuckDB dialect.

The ``.sql`` file next to a job defines its expected output as a brute-force query that is not meant
to scale. The tests compare every job with its definition. A file can reference other files as CTEs
by listing them on its first line as ``-- uses: ...``. It can also inline another file's query with
``${name}``, to run that query against tables it has redefined.
"""

from __future__ import annotations

import re
from pathlib import Path


class Definitions:
    """Registry of the ``.sql`` files in this package and any extra directories, keyed by name."""

    def __init__(self, *extra_dirs: Path) -> None:
        self._files = {
            path.stem: path.read_text(encoding="utf-8")
            for directory in (Path(__file__).parent, *extra_dirs)
            for path in directory.rglob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._files

    def __getitem__(self, name: str) -> str:
        """Return the query in ``<name>.sql`` with its placeholders and dependencies resolved."""
        statement = re.sub(
            r"\$\{(\w+)\}", lambda match: f"(\n{self[match[1]]})", self._files[name]
        )
        ctes = [f"{dep} AS (\n{self._files[dep]})" for dep in self._dependencies(name)]
        if not ctes:
            return statement
        return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{statement})"

    def _dependencies(self, name: str) -> list[str]:
        uses_match = re.match(r"-- uses: (.+)", self._files[name])
        names: list[str] = []
        for dep in uses_match[1].split(", ") if uses_match else []:
            names += [*self._dependencies(dep), dep]
        return list(dict.fromkeys(names))

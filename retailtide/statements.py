"""Reference SQL that defines each job's expected output, for validation against DuckDB.

Each statement is stored next to its job as ``<job>.sql``. An optional first line, ``-- uses: a, b``,
includes ``a.sql`` and ``b.sql`` as CTEs. ``a as t`` aliases a dependency so that it replaces
the table ``t``.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"-- uses: (.+)")


class StatementRegistry:
    """SQL statements from the package and any extra directories, indexed by name."""

    def __init__(self, *extra_dirs: Path):
        files = (
            file
            for root in (Path(__file__).parent, *extra_dirs)
            for file in root.rglob("*.sql")
        )
        self._texts = {file.stem: file.read_text(encoding="utf-8") for file in files}

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def sql(self, name: str) -> str:
        """Build a single query for the statement over the data directory's tables."""
        ctes = (
            f"{cte_name} AS (\n{text})"
            for cte_name, text in self._steps(name, name).items()
        )
        return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"

    def _steps(self, name: str, cte_name: str) -> dict[str, str]:
        """Return CTEs in dependency order, ending with the statement itself as ``cte_name``."""
        ctes: dict[str, str] = {}
        uses_match = _USES_PATTERN.match(self._texts[name])
        for dependency in uses_match[1].split(", ") if uses_match else []:
            dependency_name, _, alias = dependency.partition(" as ")
            ctes |= self._steps(dependency_name, alias or dependency_name)
        return ctes | {cte_name: self._texts[name]}

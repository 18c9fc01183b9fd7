"""Reference SQL queries that define the expected job output. The tests run them on DuckDB.

Each package keeps its queries in `sql/<name>.sql`. A query may select from other
queries by name if it declares them as dependencies in a `-- uses:` line.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_specs(*extra_roots: Path) -> dict[str, str]:
    """Load all queries by name, each made self-contained by prepending its dependencies as CTEs."""
    queries = {
        file.stem: file.read_text(encoding="utf-8")
        for root in (Path(__file__).parent, *extra_roots)
        for file in sorted(root.glob("*/sql/*.sql"))
    }

    def resolve_ctes(name: str) -> list[str]:
        deps = [
            dep
            for line in _USES_PATTERN.findall(queries[name])
            for dep in line.split(", ")
        ]
        return list(
            dict.fromkeys([cte for dep in deps for cte in resolve_ctes(dep)] + [name])
        )

    def build_query(name: str) -> str:
        definitions = ",\n".join(
            f"{cte} AS (\n{queries[cte]})" for cte in resolve_ctes(name)
        )
        return f"WITH {definitions}\nSELECT * FROM {name}"

    return {name: build_query(name) for name in queries}

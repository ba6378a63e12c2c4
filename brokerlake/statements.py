"""Reference SQL statements that define the expected output of each job.

Each `.sql` file beside a job holds one unoptimized DuckDB query over the raw feeds, using fan-out joins, global
windows and recursion. The tests compare each job with its query to verify the rewrites that make the job scale.
A first line of the form `-- uses: a, b` declares the other statements that a query depends on.
"""

from collections.abc import Mapping
from pathlib import Path

_USES_PREFIX = "-- uses: "


def find_statement_files(*extra_dirs: Path) -> dict[str, Path]:
    """Return the `.sql` files in this package and in `extra_dirs`, keyed by statement name."""
    return {
        path.stem: path
        for directory in (Path(__file__).parent, *extra_dirs)
        for path in directory.rglob("*.sql")
    }


def build_standalone_sql(name: str, *extra_dirs: Path) -> str:
    """Build a query for statement `name` with its dependencies inlined as CTEs, so it needs only the feed tables."""
    files = find_statement_files(*extra_dirs)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{files[cte_name].read_text()})"
        for cte_name in _resolve_dependencies(name, files)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str, files: Mapping[str, Path]) -> list[str]:
    first_line = files[name].read_text().partition("\n")[0]
    direct_deps = (
        first_line.removeprefix(_USES_PREFIX).split(", ")
        if first_line.startswith(_USES_PREFIX)
        else []
    )
    return list(
        dict.fromkeys(
            [
                *(
                    cte_name
                    for dep in direct_deps
                    for cte_name in _resolve_dependencies(dep, files)
                ),
                name,
            ]
        )
    )

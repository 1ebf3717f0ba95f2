"""Loads the SQL equivalents of the plans as self-contained statements."""

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def load_statements(*extra_dirs: Path) -> dict[str, str]:
    """Load every ``.sql`` file under the plans package and ``extra_dirs``, keyed by file stem.

    A file declares the statements it depends on in a ``-- uses:`` line; these are prepended as CTEs.
    """
    search_dirs = (Path(__file__).parent, *extra_dirs)
    sql_by_name = {
        path.stem: path.read_text(encoding="utf-8")
        for directory in search_dirs
        for path in directory.rglob("*.sql")
    }

    def resolve_dependencies(name: str) -> list[str]:
        lines = [
            line.removeprefix(_USES_DIRECTIVE)
            for line in sql_by_name[name].splitlines()
            if line.startswith(_USES_DIRECTIVE)
        ]
        return [
            cte_name
            for dependency in " ".join(lines).split()
            for cte_name in (*resolve_dependencies(dependency), dependency)
        ]

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{cte_name} AS (\n{sql_by_name[cte_name]})"
            for cte_name in dict.fromkeys([*resolve_dependencies(name), name])
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in sql_by_name}

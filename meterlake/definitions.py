"""Reference SQL that defines each query's expected result. It is not optimized for scale.

Each file in a package's `sql` directory is written for DuckDB over views named after the dataset's
tables. The tests compare every query against its definition.
"""

from importlib.resources import files

PACKAGES = ("layers", "quality", "plans", "reports", "network", "streaming")


def expand_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs, such as `valid_trips`, to make a query self-contained."""
    shared_ctes = files("meterlake").joinpath("shared_terms.sql").read_text()
    return f"{shared_ctes}SELECT * FROM (\n{query}\n)"


def load_package_definitions(package: str) -> dict[str, str]:
    """Load a package's SQL definitions with shared CTEs expanded, keyed by query name."""
    sql_dir = files("meterlake").joinpath(package, "sql")
    return {
        file.name.removesuffix(".sql"): expand_shared_ctes(file.read_text())
        for file in sorted(sql_dir.iterdir(), key=lambda file: file.name)
    }


def load_all_definitions() -> dict[str, str]:
    """Load the SQL definitions of all packages, keyed by query name."""
    return {
        name: sql
        for package in PACKAGES
        for name, sql in load_package_definitions(package).items()
    }

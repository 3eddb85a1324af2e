"""End-to-end jobs and one entry point per report, each taking (spark, root)."""

from importlib import resources


def expected_sql(name: str) -> str | None:
    """DuckDB SQL stating what report ``name`` returns, when one exists.

    The SQL reads the landed tables registered as views under their own
    names; it is used to check the Spark plans.
    """
    path = resources.files(__package__).joinpath("sql", f"{name}.sql")
    return path.read_text() if path.is_file() else None


def expected_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))

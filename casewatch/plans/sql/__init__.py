"""Reference implementations of jobs in plain DuckDB SQL, not built to scale. Tests compare job output against them."""

from importlib import resources


def load_statements() -> dict[str, str]:
    """Return the SQL statements keyed by job name. They expect each table to be a view of the same name."""
    files = sorted(
        (
            file
            for file in resources.files(__name__).iterdir()
            if file.name.endswith(".sql")
        ),
        key=str,
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }

"""Ready-to-run jobs: each reads the stored tables below a data folder and returns a DataFrame.

``batch`` holds reports, profiles and batch transformations; ``streams``
runs the streaming jobs to completion over the topic and returns what they
stored. Every function takes ``(spark, data_dir)``.
"""

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def sql_text(name: str) -> str:
    """The DuckDB SQL that states what query ``name`` returns, over views named like the tables."""
    return (SQL_DIR / f"{name}.sql").read_text()


def sql_names() -> list[str]:
    """Names of the queries that have a SQL statement of their result."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def partial_sql_text(name: str) -> str:
    """DuckDB SQL of every column of query ``name`` but an open one (such as a random id)."""
    return (SQL_DIR / "partial" / f"{name}.sql").read_text()


def partial_sql_names() -> list[str]:
    """Names of the queries with a SQL statement of all columns but an open one."""
    return sorted(p.stem for p in (SQL_DIR / "partial").glob("*.sql"))

"""Expected-result SQL (DuckDB dialect) stating what some jobs return, used as test oracles."""

from pathlib import Path

SQL_DIR = Path(__file__).parent


def expected_sql(name: str) -> str:
    """The expected-result SQL of one job, over views named after the input tables."""
    return (SQL_DIR / f"{name}.sql").read_text()


def expected_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))

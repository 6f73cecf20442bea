"""Reference SQL definitions of each job's output, in the DuckDB dialect.

Each definition is in the ``sql`` directory next to its job and may use the shared CTEs in
``perkmart/sql``. They favour readability over scalability, and tests validate the jobs against them.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def find_definition_files() -> dict[str, Path]:
    """Return the SQL file paths, keyed by definition name."""
    return {path.stem: path for path in sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))}


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs to ``query``. Expects views named after the raw and inbox tables."""
    ctes = ",\n".join(
        path.read_text().strip() for path in sorted(_PACKAGE_DIR.glob("sql/*.sql"))
    )
    return f"WITH\n{ctes}\nSELECT * FROM (\n{query}\n)"


def build_job_sql(name: str) -> str:
    """Build the complete reference SQL statement for the job ``name``."""
    return with_shared_ctes(find_definition_files()[name].read_text())

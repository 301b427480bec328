"""What the jobs return, stated as plain DuckDB SQL over the four stored feeds.

A statement lies in the `sql` folder beside its job, under the job's name. It is written to be obviously
right rather than fast, and the tests compare the two. `$name` stands for the shared subquery in `name.sql`
beside the sources or operators that compute the same thing.
"""

from importlib.resources import files
from string import Template


def load_sql_definitions() -> dict[str, str]:
    """The complete statement of every job that has one."""
    shared = _read_sql_files("sources", "operators")

    def expanded(sql: str) -> str:
        template = Template(sql)
        return template.substitute(
            {
                name: f"(\n{expanded(shared[name])})"
                for name in template.get_identifiers()
            }
        )

    return {
        name: expanded(sql)
        for name, sql in _read_sql_files("streaming", "plans", "models").items()
    }


def _read_sql_files(*packages: str) -> dict[str, str]:
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for package in packages
        for entry in sorted(
            (files(f"tillstream.{package}") / "sql").iterdir(),
            key=lambda entry: entry.name,
        )
    }

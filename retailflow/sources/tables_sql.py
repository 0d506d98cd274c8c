"""Reference SQL for the source row counts, in DuckDB's dialect."""

from retailflow.schemas import SOURCE_SCHEMAS

SOURCE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows FROM {name}" for name in SOURCE_SCHEMAS
)

"""Quote and escape identifiers and string literals for Spark SQL.

Each Column operator makes several Py4J calls to the JVM. Expressions that span many columns
are therefore built as SQL strings, which are sent to the JVM whole.
"""


def quote_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quote_text(value: str) -> str:
    """Return a SQL string literal, escaping `$` to prevent `${...}` variable substitution."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"

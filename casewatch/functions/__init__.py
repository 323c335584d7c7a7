"""Column expression builders. Each takes and returns Spark SQL strings, so they compose and run in the JVM."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, for methods such as `agg` that do not accept SQL strings."""
    return [expr(expression) for expression in expressions]

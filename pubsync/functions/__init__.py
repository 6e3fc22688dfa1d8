"""Column expression helpers. All use built-in Spark functions and run in the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_true(condition: ColumnOrName) -> Column:
    """Evaluate the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def coalesce_empty_array(col: ColumnOrName) -> Column:
    """Replace null with an empty array."""
    return F.coalesce(col, F.array())


def coalesce_zero(col: ColumnOrName) -> Column:
    return F.coalesce(col, F.lit(0))


def first_matching_label(
    conditions: dict[str, Column], otherwise: str | None = None
) -> Column:
    """Return the first label, in insertion order, whose condition is true, or ``otherwise``."""
    (label, condition), *remaining = conditions.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)

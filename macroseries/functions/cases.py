"""Build CASE WHEN expressions from an ordered mapping of labels to conditions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr, when


def case_when(
    cases: Mapping[str, Column | str], otherwise: str | None = None
) -> Column:
    """Return the first label whose condition (a Column or SQL expression string) is true."""
    case_expr = None
    for label, condition in cases.items():
        predicate = expr(condition) if isinstance(condition, str) else condition
        case_expr = (
            when(predicate, label)
            if case_expr is None
            else case_expr.when(predicate, label)
        )
    return case_expr if otherwise is None else case_expr.otherwise(otherwise)

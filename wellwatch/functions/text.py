"""Column expressions for message templates and small lookup tables."""

from collections.abc import Mapping
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F


def template_fields(template: str) -> set[str]:
    """Return the column names referenced by a template such as `'{instance} is down'`."""
    return {
        field for _, field, _, _ in Formatter().parse(template) if field is not None
    }


def fill_template(template: str) -> Column:
    """Replace each `{column}` in `template` with that column's value, rendering nulls as empty strings."""
    parts = []
    for literal, field, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if field is not None:
            parts.append(F.col(field).cast("string"))
    return F.concat_ws("", *parts)


def choose(key: Column, cases: Mapping[object, object]) -> Column:
    """Build a CASE expression mapping `key` to a literal or column in `cases`, or null if none matches."""
    case_expr = F.when(F.lit(False), None)
    for value, result in cases.items():
        case_expr = case_expr.when(key == value, result)
    return case_expr

"""Column expressions for string formatting and templating."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_double(col_name: str) -> Column:
    """Format a double column in its shortest form, such as ``85.0``, ``0.0005`` or ``4e-08``."""
    text = F.replace(F.col(col_name).cast("string"), F.lit(".0E"), F.lit("E"))
    text = F.regexp_replace(text, r"(\d)\.?(\d*)E-4\z", "0.000$1$2")
    return F.lower(F.regexp_replace(text, r"E-(\d)\z", "E-0$1"))


def render_template(template: str, **values: Column | str | float) -> Column:
    """Replace each ``{name}`` in ``template`` with ``values[name]``, defaulting to column ``name``.

    Substituted values are never expanded as templates themselves.
    """
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        if literal:
            parts.append(F.lit(literal))
        if name is not None:
            value = values[name] if name in values else F.col(name)
            parts.append(
                value.cast("string") if isinstance(value, Column) else F.lit(str(value))
            )
    return F.concat(*parts)

"""Column references that survive any column name.

Measure names come from the data, and a name with a dot or parenthesis would
otherwise be read as a struct path or an expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(name: str) -> Column:
    """Reference the column called exactly ``name``."""
    return F.col(quoted(name))


def quoted(name: str) -> str:
    """``name`` as a SQL identifier, for expression text."""
    return "`" + name.replace("`", "``") + "`"

"""Column expressions built from native Spark functions so that they support whole-stage code generation."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, as Spark's built-in functions do. Columns pass through unchanged."""
    return col(value) if isinstance(value, str) else value

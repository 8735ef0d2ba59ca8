"""Input validation for the vector operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, forall, lit


def is_finite_vector(col_name: str) -> Column:
    """Check that the column holds an array with no null, NaN or infinite elements. The result is never null.

    Spark orders NaN above infinity, so one comparison covers both.
    """
    return coalesce(forall(col_name, lambda x: F.abs(x) < float("inf")), lit(False))

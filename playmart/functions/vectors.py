"""Vector arithmetic on arrays of doubles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def scale_vector(vector: Column | str, factor: Column) -> Column:
    return F.transform(vector, lambda value: value * factor)


def dot(left: Column | str, right: Column | str) -> Column:
    products = F.zip_with(left, right, lambda a, b: a * b)
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)


def vector_sum(vector_col: str, dimensions: int, weight: str = "1") -> Column:
    """Sum vectors element-wise, with partial aggregation before the shuffle like any other sum."""
    sums = ", ".join(f"sum({weight} * {vector_col}[{i}])" for i in range(dimensions))
    return F.expr(f"array({sums})")


def l2_normalise(df: DataFrame, vector_col: str) -> DataFrame:
    """Scale `vector_col` to unit length. Zero vectors are left unchanged."""
    factor = F.coalesce(
        F.try_divide(F.lit(1.0), F.sqrt(dot(vector_col, vector_col))), F.lit(0.0)
    )
    with_factor = df.withColumn("_factor", factor)
    return with_factor.withColumn(
        vector_col, scale_vector(vector_col, F.col("_factor"))
    ).drop("_factor")

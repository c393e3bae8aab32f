"""Profile tables column by column: missing, blank and distinct values, lengths and ranges.

Every row becomes one (column, value) pair per column.  Equal pairs are counted
together, on each partition first, so a value that fills half a column is one row
after the shuffle.  The second step sums up the different values of each column,
which makes the distinct counts exact.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMBERS = (T.LongType, T.IntegerType, T.ShortType, T.DoubleType, T.FloatType, T.DecimalType)
BLANK = r"^\s*\z"


def _as_text(field: T.StructField) -> Column:
    value = F.col(f"`{field.name}`")
    # 0.0 and -0.0 are one number; adding zero gives them one text.
    return (value + F.lit(0.0) if isinstance(field.dataType, (T.DoubleType, T.FloatType)) else value).cast("string")


def _values(name: str, df: DataFrame) -> DataFrame:
    """Distinct (table, column, value) with their count.

    A row with count 0 stands for every column, so columns of empty tables appear too.
    """
    fields = df.schema.fields
    pairs = F.explode(F.array(*[F.struct(F.lit(i).alias("position"), _as_text(f).alias("value"))
                                for i, f in enumerate(fields)])).alias("pair")
    counted = df.select(pairs).groupBy("pair.position", "pair.value").agg(F.count(F.lit(1)).alias("n"))
    columns = df.sparkSession.createDataFrame([(i, None, 0) for i in range(len(fields))],
                                              "position int, value string, n long")
    position = F.col("position")
    return counted.unionByName(columns).select(
        F.lit(name).alias("table_name"), F.array(*[F.lit(f.name) for f in fields])[position].alias("column_name"),
        position.isin([i for i, f in enumerate(fields) if isinstance(f.dataType, T.StringType)]).alias("is_text"),
        position.isin([i for i, f in enumerate(fields) if isinstance(f.dataType, NUMBERS)]).alias("is_number"),
        "value", "n")


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of each table.

    Lengths are code points of text values, ranges are those of numbers;
    figures that don't apply to a column's type are null.
    """
    n, value = F.col("n"), F.col("value")
    text, number = F.col("is_text"), F.col("is_number")
    length = F.when(text, F.length("value"))
    blank = F.sum(F.when(value.rlike(BLANK), n).otherwise(0))
    rows = reduce(DataFrame.unionByName, [_values(name, df) for name, df in tables.items()])
    return rows.groupBy("table_name", "column_name", "is_text").agg(
        F.sum(n).alias("row_count"), F.sum(F.when(value.isNull(), n).otherwise(0)).alias("null_count"),
        F.count("value").alias("distinct_count"), blank.alias("blanks"),
        F.min(length).alias("min_length"), F.max(length).alias("max_length"),
        F.min(F.when(number, value.try_cast("double"))).alias("min_value"),
        F.max(F.when(number, value.try_cast("double"))).alias("max_value")).select(
        "table_name", "column_name", "row_count", "null_count", "distinct_count",
        F.when(text, F.col("blanks")).alias("blank_count"), "min_length", "max_length", "min_value", "max_value")

"""General-purpose DataFrame and schema helpers."""

from collections.abc import Callable, Mapping, Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, coalesce, lit, transform, when
from pyspark.sql.types import StructType


@cache
def parse_columns(columns: str) -> StructType:
    """Parse a DDL string such as ``"id bigint, name string"`` into a schema."""
    return StructType.fromDDL(columns)


def select_ddl_columns(columns: str, names: Sequence[str]) -> str:
    """Return a DDL string containing only the named columns."""
    return ", ".join(
        f"{name} {parse_columns(columns)[name].dataType.simpleString()}"
        for name in names
    )


def conform_to_schema(df: DataFrame, columns: str) -> DataFrame:
    """Select exactly the columns of a DDL schema, in order and cast to their declared types."""
    return df.selectExpr(
        *[
            f"CAST(`{field.name}` AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in parse_columns(columns)
        ]
    )


def empty_frame(spark: SparkSession, columns: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    nulls = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in parse_columns(columns)
    ]
    return spark.range(0).selectExpr(*nulls).filter(lit(False))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def summarise(
    df: DataFrame, by: Sequence[Column | str], **aggregates: Column
) -> DataFrame:
    """Group and aggregate, aliasing each aggregate to its keyword."""
    return df.groupBy(*by).agg(*alias_columns(aggregates))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [value.alias(name) for name, value in columns.items()]


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` and its lambdas reference it."""
    return transform(array(value), lambda bound: func(bound))[0]


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true."""
    return array_compact(
        array(*[when(condition, label) for label, condition in conditions.items()])
    )


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the first label whose condition is true, or ``otherwise`` if none is."""
    return coalesce(
        *[when(condition, label) for label, condition in conditions.items()],
        lit(otherwise),
    )

"""Column expressions and naming helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

# ASCII whitespace, for use inside a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of whitespace to a single space and trim the result."""
    return F.trim(
        F.regexp_replace(
            null_to_empty(text), rf"[{WHITESPACE_CHARS}]{{2,}}|[\x09-\x0D]", " "
        )
    )


def words(text: Column | str) -> Column:
    return F.array_remove(F.split(null_to_empty(text), f"[{WHITESPACE_CHARS}]"), "")


def word_count(text: Column | str) -> Column:
    return F.regexp_count(null_to_empty(text), F.lit(f"[^{WHITESPACE_CHARS}]+")).cast(
        "bigint"
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once per row.

    Spark would otherwise re-evaluate it for each array element in a higher-order function.
    """
    return F.transform(F.array(value), func)[0]


def index_range(count: Column) -> Column:
    """Return the array [0, ..., `count` - 1], or an empty array if `count` is not positive."""
    empty_array = F.array().cast("array<int>")
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(empty_array)


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark treats it literally, including dots."""
    return "`" + name.replace("`", "``") + "`"


def hashable_columns(df: DataFrame) -> list[str]:
    """Return the quoted names of columns that Spark can hash: those with no map or VARIANT."""

    def is_hashable(data_type: DataType) -> bool:
        if isinstance(data_type, StructType):
            return all(is_hashable(field.dataType) for field in data_type)
        if isinstance(data_type, ArrayType):
            return is_hashable(data_type.elementType)
        return not isinstance(data_type, MapType | VariantType)

    return [quoted(field.name) for field in df.schema if is_hashable(field.dataType)]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Append the fields of `struct` as columns, replacing existing columns with the same names.

    The struct goes through `explode`, so it is evaluated once even when filtering on its fields.
    """
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, F.explode(F.array(struct)))
    return (
        df.drop(*df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )

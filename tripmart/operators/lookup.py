"""Skew-aware joins between a large table and a dimension.

A travel agency is a single customer with a large share of all bookings, and null is another hot
key. A plain shuffle join sends all rows with the same join key to one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.operators import blocks
from tripmart.operators.sampling import TableSampler
from tripmart.operators.sizing import fits_in_memory
from tripmart.operators.skew import explode_salts, detect_hot_keys, assign_salt
from tripmart.session import shuffle_partitions

_SALT = "_salt"


def lookup_join(
    df: DataFrame,
    dim_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    condition: Column | None = None,
    keys_from: DataFrame | TableSampler | None = None,
    in_blocks: bool = False,
) -> DataFrame:
    """Join `df` to `dim_df` ("left" or "inner") on the shared join keys `on`.

    The dimension is broadcast if it fits the session's broadcast threshold. Otherwise each hot
    key is salted in proportion to its frequency, and only the dimension rows for those keys are
    replicated. Identical rows get the same salt, so `df` should include its own unique key or be
    pre-aggregated.

    `condition` is an extra join predicate that may use columns from both sides. Hot keys are
    detected in a sample of `df`; pass `keys_from` to sample a cheaper source with the same keys.

    `in_blocks` allows large inputs to be shuffled as `blocks`. Use it only when the dimension has
    no duplicates, there is no `condition`, and every column of `df` is needed.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    output_cols = df.columns + [
        name for name in dim_df.columns if name not in join_keys
    ]
    strategy = _choose_join_strategy(dim_df)
    sampler = TableSampler.of(df if keys_from is None else keys_from)
    if strategy != "broadcast" and (hot_keys := detect_hot_keys(sampler, join_keys)):
        df = df.withColumn(_SALT, assign_salt(join_keys, hot_keys, df.columns))
        dim_df = dim_df.withColumn(_SALT, explode_salts(join_keys, hot_keys))
        join_keys.append(_SALT)
    if (
        in_blocks
        and condition is None
        and strategy != "broadcast"
        and blocks.should_use_blocks_for_sample(sampler)
    ):
        total_rows = sampler.total + dim_df.count()
        return blocks.join(df, dim_df, join_keys, how, total_rows).select(*output_cols)

    lookup_df = dim_df.withColumnsRenamed({key: f"_found_{key}" for key in join_keys})
    predicates = [F.col(key) == F.col(f"_found_{key}") for key in join_keys]
    if condition is not None:
        predicates.append(condition)
    joined = df.join(
        lookup_df.hint(strategy) if strategy else lookup_df,
        reduce(and_, predicates),
        how,
    )
    return joined.select(*output_cols)


def _choose_join_strategy(dim_df: DataFrame) -> str | None:
    """Return the cheapest join hint the dimension's size allows, or None to let Spark choose."""
    if fits_in_memory(dim_df):
        return "broadcast"
    if fits_in_memory(dim_df, shuffle_partitions(dim_df.sparkSession)):
        return "shuffle_hash"
    return None

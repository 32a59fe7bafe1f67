"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of shuffled documents, repeated for a number of epochs. A document's
virtual finish time is the cumulative size of its queue (including the document itself) divided by
the source's target. Sorting by finish time interleaves the queues so that every segment of the mix
has the target proportions. The mix is truncated once the budget is reached.

Only ids and sizes are sorted, in range partitions of similar size, so a large source is spread
across many tasks. Source metadata stays in a DataFrame because there may be millions of sources.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.columns import quoted, unique_column_name, word_count
from tripmart.llm.documents import KEY, deduplicate_by_key, row_key
from tripmart.llm.joins import salted_join
from tripmart.operators.ranges import with_dense_key, with_exclusive_prefix_sum
from tripmart.storage.scratch import ScratchTables

# Maps a source's name and its 1-based rank in name order to its weight.
WeightFn = Callable[[Column, Column], Column]

_CONTENT_COLUMNS = ("text", "source")
_ENTRY_KEY = (*KEY, "copy")
_SCHEDULE_COLUMNS = ("epoch", "mix_offset")


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFn:
    """Assign weights by source name. The key None matches documents with a null source."""

    def get_weight(source: Column, _rank: Column) -> Column:
        cases = [
            F.when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        ]
        return F.coalesce(*cases, F.lit(float(default)))

    return get_weight


def cyclic_weights(*weights: float) -> WeightFn:
    """Assign weights round-robin to sources sorted by code point, nulls last."""

    def get_weight(_source: Column, rank: Column) -> Column:
        return F.lit(list(map(float, weights)))[((rank - 1) % len(weights)).cast("int")]

    return get_weight


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix.

    `entries` has one row per input row, with its key, `copy` number and `size`, plus its source's
    name, `source_size` and `target`. `schedule` has one row per sampled occurrence, with its key,
    `copy`, `epoch` and `mix_offset` (the number of preceding words in the mix).
    """

    entries: DataFrame
    schedule: DataFrame
    has_copies: bool

    def usage(self) -> DataFrame:
        """Return source statistics and the sampled word count (`taken`) for each input row."""
        sample_counts = self.schedule.groupBy(
            F.struct(*_ENTRY_KEY).alias("key")
        ).count()
        return (
            self.entries.join(
                sample_counts, F.struct(*_ENTRY_KEY) == F.col("key"), "left"
            )
            .withColumn("taken", F.col("size") * F.coalesce("count", F.lit(0)))
            .select("doc_id", "size", "source_size", "target", "taken", "source")
        )

    def apply(self, docs: DataFrame, with_order: bool = True) -> DataFrame:
        """Return one row of `docs` per sampled occurrence.

        Adds `epoch` and `mix_offset` if `with_order` is set. If duplicates differ in other columns,
        the same representative row is returned for all of them.
        """
        key_col = unique_column_name(docs, "key")
        order_col = unique_column_name(docs, "turn")
        samples = self.schedule.select(
            F.struct(*KEY).alias(key_col), F.struct(*_SCHEDULE_COLUMNS).alias(order_col)
        )
        docs = deduplicate_by_key(docs, _CONTENT_COLUMNS) if self.has_copies else docs
        keyed = docs.withColumn(key_col, row_key(_CONTENT_COLUMNS))
        mixed = salted_join(samples, keyed, [key_col], [order_col]).select(
            *map(quoted, docs.columns), order_col
        )
        if with_order:
            mixed = mixed.withColumns(
                {name: F.col(order_col)[name] for name in _SCHEDULE_COLUMNS}
            )
        return mixed.drop(order_col)


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFn,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `budget` words, defaulting to the total word count of `docs`.

    The budget is allocated to sources by weight. Each target is capped at `max_epochs` times the
    source's size, and the excess is redistributed by weight. Each source ends within one document
    of its target, and the mix ends at the document boundary nearest to the budget. The result is
    deterministic.

    A null source is treated as a separate source, and a null id as a regular id. Documents with no
    words and sources without a positive weight are never sampled. Rows with the same id, source
    and text are duplicates, and each is scheduled separately. Ties in finish time are broken by
    source rank.
    """
    if max_epochs < 1 or (budget or 0) < 0:
        raise ValueError(
            "a mix needs at least one epoch and a budget that isn't negative"
        )
    source_key = F.struct(F.col("source").isNull().alias("is_null"), "source").alias(
        "queue"
    )
    doc_sizes = docs.select(
        row_key(_CONTENT_COLUMNS).alias("key"),
        source_key,
        word_count("text").alias("size"),
        F.monotonically_increasing_id().alias("row"),
    )
    with ScratchTables() as scratch:
        doc_sizes, totals = scratch.store_measured(doc_sizes, words=F.sum("size"))
        budget = (totals["words"] or 0) if budget is None else budget
        sources = _with_targets(
            _weighted_sources(scratch, doc_sizes, weight_fn), budget, max_epochs
        )
        numbered, has_duplicates = _number_duplicates(scratch, doc_sizes)
        entries = salted_join(
            numbered, sources, ["queue"], _ENTRY_KEY, keys_from=doc_sizes
        )
        entries = scratch.result(
            entries.withColumn("source", F.col("queue.source")).drop("queue")
        )
        finish_times = scratch.store(_compute_finish_times(entries, max_epochs, seed))
        ordered = with_exclusive_prefix_sum(
            finish_times, "mix_offset", "size", ["finish", "source_rank", "end"]
        )
        schedule = ordered.filter(F.col("mix_offset") + F.col("size") / 2 < budget)
        return MixPlan(
            entries,
            scratch.result(schedule.select(*_ENTRY_KEY, *_SCHEDULE_COLUMNS)),
            has_duplicates,
        )


def _number_duplicates(
    scratch: ScratchTables, doc_sizes: DataFrame
) -> tuple[DataFrame, bool]:
    """Return the rows with a `copy` number (0 for unique keys), and whether duplicates exist.

    Duplicates are numbered globally in key order, so the numbers don't depend on the input
    partitioning. `row` is only used to distribute the numbering of a single key across tasks.
    """
    duplicate_keys, totals = scratch.store_measured(
        doc_sizes.groupBy("key").count().filter(F.col("count") > 1),
        copies=F.sum("count"),
    )
    numbered = doc_sizes.withColumn("copy", F.lit(0).cast("bigint"))
    if totals["copies"]:
        flagged = scratch.store(
            salted_join(numbered, duplicate_keys, ["key"], ["row"], "left")
        )
        duplicates = flagged.filter(F.col("count").isNotNull()).drop("copy")
        numbered = flagged.filter(F.col("count").isNull()).unionByName(
            with_dense_key(duplicates, "copy", ["key", "row"])
        )
    return numbered.select("key.*", "copy", "queue", "size"), bool(totals["copies"])


def _weighted_sources(
    scratch: ScratchTables, doc_sizes: DataFrame, weight_fn: WeightFn
) -> DataFrame:
    """Compute each source's rank, size, weight and `source_start` (total size of prior sources)."""
    sources = scratch.store(
        doc_sizes.groupBy("queue").agg(F.sum("size").alias("source_size"))
    )
    with_offsets = with_exclusive_prefix_sum(
        sources, "source_start", "source_size", ["queue"]
    )
    ranked = with_dense_key(with_offsets, "source_rank", ["queue"], keys_from=sources)
    weight = weight_fn(F.col("queue.source"), F.col("source_rank"))
    return scratch.store(ranked.withColumn("weight", weight))


def _with_targets(sources: DataFrame, budget: int, max_epochs: int) -> DataFrame:
    """Add each source's `target` word count, allocated by water-filling.

    Increases the words per unit of weight until the uncapped sources absorb the remaining budget.
    """
    weight = F.greatest(F.col("weight"), F.lit(0.0))
    max_words = F.col("source_size") * max_epochs
    level = 0.0
    while True:
        is_capped = weight * level >= max_words
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, max_words).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (next_level := (budget - capped_words) / uncapped_weight) <= level
        ):
            return sources.withColumn(
                "target", F.least(weight * level, max_words.cast("double"))
            )
        level = next_level


def _compute_finish_times(entries: DataFrame, max_epochs: int, seed: int) -> DataFrame:
    """Compute the virtual finish time of each (document, epoch) starting before its source's target."""
    queued = entries.filter(F.col("size") > 0).select(
        *_ENTRY_KEY,
        "size",
        "source_rank",
        "source_start",
        "source_size",
        "target",
        F.xxhash64(F.lit(seed), *_ENTRY_KEY).alias("draw"),
    )
    queued = with_exclusive_prefix_sum(
        queued, "before", "size", ["source_rank", "draw", *_ENTRY_KEY]
    )
    start_offset = (
        F.col("before") - F.col("source_start") + F.col("epoch") * F.col("source_size")
    )
    return (
        queued.withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
        )
        .filter(start_offset < F.col("target"))
        .withColumn("end", start_offset + F.col("size"))
        .withColumn("finish", F.col("end") / F.col("target"))
        .select(*_ENTRY_KEY, "epoch", "size", "finish", "source_rank", "end")
    )

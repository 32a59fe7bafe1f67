"""Point-in-time filtering of captures against URL blocklists, as of each fetch date.

Lists change over time: a domain is sold, cleaned up or listed by mistake. Their dated entries are
converted to validity intervals, and an as-of join finds the active ones for each capture. Only
built-in functions are used.

An entry has these columns:

- `list_name`, and `pattern`: a domain, which also matches its subdomains, and an optional path,
  which matches everything below it. Examples are `example.org` and `example.org/forum`.
- `action`: `block`, `allow` (an exception within its list) or `remove` (ends an earlier entry).
- `listed_on`, the start date (inclusive), and `expires_on`, the end date (exclusive) or null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.columns import (
    hashable_columns,
    index_range,
    evaluate_once,
    unique_column_name,
)
from tripmart.llm.joins import salted_join
from tripmart.storage.scratch import ScratchTables

# In ascending priority, to break ties between a pattern's entries on the same day.
ACTIONS = ("remove", "allow", "block")

# Scheme and user, then the host as group 1, the port, and the path as group 2.
_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][\w+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)(?::\d*)?([^?#\s]*)"


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Build the [`valid_from`, `valid_to`) date intervals of each `action` per list and pattern.

    An interval ends at the next entry or at its expiry, and is open (null) if it has neither.
    Adjacent intervals with the same action are merged. Entries without a host, a date or a known
    action are ignored. Entries are first deduplicated to one row per list, pattern and day.
    """
    priority = F.array_position(F.lit(list(ACTIONS)), F.lower("action")).cast("int")
    max_date = F.lit("9999-12-31").cast("date")
    expiry = F.coalesce(F.col("expires_on").cast("date"), max_date)
    daily_entries = (
        entries.select(
            "list_name",
            evaluate_once(
                _parse_url(F.col("pattern")),
                lambda url: _pattern_key(url["host"], url["path"]),
            ).alias("key"),
            F.col("listed_on").cast("date").alias("day"),
            F.struct(priority.alias("priority"), expiry.alias("expiry")).alias("entry"),
        )
        .filter(
            F.col("key").rlike("^[^/]")
            & F.col("day").isNotNull()
            & (F.col("entry.priority") > 0)
        )
        .groupBy("list_name", F.col("key").alias("pattern"), "day")
        .agg(F.max("entry").alias("entry"))
    )

    pattern_window = Window.partitionBy("list_name", "pattern").orderBy("day")
    extends_previous = F.lag(F.struct("action", "until")).over(
        pattern_window
    ) == F.struct("action", F.col("day").alias("until"))
    return (
        daily_entries.withColumn(
            "action", F.element_at(F.lit(list(ACTIONS)), F.col("entry.priority"))
        )
        .withColumn(
            "until", F.least("entry.expiry", F.lead("day").over(pattern_window))
        )
        .withColumn("opens", F.when(extends_previous, 0).otherwise(1))
        .withColumn("spell", F.sum("opens").over(pattern_window))
        .filter((F.col("action") != "remove") & (F.col("day") < F.col("until")))
        .groupBy("list_name", "pattern", "action", "spell")
        .agg(
            F.min("day").alias("valid_from"),
            F.nullif(F.max("until"), max_date).alias("valid_to"),
        )
        .drop("spell")
    )


def flag_blocked_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a `blocked` flag and the matching entry to rows with `url` and `fetched_at` columns.

    Within a list, the most specific active entry takes precedence: the longest domain, then the
    longest path. A capture is blocked if any list blocks it. `list_name`, `pattern` and
    `valid_from` identify the blocking entry, or else a matching `allow` entry. Ties go to the list
    whose name sorts last.

    A capture with an unparseable URL or a null fetch time matches nothing and isn't blocked. Each
    distinct URL and date is evaluated once, and joins are salted to handle hot domains and URLs.
    """
    lookup_key = F.struct(F.col("url"), F.col("fetched_at").cast("date").alias("day"))
    match_col = unique_column_name(captures, "verdict")
    key_col = unique_column_name(captures, "asked")
    with ScratchTables() as scratch:
        parsed_pattern = _parse_url(F.col("pattern"))
        intervals, max_depths = scratch.store_measured(
            build_validity_intervals(entries),
            labels=F.max(F.size(parsed_pattern["host"])),
            segments=F.max(F.size(parsed_pattern["path"])),
        )
        url_dates = scratch.store(captures.select(lookup_key.alias("asked")).distinct())
        candidates = _expand_candidate_patterns(
            url_dates, max_depths["labels"] or 0, max_depths["segments"] or 0
        )
        matches = scratch.result(
            _resolve_matching_entries(candidates, intervals).toDF(key_col, match_col)
        )

    entry = F.col(match_col)
    salt_cols = hashable_columns(captures)
    entry_fields = {
        field: entry[field] for field in ("list_name", "pattern", "valid_from")
    }
    return (
        salted_join(
            captures.withColumn(key_col, lookup_key),
            matches,
            [key_col],
            salt_cols,
            "left",
        )
        .withColumns(
            {"blocked": F.coalesce(entry["blocks"], F.lit(False)), **entry_fields}
        )
        .drop(key_col, match_col)
    )


def _resolve_matching_entries(candidates: DataFrame, intervals: DataFrame) -> DataFrame:
    """Run the as-of join and return the highest-precedence `entry` per URL and date (`asked`)."""
    day = F.col("asked.day")
    is_active = (day >= F.col("valid_from")) & F.coalesce(
        day < F.col("valid_to"), F.lit(True)
    )
    is_block = (F.col("action") == "block").alias("blocks")
    entry = F.struct(
        is_block, "labels", "segments", "list_name", "pattern", "valid_from"
    )
    return (
        salted_join(candidates, intervals, ["pattern"], ["asked"])
        .filter(is_active)
        .groupBy("asked", "list_name")
        .agg(F.max_by(entry, F.struct("labels", "segments")).alias("entry"))
        .groupBy("asked")
        .agg(F.max("entry").alias("entry"))
    )


def _expand_candidate_patterns(
    url_dates: DataFrame, max_labels: int, max_segments: int
) -> DataFrame:
    """Explode each URL into every `pattern` that could match it, up to the lists' maximum depth."""
    host = F.col("parts.host")
    path = F.col("parts.path")
    labels = F.col("labels")
    segments = F.col("segments")
    return (
        url_dates.withColumn("parts", _parse_url(F.col("asked.url")))
        .withColumn(
            "labels", F.explode(index_range(F.least(F.size(host), F.lit(max_labels))))
        )
        .withColumn("labels", labels + 1)
        .withColumn(
            "segments",
            F.explode(index_range(F.least(F.size(path), F.lit(max_segments)) + 1)),
        )
        .withColumn(
            "pattern",
            _pattern_key(F.slice(host, -labels, labels), F.slice(path, 1, segments)),
        )
        .drop("parts")
    )


def _parse_url(url: Column) -> Column:
    """Parse a URL into a struct of lowercase `host` labels and `path` segments."""
    host = F.split(F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), r"\.")
    path = F.split(F.regexp_extract(url, _URL_PATTERN, 2), "/")
    return F.struct(
        F.array_remove(host, "").alias("host"), F.array_remove(path, "").alias("path")
    )


def _pattern_key(host: Column, path: Column) -> Column:
    return F.concat_ws("/", F.concat_ws(".", host), path)

"""Entity resolution for duplicate customer accounts and hotel listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.text import (
    abbreviate_streets,
    normalize_alphanumeric,
    typo_variants,
)
from tripmart.operators.components import (
    connected_components,
    label_components,
    build_edges_by_attribute,
)
from tripmart.operators.lookup import lookup_join
from tripmart.storage.scratch import materialize


def group_accounts(customers: DataFrame) -> DataFrame:
    """Cluster accounts by person and return each account's `person_id` and `group_size`.

    Accounts match if they share a valid phone number, or the same first name, family name and
    birth date. Matches are transitive.
    """

    def normalize_name(column: str) -> Column:
        return F.nullif(F.lower(F.trim(column)), F.lit(""))

    first_name = normalize_name("customer_first_name")
    family_name = normalize_name("customer_family_name")
    phone = F.col("customer_phone_number")
    # The key is null if any part is null. The length prefix distinguishes "ab" "c" from "a" "bc".
    name_dob_key = F.concat(
        "customer_birth_date",
        F.lit(" "),
        F.length(first_name),
        F.lit(" "),
        first_name,
        family_name,
    )
    match_keys = customers.select(
        F.col("customer_id").alias("node"),
        F.explode(F.array(F.when(phone > 0, phone.cast("string")), name_dob_key)).alias(
            "trait"
        ),
    ).dropna()
    accounts = customers.select(F.col("customer_id").alias("node"))
    return label_components(accounts, build_edges_by_attribute(match_keys)).toDF(
        "customer_id", "person_id", "group_size"
    )


def match_listings(hotels: DataFrame) -> DataFrame:
    """Cluster listings by hotel, adding `canonical_hotel_id` (the smallest id) and `group_size`.

    Case, accents, punctuation, street abbreviations and a city suffix in the name are ignored.
    Listings then match on street address and name, allowing one typo in either but none in the
    digits. A name alone is not enough, as chains reuse names. A listing without an address
    matches listings with the same name and city if those all share one address.

    Listings with different known countries are never merged. Those without a country merge with
    the rest of their cluster if it has exactly one country, and otherwise form their own group.
    """
    listings = materialize(_normalize_listings(hotels))
    edges = build_edges_by_attribute(_spellings(listings)).union(
        _match_listings_without_address(listings)
    )
    country = F.nullif(normalize_alphanumeric(F.col("country")), F.lit("")).alias(
        "country"
    )
    clustered_df = materialize(
        hotels.join(
            connected_components(edges), F.col("hotel_id") == F.col("node"), "left"
        ).select(
            "hotel_id",
            "hotel_name",
            "city",
            country,
            F.coalesce("root", "hotel_id").alias("root"),
        )
    )

    # The window partitions hold only one row per country in a cluster.
    cluster_window = Window.partitionBy("root")
    inferred_country = F.when(
        F.count("country").over(cluster_window) == 1,
        F.max("country").over(cluster_window),
    )
    hotel_window = Window.partitionBy("root", "home")
    join_key = F.struct("root", "country").alias("place")
    canonical_ids = (
        clustered_df.groupBy("root", "country")
        .agg(F.min("hotel_id").alias("first"), F.count("*").alias("listings"))
        .withColumn("home", F.coalesce("country", inferred_country))
        .select(
            join_key,
            F.min("first").over(hotel_window).alias("canonical_hotel_id"),
            F.sum("listings").over(hotel_window).alias("group_size"),
        )
    )
    keyed_df = clustered_df.select("hotel_id", "hotel_name", "city", join_key)
    return lookup_join(keyed_df, canonical_ids, "place").drop("place")


def _normalize_listings(hotels: DataFrame) -> DataFrame:
    """Normalize listings to `node`, `name`, `city` and `street`.

    Emits one row per address line containing a number, falling back to the full address.
    """
    address = F.col("hotel_address")
    numbered_lines = F.filter(
        F.split(address, r"\R"), lambda line: line.rlike(r"\p{N}")
    )
    normalized_df = hotels.withColumn("line", F.explode_outer(numbered_lines)).select(
        F.col("hotel_id").alias("node"),
        normalize_alphanumeric(F.col("hotel_name")).alias("name"),
        F.coalesce(normalize_alphanumeric(F.col("city")), F.lit("")).alias("city"),
        normalize_alphanumeric(abbreviate_streets(F.coalesce("line", address))).alias(
            "street"
        ),
    )

    name = F.col("name")
    city = F.col("city")
    street = F.col("street")
    name_without_city = F.left(name, F.length(name) - F.length(city))
    return normalized_df.select(
        "node",
        F.when(name.endswith(city) & (name != city), name_without_city)
        .otherwise(name)
        .alias("name"),
        city,
        F.when(street.endswith(city), street)
        .otherwise(F.concat(street, city))
        .alias("street"),
    )


def _spellings(listings: DataFrame) -> DataFrame:
    """Build match keys shared by listings with at most one typo across name and street."""
    name, street = F.col("name"), F.col("street")
    digits = [F.regexp_replace(text, r"\P{N}+", "") for text in (name, street)]
    blocked_df = listings.dropna().select(
        "node",
        F.stack(
            F.lit(2),
            F.xxhash64(F.lit("street"), street, *digits),
            name,
            F.xxhash64(F.lit("name"), name, "city", *digits),
            street,
        ).alias("anchor", "text"),
    )
    exact_keys = blocked_df.withColumn("variant", F.xxhash64("text"))

    # Typo variants are expensive, so generate them for one representative listing per spelling
    # and skip blocking keys (`anchor`) that have only one spelling.
    spellings = materialize(
        blocked_df.groupBy("anchor", "text").agg(F.min("node").alias("node"))
    )
    candidate_blocks = (
        spellings.groupBy("anchor").count().filter(F.col("count") > 1).select("anchor")
    )
    fuzzy_keys = lookup_join(spellings, candidate_blocks, "anchor", "inner").withColumn(
        "variant", F.explode(typo_variants(F.col("text")))
    )
    return exact_keys.unionByName(fuzzy_keys).select(
        "node", F.struct("anchor", "variant").alias("trait")
    )


def _match_listings_without_address(listings: DataFrame) -> DataFrame:
    street_hash = F.when(F.col("street").isNotNull(), F.xxhash64("street"))
    unambiguous_df = (
        listings.filter(F.col("city") != "")
        .groupBy("name", "city")
        .agg(
            F.min("node").alias("parent"),
            F.min(street_hash).eqNullSafe(F.max(street_hash)).alias("one"),
        )
        .filter("one")
    )
    no_address_df = listings.filter(F.col("street").isNull())
    return lookup_join(no_address_df, unambiguous_df, ["name", "city"], "inner").select(
        "node", "parent"
    )

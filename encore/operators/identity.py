"""Venues that several sources know under different records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.text import clean
from encore.operators.groups import components, stored


def phone_key(phone: str) -> Column:
    """Last ten digits of a phone number, NULL with fewer."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    return F.when(F.length(digits) >= 10, F.right(digits, F.lit(10)))


def site_key(website: str) -> Column:
    """Website in lower case without scheme, query, fragment and trailing slashes."""
    bare = F.regexp_replace(F.lower(clean(website)), "^https?://", "")
    key = F.regexp_replace(F.regexp_replace(bare, r"(?s)[?#].*$", ""), "/+$", "")
    return F.when(F.trim(key) != "", key)


def same_venues(records: DataFrame) -> DataFrame:
    """Group records (record_id, phone, website) that share a phone number or
    a website, directly or through others.

    Records are linked to their keys, never to each other, so a number that
    very many share costs one link for each of them.  Keys start with a
    character after all letters: the smallest node of a group is a record.
    """
    rows = stored(records.select("record_id", phone_key("phone").alias("phone"), site_key("website").alias("site")), "venue-records")
    keys = F.array(F.concat(F.lit("~phone:"), "phone"), F.concat(F.lit("~site:"), "site"))
    links = rows.select(F.col("record_id").alias("a"), F.explode(keys).alias("b")).where("b IS NOT NULL")
    roots = components(links).select(F.col("node").alias("record_id"), "root")
    named = rows.join(roots.hint("merge"), "record_id", "left").select("record_id", F.coalesce("root", "record_id").alias("venue_id"))
    sizes = named.groupBy("venue_id").agg(F.count("*").alias("n_records"))
    return named.join(sizes.hint("merge"), "venue_id").select("record_id", "venue_id", "n_records")

"""Typing and cleaning of scraped venue rows, and the per-row derived fields
used by loading, geocoding and capacity estimation.

Every function here is a narrow projection: no shuffle, so each stays inside
one whole-stage-codegen span next to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions import rules
from encore.functions.text import clean, col, is_null_token, split_items, strip, url_key, website_repair
from encore.sources.tables import RAW_VENUE_COLUMNS

_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
ISO_LOCAL = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?$"


def to_decimal(c: Column) -> Column:
    """Text to double when it looks like a decimal number, else NULL."""
    return F.when(c.rlike(_DECIMAL), c.try_cast("double"))


def truncate_long(c: Column) -> Column:
    """Text number truncated toward zero, NULL when not a number."""
    return to_decimal(c).try_cast("long")


def known_capacity_expr(capacity: Column | str) -> Column:
    """Stated capacity: commas removed, truncated, positive values only."""
    n = truncate_long(F.regexp_replace(clean(capacity), ",", ""))
    return F.when(n > 0, n)


def ingest_raw_venues(raw: DataFrame) -> DataFrame:
    """Typed raw venue rows: text trimmed with null tokens as NULL, capacity
    and rating as numbers, capture time as a zone-free timestamp."""
    cols = [F.col("ord")]
    for c in RAW_VENUE_COLUMNS:
        v = clean(c)
        if c == "capacity":
            v = truncate_long(F.regexp_replace(v, ",", ""))
        elif c == "rating":
            v = to_decimal(v)
        elif c == "scraped_at":
            v = F.when(v.rlike(ISO_LOCAL), v.try_cast("timestamp_ntz"))
        cols.append(v.alias(c))
    return raw.select(*cols)


def capture_time_failures(raw: DataFrame) -> Column:
    """Aggregate: rows with a capture time that is present but unparseable."""
    v = clean("scraped_at")
    parsed = F.when(v.rlike(ISO_LOCAL), v.try_cast("timestamp_ntz"))
    return F.count_if(v.isNotNull() & parsed.isNull())


def url_keys(raw: DataFrame) -> DataFrame:
    """ord and the deduplication key of each profile URL."""
    return raw.select("ord", url_key("profile_url").alias("url_key"))


def repair_websites(raw: DataFrame) -> DataFrame:
    """ord and each website with an explicit web scheme."""
    return raw.select("ord", website_repair("website").alias("website"))


def known_capacity(raw: DataFrame) -> DataFrame:
    """ord and the stated capacity as a positive whole number."""
    return raw.select("ord", known_capacity_expr("capacity").alias("capacity_known"))


def venue_type_of(blob: Column, keywords=rules.VENUE_TYPE_KEYWORDS) -> Column:
    """First venue type with a keyword inside ``blob`` (already lowercased)."""
    expr = None
    for vtype, words in keywords:
        cond = None
        for w in words:
            cond = blob.contains(w) if cond is None else (cond | blob.contains(w))
        expr = F.when(cond, vtype) if expr is None else expr.when(cond, vtype)
    return expr.otherwise(rules.DEFAULT_VENUE_TYPE)


def type_blob_expr(categories: Column | str = "categories",
                   description: Column | str = "description") -> Column:
    """Lowercased categories, a space, lowercased description (null tokens
    count as empty)."""
    def text(c):
        return F.when(is_null_token(c), F.lit("")).otherwise(F.lower(col(c)))
    return F.concat(text(categories), F.lit(" "), text(description))


def with_venue_type(df: DataFrame, name: str = "venue_type") -> DataFrame:
    """Add the venue type from keywords in categories and description."""
    staged = df.withColumn("_type_blob", type_blob_expr())
    return staged.withColumn(name, venue_type_of(F.col("_type_blob"))).drop("_type_blob")


def classify_venues(raw: DataFrame) -> DataFrame:
    """ord and the venue type from keywords."""
    return with_venue_type(raw.select("ord", "categories", "description")).select("ord", "venue_type")


def capacity_hint_expr(description: Column | str = "_desc",
                       patterns=rules.CAPACITY_PATTERNS) -> Column:
    """Largest number from 20 to 30,000 among all matches of the capacity
    phrases in a cleaned description.  Numbers are not checked for digit
    boundaries."""
    d = col(description)
    found = F.concat(*[F.regexp_extract_all(d, F.lit(p), 1) for p in patterns])
    nums = F.transform(found, lambda x: x.cast("long"))
    ok = F.filter(nums, lambda n: (n >= rules.CAPACITY_HINT_MIN) & (n <= rules.CAPACITY_HINT_MAX))
    # Every phrase holds a number, and one look for a digit costs far less than looking for each phrase.
    return F.when(d.rlike(r"\d"), F.array_max(ok))


def with_capacity_hint(df: DataFrame, name: str = "capacity_hint") -> DataFrame:
    """Add the largest capacity stated in the description."""
    staged = df.withColumn("_desc", clean("description"))
    return staged.withColumn(name, capacity_hint_expr(F.col("_desc"))).drop("_desc")


def capacity_hints(raw: DataFrame) -> DataFrame:
    """ord and the largest capacity stated in the description."""
    return with_capacity_hint(raw.select("ord", "description")).select("ord", "capacity_hint")


def feature_columns() -> list[Column]:
    """Numeric text features of a venue row."""
    desc = clean("description")
    desc_len = F.coalesce(F.length(desc), F.lit(0))
    age = strip(F.coalesce(F.col("age_restriction"), F.lit("")))
    return [
        F.size(split_items(clean("genres"), ",")).alias("n_genres"),
        F.size(split_items(clean("categories"), ",")).alias("n_categories"),
        F.size(split_items(clean("upcoming_events"), ";")).alias("n_events"),
        desc_len.alias("desc_len"),
        F.log1p(desc_len).alias("log_desc_len"),
        clean("website").isNotNull().cast("int").alias("has_website"),
        clean("phone").isNotNull().cast("int").alias("has_phone"),
        F.coalesce(F.lower(F.col("booking_info")).contains("premium"), F.lit(False))
        .cast("int").alias("premium_booking"),
        (~is_null_token("age_restriction") & age.rlike(r"^\d+\+")).cast("int").alias("age_restricted"),
    ]


def venue_features(raw: DataFrame) -> DataFrame:
    """ord and the numeric text features."""
    return raw.select("ord", *feature_columns())


def province_name_of(region: Column) -> Column:
    """Canadian codes (and two aliases) in any case become full names; other
    values pass unchanged; missing gives ''.  ``region`` is cleaned text."""
    m = F.create_map(*[F.lit(x) for kv in rules.PROVINCE_NAMES.items() for x in kv])
    return F.coalesce(F.try_element_at(m, F.upper(region)), region, F.lit(""))


def province_name_expr(region: Column | str) -> Column:
    """Full province name of a raw region column ('' when missing)."""
    return province_name_of(clean(region))


def country_of(region: Column) -> Column:
    """'CA' for Canadian codes or English names (any case), 'US' for any
    other region, NULL when missing.  ``region`` is cleaned text."""
    ca = F.upper(region).isin(rules.CANADA_CODES) | F.lower(region).isin(rules.CANADA_NAMES)
    return F.when(region.isNull(), F.lit(None).cast("string")).when(ca, "CA").otherwise("US")


def country_expr(region: Column | str) -> Column:
    """Country code of a raw region column."""
    return country_of(clean(region))


def with_province(df: DataFrame, name: str = "province") -> DataFrame:
    """Add the venue's province: the search region when given, else the
    page's province, as a full name ('' when both are missing)."""
    staged = (df.withColumn("_src", province_name_expr("source_province_search"))
              .withColumn("_st", province_name_expr("state_province")))
    return staged.withColumn(name, F.when(F.col("_src") != "", F.col("_src")).otherwise(F.col("_st"))) \
        .drop("_src", "_st")


def region_country(raw: DataFrame) -> DataFrame:
    """ord, country code and full province name of each row's region."""
    r = raw.select("ord", clean("state_province").alias("_r"))
    return r.select("ord", country_of(F.col("_r")).alias("country"),
                    province_name_of(F.col("_r")).alias("province_name"))


def with_address_key(df: DataFrame, name: str = "address_key", country: str = "Canada") -> DataFrame:
    """Add the geocoding key: address, then city and province unless already
    in the address, then the country.  Missing parts are left out; no key
    without an address."""
    staged = with_province(df.withColumn("_addr", clean("address")).withColumn("_city", clean("city")),
                           "_prov")
    addr, city, prov = F.col("_addr"), F.col("_city"), F.col("_prov")
    city_part = F.when(city.isNotNull() & ~F.lower(addr).contains(F.lower(city)), city)
    prov_part = F.when((prov != "") & ~addr.contains(prov), prov)
    key = F.when(addr.isNotNull(), F.concat_ws(", ", addr, city_part, prov_part, F.lit(country)))
    return staged.withColumn(name, key).drop("_addr", "_city", "_prov")


def address_keys(raw: DataFrame, country: str = "Canada") -> DataFrame:
    """ord and the geocoding key of rows with an address."""
    return (with_address_key(raw, country=country).select("ord", "address_key")
            .where(F.col("address_key").isNotNull()))


def city_tier_expr(city: Column | str = "city") -> Column:
    """City size class: 1 major metro, 2 mid-size, 3 other."""
    c = F.lower(F.coalesce(clean(city), F.lit("")))
    return (F.when(c.isin(rules.CITY_TIER_1), 1)
            .when(c.isin(rules.CITY_TIER_2), 2).otherwise(3))


def city_tiers(raw: DataFrame) -> DataFrame:
    """ord and the city size class."""
    return raw.select("ord", city_tier_expr().alias("city_tier"))


def unit_flag_expr(address: Column | str = "address") -> Column:
    """True when the address names a unit, suite, floor or level, or '#' and a digit."""
    return F.coalesce(col(address), F.lit("")).rlike(rules.UNIT_PATTERN)


def in_city_scope_expr(region_cities=rules.REGION_CITIES) -> Column:
    """True unless the search region has a city list and the venue's city
    neither contains nor is contained in a listed city."""
    region = clean("source_province_search")
    city = F.lower(strip(F.coalesce(F.col("city"), F.lit(""))))
    cond = F.lit(True)
    for reg, cities in region_cities.items():
        lowered = F.array(*[F.lit(c.lower()) for c in cities])
        ok = F.exists(lowered, lambda t: city.contains(t) | t.contains(city))
        cond = F.when(region == reg, ok).otherwise(cond)
    return cond


def city_scope(raw: DataFrame, region_cities=rules.REGION_CITIES) -> DataFrame:
    """ord of rows inside their search region's city list."""
    return raw.where(in_city_scope_expr(region_cities)).select("ord")


def upgrade_schema(raw: DataFrame) -> DataFrame:
    """Bring rows to the 21-column layout: absent columns are added empty,
    unknown ones dropped, and a missing normalised profile URL is rebuilt."""
    present = set(raw.columns)
    cols = [F.col("ord")] if "ord" in present else []
    for c in RAW_VENUE_COLUMNS:
        v = F.col(c) if c in present else F.lit(None).cast("string")
        if c == "normalized_profile_url":
            prof = F.col("profile_url") if "profile_url" in present else F.lit(None).cast("string")
            v = F.when(is_null_token(v), url_key(prof)).otherwise(v)
        cols.append(v.alias(c))
    return raw.select(*cols)

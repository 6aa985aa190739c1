"""Stored API responses parsed with fixed schemas.

Bodies are JSON text.  ``from_json`` with a fixed schema reads only the
fields used here, and a body that is NULL, malformed or an error object
yields a NULL path, so it simply gives no rows.  All parsing is JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions import rules
from encore.functions.text import strip
from encore.operators.load import first_by

_S, _L, _D = T.StringType(), T.LongType(), T.DoubleType()

ARTIST = T.StructType([
    T.StructField("id", _S),
    T.StructField("name", _S),
    T.StructField("external_urls", T.StructType([T.StructField("spotify", _S)])),
    T.StructField("followers", T.StructType([T.StructField("total", _L)])),
    T.StructField("genres", T.ArrayType(_S)),
])
CHART_BODY = T.StructType([T.StructField("topartists", T.StructType([
    T.StructField("artist", T.ArrayType(T.StructType([
        T.StructField("name", _S), T.StructField("url", _S)])))]))])
SEARCH_BODY = T.StructType([T.StructField("artists", T.StructType([
    T.StructField("items", T.ArrayType(ARTIST))]))])
CATALOG_BODY = T.StructType([T.StructField("artists", T.ArrayType(ARTIST))])
LISTENER_BODY = T.StructType([
    T.StructField("error", _S),
    T.StructField("artist", T.StructType([
        T.StructField("stats", T.StructType([
            T.StructField("listeners", _S), T.StructField("playcount", _S)])),
        T.StructField("tags", T.StructType([
            T.StructField("tag", T.ArrayType(T.StructType([T.StructField("name", _S)])))])),
    ])),
])
MAP_BODY = T.StructType([T.StructField("elements", T.ArrayType(T.StructType([
    T.StructField("type", _S), T.StructField("id", _L),
    T.StructField("lat", _D), T.StructField("lon", _D),
    T.StructField("center", T.StructType([T.StructField("lat", _D), T.StructField("lon", _D)])),
    T.StructField("tags", T.MapType(_S, _S)),
])))])

_JSON_OPTS = {"mode": "PERMISSIVE"}


def parse(body: Column | str, schema: T.StructType) -> Column:
    """Parse a JSON text column with a fixed schema; bad text gives NULL."""
    c = F.col(body) if isinstance(body, str) else body
    return F.from_json(c, schema, _JSON_OPTS)


def genres_text(genres: Column, keep: int = rules.GENRES_KEPT) -> Column:
    """First ``keep`` genres joined with ', ' (NULL when absent)."""
    return F.when(genres.isNotNull(), F.array_join(F.slice(genres, 1, keep), ", "))


def chart_entries(charts: DataFrame, max_page: int = rules.MAX_CHART_PAGES) -> DataFrame:
    """One row per chart entry with its 1-based rank in the page."""
    parsed = charts.where(F.col("page").between(1, max_page)).select(
        "ord", "area", "page", parse("body", CHART_BODY)["topartists"]["artist"].alias("a"))
    rows = parsed.select("ord", "area", "page", F.posexplode("a").alias("pos", "e"))
    return (rows.select("ord", (F.col("pos") + 1).cast("int").alias("rank"), "area", "page",
                        strip(F.col("e.name")).alias("name"), strip(F.col("e.url")).alias("url"))
            .where(F.col("name").isNotNull() & (F.col("name") != "")))


def _artist_cols(a: str) -> list[Column]:
    return [F.col(f"{a}.id").alias("artist_id"), F.col(f"{a}.name").alias("name"),
            F.col(f"{a}.external_urls.spotify").alias("url"),
            F.col(f"{a}.followers.total").alias("followers"),
            genres_text(F.col(f"{a}.genres")).alias("genres")]


def search_hits(searches: DataFrame) -> DataFrame:
    """One row per search hit, ranked from 1 within its response."""
    parsed = searches.select("ord", strip("query").alias("query"),
                             parse("body", SEARCH_BODY)["artists"]["items"].alias("items"))
    rows = parsed.select("ord", "query", F.posexplode("items").alias("pos", "a"))
    return rows.select("ord", (F.col("pos") + 1).cast("int").alias("rank"), "query", *_artist_cols("a"))


def first_search_response(searches: DataFrame) -> DataFrame:
    """Per trimmed query, the top hit of its first parseable response.

    A response counts when its body has an ``artists.items`` array (empty
    arrays count, and give no hit)."""
    parsed = searches.select("ord", strip("query").alias("query"),
                             parse("body", SEARCH_BODY)["artists"]["items"].alias("items"))
    ok = parsed.where(F.col("items").isNotNull())
    top = ok.select("ord", "query", F.get(F.col("items"), 0).alias("a"))
    firsts = first_by(top, ["query"], ["ord"], ["ord", "a"])
    return firsts.select("query", F.col("ord").alias("response_ord"),
                         F.col("a").isNotNull().alias("has_hit"), *_artist_cols("a"))


def catalog_members(catalog: DataFrame) -> DataFrame:
    """Every non-null artist record of every parseable batch lookup, with its position."""
    parsed = catalog.select("ord", parse("body", CATALOG_BODY)["artists"].alias("arr"))
    rows = parsed.select("ord", F.posexplode("arr").alias("pos", "a")).where(F.col("a").isNotNull())
    return rows.select("ord", "pos", *_artist_cols("a")).where(F.col("artist_id").isNotNull())


def catalog_lookups(catalog: DataFrame) -> DataFrame:
    """One record per artist id: its first occurrence by (ord, position)."""
    members = catalog_members(catalog)
    return first_by(members, ["artist_id"], ["ord", "pos"],
                    ["artist_id", "name", "url", "followers", "genres"])


def listener_records(listeners: DataFrame) -> DataFrame:
    """Every listener response with its parsed counts and a match flag."""
    b = parse("body", LISTENER_BODY)
    parsed = listeners.select("ord", strip("query").alias("query"), b.alias("b"))
    lis = F.col("b.artist.stats.listeners")
    play = F.col("b.artist.stats.playcount")
    whole = r"^\d+$"
    ok = (F.col("b").isNotNull() & F.col("b.error").isNull() & F.col("b.artist").isNotNull()
          & (lis.isNull() | lis.rlike(whole)) & (play.isNull() | play.rlike(whole)))
    names = F.transform(F.coalesce(F.col("b.artist.tags.tag"), F.array()), lambda t: t["name"])
    return parsed.select(
        "ord", "query", ok.alias("matched"),
        F.coalesce(lis.try_cast("long"), F.lit(0)).alias("listeners"),
        F.coalesce(play.try_cast("long"), F.lit(0)).alias("playcount"),
        F.array_join(names, ", ").alias("tags"), names.alias("tag_names"))


def listener_stats(listeners: DataFrame) -> DataFrame:
    """One row per trimmed query: its first matching response, or
    ``matched = false`` with NULL fields."""
    recs = listener_records(listeners)
    firsts = recs.groupBy("query").agg(
        F.min(F.when(F.col("matched"), F.struct("ord", "listeners", "playcount", "tags"))).alias("m"))
    return firsts.select(
        "query", F.col("m").isNotNull().alias("matched"),
        F.col("m.listeners").alias("listeners"), F.col("m.playcount").alias("playcount"),
        F.col("m.tags").alias("tags"))


def _tag(name: str) -> Column:
    return F.try_element_at(F.col("tags"), F.lit(name))


def _nonempty(c: Column) -> Column:
    return F.when(c != "", c)


def map_elements(responses: DataFrame) -> DataFrame:
    """Every element of every parseable map response, venue or not."""
    parsed = responses.select("ord", "area", parse("body", MAP_BODY)["elements"].alias("els"))
    rows = parsed.select("ord", "area", F.posexplode("els").alias("position", "e"))
    is_node = F.col("e.type") == "node"
    return rows.select(
        "ord", F.col("position").cast("int").alias("position"), "area",
        F.col("e.type").alias("element_type"), F.col("e.id").alias("element_id"),
        F.col("e.tags").alias("tags"),
        F.when(is_node, F.col("e.lat")).otherwise(F.col("e.center.lat")).alias("lat"),
        F.when(is_node, F.col("e.lon")).otherwise(F.col("e.center.lon")).alias("lon"))


def music_venue_filter() -> Column:
    """Named elements whose amenity is a music-venue kind or whose leisure is a concert hall."""
    name = _tag("name")
    return (name.isNotNull() & (name != "")
            & (_tag("amenity").isin(rules.MUSIC_AMENITIES) | (_tag("leisure") == rules.MUSIC_LEISURE)))


def poi_elements(responses: DataFrame) -> DataFrame:
    """Map elements that are music venues, one row per element occurrence."""
    els = map_elements(responses).where(music_venue_filter())
    sorted_tags = F.to_json(F.map_from_entries(F.array_sort(F.map_entries("tags"))))
    return els.select("ord", "position", "area", "element_type", "element_id",
                      _tag("name").alias("name"), _tag("amenity").alias("amenity"),
                      _tag("leisure").alias("leisure"), "lat", "lon",
                      sorted_tags.alias("tags_json"))


def failed_map_responses(responses: DataFrame) -> DataFrame:
    """Map responses whose body does not parse with an elements array."""
    return responses.where(parse("body", MAP_BODY)["elements"].isNull()).select("ord", "area")


def map_venue_fields(elements: DataFrame, areas: DataFrame) -> DataFrame:
    """Venue columns from the tags of music-venue map elements."""
    amenity, leisure = _tag("amenity"), _tag("leisure")
    vtype_map = F.create_map(*[F.lit(x) for kv in rules.AMENITY_VENUE_TYPE.items() for x in kv])
    vtype = F.when(leisure == rules.MUSIC_LEISURE, "theatre").otherwise(F.try_element_at(vtype_map, amenity))
    house, street = _nonempty(_tag("addr:housenumber")), _nonempty(_tag("addr:street"))
    website = strip(F.coalesce(_nonempty(_tag("website")), _nonempty(_tag("contact:website"))))
    website = F.when(website.startswith("http://") | website.startswith("https://"), website) \
        .otherwise(F.concat(F.lit("http://"), website))
    a = areas.select(F.col("area"), F.col("area_name"), F.col("city").alias("area_city"),
                     F.col("region"), F.col("country"))
    return elements.join(a, "area", "left").select(
        "ord", "position",
        F.concat(F.lit("osm:"), F.col("element_type"), F.lit("/"), F.col("element_id")).alias("source_key"),
        "area", _tag("name").alias("name"), vtype.alias("venue_type"),
        F.coalesce(_nonempty(amenity), leisure).alias("categories"), "lat", "lon",
        F.when(house.isNotNull() & street.isNotNull(), F.concat_ws(" ", house, street)).alias("address"),
        F.coalesce(_nonempty(_tag("addr:city")), _nonempty(_tag("is_in:city")), F.col("area_city")).alias("city"),
        "region", "country", _tag("addr:postcode").alias("zip_code"),
        F.coalesce(_nonempty(_tag("phone")), _nonempty(_tag("contact:phone"))).alias("phone"),
        F.coalesce(_nonempty(_tag("email")), _nonempty(_tag("contact:email"))).alias("email"),
        website.alias("website"),
        _tag("contact:facebook").alias("facebook"), _tag("contact:instagram").alias("instagram"),
        _tag("cuisine").alias("cuisine"), _tag("opening_hours").alias("hours"),
        F.lit("osm").alias("source"), F.concat(F.lit("overpass:"), F.col("area_name")).alias("source_query"),
        F.to_json("tags").alias("raw_tags"))

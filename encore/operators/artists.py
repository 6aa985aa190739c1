"""Artists: chart discovery, resolution to catalog ids, follower backfill,
tiers, and validation of artist mentions at venues."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions import rules
from encore.functions.similarity import name_ratio
from encore.functions.text import clean, is_null_token, strip
from encore.operators.load import first_by
from encore.sources import responses as R


def event_mentions(raw_venues: DataFrame) -> DataFrame:
    """One row per act named in a venue's upcoming events, in list order.
    Repeats stay; venues without events give no rows."""
    ev = F.when(~is_null_token("upcoming_events"), F.col("upcoming_events"))
    pieces = F.filter(F.transform(F.split(ev, ";"), lambda x: strip(x)), lambda x: x != "")
    rows = raw_venues.select("ord", clean("name").alias("venue_name"), clean("city").alias("venue_city"),
                             "genres", F.posexplode(pieces).alias("position", "artist"))
    return rows.select("ord", F.col("position").cast("int").alias("position"),
                       "venue_name", "venue_city", "artist", "genres")


def distinct_mention_names(mentions: DataFrame) -> DataFrame:
    """Each distinct act name once, with its mention and venue counts.

    Distinct venues are counted through a two-level aggregation
    (name, venue) then name, so a name mentioned everywhere is pre-reduced
    on the map side instead of landing whole in one task."""
    per_venue = mentions.groupBy("artist", "ord").agg(F.count(F.lit(1)).alias("m"))
    return per_venue.groupBy("artist").agg(F.sum("m").cast("long").alias("mentions"),
                                           F.count(F.lit(1)).cast("long").alias("venues"))


def resolve_names(names: DataFrame, searches: DataFrame, name_col: str = "artist",
                  threshold: float = rules.NAME_MATCH_THRESHOLD) -> DataFrame:
    """Attach each name's top search hit and accept it when similar enough.

    ``names`` must hold distinct names.  The similarity UDF sees each
    distinct (name, hit name) pair once."""
    top = R.first_search_response(searches).withColumnRenamed("query", name_col)
    joined = names.join(top, name_col, "left")
    pairs = (joined.where(F.coalesce("has_hit", F.lit(False)))
             .select(F.col(name_col).alias("_q"), F.col("name").alias("_h")).distinct())
    scored = pairs.withColumn("ratio", name_ratio(F.col("_q"), F.coalesce("_h", F.lit(""))))
    cond = (joined[name_col] == scored["_q"]) & joined["name"].eqNullSafe(scored["_h"])
    out = joined.join(scored, cond, "left").drop("_q", "_h")
    accepted = F.coalesce(F.col("ratio") >= threshold, F.lit(False))
    return out.select(
        F.col(name_col), F.bround("ratio", 2).alias("similarity"), F.col("ratio"), accepted.alias("accepted"),
        F.when(accepted, F.col("artist_id")).alias("artist_id"),
        F.when(accepted, F.col("name")).alias("hit_name"),
        F.when(accepted, F.col("url")).alias("url"),
        F.when(accepted, F.col("followers")).alias("followers"),
        F.when(accepted, F.col("genres")).alias("genres"))


def backfill_followers(resolved: DataFrame, catalog: DataFrame, id_col: str = "artist_id",
                       followers_col: str = "followers", genres_col: str = "genres") -> DataFrame:
    """Fill missing follower counts, and empty genres, from the first catalog
    record of each id.  Present values are never overwritten.  ``updated``
    tells whether a catalog record exists for the id."""
    look = R.catalog_lookups(catalog).select(
        F.col("artist_id").alias("_id"), F.col("followers").alias("_f"), F.col("genres").alias("_g"))
    j = resolved.join(look, resolved[id_col] == look["_id"], "left")
    f = F.col(followers_col)
    g = F.col(genres_col)
    return (j.withColumn(followers_col, F.when(f.isNull(), F.col("_f")).otherwise(f))
            .withColumn(genres_col, F.when(g.isNull() | (g == ""), F.coalesce(F.col("_g"), g)).otherwise(g))
            .withColumn("updated", F.col("_id").isNotNull())
            .drop("_id", "_f", "_g"))


def chart_first_entries(charts: DataFrame, areas: DataFrame) -> DataFrame:
    """Each distinct chart name (case-sensitive) with its first entry by
    area priority, page, ord and rank."""
    entries = R.chart_entries(charts)
    a = areas.select("area", F.col("ord").alias("area_ord"), F.col("city").alias("area_city"),
                     F.col("country").alias("area_country"))
    e = entries.join(a, "area", "left").withColumn(
        "area_rank", F.coalesce("area_ord", F.lit(2**62)))
    return first_by(e, ["name"], ["area_rank", "page", "ord", "rank"],
                    ["name", "area", "area_city", "area_country", "url", "ord", "page", "rank"])


def discover_chart_artists(charts: DataFrame, areas: DataFrame,
                           stored: DataFrame | None = None) -> DataFrame:
    """New artists from the charts: first area wins, names already stored
    (whatever their id) are skipped."""
    firsts = chart_first_entries(charts, areas)
    if stored is not None:
        firsts = firsts.join(stored.select("name"), "name", "left_anti")
    return firsts.select(
        "name", "area", F.col("area_city").alias("city"),
        F.coalesce("area_country", F.lit("CA")).alias("country"),
        F.when(F.col("area_city").isNotNull(), "low").otherwise("medium").alias("geo_confidence"),
        F.col("url").alias("lastfm_url"), F.lit("lastfm_geo").alias("source"))


def tier_expr(metric: Column, tiers=rules.ARTIST_TIERS) -> Column:
    """Half-open follower buckets; other values out of range; NULL stays NULL."""
    expr = F.when(metric.isNull(), F.lit(None).cast("string"))
    for name, lo, hi in tiers:
        expr = expr.when((metric >= lo) & (metric < hi), name)
    return expr.otherwise(rules.OUT_OF_RANGE_TIER)


AUDIENCE_COLUMNS = [("spotify_followers", "spotify_followers"),
                    ("instagram_followers", "instagram_followers"),
                    ("tiktok_followers", "tiktok_followers"),
                    ("lastfm_listeners", "lastfm_listeners_proxy")]


def assign_tiers(artists: DataFrame) -> DataFrame:
    """Audience metric (first present of the follower columns, zero counts)
    with its source column and tier."""
    present = [(c, s) for c, s in AUDIENCE_COLUMNS if c in artists.columns]
    metric = F.coalesce(*[F.col(c).cast("long") for c, _ in present])
    source = F.lit(None).cast("string")
    for c, s in reversed(present):
        source = F.when(F.col(c).isNotNull(), s).otherwise(source)
    return (artists.withColumn("metric", metric).withColumn("tier_source", source)
            .withColumn("tier", tier_expr(F.col("metric"))))


def tier_counts(tiered: DataFrame, none_label: str = "(none)") -> DataFrame:
    """Artists per tier; a missing tier shows as ``none_label`` ('(none)' in
    the stats report, 'untiered' in the tier step's result)."""
    return (tiered.groupBy(F.coalesce("tier", F.lit(none_label)).alias("tier"))
            .agg(F.count(F.lit(1)).alias("n")))


def build_artists(charts: DataFrame, searches: DataFrame, catalog: DataFrame,
                  areas: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """The artist store build: chart discovery, id resolution by name,
    follower backfill and tiers."""
    found = discover_chart_artists(charts, areas, stored)
    resolved = resolve_names(found.select(F.col("name").alias("artist")), searches)
    r = resolved.select(F.col("artist").alias("name"), F.col("artist_id").alias("spotify_id"),
                        F.col("hit_name").alias("spotify_name"), F.col("url").alias("spotify_url"),
                        F.col("followers").alias("spotify_followers"), "genres")
    filled = backfill_followers(r, catalog, "spotify_id", "spotify_followers", "genres")
    filled = filled.withColumn("updated", F.col("updated") & F.col("spotify_id").isNotNull())
    out = found.join(filled, "name", "left")
    out = out.withColumn("country", F.lit("CA"))
    return assign_tiers(out)


def venue_genres_expr(genres: Column | str = "genres") -> Column:
    """Distinct lowercased venue genres; none for blank, 'n/a' or 'all genres'."""
    g = F.col(genres) if isinstance(genres, str) else genres
    whole = F.lower(strip(F.coalesce(g, F.lit(""))))
    items = F.filter(F.transform(F.split(g, ","), lambda x: F.lower(strip(x))), lambda x: x != "")
    return F.when(whole.isin(rules.NO_GENRE_VALUES), F.array().cast("array<string>")) \
        .otherwise(F.array_distinct(items))


def validate_mentions(mentions: DataFrame, searches: DataFrame, listeners: DataFrame) -> DataFrame:
    """Each mention with its catalog match, listener record and a grade of
    how the act's listener tags agree with the venue's genres.

    Names are resolved once each (distinct, then joined back)."""
    names = mentions.select("artist").distinct()
    resolved = resolve_names(names, searches).select(
        "artist", "similarity", "accepted", "hit_name", F.col("artist_id").alias("spotify_id"),
        F.col("url").alias("spotify_url"), F.col("followers").alias("spotify_followers"),
        F.col("genres").alias("spotify_genres"))
    stats = R.listener_stats(listeners).where("matched").select(
        F.col("query").alias("artist"), F.col("listeners").alias("lastfm_listeners"),
        F.col("playcount").alias("lastfm_playcount"), F.col("tags").alias("lastfm_tags"))
    per_name = resolved.join(stats, "artist", "left")
    j = mentions.join(per_name, "artist", "left")
    vg = venue_genres_expr("genres")
    tags = F.lower(F.coalesce(F.col("lastfm_tags"), F.lit("")))
    matched = F.array_sort(F.filter(vg, lambda x: tags.contains(x)))
    has_record = F.col("lastfm_listeners").isNotNull()
    validation = (F.when(F.size(vg) == 0, "venue genres unspecified")
                  .when(has_record & (F.size(matched) > 0), "confirmed")
                  .when(has_record, "genre mismatch").otherwise("unverified"))
    return j.select(
        "ord", "position", "venue_name", "artist",
        F.col("hit_name").alias("spotify_name"), F.col("similarity").alias("name_similarity"),
        "lastfm_listeners", "lastfm_playcount",
        F.when(has_record, F.array_join(matched, ", ")).otherwise(F.lit("")).alias("matched_genres"),
        F.when(has_record, F.size(matched)).otherwise(F.lit(0)).cast("int").alias("genre_overlap_count"),
        validation.alias("validation"), "accepted", "spotify_id", "spotify_url", "spotify_followers",
        "spotify_genres", F.col("lastfm_tags"))


def validation_report(validated: DataFrame) -> DataFrame:
    """One row of mention totals: all, confirmed, mismatched, unverified, unspecified and without a catalog match."""
    v = F.col("validation")
    return validated.agg(
        F.count(F.lit(1)).alias("mentions"),
        F.count_if(v == "confirmed").alias("confirmed"),
        F.count_if(v == "genre mismatch").alias("genre_mismatch"),
        F.count_if(v == "unverified").alias("unverified"),
        F.count_if(v == "venue genres unspecified").alias("unspecified"),
        F.count_if(~F.coalesce("accepted", F.lit(False))).alias("no_catalog_match"))


def link_mentions_to_venues(mentions: DataFrame, venues: DataFrame) -> DataFrame:
    """Left join of mentions to venue ids on the exact venue name; a name
    shared by several venues yields one row per venue."""
    v = venues.select(F.col("name").alias("venue_name"), F.col("id").alias("venue_id"))
    return mentions.join(v, "venue_name", "left").select("ord", "position", "artist", "venue_id")


PAIR_ARTIST_COLUMNS = ["name", "spotify_id", "spotify_name", "spotify_url", "spotify_followers", "genres",
                       "lastfm_listeners", "lastfm_playcount", "lastfm_tags", "source_venue_name",
                       "country", "geo_confidence", "source", "ord", "position"]


def artists_from_pairs(validated: DataFrame, country: str = "CA", source: str = "venue_pairs") -> DataFrame:
    """Artist store rows from venue-artist pairs: the scraped name, else the
    catalog name (rows with neither are dropped); catalog id, counts and
    tags as matched.  ``ord`` and ``position`` give the pair order."""
    name = F.coalesce(F.col("artist"), F.col("spotify_name"))
    return validated.where(name.isNotNull()).select(
        name.alias("name"), F.when(F.col("accepted"), F.col("spotify_id")).alias("spotify_id"),
        "spotify_name", "spotify_url", "spotify_followers", F.col("spotify_genres").alias("genres"),
        "lastfm_listeners", "lastfm_playcount", "lastfm_tags",
        F.col("venue_name").alias("source_venue_name"), F.lit(country).alias("country"),
        F.lit("low").alias("geo_confidence"), F.lit(source).alias("source"),
        "ord", "position")


def new_artists(rows: DataFrame, store: DataFrame | None = None) -> DataFrame:
    """First row of each (name, id) pair not yet stored; names compare
    case-sensitively and missing ids are equal to each other."""
    keyed = rows.withColumn("_id_key", F.coalesce(F.col("spotify_id"), F.lit("\u0000none")))
    order = ["ord", "position"] if "position" in keyed.columns else ["ord"]
    firsts = first_by(keyed, ["name", "_id_key"], order, [c for c in keyed.columns])
    if store is not None:
        s = store.select("name", F.coalesce(F.col("spotify_id"), F.lit("\u0000none")).alias("_id_key"))
        firsts = firsts.join(s, ["name", "_id_key"], "left_anti")
    return firsts.drop("_id_key")


def refresh_artist_store(store: DataFrame, searches: DataFrame, catalog: DataFrame,
                         only_missing: bool = True) -> DataFrame:
    """Resolve and backfill a stored artist table.  Rows without an id are
    resolved by name (search overwrites name, URL, followers and genres of
    accepted rows); rows with an id and no follower count are backfilled
    from the catalog.  With ``only_missing`` (the default) rows that already
    have a follower count are left alone."""
    todo = store.where(F.col("spotify_followers").isNull()) if only_missing else store
    rest = store.where(F.col("spotify_followers").isNotNull()) if only_missing else None
    names = todo.where(F.col("spotify_id").isNull()).select(F.col("name").alias("artist")).distinct()
    hits = resolve_names(names, searches).where("accepted").select(
        F.col("artist").alias("name"), F.col("artist_id").alias("_id"), F.col("hit_name").alias("_hn"),
        F.col("url").alias("_url"), F.col("followers").alias("_f"), F.col("genres").alias("_g"))
    j = todo.join(hits, "name", "left")
    hit = F.col("spotify_id").isNull() & F.col("_id").isNotNull()
    j = (j.withColumn("spotify_id", F.when(hit, F.col("_id")).otherwise(F.col("spotify_id")))
         .withColumn("spotify_name", F.when(hit, F.col("_hn")).otherwise(F.col("spotify_name")))
         .withColumn("spotify_url", F.when(hit, F.col("_url")).otherwise(F.col("spotify_url")))
         .withColumn("spotify_followers", F.when(hit, F.col("_f")).otherwise(F.col("spotify_followers")))
         .withColumn("genres", F.when(hit, F.col("_g")).otherwise(F.col("genres")))
         .drop("_id", "_hn", "_url", "_f", "_g"))
    filled = backfill_followers(j, catalog, "spotify_id", "spotify_followers", "genres").drop("updated")
    return filled if rest is None else rest.unionByName(filled)


def chart_report(charts: DataFrame, added: DataFrame) -> DataFrame:
    """Per area and in total (area NULL): chart entries fetched, new
    artists added there, and entries skipped (fetched minus added)."""
    fetched = R.chart_entries(charts).groupBy("area").agg(F.count(F.lit(1)).alias("fetched"))
    new = added.groupBy("area").agg(F.count(F.lit(1)).alias("added"))
    per = fetched.join(new, "area", "left").select("area", "fetched", F.coalesce("added", F.lit(0)).alias("added"))
    out = per.rollup("area").agg(F.sum("fetched").cast("long").alias("fetched"),
                                 F.sum("added").cast("long").alias("added"))
    return out.select("area", "fetched", "added", (F.col("fetched") - F.col("added")).alias("skipped"))


def genre_profiles(raw_venues: DataFrame, listeners: DataFrame) -> DataFrame:
    """Listener tags of the acts that each venue announces, by number of acts.

    Each act also counts under no tag, which gives the venue's number of acts
    without another pass."""
    acts = event_mentions(raw_venues).select("venue_name", "venue_city", "artist").distinct()
    matched = R.listener_records(listeners).where("matched")
    first = first_by(matched, ["query"], ["ord"], ["tag_names"])
    tags = F.array_distinct(F.filter(F.transform("tag_names", lambda t: F.lower(strip(t))), lambda t: t != ""))
    known = first.select(F.col("query").alias("artist"), F.array_append(tags, F.lit(None).cast("string")).alias("tags"))
    counts = (acts.join(known, "artist").select("venue_name", "venue_city", F.explode("tags").alias("tag"))
              .groupBy("venue_name", "venue_city", "tag").agg(F.count("*").alias("artists")))
    venue = Window.partitionBy("venue_name", "venue_city")
    shares = counts.withColumn("share", F.col("artists") / F.max(F.when(F.col("tag").isNull(), F.col("artists"))).over(venue))
    return (shares.where("tag IS NOT NULL")
            .withColumn("rank", F.row_number().over(venue.orderBy(F.desc("artists"), "tag"))))

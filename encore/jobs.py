"""Jobs over a folder of input tables.

Each function takes a SparkSession and the folder that holds the input
Parquet tables, and returns the job's result as a lazy DataFrame.  They are
the entry points a scheduler or notebook calls; the logic lives in
``encore.operators``, ``encore.sources``, ``encore.plans`` and
``encore.streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.functions import rules
from encore.operators import artists as A
from encore.operators import capacity as K
from encore.operators import model as MD
from encore.operators import clean as C
from encore.operators import imports as I
from encore.operators import load as L
from encore.operators import maps as M
from encore.operators import signals as S
from encore.operators import spatial as G
from encore.plans.kept import keep
from encore.sources import pages as P
from encore.sources import responses as R
from encore.sources.tables import RAW_VENUE_COLUMNS, Tables


def _t(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


# Cleaning and typing of scraped venue rows.

# Metrics of the latest ingest per folder (rows read, capture times that
# failed to parse), filled when the caller runs an action on the result.
INGEST_METRICS: dict = {}


def raw_venue_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed raw venue rows, null tokens as NULL.  The count of rows and of
    unparseable capture times is observed while the rows stream by, and can
    be read from ``INGEST_METRICS[folder].get`` after an action."""
    from pyspark.sql import Observation
    from pyspark.sql import functions as F
    raw = _t(spark, folder).raw_venues
    obs = Observation("raw_venue_ingest")
    INGEST_METRICS[folder] = obs
    watched = raw.observe(obs, F.count(F.lit(1)).alias("rows"),
                          C.capture_time_failures(raw).alias("bad_capture_times"))
    return C.ingest_raw_venues(watched)


def url_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplication key of each profile URL."""
    return C.url_keys(_t(spark, folder).raw_venues)


def website_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Websites with an explicit web scheme."""
    return C.repair_websites(_t(spark, folder).raw_venues)


def known_capacity(spark: SparkSession, folder: str) -> DataFrame:
    """Stated capacity as a positive whole number."""
    return C.known_capacity(_t(spark, folder).raw_venues)


def venue_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Venue type from keywords in categories and description."""
    return C.classify_venues(_t(spark, folder).raw_venues)


def capacity_hints(spark: SparkSession, folder: str) -> DataFrame:
    """Largest capacity number stated in each description."""
    return C.capacity_hints(_t(spark, folder).raw_venues)


def venue_features(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric features from the text fields."""
    return C.venue_features(_t(spark, folder).raw_venues)


def address_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Geocoding lookup key of each venue address."""
    return C.address_keys(_t(spark, folder).raw_venues)


def region_country(spark: SparkSession, folder: str) -> DataFrame:
    """Country code and full province name from the free-text region."""
    return C.region_country(_t(spark, folder).raw_venues)


def city_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """City size class: 1 major metro, 2 mid-size, 3 other."""
    return C.city_tiers(_t(spark, folder).raw_venues)


def city_scope(spark: SparkSession, folder: str) -> DataFrame:
    """Venue rows inside the city list of their search region."""
    return C.city_scope(_t(spark, folder).raw_venues)


def schema_upgrade(spark: SparkSession, folder: str) -> DataFrame:
    """Rows in the 21-column layout with the normalised profile URL filled."""
    return C.upgrade_schema(_t(spark, folder).raw_venues).select(
        "ord", "profile_url", "normalized_profile_url")


# Loads into the stores.

def assign_ids(spark: SparkSession, folder: str, start: int = 0) -> DataFrame:
    """Dense ids in input order after the largest stored id."""
    raw = _t(spark, folder).raw_venues.select("ord")
    return L.assign_dense_ids(raw, "ord", start).select("ord", "id")


def venue_dedup_load(spark: SparkSession, folder: str, store_path: str | None = None,
                     root: str | None = None) -> DataFrame:
    """Venues appended to the store at ``store_path`` (a new one by default):
    the first row of each key that it lacks.  ``root`` takes the added rows
    and the run's log."""
    from encore.operators.store import RunLog
    from encore.session import scratch_path
    raw = _t(spark, folder).raw_venues
    store = spark.read.parquet(store_path) if store_path else None
    root = root or scratch_path(spark, "venue-load")
    log = RunLog("venues")

    def load():
        L.new_venues(raw, store).write.mode("errorifexists").parquet(f"{root}/added")
        added = spark.read.parquet(f"{root}/added")
        added.write.mode("append").parquet(store_path or f"{root}/venues")
        return added.count()

    log.step("raw_venues", load, rows_in=raw)
    log.to_df(spark).write.mode("errorifexists").parquet(f"{root}/runs")
    return spark.read.parquet(f"{root}/added")


def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Store constraints checked on the raw inputs."""
    from pyspark.sql import functions as F
    from encore.operators.artists import resolve_names
    from encore.sources.responses import chart_entries
    t = _t(spark, folder)
    entries = chart_entries(t.chart_responses).select("name")
    names = entries.select(F.col("name").alias("artist")).distinct()
    ids = resolve_names(names, t.search_responses).select(
        F.col("artist").alias("name"), "artist_id")
    return L.key_violations(t.raw_venues, entries.join(ids, "name", "left"))


# Stored API responses.

def chart_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Ranked name rows of the stored chart pages."""
    return R.chart_entries(_t(spark, folder).chart_responses)


def search_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Ranked catalog hits of the stored name searches."""
    return R.search_hits(_t(spark, folder).search_responses)


def catalog_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """One catalog record per artist id from the batch lookups."""
    return R.catalog_lookups(_t(spark, folder).catalog_responses)


def listener_stats(spark: SparkSession, folder: str) -> DataFrame:
    """One listener record per queried name."""
    return R.listener_stats(_t(spark, folder).listener_responses)


def poi_elements(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Music-venue elements of the stored map responses; the report counts
    each area's responses that could not be read."""
    responses = _t(spark, folder).poi_responses
    return keep(spark, "map-elements", R.poi_elements(responses),
                lambda _: R.failed_map_responses(responses).groupBy("area").count(), root).rows


def map_venue_import(spark: SparkSession, folder: str) -> DataFrame:
    """Whole map import into an empty store: each key once, with its
    provenance record and the per-area report written beside it."""
    from encore.plans import map_import
    return map_import.run(spark, _t(spark, folder)).venues.select(*M.MAP_VENUE_COLUMNS)


def ingest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-area and total counts of the map import."""
    t = _t(spark, folder)
    imported = M.import_map_venues(t.poi_responses, t.areas)
    return M.ingest_report(t.poi_responses, imported)


def venue_union(spark: SparkSession, folder: str) -> DataFrame:
    """Scraped and map venues stacked in the legacy directory layout."""
    t = _t(spark, folder)
    return M.venue_union(C.ingest_raw_venues(t.raw_venues),
                         M.import_map_venues(t.poi_responses, t.areas))


# Artists and mentions.

def event_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per act named in a venue's upcoming events."""
    return A.event_mentions(_t(spark, folder).raw_venues).drop("genres")


def distinct_mention_names(spark: SparkSession, folder: str) -> DataFrame:
    """Each mentioned act once, with mention and venue counts."""
    return A.distinct_mention_names(A.event_mentions(_t(spark, folder).raw_venues))


def fuzzy_resolve(spark: SparkSession, folder: str) -> DataFrame:
    """Mentioned names resolved to catalog ids by name similarity."""
    t = _t(spark, folder)
    names = A.event_mentions(t.raw_venues).select("artist").distinct()
    return A.resolve_names(names, t.search_responses).select(
        "artist", "similarity", "accepted", "artist_id", "hit_name", "url", "followers", "genres")


def follower_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Resolved mention names with follower counts filled from the catalog."""
    from pyspark.sql import functions as F
    t = _t(spark, folder)
    names = A.event_mentions(t.raw_venues).select("artist").distinct()
    accepted = A.resolve_names(names, t.search_responses).where(F.col("accepted"))
    filled = A.backfill_followers(accepted, t.catalog_responses)
    return filled.select("artist", "artist_id", "followers", "genres", "updated")


def chart_artist_discovery(spark: SparkSession, folder: str, stored: DataFrame | None = None,
                           root: str | None = None) -> DataFrame:
    """Artists found in the regional charts whose name is not ``stored``; the
    report has entries fetched, artists added and entries skipped per area."""
    t = _t(spark, folder)
    return keep(spark, "chart-artists", A.discover_chart_artists(t.chart_responses, t.areas, stored),
                lambda new: A.chart_report(t.chart_responses, new), root).rows


def chart_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per chart area and in total: entries fetched, artists added (first
    area wins) and entries skipped."""
    t = _t(spark, folder)
    return A.chart_report(t.chart_responses, A.discover_chart_artists(t.chart_responses, t.areas))


def artist_database_build(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The artist store: discovered, resolved, backfilled and tiered; the
    report counts artists per tier."""
    t = _t(spark, folder)
    built = A.build_artists(t.chart_responses, t.search_responses, t.catalog_responses, t.areas)
    return keep(spark, "artists", built, A.tier_counts, root).rows.select(
        "name", "area", "country", "geo_confidence", "spotify_id", "spotify_name", "spotify_url",
        "spotify_followers", "genres", "tier", "tier_source")


def artist_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Audience metric and follower tier of each stored artist."""
    t = _t(spark, folder)
    built = A.build_artists(t.chart_responses, t.search_responses, t.catalog_responses, t.areas)
    return built.select("name", "metric", "tier_source", "tier")


def tier_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Artists per follower tier."""
    t = _t(spark, folder)
    built = A.build_artists(t.chart_responses, t.search_responses, t.catalog_responses, t.areas)
    return A.tier_counts(built)


def genre_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Genre agreement grade of each mention."""
    t = _t(spark, folder)
    v = A.validate_mentions(A.event_mentions(t.raw_venues), t.search_responses, t.listener_responses)
    return v.select("ord", "position", "matched_genres", "genre_overlap_count", "validation")


def venue_artist_validation(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Venue-artist pairs with catalog match, listener data and genre grade;
    the report counts mentions by grade."""
    v = keep(spark, "venue-artists", _mention_pairs(spark, folder), A.validation_report, root).rows
    return v.select("ord", "position", "venue_name", "artist", "spotify_name", "name_similarity",
                    "lastfm_listeners", "matched_genres", "genre_overlap_count", "validation")


def validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Totals of the mention validation."""
    t = _t(spark, folder)
    v = A.validate_mentions(A.event_mentions(t.raw_venues), t.search_responses, t.listener_responses)
    return A.validation_report(v)


def mention_venue_link(spark: SparkSession, folder: str) -> DataFrame:
    """Mentions with the ids of venues of the same exact name."""
    t = _t(spark, folder)
    return A.link_mentions_to_venues(A.event_mentions(t.raw_venues), L.new_venues(t.raw_venues))


# Ticketing flags and contact details.

def domain_blocklist(spark: SparkSession, folder: str) -> DataFrame:
    """Website host and ticket-seller domain evidence."""
    return S.domain_blocklist(_t(spark, folder).raw_venues)


def homepage_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Ticketing signal of each stored site homepage."""
    return S.homepage_signals(_t(spark, folder).web_pages)


def ticketing_scan(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Full flag pass over every venue row.  The written table replaces
    earlier flags; the report counts flagged venues."""
    from pyspark.sql import functions as F
    t = _t(spark, folder)
    return keep(spark, "ticketing-flags", S.ticketing_evidence(t.raw_venues, t.web_pages),
                lambda v: v.agg(F.count("*").alias("venues"), F.count_if("flagged").alias("flagged")), root).rows


def ticketing_refresh_unflagged(spark: SparkSession, folder: str) -> DataFrame:
    """Flag pass that evaluates only unflagged rows, starting from a store
    flagged without homepage evidence."""
    t = _t(spark, folder)
    store = S.ticketing_evidence(t.raw_venues, None)
    unflagged = t.raw_venues.join(store.where("NOT flagged").select("ord"), "ord", "left_semi")
    return S.refresh_unflagged(store, S.ticketing_evidence(unflagged, t.web_pages))


def _site_rows(spark: SparkSession, folder: str) -> DataFrame:
    return S.site_pages_ok(_t(spark, folder).web_pages)


def email_extract(spark: SparkSession, folder: str) -> DataFrame:
    """First plausible email on each stored site page."""
    return S.page_contacts(_site_rows(spark, folder)).select("ord", "email")


def year_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Founding year stated on each stored site page."""
    return S.page_contacts(_site_rows(spark, folder)).select("ord", "year_established")


def owner_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Named owner on each stored site page."""
    return S.page_contacts(_site_rows(spark, folder)).select("ord", "owner", "owner_confidence")


def site_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Each website's stored contact pages in order."""
    t = _t(spark, folder)
    return S.site_pages(t.raw_venues, t.web_pages)


def website_contact_enrichment(spark: SparkSession, folder: str, held: DataFrame | None = None,
                               root: str | None = None) -> DataFrame:
    """Email, founding year and owner per venue from its site pages; the
    report counts sites and fields found.  With ``held``, a venue table that
    has ``ord`` and these fields, its empty ones are filled and the table
    written beside the report."""
    from pyspark.sql import functions as F
    t = _t(spark, folder)
    fields = ["email", "year_established", "owner", "owner_confidence"]
    kept = keep(spark, "contacts", S.contact_enrichment(t.raw_venues, t.web_pages),
                lambda v: v.agg(F.count_distinct("website").alias("sites"), *(F.count(c).alias(c) for c in fields[:3])), root)
    if held is not None:
        S.fill_empty(held, kept.rows, "ord", fields).write.mode("errorifexists").parquet(f"{kept.root}/venues")
    return kept.rows


# Locations and buildings.

def geocode_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinates of each venue address key."""
    t = _t(spark, folder)
    return G.geocode_lookup(t.raw_venues, t.geocodes)


def footprint_area(spark: SparkSession, folder: str) -> DataFrame:
    """Planar floor area of every stored building."""
    return G.building_areas(_t(spark, folder).buildings)


_PAIRS: dict = {}


def _pairs(spark: SparkSession, folder: str, search=G.deciding_pairs) -> DataFrame:
    """Venue-building pairs with their exact geometry, stored once per
    session and unchanged tables: the building steps below all start here."""
    key = (search.__name__, _fit_key(spark, folder))
    if key not in _PAIRS:
        t = _t(spark, folder)
        _PAIRS[key] = search(G.located_venues(t.raw_venues, t.geocodes), t.buildings)
    return _PAIRS[key]


def building_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Buildings near each located venue, at the first radius with any."""
    return G.building_candidates(_pairs(spark, folder, G.closest_pairs)).select("ord", "building_id", "radius_m")


def building_match(spark: SparkSession, folder: str) -> DataFrame:
    """The building each located venue occupies."""
    return G.building_match(G.building_candidates(_pairs(spark, folder)))


def multi_tenant(spark: SparkSession, folder: str) -> DataFrame:
    """Matched buildings with raw and adjusted areas and the shared flag."""
    t = _t(spark, folder)
    fp = G.matched_footprints(G.located_venues(t.raw_venues, t.geocodes), t.buildings,
                              pairs=_pairs(spark, folder))
    return fp.select("ord", "raw_area_sqft", "adj_area_sqft", "multi_tenant")


def heuristic_capacity(spark: SparkSession, folder: str) -> DataFrame:
    """Rule-of-thumb capacity from usable area, floors and type."""
    from pyspark.sql import functions as F
    t = _t(spark, folder)
    fp = G.matched_footprints(G.located_venues(t.raw_venues, t.geocodes), t.buildings,
                              pairs=_pairs(spark, folder))
    return fp.select("ord", G.heuristic_capacity_expr(
        F.col("adj_area_sqft"), F.col("levels"), F.col("venue_type")).alias("heuristic_capacity"))


def venue_footprints(spark: SparkSession, folder: str) -> DataFrame:
    """The footprint store computed from an empty start, written to a new
    folder and read back."""
    from encore.session import scratch_path
    t = _t(spark, folder)
    store = G.refresh_footprints(G.located_venues(t.raw_venues, t.geocodes), t.buildings)
    path = scratch_path(spark, "footprints")
    store.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# Capacity estimation.

def _light_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows with province, type and known capacity only (no location)."""
    from pyspark.sql import functions as F
    from encore.operators.clean import known_capacity_expr, type_blob_expr, venue_type_of, with_province
    raw = _t(spark, folder).raw_venues
    base = raw.select("ord", "source_province_search", "state_province",
                      venue_type_of(type_blob_expr()).alias("venue_type"),
                      known_capacity_expr("capacity").alias("capacity_known"))
    return with_province(base).select("ord", "province", "venue_type", "capacity_known")


_FRAMES: dict = {}


def _frame(spark: SparkSession, folder: str) -> DataFrame:
    """The estimator's venue frame, checkpointed to the shared folder, since
    several steps read it and would each recompute the spatial join.  The
    checkpointed frame is kept for the session and reused by every
    estimation job over the same, unchanged tables."""
    from encore.session import checkpoint_root
    t = _t(spark, folder)
    key = _fit_key(spark, folder)
    if key not in _FRAMES:
        checkpoint_root(spark)
        _FRAMES[key] = K.venue_frame(t.raw_venues, t.geocodes, t.buildings).checkpoint()
    return _FRAMES[key]


def capacity_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Median known capacity by (province, type), by type and overall."""
    return K.capacity_medians(_light_frame(spark, folder))


def top_provinces(spark: SparkSession, folder: str) -> DataFrame:
    """The 15 provinces with the most venue rows."""
    return K.top_provinces(_light_frame(spark, folder))


def training_trim(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the capacity model trains on, with their capacity."""
    from pyspark.sql import functions as F
    return K.training_rows(_frame(spark, folder)).select(
        "ord", F.col("capacity_known").alias("capacity"))


def _rule_estimates(spark: SparkSession, folder: str) -> DataFrame:
    frame = _frame(spark, folder)
    return K.estimate_cascade(frame, K.capacity_medians(frame))


ESTIMATE_COLUMNS = ["ord", "estimate", "low", "high", "method", "confidence"]


def rule_capacity_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Estimates from the non-model rules in priority order."""
    return _rule_estimates(spark, folder).select(*ESTIMATE_COLUMNS)


def estimation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Venues located, measured, multi-tenant and estimated per method."""
    return K.estimation_report(_rule_estimates(spark, folder))


def top_venues(spark: SparkSession, folder: str) -> DataFrame:
    """The 200 venues with a website and the highest upper bound."""
    return K.top_by_high(_rule_estimates(spark, folder))


def feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Model features of every venue, categories encoded as seen in training."""
    frame = _frame(spark, folder)
    return MD.feature_matrix(frame, K.training_rows(frame))


_FITTED: dict = {}


def _fit_key(spark: SparkSession, folder: str) -> tuple:
    """Cache key of a frame: the Spark application, the folder, and path, time
    and size of the input files as the table's own file system has them, so a
    changed table is read again."""
    from pyspark.sql import functions as F
    tables = [f"{folder}/{n}.parquet" for n in ("raw_venues", "geocodes", "buildings")]
    # The listing holds names and times only; no file is opened.
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(tables)
             .agg(F.count("*"), F.sum(F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)"))).first())
    return (spark.sparkContext.applicationId, folder.rstrip("/"), *files)


def _models(spark: SparkSession, folder: str, quantile_rounds: int = MD.ROUNDS, quantiles: bool = True):
    """The venue frame and the three fitted models of a folder, kept for the
    session: every job over the same tables scores with the same models.
    Without ``quantiles`` the point model is enough."""
    key = (*_fit_key(spark, folder), quantile_rounds)
    if key not in _FITTED and not quantiles:
        key = (*key, "point")
    if key not in _FITTED:
        frame = _frame(spark, folder)
        _FITTED[key] = (frame, MD.fit_models(K.training_rows(frame), quantile_rounds=quantile_rounds, quantiles=quantiles))
    return _FITTED[key]


def capacity_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted capacity of every venue with a footprint."""
    frame, models = _models(spark, folder, quantiles=False)
    return MD.predict_point(models, frame)


def capacity_quantiles(spark: SparkSession, folder: str, rounds: int = MD.ROUNDS) -> DataFrame:
    """10th and 90th percentile capacity of every venue with a footprint."""
    frame, models = _models(spark, folder, rounds)
    return MD.predict_quantiles(models, frame)


def model_cv(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validated RMSE, MAPE and R squared of the capacity model."""
    frame = _frame(spark, folder)
    return MD.cross_validate(K.training_rows(frame))


def model_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Guarded estimate and bounds from the model predictions."""
    frame, models = _models(spark, folder)
    return MD.model_intervals(models, frame)


def capacity_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """The full cascade: known, model, heuristic, hint, medians or unable.
    The estimated venues are written with counts per method and province."""
    return capacity_estimation_run(spark, folder).select(*ESTIMATE_COLUMNS)


def capacity_estimation_run(spark: SparkSession, folder: str) -> DataFrame:
    """Whole estimation job: the estimated venue table, written to the
    shared folder and read back, with location, footprint and estimates."""
    from encore.plans import estimation
    frame, models = _models(spark, folder)
    return estimation.run(spark, _t(spark, folder), frame=frame, models=models).venues


# Crawl pages.

def reject_records(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Failed crawl pages with a short reason, appended to the table of
    rejects at ``path`` (a new one by default); returns that table."""
    from encore.session import scratch_path
    path = path or scratch_path(spark, "rejects")
    P.reject_records(_t(spark, folder).web_pages).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def page_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Result and listing pages kept before paging stops."""
    return P.page_cutoff(_t(spark, folder).web_pages)


def result_links(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct profile links of the result pages, as first seen."""
    return P.result_links(_t(spark, folder).web_pages)


def crawl_resume(spark: SparkSession, folder: str, seen: DataFrame | None = None,
                 root: str | None = None) -> DataFrame:
    """Profile links neither among the scraped venue rows nor in ``seen``.
    The report is the set of keys seen so far, these links included: the
    next run's ``seen``."""
    t = _t(spark, folder)
    known = P.seen_profile_keys(t.raw_venues)
    if seen is not None:
        known = known.unionByName(seen).distinct()
    return keep(spark, "unseen-links", P.unseen_links(t.web_pages, known),
                lambda links: known.unionByName(links.select("link_key")).distinct(), root).rows


def work_caps(spark: SparkSession, folder: str, n: int = 0) -> DataFrame:
    """First ``n`` unseen links per region (0 keeps all)."""
    return P.work_caps(crawl_resume(spark, folder), n)


def listing_leads(spark: SparkSession, folder: str) -> DataFrame:
    """Business leads from the listing pages, one per name and phone."""
    return P.listing_leads(_t(spark, folder).web_pages)


def directory_leads(spark: SparkSession, folder: str) -> DataFrame:
    """Venue leads from the directory pages, one per map link."""
    return P.directory_leads(_t(spark, folder).web_pages)


def profile_extract(spark: SparkSession, folder: str) -> DataFrame:
    """21-column raw venue rows from the stored profile pages."""
    return P.profile_extract(_t(spark, folder).web_pages)


def profile_crawl_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Whole crawl: new raw venue rows from unseen profile links."""
    from encore.plans import crawl
    return crawl.run(spark, _t(spark, folder)).new_rows


def directory_refresh(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Profiles of a later capture compared with the stored venues: new,
    still listed, gone, or unchecked where a region wasn't read in full."""
    from encore.plans import refresh
    t = _t(spark, folder)
    return refresh.run(spark, t.new_pages, t.raw_venues, root=root).venues


def csv_export(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """The estimated venue table delivered as CSV files under ``path`` (a new
    folder by default), as a reader of the files gets it."""
    from encore.operators import store as ST
    from encore.session import scratch_path
    from encore.sources.tables import ESTIMATE_HEADERS, RAW_VENUE_COLUMNS, RAW_VENUE_CSV_HEADERS
    headers = dict(zip(RAW_VENUE_COLUMNS, RAW_VENUE_CSV_HEADERS)) | ESTIMATE_HEADERS
    path = path or scratch_path(spark, "venue-csv")
    ST.export_csv(_t(spark, folder).estimated_venues, path, list(headers), list(headers.values()))
    return ST.read_csv_delivery(spark, path, list(headers))


# Streaming loads.

def venue_stream_load(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming venue load over the raw venue files, run until caught up."""
    from encore.streaming import loads
    # The file source reads folders or globs; a one-character class makes
    # the table's single file a glob that matches only itself.
    return loads.venue_stream_load(spark, f"{folder.rstrip('/')}/raw_venues.parque[t]", base_path=folder)


def page_signal_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming homepage scan over the fetched page files, run until caught up."""
    from encore.streaming import loads
    return loads.page_signal_stream(spark, f"{folder.rstrip('/')}/web_pages.parque[t]", base_path=folder)


# Stores, whole builds and delivery.

def _mention_pairs(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return A.validate_mentions(A.event_mentions(t.raw_venues), t.search_responses, t.listener_responses)


def venue_database_build(spark: SparkSession, folder: str) -> DataFrame:
    """Whole venue build: estimated venues and pairs loaded, ticketing
    flagged, contacts filled for the largest venues; returns the store."""
    from encore.plans import estimation, venue_build
    t = _t(spark, folder)
    frame, models = _models(spark, folder)
    est = estimation.run(spark, t, frame=frame, models=models)
    built = venue_build.run(spark, t, est.venues, _mention_pairs(spark, folder))
    return built.venues


def directory_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy directory: stacked venues with dense ids (mentions linked)."""
    from encore.plans import directory
    t = _t(spark, folder)
    d = directory.rebuild(spark, C.ingest_raw_venues(t.raw_venues),
                          M.import_map_venues(t.poi_responses, t.areas), t.raw_venues)
    return d.venues


def table_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Headline counts of the venue and artist stores."""
    from encore.operators import store as ST
    t = _t(spark, folder)
    return ST.table_stats(L.new_venues(t.raw_venues), S.ticketing_evidence(t.raw_venues, t.web_pages),
                          A.discover_chart_artists(t.chart_responses, t.areas))


def venue_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge of later venue rows into a store loaded from the earlier half:
    new keys inserted, changed fields updated with a new time."""
    import datetime as dt
    from pyspark.sql import functions as F
    from encore.operators import store as ST
    from encore.operators.buckets import BucketStore
    from encore.session import scratch_path
    t = _t(spark, folder)
    raw = t.raw_venues
    cut = raw.agg(F.percentile_approx("ord", 0.5, 10_000)).first()[0]
    fields = ["name", "city", "region", "country"]
    first_load = L.conform_venue_rows(raw.where(F.col("ord") <= cut))
    store = BucketStore(spark, scratch_path(spark, "venue-store"), "venue_key", ST.VENUE_STORE_COLUMNS)
    store.write(ST.insert_new(first_load, None, "venue_key", dt.datetime(2026, 1, 1), ST.VENUE_STORE_COLUMNS))
    later = L.first_by(L.conform_venue_rows(raw.where(F.col("ord") > cut)), ["venue_key"], ["ord"],
                       ["venue_key", "ord"] + fields)
    store.merge(later, fields, dt.datetime(2026, 2, 1))
    return store.read().select("id", "venue_key", "ord", *fields, "created_at", "updated_at")


def run_log(spark: SparkSession, folder: str) -> DataFrame:
    """Run log of a venue load and its rerun (which writes nothing)."""
    import datetime as dt
    from encore.operators import store as ST
    from encore.session import scratch_path
    t = _t(spark, folder)
    log = ST.RunLog("venues")
    path = scratch_path(spark, "venue-store")
    rows = L.conform_venue_rows(t.raw_venues)
    as_of = dt.datetime(2026, 1, 1)

    def first():
        new = ST.insert_new(rows, None, "venue_key", as_of, ST.VENUE_STORE_COLUMNS)
        new.write.mode("errorifexists").parquet(path)
        return spark.read.parquet(path).count()

    def again():
        new = ST.insert_new(rows, spark.read.parquet(path), "venue_key", as_of, ST.VENUE_STORE_COLUMNS)
        return new.count()

    log.step("raw_venues", first, rows_in=t.raw_venues, notes="first load")
    log.step("raw_venues", again, rows_in=t.raw_venues, notes="rerun")
    return log.to_df(spark)


def recent_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Log of earlier runs, newest first, with what each step added or why it
    failed."""
    from encore.operators.store import recent_runs as newest_first
    return newest_first(spark.read.parquet(f"{folder}/run_records.parquet"))


# Existing files, and what several sources say together.


def _load_file(spark: SparkSession, name: str, source: DataFrame, rows: DataFrame, keys: list[str],
               store_path: str | None, root: str | None) -> DataFrame:
    """Append rows with new keys to the store; ``root`` takes them and the log."""
    from encore.operators.store import RunLog
    from encore.session import scratch_path
    store = spark.read.parquet(store_path) if store_path else None
    root = root or scratch_path(spark, name)
    log = RunLog(name)

    def load():
        I.not_stored(rows, keys, store).write.mode("errorifexists").parquet(f"{root}/added")
        added = spark.read.parquet(f"{root}/added")
        added.write.mode("append").parquet(store_path or f"{root}/store")
        return added.count()

    log.step(name, load, rows_in=source)
    log.to_df(spark).write.mode("errorifexists").parquet(f"{root}/runs")
    return spark.read.parquet(f"{root}/added")


def estimated_venue_import(spark: SparkSession, folder: str, store_path: str | None = None,
                           root: str | None = None) -> DataFrame:
    """An existing file of estimated venues loaded into the venue store, each profile once."""
    rows = _t(spark, folder).estimated_venues
    return _load_file(spark, "estimated-venues", rows, I.estimated_venues(rows), ["venue_key"], store_path, root)


def artist_pair_import(spark: SparkSession, folder: str, store_path: str | None = None,
                       root: str | None = None) -> DataFrame:
    """An existing file of artist and venue pairs loaded into the artist store, each name and id once."""
    rows = _t(spark, folder).artist_pairs
    return _load_file(spark, "artist-pairs", rows, I.paired_artists(rows), ["name", "spotify_id"], store_path, root)


def cached_venue_locations(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Venues located and measured from saved lookup caches alone; the report counts hits and misses."""
    t = _t(spark, folder)
    return keep(spark, "cached-locations", I.cached_locations(t.raw_venues, t.cache_files), I.cache_hits, root).rows


def venue_genre_profiles(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Listener tags of the acts that each venue books, ranked by number of acts."""
    from encore.session import scratch_path
    t = _t(spark, folder)
    path = f"{root or scratch_path(spark, 'genre-profiles')}/rows"
    A.genre_profiles(t.raw_venues, t.listener_responses).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def cross_source_venues(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the same venue in profiles, listings, directories and map data, under one id."""
    from pyspark.sql import functions as F
    from encore.operators.identity import same_venues
    t = _t(spark, folder)

    def records(rows, source, *parts, website="website"):
        site = F.col(website) if website else F.lit(None).cast("string")
        return rows.select(F.concat(F.lit(f"{source}:"), *parts).alias("record_id"), "phone", site.alias("website"))

    profiles = L.first_by(t.raw_venues.withColumn("venue_key", L.venue_key_expr()), ["venue_key"], ["ord"], ["ord", "phone", "website"])
    return same_venues(
        records(profiles, "profile", "ord")
        .unionByName(records(P.listing_leads(t.web_pages), "listing", "lead_key", website=None))
        .unionByName(records(P.directory_leads(t.web_pages), "directory", "ord", F.lit(":"), "position"))
        .unionByName(records(M.import_map_venues(t.poi_responses, t.areas), "map", "source_key")))


def handoff_export(spark: SparkSession, folder: str) -> DataFrame:
    """Whole build delivered: venue, artist and run-log tables written in
    fixed column order; returns the venue delivery table."""
    from encore.operators import store as ST
    from encore.plans import estimation, venue_build
    from encore.session import scratch_path
    t = _t(spark, folder)
    frame, models = _models(spark, folder)
    est = estimation.run(spark, t, frame=frame, models=models)
    built = venue_build.run(spark, t, est.venues, _mention_pairs(spark, folder))
    artists = A.build_artists(t.chart_responses, t.search_responses, t.catalog_responses, t.areas)
    paths = ST.export_tables(built.venues, ST.add_artists(built.artists, artists, venue_build.DEFAULT_AS_OF), built.runs,
                             scratch_path(spark, "handoff"))
    return spark.read.parquet(paths["venues"])


# SQL (DuckDB, input tables as views by name) stating what some of the
# queries above return; the tests compare each query with its SQL.

def _sql_strip(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


_SQL_NULL_TOKENS = "(" + ", ".join("'" + t.replace("'", "''") + "'" for t in rules.NULL_TOKENS) + ")"


def _sql_clean(x: str) -> str:
    s = _sql_strip(x)
    return f"(CASE WHEN {x} IS NULL OR {s} IN {_SQL_NULL_TOKENS} THEN NULL ELSE {s} END)"


def _sql_url_key(x: str) -> str:
    return (f"lower(regexp_replace(split_part(split_part({_sql_clean(x)}, '?', 1), '#', 1), "
            f"'/+$', ''))")


def _sql_list(values) -> str:
    return "(" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + ")"


def _sql_province(col: str) -> str:
    c = _sql_clean(col)
    cases = " ".join(f"WHEN upper({c}) = '{k}' THEN '{v}'" for k, v in rules.PROVINCE_NAMES.items())
    return f"(CASE {cases} ELSE coalesce({c}, '') END)"


_SQL_PROVINCE = (f"(CASE WHEN {_sql_province('source_province_search')} <> '' "
                 f"THEN {_sql_province('source_province_search')} ELSE {_sql_province('state_province')} END)")


def _sql_venue_type() -> str:
    def text(c):
        return f"(CASE WHEN {_sql_clean(c)} IS NULL THEN '' ELSE lower({c}) END)"
    blob = f"({text('categories')} || ' ' || {text('description')})"
    whens = " ".join(
        "WHEN " + " OR ".join(f"contains({blob}, '{w}')" for w in words) + f" THEN '{vtype}'"
        for vtype, words in rules.VENUE_TYPE_KEYWORDS)
    return f"(CASE {whens} ELSE '{rules.DEFAULT_VENUE_TYPE}' END)"


_SQL_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def _sql_known_capacity(col: str) -> str:
    c = f"replace({_sql_clean(col)}, ',', '')"
    v = f"TRY_CAST(trunc(CASE WHEN regexp_matches({c}, '{_SQL_DECIMAL}') THEN TRY_CAST({c} AS DOUBLE) END) AS BIGINT)"
    return f"(CASE WHEN {v} > 0 THEN {v} END)"


URL_KEYS_SQL = f"SELECT ord, {_sql_url_key('profile_url')} AS url_key FROM raw_venues"

WEBSITE_REPAIR_SQL = f"""
SELECT ord, CASE WHEN starts_with(w, 'http://') OR starts_with(w, 'https://') THEN w
                 ELSE 'http://' || w END AS website
FROM (SELECT ord, {_sql_clean('website')} AS w FROM raw_venues)
"""

KNOWN_CAPACITY_SQL = f"SELECT ord, {_sql_known_capacity('capacity')} AS capacity_known FROM raw_venues"

VENUE_CLASSIFY_SQL = f"SELECT ord, {_sql_venue_type()} AS venue_type FROM raw_venues"

CAPACITY_HINTS_SQL = f"""
SELECT ord, list_max(list_filter(list_transform(
         flatten([{', '.join(f"regexp_extract_all(d, '{p}', 1)" for p in rules.CAPACITY_PATTERNS)}]),
         lambda x: CAST(x AS BIGINT)), lambda n: n BETWEEN {rules.CAPACITY_HINT_MIN} AND {rules.CAPACITY_HINT_MAX}))
       AS capacity_hint
FROM (SELECT ord, {_sql_clean('description')} AS d FROM raw_venues)
"""

CITY_TIERS_SQL = f"""
SELECT ord, CASE WHEN c IN {_sql_list(rules.CITY_TIER_1)} THEN 1
                 WHEN c IN {_sql_list(rules.CITY_TIER_2)} THEN 2 ELSE 3 END AS city_tier
FROM (SELECT ord, lower(coalesce({_sql_clean('city')}, '')) AS c FROM raw_venues)
"""

REGION_COUNTRY_SQL = f"""
SELECT ord,
       CASE WHEN r IS NULL THEN NULL
            WHEN upper(r) IN {_sql_list(rules.CANADA_CODES)} OR lower(r) IN {_sql_list(rules.CANADA_NAMES)}
            THEN 'CA' ELSE 'US' END AS country,
       {_sql_province('state_province')} AS province_name
FROM (SELECT ord, state_province, {_sql_clean('state_province')} AS r FROM raw_venues)
"""

ASSIGN_IDS_SQL = "SELECT ord, row_number() OVER (ORDER BY ord) AS id FROM raw_venues"

_SQL_VENUE_KEY = (f"coalesce({_sql_clean('normalized_profile_url')}, {_sql_url_key('profile_url')}, "
                  "'nokey:' || lower(trim(coalesce(name, ''))) || '|' || lower(trim(coalesce(address, ''))) "
                  "|| '|' || lower(trim(coalesce(city, ''))))")

VENUE_DEDUP_LOAD_SQL = f"""
WITH k AS (
  SELECT {_SQL_VENUE_KEY} AS venue_key, ord,
         coalesce({_sql_clean('name')}, 'Unknown') AS name, {_sql_clean('city')} AS city,
         {_sql_clean('state_province')} AS region
  FROM raw_venues),
f AS (SELECT *, row_number() OVER (PARTITION BY venue_key ORDER BY ord) AS rn FROM k)
SELECT row_number() OVER (ORDER BY ord) AS id, venue_key, ord, name, city, region,
       CASE WHEN region IS NULL THEN NULL
            WHEN upper(region) IN {_sql_list(rules.CANADA_CODES)} OR lower(region) IN {_sql_list(rules.CANADA_NAMES)}
            THEN 'CA' ELSE 'US' END AS country
FROM f WHERE rn = 1
"""

SCHEMA_UPGRADE_SQL = f"""
SELECT ord, profile_url,
       CASE WHEN {_sql_clean('normalized_profile_url')} IS NULL THEN {_sql_url_key('profile_url')}
            ELSE normalized_profile_url END AS normalized_profile_url
FROM raw_venues
"""

_SQL_HOST = "(CASE WHEN contains(h, '://') THEN regexp_extract(h, '^.*?://([^/:?#]*)', 1) END)"

DOMAIN_BLOCKLIST_SQL = f"""
SELECT ord, host,
       CASE {' '.join(f"WHEN contains(host, '{d}') THEN 'domain:{d}'" for d in rules.TICKETING_DOMAINS)} END
       AS evidence
FROM (SELECT ord, {_SQL_HOST} AS host
      FROM (SELECT ord, lower({_sql_clean('website')}) AS h FROM raw_venues WHERE {_sql_clean('website')} IS NOT NULL))
"""

_SQL_SITE_PAGES = "SELECT * FROM web_pages WHERE kind = 'site' AND status = 200"

EMAIL_EXTRACT_SQL = f"""
SELECT ord, CASE WHEN NOT regexp_matches(m, '{rules.EMAIL_IMAGE_SUFFIX}') THEN m END AS email
FROM (SELECT ord, CASE WHEN regexp_matches(html, '{rules.EMAIL_PATTERN}')
                       THEN regexp_extract(html, '{rules.EMAIL_PATTERN}') END AS m
      FROM ({_SQL_SITE_PAGES}))
"""

YEAR_EXTRACT_SQL = f"""
SELECT ord, CASE WHEN y BETWEEN {rules.EARLIEST_YEAR} AND {rules.AS_OF_YEAR} THEN y END AS year_established
FROM (SELECT ord, TRY_CAST(CASE WHEN regexp_matches(html, '{rules.YEAR_PATTERN}')
                                THEN regexp_extract(html, '{rules.YEAR_PATTERN}', 1) END AS BIGINT) AS y
      FROM ({_SQL_SITE_PAGES}))
"""


def _sql_owner() -> str:
    parts = [f"CASE WHEN regexp_matches(html, '{p.replace(chr(39), chr(39) * 2)}') "
             f"THEN {_sql_strip(f'regexp_extract(html, {chr(39)}{p.replace(chr(39), chr(39) * 2)}{chr(39)}, 1)')} END"
             for p in rules.OWNER_PATTERNS]
    return f"coalesce({', '.join(parts)})"


OWNER_EXTRACT_SQL = f"""
SELECT ord, owner, CASE WHEN owner IS NOT NULL THEN 'low' END AS owner_confidence
FROM (SELECT ord, {_sql_owner()} AS owner FROM ({_SQL_SITE_PAGES}))
"""

_SQL_MENTIONS = f"""
SELECT ord, CAST(i - 1 AS INTEGER) AS position, venue_name, venue_city, pieces[i] AS artist
FROM (SELECT ord, {_sql_clean('name')} AS venue_name, {_sql_clean('city')} AS venue_city,
             list_filter(list_transform(string_split(
                 CASE WHEN {_sql_clean('upcoming_events')} IS NOT NULL THEN upcoming_events END, ';'),
                 lambda x: {_sql_strip('x')}), lambda x: x <> '') AS pieces
      FROM raw_venues) t, range(1, len(pieces) + 1) r(i)
"""

EVENT_MENTIONS_SQL = _SQL_MENTIONS

DISTINCT_MENTION_NAMES_SQL = f"""
SELECT artist, count(*) AS mentions, count(DISTINCT ord) AS venues FROM ({_SQL_MENTIONS}) GROUP BY artist
"""

CAPACITY_MEDIANS_SQL = f"""
WITH k AS (SELECT {_SQL_PROVINCE} AS province, {_sql_venue_type()} AS venue_type,
                  {_sql_known_capacity('capacity')} AS cap FROM raw_venues),
r AS (SELECT * FROM k WHERE cap IS NOT NULL)
SELECT 'province_type' AS level, province, venue_type, median(cap)::DOUBLE AS median, count(*) AS n
FROM r GROUP BY province, venue_type
UNION ALL
SELECT 'type', NULL, venue_type, median(cap)::DOUBLE, count(*) FROM r GROUP BY venue_type
UNION ALL
SELECT 'overall', NULL, NULL, median(cap)::DOUBLE, count(*) FROM r
"""

TOP_PROVINCES_SQL = f"""
SELECT CASE WHEN p = '' THEN '(unknown)' ELSE p END AS province, count(*) AS n
FROM (SELECT {_SQL_PROVINCE} AS p FROM raw_venues)
GROUP BY 1 ORDER BY n DESC, province ASC LIMIT 15
"""

REJECT_RECORDS_SQL = f"""
SELECT ord, url, region,
       CASE WHEN status IS NULL OR status <> 200 THEN 'http_status' ELSE 'empty_page' END AS error_type,
       CASE WHEN status IS NULL OR status <> 200 THEN 'status ' || coalesce(CAST(status AS VARCHAR), 'NULL')
            ELSE 'empty body' END AS message,
       fetched_at
FROM web_pages
WHERE kind IN {_sql_list(P.REJECT_KINDS)}
  AND (status IS NULL OR status <> 200 OR html IS NULL OR {_sql_strip('html')} = '')
"""

_SQL_ISO_LOCAL = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?$"


def _sql_ingest_col(c: str) -> str:
    v = _sql_clean(c)
    if c == "capacity":
        d = f"replace({v}, ',', '')"
        return f"TRY_CAST(trunc(CASE WHEN regexp_matches({d}, '{_SQL_DECIMAL}') THEN TRY_CAST({d} AS DOUBLE) END) AS BIGINT)"
    if c == "rating":
        return f"(CASE WHEN regexp_matches({v}, '{_SQL_DECIMAL}') THEN TRY_CAST({v} AS DOUBLE) END)"
    if c == "scraped_at":
        return f"(CASE WHEN regexp_matches({v}, '{_SQL_ISO_LOCAL}') THEN TRY_CAST({v} AS TIMESTAMP) END)"
    return v


RAW_VENUE_INGEST_SQL = ("SELECT ord, " + ", ".join(f"{_sql_ingest_col(c)} AS {c}" for c in RAW_VENUE_COLUMNS)
                        + " FROM raw_venues")


def _sql_items(c: str, sep: str) -> str:
    return (f"len(list_filter(list_transform(string_split(coalesce({_sql_clean(c)}, ''), '{sep}'), "
            f"lambda x: {_sql_strip('x')}), lambda x: x <> ''))")


VENUE_FEATURES_SQL = f"""
SELECT ord,
       CAST({_sql_items('genres', ',')} AS INTEGER) AS n_genres,
       CAST({_sql_items('categories', ',')} AS INTEGER) AS n_categories,
       CAST({_sql_items('upcoming_events', ';')} AS INTEGER) AS n_events,
       CAST(coalesce(length({_sql_clean('description')}), 0) AS INTEGER) AS desc_len,
       ln(1 + coalesce(length({_sql_clean('description')}), 0)) AS log_desc_len,
       CAST({_sql_clean('website')} IS NOT NULL AS INTEGER) AS has_website,
       CAST({_sql_clean('phone')} IS NOT NULL AS INTEGER) AS has_phone,
       CAST(coalesce(contains(lower(booking_info), 'premium'), false) AS INTEGER) AS premium_booking,
       CAST({_sql_clean('age_restriction')} IS NOT NULL
            AND regexp_matches({_sql_strip("coalesce(age_restriction, '')")}, '^\\d+\\+') AS INTEGER) AS age_restricted
FROM raw_venues
"""

_SQL_ADDRESS_KEY = f"""
SELECT ord,
       CASE WHEN a IS NOT NULL THEN concat_ws(', ', a,
            CASE WHEN c IS NOT NULL AND NOT contains(lower(a), lower(c)) THEN c END,
            CASE WHEN p <> '' AND NOT contains(a, p) THEN p END, 'Canada') END AS address_key
FROM (SELECT ord, {_sql_clean('address')} AS a, {_sql_clean('city')} AS c, {_SQL_PROVINCE} AS p FROM raw_venues)
"""

ADDRESS_KEYS_SQL = f"SELECT * FROM ({_SQL_ADDRESS_KEY}) WHERE address_key IS NOT NULL"

GEOCODE_LOOKUP_SQL = f"""
WITH k AS (SELECT * FROM ({_SQL_ADDRESS_KEY}) WHERE address_key IS NOT NULL),
g AS (SELECT address_key, lat, lon FROM (
        SELECT *, row_number() OVER (PARTITION BY address_key ORDER BY ord) AS rn FROM geocodes) WHERE rn = 1)
SELECT k.ord, k.address_key, g.lat, g.lon, g.lat IS NOT NULL AS geocoded
FROM k LEFT JOIN g ON k.address_key = g.address_key
"""


def _sql_city_scope() -> str:
    whens = []
    for region, cities in rules.REGION_CITIES.items():
        lowered = _sql_list([x.lower() for x in cities]).strip("()")
        whens.append(f"WHEN r = '{region}' THEN len(list_filter([{lowered}], "
                     f"lambda t: contains(c, t) OR contains(t, c))) > 0")
    return f"(CASE {' '.join(whens)} ELSE true END)"


CITY_SCOPE_SQL = f"""
SELECT ord FROM (
  SELECT ord, {_sql_clean('source_province_search')} AS r,
         lower({_sql_strip("coalesce(city, '')")}) AS c FROM raw_venues)
WHERE {_sql_city_scope()}
"""

def _sql_site_base(w: str) -> str:
    return (f"(regexp_replace(CASE WHEN regexp_matches({w}, '^[A-Za-z][A-Za-z0-9+.-]*://') THEN {w} "
            f"ELSE 'http://' || {w} END, '/+$', '') || '/')")

SITE_PAGES_SQL = f"""
WITH s AS (SELECT DISTINCT {_sql_strip('website')} AS website FROM raw_venues
           WHERE {_sql_clean('website')} IS NOT NULL),
c AS (SELECT website, CAST(i - 1 AS INTEGER) AS page_no,
             {_sql_site_base('website')} || ([{', '.join(repr(p) for p in rules.CONTACT_PATHS)}])[i]
             AS page_url
      FROM s, range(1, {len(rules.CONTACT_PATHS) + 1}) r(i)),
p AS (SELECT url, min(ord) AS page_ord FROM web_pages WHERE status = 200 AND length(html) > 0 GROUP BY url)
SELECT website, page_no, page_url, page_ord FROM c JOIN p ON c.page_url = p.url
"""


def _sql_host(x: str) -> str:
    h = f"lower({_sql_strip(x)})"
    return f"(CASE WHEN contains({h}, '://') THEN regexp_extract({h}, '^.*?://([^/:?#]*)', 1) END)"


def _sql_blocklisted(host: str) -> str:
    return "(CASE " + " ".join(f"WHEN contains({host}, '{d}') THEN '{d}'" for d in rules.TICKETING_DOMAINS) + " END)"


def _sql_page_signal() -> str:
    redirect = _sql_blocklisted(_sql_host("final_url"))
    brand = (f"(CASE WHEN regexp_matches(html, '{rules.TICKETING_BRAND_PATTERN}') "
             f"THEN regexp_extract(html, '{rules.TICKETING_BRAND_PATTERN}') END)")
    iframe = f"coalesce(regexp_matches(html, '{rules.TICKETING_IFRAME_PATTERN.replace(chr(39), chr(39) * 2)}'), false)"
    return (f"(CASE WHEN {redirect} IS NOT NULL THEN 'redirect:' || {redirect} "
            f"WHEN {brand} IS NOT NULL THEN 'html:' || substring(lower({brand}), 1, 60) "
            f"WHEN {iframe} THEN 'iframe:ticketing' END)")


_SQL_HOMEPAGES = ("SELECT * FROM web_pages WHERE status = 200 "
                  "AND (starts_with(url, 'http://') OR starts_with(url, 'https://'))")

HOMEPAGE_SIGNALS_SQL = f"""
SELECT url, ord, {_sql_page_signal()} AS signal FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY ord) AS rn
  FROM ({_SQL_HOMEPAGES}) WHERE kind = 'site') WHERE rn = 1
"""

TICKETING_SCAN_SQL = f"""
WITH hp AS (SELECT url, {_sql_page_signal()} AS signal FROM (
              SELECT *, row_number() OVER (PARTITION BY url ORDER BY ord) AS rn FROM ({_SQL_HOMEPAGES}))
            WHERE rn = 1),
v AS (SELECT ord, {_sql_strip('website')} AS site, {_sql_clean('website')} AS w,
             {_sql_known_capacity('capacity')} AS cap FROM raw_venues),
e AS (SELECT v.ord, coalesce('domain:' || {_sql_blocklisted(_sql_host('w'))}, hp.signal,
                             CASE WHEN cap > {rules.LARGE_ROOM_CAPACITY} THEN 'large_room:' || CAST(cap AS VARCHAR) END)
                    AS evidence
      FROM v LEFT JOIN hp ON v.site = hp.url)
SELECT ord, evidence IS NOT NULL AS flagged, evidence FROM e
"""


def _sql_first_in_order(c: str) -> str:
    return f"arg_min({c}, page_no) FILTER (WHERE {c} IS NOT NULL) AS {c}"


WEBSITE_CONTACT_ENRICHMENT_SQL = f"""
WITH v AS (SELECT ord, {_sql_strip('website')} AS website FROM raw_venues WHERE {_sql_clean('website')} IS NOT NULL),
c AS (SELECT website, i - 1 AS page_no,
             {_sql_site_base('website')} || ([{', '.join(repr(p) for p in rules.CONTACT_PATHS)}])[i] AS page_url
      FROM (SELECT DISTINCT website FROM v), range(1, {len(rules.CONTACT_PATHS) + 1}) r(i)),
p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY ord) AS rn FROM web_pages
                     WHERE status = 200 AND length(html) > 0) WHERE rn = 1),
f AS (SELECT url, e.email, y.year_established, o.owner FROM p
      JOIN ({EMAIL_EXTRACT_SQL.replace("kind = 'site' AND ", "")}) e USING (ord)
      JOIN ({YEAR_EXTRACT_SQL.replace("kind = 'site' AND ", "")}) y USING (ord)
      JOIN ({OWNER_EXTRACT_SQL.replace("kind = 'site' AND ", "")}) o USING (ord)),
s AS (SELECT website, CAST(count(*) AS INTEGER) AS pages_found, {_sql_first_in_order('email')},
             {_sql_first_in_order('year_established')}, {_sql_first_in_order('owner')}
      FROM c JOIN f ON c.page_url = f.url GROUP BY website)
SELECT v.ord, v.website, coalesce(s.pages_found, 0) AS pages_found, s.email, s.year_established, s.owner,
       CASE WHEN s.owner IS NOT NULL THEN 'low' END AS owner_confidence
FROM v LEFT JOIN s USING (website)
"""


def _sql_json_array(body: str, path: str) -> str:
    arr = f"json_extract({body}, '{path}')"
    return (f"(CASE WHEN json_valid({body}) AND json_type({arr}) = 'ARRAY' "
            f"THEN CAST({arr} AS JSON[]) END)")


CHART_ENTRIES_SQL = f"""
WITH p AS (SELECT ord, area, page, {_sql_json_array('body', '$.topartists.artist')} AS arr
           FROM chart_responses WHERE page BETWEEN 1 AND {rules.MAX_CHART_PAGES}),
e AS (SELECT ord, CAST(i AS INTEGER) AS rank, area, page,
             {_sql_strip("json_extract_string(arr[i], '$.name')")} AS name,
             {_sql_strip("json_extract_string(arr[i], '$.url')")} AS url
      FROM p, range(1, len(arr) + 1) r(i) WHERE arr IS NOT NULL)
SELECT * FROM e WHERE name IS NOT NULL AND name <> ''
"""


def _sql_artist_fields(m: str) -> str:
    genres = f"json_extract({m}, '$.genres')"
    return (f"json_extract_string({m}, '$.id') AS artist_id, json_extract_string({m}, '$.name') AS name, "
            f"json_extract_string({m}, '$.external_urls.spotify') AS url, "
            f"TRY_CAST(json_extract_string({m}, '$.followers.total') AS BIGINT) AS followers, "
            f"CASE WHEN json_type({genres}) = 'ARRAY' THEN array_to_string(list_slice("
            f"CAST({genres} AS VARCHAR[]), 1, {rules.GENRES_KEPT}), ', ') END AS genres")


SEARCH_HITS_SQL = f"""
WITH p AS (SELECT ord, {_sql_strip('query')} AS query, {_sql_json_array('body', '$.artists.items')} AS arr
           FROM search_responses)
SELECT ord, CAST(i AS INTEGER) AS rank, query, {_sql_artist_fields('arr[i]')}
FROM p, range(1, len(arr) + 1) r(i) WHERE arr IS NOT NULL
"""

CATALOG_LOOKUPS_SQL = f"""
WITH p AS (SELECT ord, {_sql_json_array('body', '$.artists')} AS arr FROM catalog_responses),
m AS (SELECT ord, i, {_sql_artist_fields('arr[i]')}
      FROM p, range(1, len(arr) + 1) r(i) WHERE arr IS NOT NULL AND json_type(arr[i]) = 'OBJECT'),
f AS (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY ord, i) AS rn FROM m WHERE artist_id IS NOT NULL)
SELECT artist_id, name, url, followers, genres FROM f WHERE rn = 1
"""

LISTENER_STATS_SQL = f"""
WITH p AS (SELECT ord, {_sql_strip('query')} AS query,
                  CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS b
           FROM listener_responses),
r AS (SELECT ord, query,
             json_extract_string(b, '$.artist.stats.listeners') AS lis,
             json_extract_string(b, '$.artist.stats.playcount') AS play,
             b IS NOT NULL AND json_extract(b, '$.error') IS NULL AND json_type(b, '$.artist') = 'OBJECT' AS ok,
             CASE WHEN json_type(b, '$.artist.tags.tag') = 'ARRAY' THEN
                  array_to_string(list_transform(CAST(json_extract(b, '$.artist.tags.tag') AS JSON[]),
                                                 lambda t: json_extract_string(t, '$.name')), ', ')
                  ELSE '' END AS tags
      FROM p),
m AS (SELECT *, ok AND (lis IS NULL OR regexp_matches(lis, '^\\d+$'))
                   AND (play IS NULL OR regexp_matches(play, '^\\d+$')) AS matched FROM r),
f AS (SELECT query, arg_min(struct_pack(lis := lis, play := play, tags := tags), ord) FILTER (WHERE matched) AS s
      FROM m GROUP BY query)
SELECT query, s IS NOT NULL AS matched,
       CASE WHEN s IS NOT NULL THEN coalesce(TRY_CAST(s.lis AS BIGINT), 0) END AS listeners,
       CASE WHEN s IS NOT NULL THEN coalesce(TRY_CAST(s.play AS BIGINT), 0) END AS playcount,
       s.tags AS tags
FROM f
"""

CHART_ARTIST_DISCOVERY_SQL = f"""
WITH e AS ({CHART_ENTRIES_SQL}),
r AS (SELECT e.*, a.city AS area_city, a.country AS area_country,
             row_number() OVER (PARTITION BY e.name ORDER BY coalesce(a.ord, 4611686018427387904), e.page, e.ord,
                                e.rank) AS rn
      FROM e LEFT JOIN areas a ON e.area = a.area)
SELECT name, area, area_city AS city, coalesce(area_country, 'CA') AS country,
       CASE WHEN area_city IS NOT NULL THEN 'low' ELSE 'medium' END AS geo_confidence,
       url AS lastfm_url, 'lastfm_geo' AS source
FROM r WHERE rn = 1
"""


def _sql_tag(name: str) -> str:
    return f"json_extract_string(el, '$.tags.\"{name}\"')"


def _sql_nonempty(x: str) -> str:
    return f"nullif({x}, '')"


_SQL_MAP_ELEMENTS = f"""
SELECT ord, area, CAST(i - 1 AS INTEGER) AS position, el
FROM (SELECT ord, area, {_sql_json_array('body', '$.elements')} AS arr FROM poi_responses) p,
     range(1, len(arr) + 1) r(i), LATERAL (SELECT arr[i] AS el) x
WHERE arr IS NOT NULL AND json_type(el) = 'OBJECT'
"""

_SQL_MAP_CANDIDATES = f"""
SELECT ord, position, area, el,
       'osm:' || json_extract_string(el, '$.type') || '/' || CAST(TRY_CAST(json_extract_string(el, '$.id') AS BIGINT) AS VARCHAR)
           AS source_key
FROM ({_SQL_MAP_ELEMENTS})
WHERE json_type(el, '$.tags') = 'OBJECT' AND {_sql_tag('name')} IS NOT NULL AND {_sql_tag('name')} <> ''
  AND ({_sql_tag('amenity')} IN {_sql_list(rules.MUSIC_AMENITIES)} OR {_sql_tag('leisure')} = '{rules.MUSIC_LEISURE}')
"""


def _sql_map_venue_columns() -> str:
    vtype = ("CASE WHEN " + _sql_tag("leisure") + f" = '{rules.MUSIC_LEISURE}' THEN 'theatre' "
             + " ".join(f"WHEN {_sql_tag('amenity')} = '{k}' THEN '{v}'" for k, v in rules.AMENITY_VENUE_TYPE.items())
             + " END")
    is_node = "json_extract_string(el, '$.type') = 'node'"
    site = _sql_strip(f"coalesce({_sql_nonempty(_sql_tag('website'))}, {_sql_nonempty(_sql_tag('contact:website'))})")
    house, street = _sql_nonempty(_sql_tag("addr:housenumber")), _sql_nonempty(_sql_tag("addr:street"))
    return f"""source_key, c.area, {_sql_tag('name')} AS name, {vtype} AS venue_type,
       coalesce({_sql_nonempty(_sql_tag('amenity'))}, {_sql_tag('leisure')}) AS categories,
       CASE WHEN {is_node} THEN TRY_CAST(json_extract_string(el, '$.lat') AS DOUBLE)
            ELSE TRY_CAST(json_extract_string(el, '$.center.lat') AS DOUBLE) END AS lat,
       CASE WHEN {is_node} THEN TRY_CAST(json_extract_string(el, '$.lon') AS DOUBLE)
            ELSE TRY_CAST(json_extract_string(el, '$.center.lon') AS DOUBLE) END AS lon,
       CASE WHEN {house} IS NOT NULL AND {street} IS NOT NULL THEN {house} || ' ' || {street} END AS address,
       coalesce({_sql_nonempty(_sql_tag('addr:city'))}, {_sql_nonempty(_sql_tag('is_in:city'))}, a.city) AS city,
       a.region, a.country, {_sql_tag('addr:postcode')} AS zip_code,
       coalesce({_sql_nonempty(_sql_tag('phone'))}, {_sql_nonempty(_sql_tag('contact:phone'))}) AS phone,
       coalesce({_sql_nonempty(_sql_tag('email'))}, {_sql_nonempty(_sql_tag('contact:email'))}) AS email,
       CASE WHEN starts_with({site}, 'http://') OR starts_with({site}, 'https://') THEN {site}
            ELSE 'http://' || {site} END AS website,
       'osm' AS source, 'overpass:' || a.area_name AS source_query"""


_SQL_MAP_IMPORT = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT c.ord, {_sql_map_venue_columns()},
         row_number() OVER (PARTITION BY source_key ORDER BY c.ord, c.position) AS rn
  FROM ({_SQL_MAP_CANDIDATES}) c LEFT JOIN areas a ON c.area = a.area) WHERE rn = 1
"""

MAP_VENUE_IMPORT_SQL = f"""
SELECT source_key, area, name, venue_type, categories, lat, lon, address, city, region, country, zip_code,
       phone, email, website, source, source_query
FROM ({_SQL_MAP_IMPORT})
"""

INGEST_REPORT_SQL = f"""
WITH resp AS (SELECT area, count(*) AS responses,
                     count(*) FILTER (WHERE {_sql_json_array('body', '$.elements')} IS NULL) AS failed
              FROM poi_responses GROUP BY area),
fetched AS (SELECT area, count(*) AS fetched FROM ({_SQL_MAP_CANDIDATES}) GROUP BY area),
added AS (SELECT area, count(*) AS added FROM ({_SQL_MAP_IMPORT}) GROUP BY area),
per AS (SELECT resp.area, responses, failed, coalesce(fetched, 0) AS fetched, coalesce(added, 0) AS added
        FROM resp LEFT JOIN fetched USING (area) LEFT JOIN added USING (area)),
tot AS (SELECT area, sum(responses)::BIGINT AS responses, sum(failed)::BIGINT AS failed,
               sum(fetched)::BIGINT AS fetched, sum(added)::BIGINT AS added
        FROM per GROUP BY ROLLUP (area))
SELECT area, responses, failed, fetched, added, fetched - added AS skipped FROM tot
"""

VENUE_UNION_SQL = f"""
WITH p AS ({RAW_VENUE_INGEST_SQL}),
u AS (SELECT name, city, state_province AS region, address, phone, website, categories, genres, capacity,
             'profiles' AS origin FROM p
      UNION ALL
      SELECT name, city, region, address, phone, website, categories, NULL, NULL, 'map' FROM ({_SQL_MAP_IMPORT}))
SELECT coalesce(name, 'NA') AS name, coalesce(city, 'NA') AS city, coalesce(region, 'NA') AS region,
       coalesce(address, 'NA') AS address, coalesce(phone, 'NA') AS phone, coalesce(website, 'NA') AS website,
       coalesce(categories, 'NA') AS categories, coalesce(genres, 'NA') AS genres,
       CAST(capacity AS BIGINT) AS capacity, origin
FROM u
"""

PAGE_CUTOFF_SQL = f"""
WITH p AS (SELECT ord, kind, regexp_replace(url, '&page=.*$', '') AS source_url, page_label,
                  (status IS NULL OR status <> 200 OR html IS NULL OR {_sql_strip('html')} = '') AS bad,
                  coalesce(regexp_matches(html, '{P.LISTING_BLOCK_PATTERN.replace(chr(39), chr(39) * 2)}'), false)
                      AS has_block
           FROM web_pages WHERE kind IN ('results', 'listing')),
fl AS (SELECT kind, source_url, page_label, min(ord) AS label_ord FROM p WHERE page_label IS NOT NULL
       GROUP BY kind, source_url, page_label),
s AS (SELECT p.*, bad OR (p.kind = 'results' AND fl.label_ord IS NOT NULL AND fl.label_ord < p.ord)
                 OR (p.kind = 'listing' AND NOT has_block) AS stop
      FROM p LEFT JOIN fl ON p.kind = fl.kind AND p.source_url = fl.source_url AND p.page_label = fl.page_label),
fs AS (SELECT kind, source_url, min(ord) AS stop_ord FROM s WHERE stop GROUP BY kind, source_url),
k AS (SELECT s.ord, s.kind, s.source_url FROM s LEFT JOIN fs ON s.kind = fs.kind AND s.source_url = fs.source_url
      WHERE fs.stop_ord IS NULL OR s.ord < fs.stop_ord),
r AS (SELECT ord, kind, source_url,
             CAST(row_number() OVER (PARTITION BY kind, source_url ORDER BY ord) AS INTEGER) AS page_seq FROM k)
SELECT * FROM r
WHERE page_seq <= CASE WHEN kind = 'results' THEN {rules.MAX_RESULT_PAGES} ELSE {rules.MAX_LISTING_PAGES} END
"""

MENTION_VENUE_LINK_SQL = f"""
SELECT m.ord, m.position, m.artist, v.id AS venue_id
FROM ({EVENT_MENTIONS_SQL}) m LEFT JOIN ({VENUE_DEDUP_LOAD_SQL}) v ON m.venue_name = v.name
"""

TABLE_STATS_SQL = f"""
WITH v AS ({VENUE_DEDUP_LOAD_SQL}), f AS ({TICKETING_SCAN_SQL})
SELECT count(*) AS venues, count(*) FILTER (WHERE country = 'CA') AS venues_ca,
       count(*) FILTER (WHERE country = 'US') AS venues_us,
       count(*) FILTER (WHERE coalesce(f.flagged, false)) AS venues_flagged,
       (SELECT count(*) FROM ({CHART_ARTIST_DISCOVERY_SQL})) AS artists
FROM v LEFT JOIN f USING (ord)
"""

_SQL_NO_HOMEPAGE_SCAN = f"""
SELECT ord, e IS NOT NULL AS flagged, e AS evidence FROM (
  SELECT ord, coalesce('domain:' || {_sql_blocklisted(_sql_host(_sql_clean('website')))},
                       CASE WHEN {_sql_known_capacity('capacity')} > {rules.LARGE_ROOM_CAPACITY}
                            THEN 'large_room:' || CAST({_sql_known_capacity('capacity')} AS VARCHAR) END) AS e
  FROM raw_venues)
"""

TICKETING_REFRESH_UNFLAGGED_SQL = f"""
SELECT s.ord, s.flagged OR coalesce(n.flagged, false) AS flagged,
       CASE WHEN s.flagged THEN s.evidence ELSE n.evidence END AS evidence
FROM ({_SQL_NO_HOMEPAGE_SCAN}) s LEFT JOIN ({TICKETING_SCAN_SQL}) n ON s.ord = n.ord AND NOT s.flagged
"""


def _sql_venue_genres() -> str:
    padded = "coalesce(genres, '')"
    whole = f"lower({_sql_strip(padded)})"
    items = (f"list_distinct(list_filter(list_transform(string_split(genres, ','), "
             f"lambda x: lower({_sql_strip('x')})), lambda x: x <> ''))")
    return f"(CASE WHEN {whole} IN {_sql_list(rules.NO_GENRE_VALUES)} THEN []::VARCHAR[] ELSE {items} END)"


GENRE_VALIDATION_SQL = f"""
WITH m AS (SELECT me.ord, me.position, me.artist, {_sql_venue_genres()} AS vg
           FROM ({EVENT_MENTIONS_SQL}) me JOIN raw_venues r ON me.ord = r.ord),
l AS (SELECT query, lower(tags) AS tags FROM ({LISTENER_STATS_SQL}) WHERE matched),
j AS (SELECT m.*, l.tags, l.query IS NOT NULL AS has_record,
             list_sort(list_filter(vg, lambda x: contains(coalesce(l.tags, ''), x))) AS matched
      FROM m LEFT JOIN l ON m.artist = l.query)
SELECT ord, position,
       CASE WHEN has_record THEN array_to_string(matched, ', ') ELSE '' END AS matched_genres,
       CAST(CASE WHEN has_record THEN len(matched) ELSE 0 END AS INTEGER) AS genre_overlap_count,
       CASE WHEN len(vg) = 0 THEN 'venue genres unspecified'
            WHEN has_record AND len(matched) > 0 THEN 'confirmed'
            WHEN has_record THEN 'genre mismatch' ELSE 'unverified' END AS validation
FROM j
"""


# Further jobs of the same builds.

def map_provenance(spark: SparkSession, folder: str) -> DataFrame:
    """Provenance records written by the map import: one per new map venue,
    with the source, the element key and its raw tags."""
    from encore.plans import map_import
    return map_import.run(spark, _t(spark, folder)).provenance


def crawl_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per search region: result pages kept, profile links on them, links
    not yet scraped, raw rows added and pages that failed in one crawl pass."""
    from encore.plans import crawl
    return crawl.run(spark, _t(spark, folder)).report


def artist_store_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """A stored artist table (the chart discovery) refreshed in place:
    resolution and follower backfill for rows still without a count."""
    t = _t(spark, folder)
    from pyspark.sql import functions as F
    found = A.discover_chart_artists(t.chart_responses, t.areas)
    store = found.select("name", F.lit(None).cast("string").alias("spotify_id"),
                         F.lit(None).cast("string").alias("spotify_name"),
                         F.lit(None).cast("string").alias("spotify_url"),
                         F.lit(None).cast("long").alias("spotify_followers"),
                         F.lit(None).cast("string").alias("genres"))
    return A.refresh_artist_store(store, t.search_responses, t.catalog_responses)

_SQL_RESULT_ANCHORS = f"""
SELECT ord, region, CAST(i - 1 AS INTEGER) AS position, hrefs[i] AS href
FROM (SELECT ord, region,
             regexp_extract_all(regexp_extract(html,
                 '(?s)<tbody[^>]*class="[^"]*\\bbg-white\\b[^"]*"[^>]*>(.*?)</tbody>', 1),
                 '<a\\s[^>]*href="([^"]*)"', 1) AS hrefs
      FROM web_pages WHERE kind = 'results' AND status = 200) p, range(1, len(hrefs) + 1) r(i)
"""

_SQL_PROFILE_ANCHORS = f"""
SELECT * FROM ({_SQL_RESULT_ANCHORS})
WHERE contains(href, '{rules.DIRECTORY_HOST}') AND contains(href, '/venues/')
  AND regexp_extract(split_part(split_part(href, '?', 1), '#', 1), '([^/]*)$', 1) NOT IN {_sql_list(P.NON_PROFILE_SLUGS)}
"""

RESULT_LINKS_SQL = f"""
SELECT link, ord AS first_ord, position AS first_position, region FROM (
  SELECT *, row_number() OVER (PARTITION BY link ORDER BY ord, position) AS rn
  FROM (SELECT *, split_part(split_part(href, '?', 1), '#', 1) AS link FROM ({_SQL_PROFILE_ANCHORS})))
WHERE rn = 1
"""

CRAWL_RESUME_SQL = f"""
WITH a AS (SELECT *, {_sql_url_key('href')} AS link_key FROM ({_SQL_PROFILE_ANCHORS})),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY link_key ORDER BY ord, position) AS rn FROM a)
      WHERE rn = 1),
seen AS (SELECT DISTINCT coalesce({_sql_clean('normalized_profile_url')}, {_sql_url_key('profile_url')}) AS k
         FROM raw_venues)
SELECT link_key, {_sql_strip('href')} AS url, region, ord AS first_ord FROM f
WHERE link_key NOT IN (SELECT k FROM seen WHERE k IS NOT NULL)
"""

WORK_CAPS_SQL = f"SELECT link_key, region, first_ord FROM ({CRAWL_RESUME_SQL})"


def _sql_inner(block: str, tag: str, cls: str) -> str:
    pattern = f'<{tag} class="{cls}">([^<]*)<'
    return (f"(CASE WHEN regexp_matches({block}, '{pattern}') "
            f"THEN regexp_extract({block}, '{pattern}', 1) END)")


LISTING_LEADS_SQL = f"""
WITH p AS (SELECT ord, string_split(html, '<div class="listing__content__wrapper">') AS parts
           FROM web_pages WHERE kind = 'listing' AND status = 200),
b AS (SELECT ord, CAST(i - 2 AS INTEGER) AS block, parts[i] AS h FROM p, range(2, len(parts) + 1) r(i)),
f AS (SELECT ord, block,
             {_sql_strip(_sql_inner('h', 'a', 'listing__name--link'))} AS name,
             {_sql_strip(_sql_inner('h', 'span', 'listing__address--full'))} AS address,
             {_sql_strip("replace(" + _sql_inner('h', 'li', 'mlr__item--phone') + ", 'Phone Number', '')")} AS phone,
             coalesce({_sql_strip(_sql_inner('h', 'div', 'listing__relevant_categories'))},
                      '{P.DEFAULT_LISTING_CATEGORY}') AS category
      FROM b),
k AS (SELECT *, coalesce(name, '') || '_' || coalesce(phone, '') AS lead_key FROM f)
SELECT lead_key, name, address, phone, category, ord AS first_ord FROM (
  SELECT *, row_number() OVER (PARTITION BY lead_key ORDER BY ord, block) AS rn FROM k) WHERE rn = 1
"""

"""Queries whose result SQL can state, compared with DuckDB on the sample
tables and on the small table of odd rows (nulls, repeats, repeated keys)."""

import pytest

from encore import jobs
from sqlcheck import assert_same

CASES = [
    ("url_keys", jobs.url_keys, jobs.URL_KEYS_SQL),
    ("website_repair", jobs.website_repair, jobs.WEBSITE_REPAIR_SQL),
    ("known_capacity", jobs.known_capacity, jobs.KNOWN_CAPACITY_SQL),
    ("venue_classify", jobs.venue_classify, jobs.VENUE_CLASSIFY_SQL),
    ("capacity_hints", jobs.capacity_hints, jobs.CAPACITY_HINTS_SQL),
    ("city_tiers", jobs.city_tiers, jobs.CITY_TIERS_SQL),
    ("region_country", jobs.region_country, jobs.REGION_COUNTRY_SQL),
    ("assign_ids", jobs.assign_ids, jobs.ASSIGN_IDS_SQL),
    ("venue_dedup_load", jobs.venue_dedup_load, jobs.VENUE_DEDUP_LOAD_SQL),
    ("schema_upgrade", jobs.schema_upgrade, jobs.SCHEMA_UPGRADE_SQL),
    ("domain_blocklist", jobs.domain_blocklist, jobs.DOMAIN_BLOCKLIST_SQL),
    ("email_extract", jobs.email_extract, jobs.EMAIL_EXTRACT_SQL),
    ("year_extract", jobs.year_extract, jobs.YEAR_EXTRACT_SQL),
    ("owner_extract", jobs.owner_extract, jobs.OWNER_EXTRACT_SQL),
    ("event_mentions", jobs.event_mentions, jobs.EVENT_MENTIONS_SQL),
    ("distinct_mention_names", jobs.distinct_mention_names, jobs.DISTINCT_MENTION_NAMES_SQL),
    ("capacity_medians", jobs.capacity_medians, jobs.CAPACITY_MEDIANS_SQL),
    ("top_provinces", jobs.top_provinces, jobs.TOP_PROVINCES_SQL),
    ("reject_records", jobs.reject_records, jobs.REJECT_RECORDS_SQL),
    ("raw_venue_ingest", jobs.raw_venue_ingest, jobs.RAW_VENUE_INGEST_SQL),
    ("venue_features", jobs.venue_features, jobs.VENUE_FEATURES_SQL),
    ("address_keys", jobs.address_keys, jobs.ADDRESS_KEYS_SQL),
    ("geocode_lookup", jobs.geocode_lookup, jobs.GEOCODE_LOOKUP_SQL),
    ("city_scope", jobs.city_scope, jobs.CITY_SCOPE_SQL),
    ("site_pages", jobs.site_pages, jobs.SITE_PAGES_SQL),
    ("homepage_signals", jobs.homepage_signals, jobs.HOMEPAGE_SIGNALS_SQL),
    ("ticketing_scan", jobs.ticketing_scan, jobs.TICKETING_SCAN_SQL),
    ("website_contact_enrichment", jobs.website_contact_enrichment, jobs.WEBSITE_CONTACT_ENRICHMENT_SQL),
    ("chart_entries", jobs.chart_entries, jobs.CHART_ENTRIES_SQL),
    ("search_hits", jobs.search_hits, jobs.SEARCH_HITS_SQL),
    ("catalog_lookups", jobs.catalog_lookups, jobs.CATALOG_LOOKUPS_SQL),
    ("listener_stats", jobs.listener_stats, jobs.LISTENER_STATS_SQL),
    ("chart_artist_discovery", jobs.chart_artist_discovery, jobs.CHART_ARTIST_DISCOVERY_SQL),
    ("map_venue_import", jobs.map_venue_import, jobs.MAP_VENUE_IMPORT_SQL),
    ("ingest_report", jobs.ingest_report, jobs.INGEST_REPORT_SQL),
    ("venue_union", jobs.venue_union, jobs.VENUE_UNION_SQL),
    ("page_cutoff", jobs.page_cutoff, jobs.PAGE_CUTOFF_SQL),
    ("mention_venue_link", jobs.mention_venue_link, jobs.MENTION_VENUE_LINK_SQL),
    ("table_stats", jobs.table_stats, jobs.TABLE_STATS_SQL),
    ("ticketing_refresh_unflagged", jobs.ticketing_refresh_unflagged, jobs.TICKETING_REFRESH_UNFLAGGED_SQL),
    ("genre_validation", jobs.genre_validation, jobs.GENRE_VALIDATION_SQL),
    ("result_links", jobs.result_links, jobs.RESULT_LINKS_SQL),
    ("crawl_resume", jobs.crawl_resume, jobs.CRAWL_RESUME_SQL),
    ("work_caps", jobs.work_caps, jobs.WORK_CAPS_SQL),
    ("listing_leads", jobs.listing_leads, jobs.LISTING_LEADS_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, data_root, folder_name, name, query, sql):
    import os
    folder = os.path.join(data_root, folder_name)
    assert_same(query(spark, folder), folder, sql)

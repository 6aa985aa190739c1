"""Page extraction on pages built here (made-up venues and hosts), broken
markup included, and on the sample tables."""

from encore import jobs
from encore.functions import rules
from encore.functions.text import url_key
from encore.plans import crawl, refresh
from encore.sources.tables import Tables

PROFILE = ('<html><head><meta property="og:title" content="Made Up Hall - Town, Region">'
           '<meta name="og:locality" content="Town"><meta name="og:region" content="Ontario"></head><body>'
           '<div class="card"><div class="card-body"><h4 class="card-title">Made Up Hall\nEdit</h4>'
           '<p class="mb-0">1 Main St</p><p class="mb-0">Town, Ontario</p><p>(555) 123-4567</p>'
           '<p>Capacity: 1,200</p><p>Age: 19+</p></div></div>'
           '<div class="col col-md-8"><a href="https://facebook.com/madeup">fb</a>'
           '<a href="https://madeup.example.com/">site</a></div>'
           '<span class="category badge badge-secondary">Bar</span>'
           '<div class="card"><h4 class="card-header">Booking Info</h4><div class="card-body">Upgrade now</div></div>'
           '<h5 class="calendar-event-title"> Act One </h5><h5 class="calendar-event-title"> </h5>'
           '<h5 class="calendar-event-title">Act Two')


def _pages(spark, rows):
    return spark.createDataFrame(rows, "ord bigint, url string, final_url string, status int, html string, "
                                       "kind string, region string, page int, page_label string, "
                                       "fetched_at timestamp_ntz")


def test_links_and_resume_on_sample(spark, sf001):
    links = jobs.result_links(spark, sf001)
    assert links.count() > 0
    assert links.where("link LIKE '%?%' OR link LIKE '%#%' OR link LIKE '%/venues/search'").count() == 0
    assert jobs.crawl_resume(spark, sf001).count() <= links.count()


def test_crawl_sets_aside_failed_pages_of_all_kinds(spark, sf001, tmp_path):
    # Made-up pages; the second profile was scraped before.
    rows = [(i, f"https://d.example/{kind}/{i}", None, status, html, kind, "R", 1, "1", None) for i, (kind, status, html) in enumerate([
        ("results", 500, None), ("profile", 404, "gone"), ("profile", 404, "gone"), ("listing", 200, " "), ("directory", 503, None), ("directory", 200, "fine")])]
    tables = Tables(spark, sf001)
    tables.web_pages = _pages(spark, rows)
    seen = tables.web_pages.where("ord = 2").select(url_key("url").alias("link_key"))
    done = crawl.run(spark, tables, seen, seen_path=str(tmp_path / "seen"), rejects_path=str(tmp_path / "rejects"))
    assert sorted(r["ord"] for r in done.rejects.collect()) == [0, 1, 3, 4]
    assert [(r["region"], r["failed"]) for r in done.report.collect()] == [("R", 4)]


def _listing(*slugs):
    links = "".join(f"<a href='https://{rules.DIRECTORY_HOST}/venues/{s}'>{s}</a>" for s in slugs)
    return f"<table><tbody class='bg-white'>{links}</tbody></table>"


def test_refresh_tells_new_listed_gone_and_unchecked_venues(spark, tmp_path):
    # A made-up capture: region B lost a result page.
    base = f"https://{rules.DIRECTORY_HOST}/venues"
    profile = "<h4 class='card-title'>{}</h4><meta name='og:locality' content='{}'>"
    pages = [
        (1, "r1", None, 200, _listing("Old/?x=1", "fresh", "bare"), "results", "A", 1, "1", None),
        (2, "r2", None, 200, _listing("fresh", "far"), "results", "California", 1, "1", None),
        (3, "r3", None, 500, None, "results", "B", 1, "1", None),
        (4, "r4", None, 200, _listing(), "results", "B", 2, "2", None),
        (5, f"{base}/fresh", None, 404, "gone", "profile", "A", None, None, None),
        (6, f"{base}/Fresh/", None, 200, profile.format("Fresh Hall", "Town"), "profile", "A", None, None, None),
        (7, f"{base}/fresh", None, 200, profile.format("Later Name", "Town"), "profile", "A", None, None, None),
        (8, f"{base}/far", None, 200, profile.format("Far Hall", "Nowhere"), "profile", "California", None, None, None),
        (9, f"{base}/old", None, 200, profile.format("Old Hall", "Town"), "profile", "A", None, None, None)]
    raw = [(1, f"{base}/old", " A "), (2, f"{base}/closed", "A"), (3, f"{base}/closed/", "B"), (4, f"{base}/hidden", "B"), (5, f"{base}/lost", "N/A"), (6, None, "A")]
    stored = spark.createDataFrame([(o, u, None, r) for o, u, r in raw], "ord long, profile_url string, normalized_profile_url string, source_province_search string")
    done = refresh.run(spark, _pages(spark, pages), stored, root=str(tmp_path / "refresh"))
    got = {r.link_key.rsplit("/", 1)[1]: (r.status, r.region, r.name, r.city) for r in done.venues.collect()}
    assert got == {"old": ("listed", "A", None, None), "fresh": ("new", "A", "Fresh Hall", "Town"), "bare": ("new", "A", None, None),
                   "far": ("new", "California", "Far Hall", "Nowhere"), "closed": ("gone", "A", None, None), "hidden": ("unchecked", "B", None, None),
                   "lost": ("unchecked", None, None, None)}
    assert [r.name for r in done.new_rows.collect()] == ["Fresh Hall"]  # the other lies outside California's cities
    assert sorted(r.ord for r in done.rejects.collect()) == [3, 5]
    assert {r.region: (r.new, r.listed, r.gone, r.unchecked) for r in done.report.collect()} == {
        "A": (2, 1, 1, 0), "California": (1, 0, 0, 0), "B": (0, 0, 0, 1), None: (0, 0, 0, 1)}

"""What runs leave in their folder, and that a second run adds nothing."""

from pyspark.sql import functions as F

from encore import jobs


def test_second_venue_load_adds_nothing(spark, sf001, tmp_path):
    first = jobs.venue_dedup_load(spark, sf001, root=str(tmp_path / "first"))
    n, store = first.count(), str(tmp_path / "first" / "venues")
    assert jobs.venue_dedup_load(spark, sf001, store, str(tmp_path / "second")).count() == 0
    assert spark.read.parquet(store).count() == n > 0
    runs = [spark.read.parquet(str(tmp_path / run / "runs")).first() for run in ("first", "second")]
    assert [r.rows_written for r in runs] == [n, 0] and runs[0].rows_in == runs[1].rows_in >= n


def test_charts_skip_stored_artists(spark, sf001, tmp_path):
    new = jobs.chart_artist_discovery(spark, sf001, root=str(tmp_path / "first"))
    total = spark.read.parquet(str(tmp_path / "first" / "report")).where("area IS NULL").first()
    assert total.added == new.count() > 0 and total.skipped == total.fetched - total.added
    assert jobs.chart_artist_discovery(spark, sf001, new, str(tmp_path / "second")).count() == 0


def test_links_are_handed_out_once(spark, sf001, tmp_path):
    jobs.crawl_resume(spark, sf001, root=str(tmp_path / "first"))
    seen = spark.read.parquet(str(tmp_path / "first" / "report"))
    assert jobs.crawl_resume(spark, sf001, seen, str(tmp_path / "second")).count() == 0


def test_reports_agree_with_the_rows(spark, sf001, tmp_path):
    def report(job, name):
        rows = job(spark, sf001, root=str(tmp_path / name))
        return rows, spark.read.parquet(str(tmp_path / name / "report"))

    rows, counts = report(jobs.artist_database_build, "artists")
    assert counts.agg(F.sum("n")).first()[0] == rows.count()
    rows, counts = report(jobs.ticketing_scan, "flags")
    assert tuple(counts.first()) == (rows.count(), rows.where("flagged").count())
    rows, counts = report(jobs.venue_artist_validation, "pairs")
    assert counts.first().confirmed == rows.where("validation = 'confirmed'").count()
    _, counts = report(jobs.poi_elements, "elements")
    assert counts.columns == ["area", "count"]


def test_contacts_fill_only_empty_fields(spark, sf001, tmp_path):
    found = jobs.website_contact_enrichment(spark, sf001).where("email IS NOT NULL")
    # An address made up for the test.
    held = found.select("ord", F.when(F.col("ord") % 2 == 0, "kept@example.org").alias("email"),
                        "year_established", "owner", "owner_confidence")
    jobs.website_contact_enrichment(spark, sf001, held, str(tmp_path / "run"))
    emails = {r.ord: r.email for r in found.collect()}
    for r in spark.read.parquet(str(tmp_path / "run" / "venues")).collect():
        assert r.email == (emails[r.ord] if r.ord % 2 else "kept@example.org")


def test_rejects_are_appended(spark, sf001, tmp_path):
    path = str(tmp_path / "rejects")
    n = jobs.reject_records(spark, sf001, path).count()
    assert jobs.reject_records(spark, sf001, path).count() == 2 * n > 0

"""The whole profile crawl over stored pages: result pages (up to where
paging stops) to profile links, links not yet scraped to their fetched
profile pages, pages to 21-column raw venue rows inside the search
region's city list, and failed pages set aside.

The seen-key set is stored between runs under the shared checkpoint folder
(or a caller's path), so a rerun after the new rows are loaded finds none
of them again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions import rules
from encore.functions.text import url_key
from encore.operators.clean import in_city_scope_expr
from encore.session import scratch_path
from encore.sources import pages as P
from encore.sources.tables import Tables


@dataclass
class CrawlRun:
    new_rows: DataFrame
    rejects: DataFrame
    links: DataFrame
    report: DataFrame
    seen_path: str


def run(spark: SparkSession, tables: Tables, seen: DataFrame | None = None, per_region_cap: int = 0,
        host: str = rules.DIRECTORY_HOST, seen_path: str | None = None,
        rejects_path: str | None = None) -> CrawlRun:
    """One crawl pass.  ``seen`` holds stored keys (``link_key``); by
    default they come from the scraped venue rows.  Failed pages of every
    kind, but for profiles already seen, are appended to ``rejects_path`` (a new folder by default) and the pass
    goes on without them."""
    pages = tables.web_pages
    seen = seen if seen is not None else P.seen_profile_keys(tables.raw_venues)
    kept_pages = P.page_cutoff(pages).select("ord")
    result_pages = pages.join(kept_pages, "ord", "left_semi")
    links = P.work_caps(P.unseen_links(result_pages, seen, host), per_region_cap)
    in_scope = P.profiles_of(pages, links, host).where(in_city_scope_expr())
    rejects_path = rejects_path or scratch_path(spark, "crawl-rejects")
    # Profile pages scraped in an earlier pass are no part of this one.
    failed = P.reject_records(pages.where(F.col("kind") != "profile")).unionByName(
        P.reject_records(pages.where(F.col("kind") == "profile")).withColumn("link_key", url_key(F.col("url")))
        .join(seen, "link_key", "left_anti").drop("link_key"))
    failed.write.mode("append").parquet(rejects_path)
    rejects = spark.read.parquet(rejects_path)
    path = seen_path or scratch_path(spark, "seen-profile-keys")
    new_keys = in_scope.select(F.col("normalized_profile_url").alias("link_key"))
    seen.select("link_key").unionByName(new_keys).distinct().write.mode("errorifexists").parquet(path)
    def count_by_region(df: DataFrame, region: str, name: str) -> DataFrame:
        return df.groupBy(F.col(region).alias("region")).agg(F.count(F.lit(1)).alias(name))

    all_links = P.result_links(result_pages, host)
    parts = [count_by_region(pages.join(kept_pages, "ord", "left_semi").where(F.col("kind") == "results"),
                             "region", "result_pages"),
             count_by_region(all_links, "region", "links"),
             count_by_region(links, "region", "unseen"),
             count_by_region(in_scope, "source_province_search", "added"),
             count_by_region(rejects, "region", "failed")]
    per_region = parts[0]
    for p in parts[1:]:
        per_region = per_region.join(p, "region", "full")
    per_region = per_region.na.fill(0, ["result_pages", "links", "unseen", "added", "failed"])
    return CrawlRun(in_scope, rejects, links, per_region, path)

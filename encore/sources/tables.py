"""Input tables.

Each input is one Parquet table in a folder.  Readers take the folder as an
argument and pin the schema, so a changed file fails loudly instead of
silently changing types, and column pruning reaches the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 21 text columns of a scraped venue row, in file order.
RAW_VENUE_COLUMNS = [
    "name", "city", "state_province", "zip_code", "address", "phone", "website",
    "categories", "genres", "capacity", "age_restriction", "rating",
    "description", "booking_info", "facebook", "instagram", "upcoming_events",
    "profile_url", "normalized_profile_url", "source_province_search",
    "scraped_at",
]

# Header names of the same columns in CSV exports of the crawler.
RAW_VENUE_CSV_HEADERS = [
    "Name", "City", "State/Province", "Zip_Code", "Address", "Phone", "Website",
    "Categories", "Genres", "Capacity", "Age_Restriction", "Rating",
    "Description", "Booking_Info", "Facebook", "Instagram", "Upcoming_Events",
    "Profile_URL", "Normalized_Profile_URL", "Source_Province_Search",
    "Scraped_At",
]

# Further text columns of a file of estimated venues, and their header names.
ESTIMATE_HEADERS = {
    "venue_type": "venue_type", "lat": "lat", "lon": "lon", "raw_building_area_sqft": "Raw_Building_Area_SqFt",
    "building_area_sqft": "Building_Area_SqFt", "multi_tenant_flag": "Multi_Tenant_Flag", "heuristic_capacity": "heuristic_capacity",
    "estimated_capacity": "Estimated_Capacity", "estimated_capacity_low": "Estimated_Capacity_Low",
    "estimated_capacity_high": "Estimated_Capacity_High", "estimation_method": "Estimation_Method", "confidence": "Confidence",
}

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()

LATLON = T.StructType([T.StructField("lon", _D), T.StructField("lat", _D)])

SCHEMAS: dict[str, T.StructType] = {
    "raw_venues": T.StructType(
        [T.StructField("ord", _L, False)] + [T.StructField(c, _S) for c in RAW_VENUE_COLUMNS]),
    "web_pages": T.StructType([
        T.StructField("ord", _L, False), T.StructField("url", _S, False),
        T.StructField("final_url", _S), T.StructField("status", _I),
        T.StructField("html", _S), T.StructField("kind", _S),
        T.StructField("region", _S), T.StructField("page", _I),
        T.StructField("page_label", _S), T.StructField("fetched_at", T.TimestampNTZType()),
    ]),
    "areas": T.StructType([
        T.StructField("ord", _L, False), T.StructField("area", _S, False),
        T.StructField("area_name", _S), T.StructField("city", _S),
        T.StructField("region", _S), T.StructField("country", _S),
    ]),
    "poi_responses": T.StructType([
        T.StructField("ord", _L, False), T.StructField("area", _S, False), T.StructField("body", _S)]),
    "chart_responses": T.StructType([
        T.StructField("ord", _L, False), T.StructField("area", _S, False),
        T.StructField("page", _I, False), T.StructField("body", _S)]),
    "search_responses": T.StructType([
        T.StructField("ord", _L, False), T.StructField("query", _S, False), T.StructField("body", _S)]),
    "listener_responses": T.StructType([
        T.StructField("ord", _L, False), T.StructField("query", _S, False), T.StructField("body", _S)]),
    "catalog_responses": T.StructType([
        T.StructField("ord", _L, False), T.StructField("body", _S)]),
    "geocodes": T.StructType([
        T.StructField("ord", _L, False), T.StructField("address_key", _S, False),
        T.StructField("lat", _D), T.StructField("lon", _D)]),
    "buildings": T.StructType([
        T.StructField("building_id", _L, False),
        T.StructField("tags", T.MapType(_S, _S)),
        T.StructField("parts", T.ArrayType(T.ArrayType(T.ArrayType(LATLON)))),
    ]),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read input table `name` from `folder` with its fixed schema."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


class Tables:
    """Lazy access to the input tables of one folder: ``Tables(spark, d).raw_venues``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)


def read_raw_venue_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read crawler CSV exports as all-text raw venue rows.

    Quoted fields may hold newlines and doubled quotes.  Header names map to
    the snake-case columns; absent columns are added empty, and ``ord``
    increases with each row's position in its file and is stable for a given
    set of files, so "first" keeps its meaning.  A missing
    path reads as zero rows.
    """
    from pyspark.sql import functions as F

    try:
        df = (spark.read.option("header", True).option("multiLine", True)
              .option("escape", '"').option("inferSchema", False).csv(path))
    except Exception as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
        return spark.createDataFrame([], SCHEMAS["raw_venues"])
    present = set(df.columns)
    cols = []
    for header, name in zip(RAW_VENUE_CSV_HEADERS, RAW_VENUE_COLUMNS):
        if header in present:
            cols.append(F.col(f"`{header}`").cast("string").alias(name))
        elif name in present:
            cols.append(F.col(name).cast("string").alias(name))
        else:
            cols.append(F.lit(None).cast("string").alias(name))
    return df.select(F.monotonically_increasing_id().alias("ord"), *cols)


def read_keyed_json(spark: SparkSession, path: str, value_schema) -> DataFrame:
    """Read JSON files that each hold one object of key to record (a cache
    written by an earlier run) as rows of ``key`` and ``value``.  Each file
    is one record of text, so such caches should be converted to Parquet
    once; a missing path gives no rows."""
    from pyspark.sql import functions as F
    from pyspark.sql import types as T
    if isinstance(value_schema, str):
        value_schema = spark.createDataFrame([], f"v {value_schema}").schema["v"].dataType
    try:
        text = spark.read.text(path, wholetext=True)
    except Exception as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
        return spark.createDataFrame([], T.StructType([T.StructField("key", T.StringType()),
                                                       T.StructField("value", value_schema)]))
    parsed = text.select(F.from_json("value", T.MapType(T.StringType(), value_schema)).alias("m"))
    return parsed.select(F.explode("m").alias("key", "value"))

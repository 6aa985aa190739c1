"""Rule tables: keywords, thresholds, lists and patterns.

These values define results, so they are stated here once, as plain data.
Operators take them as defaults and accept overrides.
"""

from __future__ import annotations

# Null tokens: pandas' default missing-value spellings, matched on trimmed text
# (the empty string included).
NULL_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

# Venue types in classification order, each with its keywords (any substring
# of lowercased categories + description selects the type).
VENUE_TYPE_KEYWORDS = [
    ("club", ["club", "nightclub", "night club", "dance"]),
    ("bar", ["bar", "pub", "tavern", "taproom", "lounge", "saloon", "alehouse"]),
    ("restaurant", ["restaurant", "cafe", "café", "bistro", "diner", "grill",
                    "eatery", "kitchen", "coffee", "pizzeria"]),
    ("theatre", ["theatre", "theater", "concert hall", "opera", "arena",
                 "amphitheatre", "auditorium", "playhouse"]),
    ("festival", ["festival", "fest"]),
    ("gallery", ["gallery", "art gallery", "arts centre", "arts center"]),
    ("venue", ["music venue", "venue", "rental", "ballroom", "hall"]),
]
DEFAULT_VENUE_TYPE = "venue"

# Square feet per person, by venue type (building-code style occupancy).
SQFT_PER_PERSON = {
    "bar": 7, "club": 7, "theatre": 7,
    "restaurant": 15, "gallery": 12,
    "festival": 10, "venue": 10,
}
DEFAULT_SQFT_PER_PERSON = 10

# Footprint above which a building is taken to hold several tenants (sq ft).
MULTI_TENANT_SQFT = {
    "bar": 8_000, "club": 8_000,
    "restaurant": 15_000,
    "theatre": 50_000,
    "festival": 100_000,
    "gallery": 12_000, "venue": 12_000,
}
DEFAULT_MULTI_TENANT_SQFT = 12_000

FRONT_OF_HOUSE_SHARE = 0.60
MULTI_TENANT_DIVISOR = 4
SQM_TO_SQFT = 10.7639

# Address words that mark a unit inside a larger building.
UNIT_PATTERN = r"(?i)\b(unit|suite|floor|level|ste|apt)\b|#\d"

# Building tag words that fit each venue type.
BUILDING_TAG_WORDS = {
    "bar": ["bar", "pub"],
    "club": ["nightclub", "club"],
    "restaurant": ["restaurant", "cafe", "fast_food"],
    "theatre": ["theatre", "cinema", "arts_centre"],
    "gallery": ["gallery", "arts_centre"],
}

# Canadian province and territory codes (plus two aliases) to full names.
PROVINCE_NAMES = {
    "ON": "Ontario", "QC": "Quebec", "BC": "British Columbia",
    "AB": "Alberta", "MB": "Manitoba", "NS": "Nova Scotia",
    "NB": "New Brunswick", "SK": "Saskatchewan",
    "NL": "Newfoundland and Labrador", "NF": "Newfoundland and Labrador",
    "PE": "Prince Edward Island", "PEI": "Prince Edward Island",
    "YT": "Yukon", "NT": "Northwest Territories", "NU": "Nunavut",
}

# Regions that make a venue Canadian: the 13 codes and the English names.
CANADA_CODES = ["AB", "BC", "MB", "NB", "NL", "NS", "NT", "NU", "ON", "PE",
                "QC", "SK", "YT"]
CANADA_NAMES = [
    "ontario", "quebec", "british columbia", "alberta", "manitoba",
    "nova scotia", "new brunswick", "saskatchewan", "newfoundland and labrador",
    "prince edward island", "yukon", "northwest territories", "nunavut",
]

# City size classes: tier 1 major metros, tier 2 mid-size cities; others are 3.
CITY_TIER_1 = [
    "toronto", "montreal", "montréal", "vancouver", "calgary", "edmonton",
    "ottawa", "winnipeg", "quebec city", "québec", "quebec",
    "hamilton", "kitchener", "london", "halifax", "victoria", "windsor",
    "saskatoon", "regina", "st. catharines", "st catharines",
    "mississauga", "brampton", "surrey", "laval", "markham", "vaughan",
    "gatineau", "longueuil", "burnaby", "richmond", "oakville", "burlington",
    "barrie", "oshawa", "sherbrooke", "kelowna", "abbotsford",
]
CITY_TIER_2 = [
    "kingston", "trois-rivieres", "trois-rivières", "guelph", "cambridge",
    "whitby", "ajax", "milton", "moncton", "saint john", "fredericton",
    "thunder bay", "sudbury", "kanata", "nanaimo", "lethbridge",
    "peterborough", "st. john's", "st johns", "saint john's",
    "red deer", "medicine hat", "kamloops", "chilliwack", "drummondville",
    "saint-jérôme", "saint-jerome", "saguenay", "lévis", "levis",
    "saanich", "richmond hill", "north vancouver", "west vancouver",
    "new westminster", "coquitlam", "delta", "saint-hyacinthe",
    "shawinigan", "rimouski", "granby", "victoriaville", "salaberry-de-valleyfield",
    "brandon", "prince albert", "moose jaw", "charlottetown", "sydney",
    "cape breton", "truro", "new glasgow", "yellowknife", "whitehorse",
]

# Crawl scope: search regions whose venues are kept only in these cities.
REGION_CITIES = {
    "New York": ["New York", "Brooklyn", "Manhattan", "Queens", "Bronx", "Staten Island"],
    "California": ["Los Angeles", "Hollywood", "West Hollywood", "Santa Monica", "Long Beach", "Pasadena"],
    "Illinois": ["Chicago"],
    "Tennessee": ["Nashville"],
    "Texas": ["Austin"],
}

# Capacity phrases in venue descriptions; group 1 is the number.
CAPACITY_PATTERNS = [
    r"(?i)capacity\s*(?:of|is|:|=)?\s*(\d{2,5})",
    r"(?i)(\d{2,5})[-\s]*(?:person|people|seat|cap)\s*(?:capacity|venue|hall|theatre)?",
    r"(?i)holds?\s*(?:up\s*to\s*)?(\d{2,5})\s*(?:people|persons|guests|patrons)",
    r"(?i)seats?\s*(?:up\s*to\s*)?(\d{2,5})",
    r"(?i)(\d{2,5})[-\s]*seat\s*(?:venue|theatre|theater|hall|auditorium|room)",
    r"(?i)room\s*for\s*(\d{2,5})",
    r"(?i)accommodat(?:e|es|ing)\s*(?:up\s*to\s*)?(\d{2,5})",
    r"(?i)audience\s*of\s*(?:up\s*to\s*)?(\d{2,5})",
]
CAPACITY_HINT_MIN = 20
CAPACITY_HINT_MAX = 30_000

# Ticketing sellers: host blocklist (checked in this order), brand words and
# the iframe source pattern.
TICKETING_DOMAINS = [
    "ticketmaster.com", "ticketmaster.ca",
    "livenation.com", "livenation.ca",
    "axs.com",
    "seetickets.us", "seetickets.com",
    "etix.com",
    "ticketweb.com",
    "stubhub.com",
]
TICKETING_BRAND_PATTERN = (
    r"(?i)\b(?:ticketmaster|live\s*nation|axs|see\s*tickets|etix|ticketweb)\b"
)
TICKETING_IFRAME_PATTERN = (
    r"(?i)<iframe[^>]*src\s*=\s*[\"'][^\"']*"
    r"(?:ticketmaster|livenation|axs|etix|seetickets|ticketweb)\."
)
LARGE_ROOM_CAPACITY = 2000

# Contact details on venue web pages.
CONTACT_PATHS = ["", "about", "about-us", "contact", "contact-us"]
EMAIL_PATTERN = r"(?i)\b[\w.+-]+@[\w-]+\.[\w.-]+\b"
EMAIL_IMAGE_SUFFIX = r"(?i)\.(png|jpg|jpeg|gif|svg|webp)$"
YEAR_PATTERN = r"(?i)(?:established|est\.?|since|founded|opened)\s+(?:in\s+)?(\d{4})"
OWNER_PATTERNS = [
    r"(?:owner|owned by|proprietor)[:\s]+([A-Z][A-Za-z'-]+(?:\s+[A-Z][A-Za-z'-]+){0,3})",
    r"(?i)founded\s+by\s+([A-Z][A-Za-z'-]+(?:\s+[A-Z][A-Za-z'-]+){0,3})",
]
EARLIEST_YEAR = 1700
AS_OF_YEAR = 2026

# Venues whose websites are searched for contact details, by upper capacity bound.
TOP_VENUES = 200

# Follower tiers: half-open [low, high) buckets.
ARTIST_TIERS = [
    ("10k-25k", 10_000, 25_000),
    ("25k-50k", 25_000, 50_000),
    ("50k-75k", 50_000, 75_000),
    ("75k-100k", 75_000, 100_000),
]
OUT_OF_RANGE_TIER = "out_of_range"

# Artist name matching.
NAME_MATCH_THRESHOLD = 0.6
GENRES_KEPT = 8
NO_GENRE_VALUES = ["", "n/a", "all genres"]

# Map elements that count as music venues.
MUSIC_AMENITIES = ["bar", "pub", "nightclub", "theatre", "music_venue"]
MUSIC_LEISURE = "concert_hall"
AMENITY_VENUE_TYPE = {"bar": "bar", "pub": "bar", "nightclub": "club",
                      "theatre": "theatre", "music_venue": "venue"}

# Crawl paging limits.
MAX_RESULT_PAGES = 50
MAX_LISTING_PAGES = 20
MAX_CHART_PAGES = 5
DIRECTORY_HOST = "gigdirectory.example.com"

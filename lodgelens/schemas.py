"""Schemas of the tables in a data folder."""

from __future__ import annotations

from collections.abc import Mapping

Columns = Mapping[str, str]
"""Ordered mapping of column names to Spark SQL types."""

LISTINGS: Columns = {
    "id": "bigint",
    "name": "string",
    "description": "string",
    "host_id": "bigint",
    "host_name": "string",
    "host_listings_count": "double",
    "street": "string",
    "city": "string",
    "state": "string",
    "zipcode": "string",
    "country": "string",
    "latitude": "double",
    "longitude": "double",
    "room_type": "string",
    "accommodates": "bigint",
    "amenities": "string",
    "price": "string",
    "minimum_nights": "bigint",
    "number_of_reviews": "double",
    "reviews_per_month": "double",
}
CLEAN_LISTINGS: Columns = {**LISTINGS, "zipcode": "int", "price": "double"}
CALENDAR: Columns = {"listing_id": "bigint", "date": "date", "available": "string"}
REVIEWS: Columns = {
    "listing_id": "bigint",
    "id": "bigint",
    "date": "date",
    "reviewer_id": "bigint",
    "reviewer_name": "string",
    "comments": "string",
}
LABELS: Columns = {"id": "bigint", "neighbourhood": "string", "city": "string"}
BOUNDARIES: Columns = {
    "feature_idx": "bigint",
    "neighbourhood": "string",
    "neighbourhood_group": "string",
    # Nested as polygon, ring, vertex, [longitude, latitude].
    "coordinates": "array<array<array<array<double>>>>",
}
STAY_REQUESTS: Columns = {
    "request_id": "bigint",
    "listing_id": "bigint",
    "date": "date",
    "price_pct": "double",
    "radius_km": "double",
    "n": "int",
}
KEYWORD_REQUESTS: Columns = {
    "request_id": "bigint",
    "flag": "string",
    "listing_id": "bigint",
    "neighbourhood": "string",
}
UPDATE_VERSION: Columns = {"scraped_at": "timestamp_ntz", "update_id": "bigint"}
"""Version columns that order updates to the same row. Greater values are newer."""

TABLES: Mapping[str, Columns] = {
    "listings": LISTINGS,
    "calendar": CALENDAR,
    "reviews": REVIEWS,
    "neighbourhood_labels": LABELS,
    "boundaries": BOUNDARIES,
    "stay_requests": STAY_REQUESTS,
    "keyword_requests": KEYWORD_REQUESTS,
    "listing_updates": {**UPDATE_VERSION, "removed": "boolean", **LISTINGS},
    "calendar_updates": {**UPDATE_VERSION, **CALENDAR},
    "boundary_files": {"file_name": "string", "content": "string"},
    "export_lines": {"file_name": "string", "line_no": "bigint", "line": "string"},
}


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())

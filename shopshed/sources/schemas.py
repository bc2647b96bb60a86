"""Declared schemas of the input tables. No table has a primary key, and all columns are nullable."""

SCHEMAS = {
    "blocks": "block_id string, zone_id string, city string, lon double, lat double, spend double",
    "stores": "store string, city string, store_format string, lon double, lat double, "
    "sales_area double, factor double",
    "store_zones": "store string, zone_id string",
    "sites": "scenario_id string, store string, lon double, lat double, sales_area double, radius_km double",
    "weights": "scenario_id string, zone_id string, store string, weight double",
    "factors": "scenario_id string, store string, factor double",
    "block_filter": "scenario_id string, block_id string",
    "formats": "scenario_id string, store_format string",
    "sheet_rows": "scenario_id string, sheet string, row_no int, cells array<string>",
    "site_requests": "request_id bigint, scenario_id string, request_kind string, requested_at timestamp, "
    "lon double, lat double, radius_km double, store string, sales_area double",
    "block_revisions": "revision_id bigint, block_id string, zone_id string, city string, lon double, lat double, "
    "spend double, retired boolean, revised_at timestamp",
    "receipts": "receipt_id bigint, card_id bigint, block_id string, store string, amount double, paid_at timestamp",
    "place_costs": "place_kind string, place string, chain string, running_cost double",
}

# Zone polygons are stored in the blocks table and are far larger than its other columns, so only map jobs read them.
OUTLINE_SCHEMA = "zone_id string, zone_polygon string"


def column_types(schema: str) -> dict[str, str]:
    """Parse a declared DDL schema into an ordered mapping of column name to type."""
    return dict(field.split() for field in schema.split(", "))

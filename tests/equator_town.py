"""Test data for a synthetic town on the equator, where distance is the longitude difference times 111,195.08 m."""

BLOCKS = [
    ("b1", "Z1", "A", 0.001, 0.0, 1000.0),
    ("b2", "Z1", "A", 0.003, 0.0, 2000.0),
    ("b3", "Z2", "A", 0.008, 0.0, 1500.0),
    ("b4", "Z2", "A", 0.014, 0.0, 500.0),
    ("b5", "Z3", "A", 0.050, 0.0, 800.0),
]
STORES = [
    ("S1", "A", "super", 0.005, 0.0, 2000.0, 1.0),
    ("S2", "A", "discount", 0.017, 0.0, 600.0, 0.5),
    ("S3", "B", "super", 0.004, 0.0, 900.0, 1.0),
    ("S4", "A", "hyper", 0.030, 0.0, 5000.0, 2.0),
    ("S5", "A", "  ", 0.051, 0.0, 300.0, 0.3),
    ("S6", "A", None, 0.060, 0.0, 300.0, 0.3),
]
STORE_ZONES = [
    ("S1", "Z1"),
    ("S1", "Z1"),
    ("S4", "Z2"),
    ("S5", "Z3"),
    ("GHOST", "Z1"),
    (None, "Z2"),
]
MARKET = {"blocks": BLOCKS, "stores": STORES, "store_zones": STORE_ZONES}

SITE = ("NEW", 0.0, 0.0, 1500.0, 1.0)
WEIGHTS = [
    ("Z1", "NEW", 1.0),
    ("Z1", "S1", 1.0),
    ("Z2", "NEW", 0.5),
    ("Z2", "S2", 1.0),
    ("Z2", "S4", 1.0),
]
FACTORS = [("NEW", 1.5), ("S1", 1.0), ("S2", 0.5), ("S4", 2.0)]

# Hand-calculated (zone, store, capture) rows.
EXPECTED_CAPTURE = [
    ("Z1", "NEW", 1857.13),
    ("Z1", "S1", 1142.87),
    ("Z2", "NEW", 663.0),
    ("Z2", "S2", 588.29),
    ("Z2", "S4", 748.71),
]

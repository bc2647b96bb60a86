"""A small synthetic market dataset with deliberate data quality issues.

One town straddles the antimeridian and one is near the North Pole. The data is skewed: one zone has a third of the blocks.
"""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta, timezone

TOWNS = {"Dateline": (179.995, -16.5), "Far North": (40.0, 89.9), "": (-0.004, -0.003)}
EDGE_CASE_NAMES = [
    "",
    " padded ",
    'O\'Hara, "B" `2.º`',
    "two\nlines",
    "ÑANDÚ",
    "ñandú",
    "\U0001f6d2",
    "\uff5e",
    "a\\",
    "07",
]
EDGE_CASE_SCENARIO_IDS = [
    "",
    "año/v=2",
    "007",
    "a b+c%20*~",
    "..",
    "S1",
    "s1",
    "x" * 300,
    "Ampliación ñ " * 12,
]
FORMATS = [
    "super",
    "super",
    "express",
    "express",
    "hyper",
    "SUPER",
    "super ",
    "",
    "\t",
    "\xa0",
    None,
]
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -999.0]
CELLS = ["1", "1", "1", "0.5", "2e0", " .25 ", "+3.", "0", "0", "", None, "-1"]
CELLS += ["0,5", "NaN", "50%", "1e999", "1d", "\t1"]
START = datetime(2025, 1, 29, tzinfo=timezone.utc)


class _DataGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def near(
        self, town: str, east_m: float = 0.0, spread_m: float = 1500.0
    ) -> tuple[float, float]:
        lon, lat = TOWNS[town]
        lon += (
            (east_m + self.random.uniform(0, spread_m))
            / 111_195
            / math.cos(math.radians(lat))
        )
        return round((lon + 180) % 360 - 180, 6), round(
            lat + self.random.uniform(0, spread_m) / 111_195, 6
        )

    def amount(self, max_value: float) -> float:
        return round(self.random.uniform(max_value / 50, max_value), 2)

    def moment(self) -> datetime:
        return START + timedelta(
            days=self.random.randrange(0, 70, 3), microseconds=self.pick([0, 0, -1])
        )

    def spoil(
        self, rows: list[tuple], rate: float = 0.03, spare: tuple[int, ...] = ()
    ) -> list[tuple]:
        """Inject nulls, invalid numbers and duplicate rows. Column indices in ``spare`` are never corrupted."""

        def maybe_corrupt(column_index: int, value: object) -> object:
            if column_index in spare or self.random.random() > rate:
                return value
            return self.pick(EDGE_CASE_NUMBERS) if isinstance(value, float) else None

        dirty_rows = [
            tuple(
                maybe_corrupt(column_index, value)
                for column_index, value in enumerate(row)
            )
            for row in rows
        ]
        dirty_rows += self.random.sample(dirty_rows, len(dirty_rows) // 12)
        self.random.shuffle(dirty_rows)
        return dirty_rows


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    gen = _DataGenerator(seed)
    zones = {
        f"0{town_index}{zone_index}": (town, 500.0 * zone_index)
        for town_index, town in enumerate(TOWNS)
        for zone_index in range(5)
    }
    block_zones = [*zones] * 14 + ["001"] * 90
    blocks = [
        (
            f"{i:04d}",
            zone,
            zones[zone][0],
            *gen.near(*zones[zone], 500),
            gen.amount(9000),
        )
        for i, zone in enumerate(block_zones)
    ]
    store_names = EDGE_CASE_NAMES + [
        f"{brand} {i}" for brand in ("Alfa", "Beta") for i in range(10)
    ]
    stores = [
        (
            name,
            town := gen.pick([*TOWNS]),
            gen.pick(FORMATS),
            *gen.near(town),
            gen.amount(3000),
            gen.amount(3),
        )
        for name in store_names
    ]
    stores.append(("Alfa twin", *stores[-1][1:]))
    stores.append(
        ("Beta on a block", blocks[3][2], "super", *blocks[3][3:5], 100.0, 1.0)
    )
    store_names += ["Alfa twin", "ghost"]

    conflicting_blocks = [(blocks[0][0], *blocks[1][1:]), (*blocks[2][:5], 1.25)]
    zone_polygons = {
        zone: _make_polygon_wkt(gen, *location) for zone, location in zones.items()
    }
    return {
        "blocks": gen.spoil(
            [
                (*row, zone_polygons[row[1]][: gen.pick([None] * 9 + [30])])
                for row in blocks + conflicting_blocks
            ]
        ),
        "stores": gen.spoil([*stores, (stores[12][0], *stores[13][1:])]),
        "store_zones": gen.spoil(
            [
                (row[0], zone)
                for row in stores
                for zone in zones
                if gen.random.random() < _link_probability(row[1], zones[zone][0])
            ]
            + [("ghost", "001"), ("Alfa 1", "nowhere")]
        ),
        **_make_scenario_tables(gen, [*zones, "nowhere"], store_names, blocks),
        **_make_logs(gen, zones, store_names, blocks),
        "place_costs": _make_place_costs(gen, store_names),
    }


def _make_place_costs(gen: _DataGenerator, store_names: list[str]) -> list[tuple]:
    places = [("store", name) for name in store_names] + [
        ("site", f"study {i}") for i in range(20)
    ]
    chains = ["Alfa"] * 4 + ["Beta", "Beta", "Alfa "]
    return gen.spoil(
        [
            (*place, gen.pick(chains), float(round(gen.amount(9000))))
            for place in places
        ],
        0.1,
        (0, 1),
    )


def _link_probability(store_town: str, zone_town: str) -> float:
    return 0.4 if store_town == zone_town else 0.005


def _make_polygon_wkt(gen: _DataGenerator, town: str, east_m: float) -> str:
    vertices = [gen.near(town, east_m - 300, 1500) for _ in range(6)]
    return (
        "POLYGON(("
        + ", ".join(f"{lon:.6f} {lat:.6f}" for lon, lat in [*vertices, vertices[0]])
        + "))"
    )


def _make_scenario_tables(
    gen: _DataGenerator, zones: list[str], store_names: list[str], blocks: list[tuple]
) -> dict[str, list[tuple]]:
    sample = gen.random.sample
    tables = {
        name: [] for name in ("sites", "weights", "factors", "block_filter", "formats")
    }
    sheet_rows = []
    for scenario in (
        EDGE_CASE_SCENARIO_IDS
        + [f"study {i}" for i in range(16)]
        + ["on a block", "no pull"]
    ):
        candidate = gen.pick(["NEW", "NEW", "NEW 2", gen.pick(store_names)])
        position = (
            blocks[5][3:5] if scenario == "on a block" else gen.near(gen.pick([*TOWNS]))
        )
        radius_km = gen.pick([0.1, 0.7, 0.7, 1.5, 1.5, 30.0, 0.0, 25_000.0])
        tables["sites"].append(
            (scenario, candidate, *position, gen.amount(3000), radius_km)
        )
        served_zones, stores = [blocks[5][1], *sample(zones, 4)], [
            candidate,
            *sample(store_names, 4),
        ]
        weights = [1.0, 1.0, 1.0, 0.5, 0.5, 2.0, 0.3, -0.1]
        tables["weights"] += [
            (scenario, zone, store, gen.pick(weights))
            for zone in served_zones
            for store in stores
        ]
        tables["factors"] += [
            (scenario, store, 0.0 if scenario == "no pull" else gen.amount(3))
            for store in stores
        ]
        tables["block_filter"] += [
            (scenario, row[0]) for row in sample(blocks, gen.pick([0, 0, 8]))
        ]
        tables["formats"] += [
            (scenario, name)
            for name in sample(FORMATS + ["--todos--"] * 4, gen.pick([0, 1, 3]))
        ]
        sheets = {
            "weights": [
                [
                    None,
                    gen.pick([candidate] * 5 + ["", "Other"]),
                    *sample([*store_names, None, candidate], 4),
                ]
            ]
            + [
                [zone, *sample(CELLS[:7], 1), *sample(CELLS, gen.pick([2, 4, 6]))]
                for zone in [*served_zones, "", served_zones[0]]
            ]
            + [[gen.pick(zones), *sample(CELLS, 5)], []],
            "factors": [
                gen.pick(
                    [["nombre", "factor"]] * 4
                    + [["factor", "nombre"], ["nombre", "Factor"]]
                )
            ]
            + [[store, gen.pick(CELLS[:12])] for store in [*stores, None]],
            "block_filter": [["ID_MANZANAS"]]
            + [[row[0]] for row in sample(blocks, gen.pick([0, 6]))],
            "formats": [["note", "Formatos", "Formatos"]]
            + [["", name, "x"] for name in sample(FORMATS, 2)],
        }
        for sheet, lines in sheets.items():
            numbered_rows = list(enumerate(lines))[
                gen.pick([0] * 8 + [1, len(lines)]) :
            ]
            sheet_rows += [
                (scenario, sheet, row_no, cells) for row_no, cells in numbered_rows
            ]
    tables["sites"] += [
        ("same circle", *tables["sites"][8][1:]),
        ("study 1", *tables["sites"][0][1:]),
    ]
    return {
        **{name: gen.spoil(rows, 0.02) for name, rows in tables.items()},
        "sheet_rows": sheet_rows,
    }


def _make_logs(
    gen: _DataGenerator,
    zones: dict[str, tuple],
    store_names: list[str],
    blocks: list[tuple],
) -> dict[str, list[tuple]]:
    scenarios = (
        EDGE_CASE_SCENARIO_IDS
        + ["busy"] * 8
        + [f"{prefix} {i}" for prefix in ("study", "new") for i in range(8)]
    )
    request_types = ["discover"] * 4 + ["evaluate"] * 5 + ["Discover"]
    requests = [
        (
            request_id,
            gen.pick(scenarios),
            gen.pick(request_types),
            gen.moment(),
            *gen.near(gen.pick([*TOWNS])),
        )
        + (gen.pick([0.6, 1.2, -1.0]), gen.pick(store_names), gen.amount(3000))
        for request_id in range(90)
    ]
    block_ids = [row[0] for row in blocks]
    revised_block_ids = block_ids[:40] + block_ids[:1] * 20 + ["new 1", "new 2"]
    revisions = [
        (
            revision_id,
            gen.pick(revised_block_ids),
            zone := gen.pick([*zones, "new zone"]),
            "Dateline",
        )
        + (
            *gen.near(*zones.get(zone, ("", 0.0)), 500),
            gen.amount(9000),
            gen.random.random() < 0.2,
            gen.moment(),
        )
        for revision_id in range(90)
    ]
    receipts = [
        (
            receipt_id,
            gen.random.randrange(200),
            gen.pick(block_ids),
            gen.pick(store_names),
            gen.amount(80),
            gen.moment(),
        )
        for receipt_id in range(1500)
    ]
    return {
        "site_requests": gen.spoil(requests, spare=(0, 3)),
        "block_revisions": gen.spoil(revisions, spare=(0, 8)),
        "receipts": gen.spoil(receipts, spare=(0, 5)),
    }

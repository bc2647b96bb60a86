"""Brute-force checks for the approximation, search and ML jobs. Each takes a job's result and its data directory."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from functools import cache
from os.path import commonprefix

import numpy as np
import pandas as pd
from pytest import approx

from shopshed.functions.geo import METRES_PER_DEGREE
from tests.support import run_reference_sql, metres, run_sql, sorted_tuples


def table(data_dir: str, name: str) -> pd.DataFrame:
    return run_reference_sql(data_dir, name).to_pandas()


def pairwise_distances(a: pd.DataFrame, b: pd.DataFrame) -> np.ndarray:
    return metres(
        a.lon.values[:, None],
        a.lat.values[:, None],
        b.lon.values[None, :],
        b.lat.values[None, :],
    )


def is_approx_quantile(
    values: pd.Series, value: float, quantile: float, relative_error: float
) -> bool:
    min_rank = (values < value - 1e-6).sum() + 1
    max_rank = (values <= value + 1e-6).sum()
    tolerance = relative_error * len(values) + 1
    return (
        min_rank <= max_rank
        and min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
    )


def approx_open_market_capture(result: pd.DataFrame, data_dir: str) -> None:
    blocks = table(data_dir, "load_blocks").fillna({"spend": 0})
    stores = (
        table(data_dir, "load_stores")
        .dropna(subset=["city", "lon", "lat"])
        .query("factor > 0")
    )
    assert sorted(zip(result.store, result.city)) == sorted(
        zip(stores.store, stores.city)
    )
    for city, city_stores in stores.groupby("city"):
        demand = blocks[blocks.city == city]
        pull = city_stores.factor.values / np.maximum(
            pairwise_distances(demand, city_stores), 1
        )
        exact = demand.spend.values @ (pull / pull.sum(axis=1, keepdims=True))
        estimate = result.set_index("store").capture[city_stores.store].values
        assert (abs(estimate - exact) <= 0.02 * exact + 0.01).all()
        assert estimate.sum() == approx(
            demand.spend.sum(), abs=1e-4 * demand.spend.sum() + 0.01 * len(city_stores)
        )


def approx_format_reach(result: pd.DataFrame, data_dir: str) -> None:
    pairs = table(data_dir, "stores_near_blocks").merge(table(data_dir, "load_stores"))
    pairs = pairs.merge(table(data_dir, "refresh_format_list"))
    exact = pairs.groupby(["store_format", "city"]).block_id.nunique().to_dict()
    exact |= {
        (name, None): count
        for name, count in pairs.groupby("store_format").block_id.nunique().items()
    }
    assert len(result) == len(exact)
    for store_format, city, estimate in result.itertuples(index=False):
        assert estimate >= 1 and estimate == approx(
            exact[store_format, city], rel=0.05, abs=2
        )


def approx_spend_quantiles(result: pd.DataFrame, data_dir: str) -> None:
    spend_by_city = (
        table(data_dir, "load_blocks")
        .dropna(subset=["city", "spend"])
        .groupby("city")
        .spend
    )
    assert sorted(zip(result.city, result.pct)) == [
        (c, p) for c, _ in spend_by_city for p in (10, 25, 50, 75, 90, 99)
    ]
    for row in result.itertuples():
        values = spend_by_city.get_group(row.city)
        assert row.block_count == len(values) and is_approx_quantile(
            values, row.spend, row.pct / 100, 0.005
        )


def approx_travel_distance(result: pd.DataFrame, data_dir: str) -> None:
    stores = table(data_dir, "load_stores").dropna(subset=["lon", "lat"])
    trips = (
        table(data_dir, "purchase_rows")
        .merge(table(data_dir, "load_blocks"))
        .merge(stores, on="store")
    )
    trips["metres"] = metres(
        trips.lon_x.values, trips.lat_x.values, trips.lon_y.values, trips.lat_y.values
    )
    assert sorted(result.store) == sorted(set(trips.store))
    for row, (_, store_trips) in zip(
        result.sort_values("store").itertuples(), trips.groupby("store")
    ):
        assert row.purchases == len(store_trips) and row.shoppers == approx(
            store_trips.card_id.nunique(), rel=0.05, abs=2
        )
        assert is_approx_quantile(
            store_trips.metres, row.median_m, 0.5, 0.01
        ) and is_approx_quantile(store_trips.metres, row.p80_m, 0.8, 0.01)
        assert row.median_m <= row.p80_m


def _weighted_mean_distance(points: pd.DataFrame, blocks: pd.DataFrame) -> np.ndarray:
    return pairwise_distances(points, blocks) @ blocks.spend.values / blocks.spend.sum()


def _min_mean_distance(blocks: pd.DataFrame) -> float:
    """Minimise the spend-weighted mean distance by coarse-to-fine grid search, starting from the best sampled block."""
    points = blocks.iloc[:: max(1, len(blocks) // 40)]
    dx, dy = (offsets.ravel() for offsets in np.meshgrid([-1, 0, 1], [-1, 0, 1]))
    step = _weighted_mean_distance(points, blocks).min() / METRES_PER_DEGREE
    min_cost = np.inf
    for _ in range(40):
        costs = _weighted_mean_distance(points, blocks)
        best = points.iloc[costs.argmin()]
        step = step if costs.min() < min_cost else step / 2
        min_cost = costs.min()
        lon = best.lon + dx * step / np.cos(np.radians(best.lat))
        points = pd.DataFrame({"lon": lon, "lat": best.lat + dy * step})
    return min_cost


def best_site_position(result: pd.DataFrame, data_dir: str) -> None:
    demand = table(data_dir, "trade_zones").merge(
        table(data_dir, "load_blocks").query("spend > 0")
    )
    sites = table(data_dir, "load_sites").set_index("scenario_id")
    actual = result.set_index("scenario_id")
    assert sorted(actual.index) == sorted(set(demand.scenario_id))
    for scenario, blocks in demand.groupby("scenario_id"):
        row = actual.loc[scenario]
        assert (
            row.block_count == len(blocks)
            and abs(row.lon) <= 180
            and abs(row.lat) <= 90
        )
        assert row.current_cost_m == approx(
            _weighted_mean_distance(sites.loc[[scenario]], blocks)[0],
            rel=1e-9,
            abs=1e-6,
        )
        assert row.best_cost_m == approx(
            _weighted_mean_distance(actual.loc[[scenario]], blocks)[0],
            rel=1e-9,
            abs=1e-6,
        )
        assert row.best_cost_m <= min(
            row.current_cost_m, _min_mean_distance(blocks) * 1.001 + 1e-6
        )


def _candidate_share(pairs: pd.DataFrame, multiplier: float) -> float:
    pull = pairs.pull * np.where(pairs.is_candidate, multiplier, 1)
    amounts = pairs.spend * pull / pull.groupby(pairs.block_id).transform("sum")
    return amounts[pairs.is_candidate].sum() / amounts.sum()


def factor_for_target_share(result: pd.DataFrame, data_dir: str) -> None:
    split = table(data_dir, "saved_split").query(
        "not failed and pull > 0 and spend > 0"
    )
    assert sorted(result.scenario_id) == sorted(
        set(split[split.is_candidate].scenario_id)
    )
    by_scenario = split.groupby("scenario_id")
    for row in result.itertuples():
        pairs = by_scenario.get_group(row.scenario_id)
        assert row.current_share == approx(_candidate_share(pairs, 1))
        if pd.isna(row.multiplier):
            assert _candidate_share(pairs, 1000) < 0.4 and pd.isna(row.needed_factor)
        else:
            assert (
                0.001 <= row.multiplier <= 1000
                and _candidate_share(pairs, row.multiplier) >= 0.4 - 1e-12
            )
            assert (
                row.multiplier == approx(0.001)
                or _candidate_share(pairs, row.multiplier * 0.9999) < 0.4
            )
            assert row.needed_factor == approx(
                row.multiplier * pairs[pairs.is_candidate].factor.iloc[0]
            )


def _log_likelihood(pairs: pd.DataFrame, exponent: float) -> float:
    pull = pairs.factor / pairs.distance_m**exponent
    return (
        pairs.chosen * np.log(pull / pull.groupby(pairs.block_id).transform("sum"))
    ).sum()


def learn_distance_decay(result: pd.DataFrame, data_dir: str) -> None:
    choice_counts = (
        table(data_dir, "purchase_rows")
        .groupby(["block_id", "store"])
        .size()
        .rename("chosen")
        .reset_index()
    )
    pairs = (
        table(data_dir, "market_pairs")
        .merge(choice_counts, how="left")
        .fillna({"chosen": 0})
        .dropna(subset="city")
    )
    pairs = pairs[pairs.duplicated("block_id", keep=False)]
    assert sorted(result.city) == sorted(set(pairs[pairs.chosen > 0].city))
    for row in result.itertuples():
        city_pairs = pairs[pairs.city == row.city]
        assert row.choices == city_pairs.chosen.sum() and 0 <= row.exponent <= 5
        assert row.log_likelihood == approx(
            _log_likelihood(city_pairs, row.exponent), abs=1e-8
        )
        assert row.baseline_log_likelihood == approx(
            _log_likelihood(city_pairs, 1), abs=1e-8
        )
        exponent_grid = np.clip(
            [
                *range(6),
                *(row.exponent + np.array([-0.1, -0.01, -0.001, 0.001, 0.01, 0.1])),
            ],
            0,
            5,
        )
        max_log_likelihood = max(
            _log_likelihood(city_pairs, exponent) for exponent in exponent_grid
        )
        assert (
            row.log_likelihood
            >= max_log_likelihood - 1e-4 * abs(max_log_likelihood) - 1e-6
        )


def build_capture_function(
    locations: pd.DataFrame, data_dir: str
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that maps a boolean mask of a chain's open locations to the capture of each location."""
    market_pairs = table(data_dir, "market_pairs")
    blocks = table(data_dir, "pulled_blocks")
    candidates = (
        table(data_dir, "scenario_stores")
        .query("is_candidate and factor > 0")
        .dropna(subset=["lon", "lat"])
    )
    candidates = candidates.merge(
        table(data_dir, "min_weights").query("weight > 0")
    ).merge(blocks, on="zone_id")
    distances = metres(
        candidates.lon_x.values,
        candidates.lat_x.values,
        candidates.lon_y.values,
        candidates.lat_y.values,
    )
    candidates["pull"] = (
        candidates.factor * candidates.weight / np.maximum(distances, 1)
    )

    def sum_pull_by_block(pairs: pd.DataFrame) -> np.ndarray:
        return np.bincount(
            block_ids.get_indexer(pairs.block_id), pairs.pull, len(blocks)
        )

    block_ids = pd.Index(blocks.block_id)
    pairs = {
        "store": market_pairs.groupby("store"),
        "site": candidates.groupby("scenario_id"),
    }
    pulls = np.array(
        [
            sum_pull_by_block(pairs[kind].get_group(place))
            for kind, place in zip(locations.place_kind, locations.place)
        ]
    )
    competitor_pull = sum_pull_by_block(
        market_pairs[
            ~market_pairs.store.isin(locations.place[locations.place_kind == "store"])
        ]
    )
    has_pull = pulls.any(axis=0)
    pulls, competitor_pull, spend = (
        pulls[:, has_pull],
        competitor_pull[has_pull],
        blocks.spend.values[has_pull],
    )
    return lambda is_open: is_open * (
        (spend / np.maximum(is_open @ pulls + competitor_pull, 1e-100)) @ pulls.T
    )


def build_name_constraint(
    locations: pd.DataFrame, data_dir: str
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a predicate checking that each of a chain's plans has at most one open location per existing store name."""
    names = locations.place.where(locations.place_kind == "store")
    names = names.fillna(
        locations.place.map(
            table(data_dir, "load_sites").set_index("scenario_id").store
        )
    )
    name_indicators = pd.get_dummies(
        names.where(names.isin(table(data_dir, "load_stores").store)), dtype=float
    )
    competitor_names = set(table(data_dir, "market_pairs").store) - set(
        locations.place[locations.place_kind == "store"]
    )
    return lambda is_open: (
        is_open @ name_indicators.values
        + name_indicators.columns.isin(competitor_names)
        <= 1
    ).all(axis=-1)


def optimise_store_network(result: pd.DataFrame, data_dir: str) -> None:
    """Check that captures are correct and each plan is feasible and no worse than the current network.

    Opening one more location, or swapping an open location for a closed one, must not improve a plan significantly.
    """
    assert (
        result.chain.nunique() > 1
        and not result.duplicated(["place_kind", "place"]).any()
    )
    for _, locations in result.groupby("chain"):
        compute_capture = build_capture_function(locations, data_dir)
        has_unique_names = build_name_constraint(locations, data_dir)
        is_open = locations.is_open.values
        is_existing = (locations.place_kind == "store").values
        cost = locations.cost.values
        assert locations.capture_planned.values == approx(
            compute_capture(is_open), rel=1e-6
        )
        assert locations.capture_today.values == approx(
            compute_capture(is_existing), rel=1e-6
        )
        total_capture = compute_capture(is_open).sum()
        assert (
            cost @ is_open <= cost @ is_existing
            and has_unique_names(is_open)
            and total_capture >= compute_capture(is_existing).sum()
        )
        flip_masks = np.eye(len(locations), dtype=bool)
        for closed_idx in np.flatnonzero(~is_open):
            plans = is_open ^ (flip_masks | flip_masks[closed_idx])
            plans = plans[
                (plans @ cost <= cost @ is_existing) & has_unique_names(plans)
            ]
            assert (
                compute_capture(plans).sum(axis=1).max(initial=0)
                <= total_capture + 0.01 * locations.capture_today.mean()
            )


@cache
def _is_within_edit_distance(a: str, b: str, edits: int) -> bool:
    prefix_len = len(commonprefix([a, b]))
    a, b = a[prefix_len:], b[prefix_len:]
    if not a or not b or not edits or abs(len(a) - len(b)) > edits:
        return max(len(a), len(b)) <= edits
    return any(
        _is_within_edit_distance(*suffixes, edits - 1)
        for suffixes in ((a[1:], b), (a, b[1:]), (a[1:], b[1:]))
    )


def find_closest_name(
    input_name: str, stores: Sequence[str]
) -> tuple[str | None, int | None, int]:
    """Return the closest store name, its edit distance and the number of equally close matches, by brute force."""
    for edits in range(3):
        if matches := [
            name
            for name in stores
            if _is_within_edit_distance(
                input_name.strip(" ").lower(), name.strip(" ").lower(), edits
            )
        ]:
            return min(matches), edits, len(matches)
    return None, None, 0


def match_store_names(result: pd.DataFrame, data_dir: str) -> None:
    unmatched_names_sql = """
        SELECT store, count(*) FROM (
            SELECT store FROM store_zones UNION ALL SELECT store FROM receipts UNION ALL
            SELECT store FROM (FROM weights UNION ALL BY NAME FROM factors) ANTI JOIN sites USING (scenario_id, store)
        ) ANTI JOIN stores USING (store) WHERE store IS NOT NULL GROUP BY store
    """
    stores = table(data_dir, "load_stores").store.tolist()
    expected = [
        (name, count, *find_closest_name(name, stores))
        for name, count in sorted_tuples(run_sql(data_dir, unmatched_names_sql))
    ]
    assert sorted(
        result.astype(object).where(result.notna(), None).itertuples(index=False)
    ) == sorted(expected)


def _contains_points(wkt: str, points: pd.DataFrame) -> np.ndarray:
    inside = np.zeros(len(points), bool)
    lon = points.lon.values[:, None]
    lat = points.lat.values[:, None]
    for ring in re.findall(r"\(([^()]+)\)", wkt):
        x, y = np.array([vertex.split() for vertex in ring.split(",")], float).T
        assert (x[0], y[0]) == (x[-1], y[-1])
        slope = np.diff(x) / np.where(np.diff(y) == 0, 1, np.diff(y))
        inside ^= (
            ((y[:-1] > lat) != (y[1:] > lat)) & (lon < x[:-1] + slope * (lat - y[:-1]))
        ).sum(axis=1) % 2 == 1
    return inside


def trade_area_outlines(result: pd.DataFrame, data_dir: str) -> None:
    """Check that each outline contains its trade area's blocks and excludes other blocks, within tolerance."""
    blocks = table(data_dir, "load_blocks")
    listed_blocks = table(data_dir, "listed_blocks")
    zones = table(data_dir, "trade_zones").groupby("scenario_id").zone_id.agg(set)
    zone_polygons = run_sql(
        data_dir,
        "SELECT DISTINCT zone_id, zone_polygon FROM blocks WHERE zone_polygon LIKE '%))'",
    )
    in_zone_polygon = pd.Series(False, blocks.index)
    for zone, wkt in zone_polygons.to_pandas().itertuples(index=False):
        zone_blocks = blocks[blocks.zone_id == zone]
        in_zone_polygon[zone_blocks.index[_contains_points(wkt, zone_blocks)]] = True
    assert (
        result.sort_values("ring_no")
        .groupby("scenario_id")
        .area_km2.is_monotonic_decreasing.all()
    )
    result = result.groupby(
        ["scenario_id", "zone_count", "partial_zones"], as_index=False
    ).outline.sum()
    assert sorted(result.scenario_id) == sorted(zones.index)
    inside_flags, false_positive_ratios = [], []
    for row in result.itertuples():
        scenario_zones = zones[row.scenario_id]
        allowlist = listed_blocks[listed_blocks.scenario_id == row.scenario_id]
        assert (row.zone_count, row.partial_zones) == (
            len(scenario_zones),
            len(scenario_zones & set(allowlist.zone_id)),
        )
        is_allowed = ~blocks.zone_id.isin(allowlist.zone_id) | blocks.block_id.isin(
            allowlist.block_id
        )
        in_trade_area = blocks.zone_id.isin(scenario_zones) & is_allowed
        inside_flags.extend(
            _contains_points(row.outline, blocks[in_trade_area & in_zone_polygon])
        )
        excluded_blocks = blocks[
            ~in_trade_area & blocks.city.isin(blocks[in_trade_area].city)
        ]
        false_positive_ratios.append(
            _contains_points(row.outline, excluded_blocks).sum()
            / max(in_trade_area.sum(), 1)
        )
    if in_zone_polygon.mean() > 0.9:
        assert np.mean(inside_flags) > 0.999 and np.mean(false_positive_ratios) < 0.03
    elif inside_flags:
        assert np.mean(inside_flags) > 0.95


def _assert_holdout_accuracy(
    labelled: pd.DataFrame,
    label_col: str,
    prediction_col: str,
    min_rows: int,
    max_mae_ratio: float,
) -> None:
    assert labelled.fold.isin(range(5)).all()
    if len(labelled) >= min_rows:
        assert labelled.fold.value_counts(normalize=True).between(0.14, 0.26).all()
        baseline_mae = (labelled[label_col] - labelled[label_col].median()).abs().mean()
        assert (
            labelled[label_col] - labelled[prediction_col]
        ).abs().mean() <= max_mae_ratio * baseline_mae


def _assert_rows_equal(
    result: pd.DataFrame, expected: pd.DataFrame, key_cols: list[str]
) -> None:
    actual_sorted, expected_sorted = (
        df[expected.columns].sort_values(key_cols, ignore_index=True)
        for df in (result, expected)
    )
    pd.testing.assert_frame_equal(
        actual_sorted, expected_sorted, check_dtype=False, rtol=1e-9, atol=1e-6
    )


def learn_store_factor(result: pd.DataFrame, data_dir: str) -> None:
    _assert_rows_equal(
        result, table(data_dir, "load_stores")[["store", "factor"]], ["store"]
    )
    assert (
        result.fold.notna() == (result.factor > 0)
    ).all() and result.predicted_factor.between(1e-300, 1e300).all()
    _assert_holdout_accuracy(
        result[result.factor > 0], "factor", "predicted_factor", 200, 0.4
    )


def impute_block_spend(result: pd.DataFrame, data_dir: str) -> None:
    _assert_rows_equal(
        result, table(data_dir, "load_blocks")[["block_id", "spend"]], ["block_id"]
    )
    assert (
        result.fold.notna() == result.spend.notna()
    ).all() and result.predicted_spend.between(0, 1e300).all()
    assert (result.filled_spend == result.spend.fillna(result.predicted_spend)).all()
    _assert_holdout_accuracy(
        result.dropna(subset="spend"), "spend", "predicted_spend", 10_000, 0.75
    )


def forecast_site_takings(result: pd.DataFrame, data_dir: str) -> None:
    takings = table(data_dir, "purchase_rows").groupby("store").amount.sum().round(2)
    stores, sites = (
        table(data_dir, name).dropna(subset=["lon", "lat"])
        for name in ("load_stores", "load_sites")
    )
    expected_rows = [
        ("store", name, takings.get(name, np.nan)) for name in stores.store
    ]
    expected_rows += [("site", name, np.nan) for name in sites.scenario_id]
    _assert_rows_equal(
        result,
        pd.DataFrame(expected_rows, columns=["place_kind", "place", "takings"]),
        ["place_kind", "place"],
    )
    assert (
        result.fold.notna() == result.takings.notna()
    ).all() and result.predicted_takings.between(0, 1e300).all()
    _assert_holdout_accuracy(
        result.dropna(subset="takings"), "takings", "predicted_takings", 200, 0.9
    )


def area_under_roc(labelled: pd.DataFrame) -> float:
    linked = labelled.linked.astype(bool)
    return (labelled.probability.rank()[linked].mean() - (linked.sum() + 1) / 2) / (
        ~linked
    ).sum()


def learn_store_links(result: pd.DataFrame, data_dir: str) -> None:
    stores, zones, links = (
        table(data_dir, name)
        for name in ("load_stores", "zone_values", "load_store_links")
    )
    distances = pairwise_distances(stores, zones)
    store_idx, zone_idx = np.nonzero(distances < 2000)
    nearby_pairs = pd.DataFrame(
        {
            "store": stores.store.values[store_idx],
            "zone_id": zones.zone_id.values[zone_idx],
        }
    )
    _assert_rows_equal(
        result,
        nearby_pairs.assign(distance_m=distances[store_idx, zone_idx]),
        ["store", "zone_id"],
    )
    assert result.probability.between(0, 1).all()
    has_links = result.store.isin(links.store)
    assert (result.linked.notna() == has_links).all() and (
        result.fold.notna() == has_links
    ).all()
    labelled = result[has_links].merge(links, how="left")
    assert (labelled.linked == labelled.copies.notna()).all() and (
        labelled.groupby("store").fold.nunique() == 1
    ).all()
    assert labelled.store.nunique() < 200 or area_under_roc(labelled) >= 0.92


def segment_zones(result: pd.DataFrame, data_dir: str) -> None:
    zones = (
        table(data_dir, "load_blocks")
        .groupby("zone_id")
        .spend.agg(block_count="size", mean_spend="mean")
    )
    zones["store_count"] = table(data_dir, "load_store_links").groupby("zone_id").size()
    _assert_rows_equal(result, zones.fillna(0).reset_index(), ["zone_id"])
    log_features = np.log1p(result[zones.columns])
    if len(log_features.drop_duplicates()) >= 5:
        features = (
            (log_features - log_features.mean()) / log_features.std(ddof=0)
        ).loc[:, log_features.nunique() > 1]
        assert set(result.segment) == set(range(5))
        sq_distances = (
            (features.values[:, None] - features.groupby(result.segment).mean().values)
            ** 2
        ).sum(axis=2)
        assigned_sq_distances = sq_distances[np.arange(len(result)), result.segment]
        assert (
            assigned_sq_distances <= sq_distances.min(axis=1) + 1e-9
        ).mean() >= 0.98 and assigned_sq_distances.sum() <= (
            features.values**2
        ).sum() / 2

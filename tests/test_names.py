from __future__ import annotations

import random
from string import ascii_lowercase

from shopshed.operators import names
from shopshed.operators.joins import fan_out_join
from shopshed.operators.names import LONGEST_USUAL_NAME, suggest_stores
from tests.guarantees import find_closest_name
from tests.support import frame, sort_rows, sorted_tuples


def test_suggests_stores_within_edit_distance_two_at_any_name_length(spark):
    """Names are generated from a small alphabet, then given up to three random edits."""
    rng, alphabet = random.Random(0), "abÑñ 🛒"

    def add_typos(name):
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(name) + 1)
            name = (
                name[:position]
                + rng.choice(["", *alphabet])
                + name[position + rng.randrange(2) :]
            )
        return name

    lengths = [*range(7), *range(LONGEST_USUAL_NAME - 3, LONGEST_USUAL_NAME + 4), 400]
    stores = ["".join(rng.choices(alphabet, k=length)) for length in lengths]
    stores = sorted({*stores, *map(add_typos, stores)})
    typed_names = {add_typos(name) for name in stores * 12}
    suggestions = suggest_stores(
        frame(spark, "typed_name string, uses bigint", zip(typed_names)),
        frame(spark, "store string", zip(stores)),
    )
    assert sorted_tuples(suggestions.drop("uses")) == sort_rows(
        (name, *find_closest_name(name, stores)) for name in typed_names
    )


def test_candidate_pairs_scale_linearly_for_names_with_long_common_prefix(
    spark, monkeypatch
):
    def join_and_count_pairs(*args):
        pairs = fan_out_join(*args)
        candidate_counts.append(pairs.count())
        return pairs

    rng = random.Random(1)
    candidate_counts = []
    prefix = "the made-up grand consolidated grocery company limited, branch "
    monkeypatch.setattr(names, "fan_out_join", join_and_count_pairs)
    for size in (500, 2_000):
        stores = [
            prefix + "".join(rng.choices(ascii_lowercase, k=16)) for _ in range(size)
        ]
        typed_names = frame(
            spark, "typed_name string, uses bigint", [(name[1:],) for name in stores]
        )
        suggestions = suggest_stores(
            typed_names, frame(spark, "store string", zip(stores))
        )
        assert sorted_tuples(suggestions, "suggestion") == sort_rows(zip(stores))
    assert candidate_counts[0] < 4 * 500 and candidate_counts[1] < 4 * 2_000

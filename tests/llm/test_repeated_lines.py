from __future__ import annotations

import random

from shopshed.llm import jobs
from shopshed.llm.repeated_lines import REMOVE_REPEATED_LINES_SQL, remove_repeated_lines
from shopshed.session import small_frame
from tests.llm.support import documents
from tests.support import (
    diff_results,
    sort_rows,
    physical_plan,
    run_sql,
    sample_dir,
    sorted_tuples,
)


def brute_force_repeated_lines(texts: list[str | None]) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in enumerate(texts):
        lines, removed_indices = text.split("\n") if text else [], set()
        for start in range(len(lines) - 2):
            window = tuple(lines[start : start + 3])
            if window in seen and "".join(window).strip():
                removed_indices |= {start, start + 1, start + 2}
            seen.add(window)
        kept_lines = [line for i, line in enumerate(lines) if i not in removed_indices]
        results.append(
            (doc_id, "\n".join(kept_lines), len(lines), len(removed_indices))
        )
    return sort_rows(results)


def test_edge_case_rows_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        "a\nb\nc\nd",
        None,
        "",
        "a\nb",
        "x\nb\nc\nd\ny\n",
        "a\nb\nc\nd",
        "\n \n\n\n \n\n",
        "ab\n\nc",
        "z\n" * 9,
    ]
    texts += [
        "\n".join(rng.choices(["p", "q", "r", "é", "p\r"], k=rng.randrange(12)))
        for _ in range(60)
    ]
    texts.append("\n".join(f"{n}\nsame\nthree\nlines" for n in range(30_000)))
    deduplicated_df = remove_repeated_lines(documents(spark, texts, odd_ids=True))
    assert "Python" not in physical_plan(
        deduplicated_df
    ) and "Arrow" not in physical_plan(deduplicated_df)
    assert sorted_tuples(deduplicated_df.drop("spans")) == brute_force_repeated_lines(
        texts
    )


def test_smallest_doc_id_keeps_its_lines_across_int64_range(spark):
    df = small_frame(
        spark,
        [(n, "a\nb\nc") for n in (2**63 - 1, -(2**63), 0)],
        "doc_id long, text string",
    )
    assert sorted_tuples(
        remove_repeated_lines(df).where("n_removed = 0"), "doc_id"
    ) == [(-(2**63),)]


def test_handles_empty_input(spark):
    assert remove_repeated_lines(documents(spark, [])).count() == 0


def test_job_matches_reference_sql(spark):
    actual = jobs.deduplicated_lines(spark, sample_dir("sf0.01")).toArrow()
    assert (
        diff_results(actual, run_sql(sample_dir("sf0.01"), REMOVE_REPEATED_LINES_SQL))
        is None
    )

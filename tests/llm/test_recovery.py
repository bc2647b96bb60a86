"""Operators return the same results when shuffle output is repeatedly lost, as happens on executor failure."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor, wait

from shopshed.llm.jaccard import JaccardJoin
from shopshed.llm.repeated_substrings import remove_repeated_substrings
from tests.llm.support import documents, random_text
from tests.llm.test_jaccard import brute_force_classes
from tests.llm.test_repeated_substrings import brute_force_repeated_substrings
from tests.support import sort_rows, sorted_tuples


def test_recovers_from_repeated_shuffle_output_loss(spark):
    texts = [random_text(i % 7, 40 + i) for i in range(40)]
    corpus = documents(spark, texts)
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    with ThreadPoolExecutor(1) as pool:
        dedup_future = pool.submit(
            lambda: sorted_tuples(
                remove_repeated_substrings(corpus, slice_segments=3), "doc_id", "kept"
            )
        )
        classes_future = pool.submit(
            lambda: sorted_tuples(JaccardJoin(corpus).classes())
        )
        interval_seconds = 0.5
        while not wait([classes_future], timeout=interval_seconds).done:
            map_output_tracker.removeOutputsOnExecutor(
                spark.conf.get("spark.executor.id")
            )
            interval_seconds *= 1.2
    assert dedup_future.result() == sort_rows(
        (doc_id, row[3])
        for doc_id, row in enumerate(brute_force_repeated_substrings(texts, 100))
    )
    assert classes_future.result() == brute_force_classes(texts)

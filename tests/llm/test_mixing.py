"""Tests for source mix targets against hand-computed values, and for document resampling."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    make_dataframe,
    split_words,
    write_tables,
)
from tripmill.llm.jobs import source_mix
from tripmill.llm.mixing import resample_documents, plan_mix, word_count


def get_mix_targets(spark, sizes: dict, *plan_args) -> dict:
    documents = make_dataframe(
        spark, [(1, "w " * size, source) for source, size in sizes.items()]
    )
    plan = plan_mix(documents, word_count("text"), *plan_args)
    return dict(plan.select("source", "target").collect())


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # Split 300 words 5:2:1:5:2. B, the empty é and the null source hit their caps first, then a.
    sizes = {"a": 50, "B": 10, "z": 135, "é": 0, None: 5}
    expected = {"B": 20, "a": 100, "z": 170, "é": 0, None: 10}
    assert get_mix_targets(spark, sizes, (5, 2, 1), 1.5, 2) == pytest.approx(expected)


def test_targets_match_iterative_redistribution_across_partitions(spark):
    sizes = {f"site-{index:03d}": index * 37 % 101 for index in range(500)} | {None: 7}
    weights = {source: (5, 2, 1)[index % 3] for index, source in enumerate(sizes)}
    expected, excess = dict.fromkeys(sizes, 0.0), 1.5 * sum(sizes.values())
    while excess:
        uncapped = {
            name: weights[name] for name in sizes if expected[name] < 2 * sizes[name]
        }
        for name, weight in uncapped.items():
            expected[name] += excess * weight / sum(uncapped.values())
        excess = sum(max(0, expected[name] - 2 * sizes[name]) for name in sizes)
        expected = {name: min(expected[name], 2 * sizes[name]) for name in sizes}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert get_mix_targets(spark, sizes, (5, 2, 1), 1.5, 2) == pytest.approx(
            expected
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_named_weights_exclude_unlisted_sources(spark):
    sizes = {"web": 80, "books": 10, "spam": 5, None: 5}
    weights = {"web": 3, "books": 3, None: 2, "absent": 9}
    expected = {"web": 40, "books": 40, "spam": 0, None: 20}
    assert get_mix_targets(spark, sizes, weights, 1, 4) == pytest.approx(expected)
    assert get_mix_targets(spark, sizes, weights, 9, 1) == pytest.approx(
        sizes | {"spam": 0}
    )


@pytest.mark.usefixtures("either_join")
def test_copy_counts_use_seeded_stochastic_rounding_of_sampling_rate(spark):
    documents = make_dataframe(
        spark, [(n, "w", "big" if n % 4 else "small") for n in range(8000)]
    )
    plan = plan_mix(documents, word_count("text"), {"big": 17, "small": 23})

    mixed_df = resample_documents(documents, plan)
    copy_counts = Counter(mixed_df.select("source", "doc_id").collect())

    assert mixed_df.columns == documents.columns
    distinct_copy_counts = {
        (source, count) for (source, _), count in copy_counts.items()
    }
    assert distinct_copy_counts == {("big", 1), ("small", 2), ("small", 3)}
    rows_per_source = Counter(source for source, _ in copy_counts.elements())
    assert rows_per_source == pytest.approx({"big": 3400, "small": 4600}, rel=0.03)
    assert mixed_df.exceptAll(
        resample_documents(documents.repartition(5), plan)
    ).isEmpty()
    assert not mixed_df.exceptAll(
        resample_documents(documents, plan.withColumn("seed", F.lit(1)))
    ).isEmpty()


def test_small_sources_meet_targets_within_tolerance(spark, medium_tables):
    totals = (
        source_mix(spark, medium_tables)
        .groupBy("source", "target")
        .sum("taken")
        .collect()
    )
    assert all(
        num_words == pytest.approx(target, rel=0.03) for _, target, num_words in totals
    )


def test_edge_case_documents_get_word_counts_and_stay_within_cap(spark, tmp_path):
    rows = [*EDGE_CASE_DOCUMENTS, EDGE_CASE_DOCUMENTS[3], (None, "no id", None)]
    mixed_df = source_mix(spark, write_tables(tmp_path, documents=rows))
    expected_sizes = Counter((row[0], len(split_words(row[1]))) for row in rows)
    assert Counter(mixed_df.select("doc_id", "size").collect()) == expected_sizes
    assert mixed_df.filter(F.col("taken").between(0, 2 * F.col("size"))).count() == len(
        rows
    )

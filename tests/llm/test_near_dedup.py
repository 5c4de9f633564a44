"""Test near-duplicate clustering against brute force, and the Hamming join's recall guarantee."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.brute_force import components
from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    replace_random_words,
    make_dataframe,
    generate_text,
    split_words,
)
from tripmill.llm import linking
from tripmill.llm.minhash import SignatureScheme, JaccardIndex, build_shingle_sets
from tripmill.llm.near_dedup import (
    drop_near_duplicates,
    cluster_near_duplicates,
    cluster_signatures,
)
from tripmill.operators import joins

TEXTS = st.lists(st.text("abA \n", max_size=20), min_size=1, max_size=6)


def shingles(text: str | None, size: int) -> set[tuple]:
    words = split_words(text)
    return {
        tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))
    } - {()}


def are_near_duplicates(first: set, second: set) -> bool:
    overlap = len(first & second)
    return overlap > 0 and 100 * overlap >= 80 * (len(first) + len(second) - overlap)


@given(TEXTS, st.integers(1, 5))
def test_shingle_sets_and_jaccard_comparison_match_reference(texts, size):
    sets = [shingles(text, size) for text in texts]
    encoded = [text.encode() for text in texts]
    assert list(map(len, build_shingle_sets(pa.array(texts), size))) == list(
        map(len, sets)
    )
    expected = np.array(
        [[are_near_duplicates(first, second) for second in sets] for first in sets]
    )
    jaccard = JaccardIndex(size, 80)
    assert (jaccard.crosswise(encoded, encoded) == expected).all()
    is_similar = jaccard.distances(encoded, encoded[::-1]) <= jaccard.max_distance
    assert (is_similar == expected[:, ::-1].diagonal()).all()


def test_signature_distances_follow_binomial_distribution():
    rng = np.random.default_rng(3)
    scheme = SignatureScheme()
    distances = []
    for _ in range(600):
        hashes = rng.integers(0, 2**64, 100, np.uint64)
        first, second = (
            np.frombuffer(s, np.uint8) for s in scheme.sign([hashes[:90], hashes[10:]])
        )
        distances.append((first != second).sum())
    assert np.mean(distances) == pytest.approx(0.2 * scheme.length, rel=0.03)
    assert np.var(distances) == pytest.approx(0.2 * 0.8 * scheme.length, rel=0.2)
    assert max(distances) < scheme.plausible_distance(0.8)


@pytest.mark.parametrize(
    "scheme", [SignatureScheme(), SignatureScheme(5, 5, 2, bits=6)]
)
def test_finds_pairs_within_radius_with_evenly_spread_errors(spark, scheme):
    rng, rows = np.random.default_rng(4), []
    for pair in range(40):
        signature = rng.integers(
            0, 2**scheme.bits, (scheme.chunks, scheme.chunk_size), np.uint8
        )
        errors = np.full(scheme.chunks, scheme.chunk_errors + 1)
        errors[rng.integers(scheme.chunks)] -= pair < 30
        error_mask = rng.permuted(
            np.arange(scheme.chunk_size) < errors[:, None], axis=1
        )
        rows += [
            (2 * pair, signature.tobytes()),
            (2 * pair + 1, (signature ^ error_mask).tobytes()),
        ]
    signatures = spark.createDataFrame(rows, "node long, signature binary")

    cluster_ids = dict(
        row[:2]
        for row in cluster_signatures(signatures, scheme, scheme.radius).collect()
    )

    assert cluster_ids.keys() == set(range(60))
    assert all(cluster_ids[node] // 2 == node // 2 for node in cluster_ids)


@pytest.mark.usefixtures("no_broadcasts")
def test_clusters_match_brute_force_when_skewed_bucket_spans_many_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(linking, "TILE_MEMBERS", 16)
    rng = random.Random(5)
    base = generate_text(rng, 120)
    chain = [generate_text(rng, 100)]
    letters = "abcdefghijk"
    texts = [replace_random_words(rng, base, rng.randint(3, 9)) for _ in range(60)]
    texts += [replace_random_words(rng, text, 1) for text in texts[:20]] + [
        texts[0].upper()
    ] * 60
    for _ in range(12):
        chain.append(replace_random_words(rng, chain[-1], 3))
    texts += [*chain, " ".join(letters), " ".join(letters[:9]), " ".join(letters[3:])]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        *EDGE_CASE_DOCUMENTS,
        (9007, "ONE"),
        (9007, "ONE"),
        (9008, ""),
    ]
    sets = {row[0]: shingles(row[1], 2) for row in rows}
    edges = [
        pair
        for pair in combinations(sets, 2)
        if are_near_duplicates(*map(sets.get, pair))
    ]
    min_ids = {doc: min(cluster) for cluster in components(edges) for doc in cluster}

    clusters = cluster_near_duplicates(
        make_dataframe(spark, [*rows, (None, base)]), shingle_words=2
    )

    expected = [
        (doc, len(sets[doc]), min_ids.get(doc, doc), min_ids.get(doc, doc) == doc)
        for doc, *_ in rows
    ]
    assert Counter(clusters.collect()) == Counter(
        [*expected, (None, len(shingles(base, 2)), None, True)]
    )


def test_dedup_keeps_lowest_id_per_cluster_and_preserves_columns(spark):
    rng = random.Random(6)
    text = generate_text(rng, 200)
    rows = [
        (3, text),
        (2, replace_random_words(rng, text, 2)),
        (4, replace_random_words(rng, text, 12)),
    ]
    rows += [(2, "another text under one id"), (5, None), (6, None)]
    documents = make_dataframe(spark, rows)
    deduped_df = drop_near_duplicates(documents)
    assert deduped_df.columns == documents.columns
    assert sorted(row.doc_id for row in deduped_df.collect()) == [2, 2, 4, 5, 6]


def test_dedup_broadcasts_only_fixed_size_filter(spark, monkeypatch, capsys):
    monkeypatch.setattr(joins, "_FILTER_WORDS", 1, raising=False)
    texts = [generate_text(random.Random(seed), 30) for seed in range(100)]
    deduped_df = drop_near_duplicates(
        make_dataframe(spark, [*enumerate(texts + texts[:50]), (None, texts[0])])
    )

    deduped_df.explain()
    plan = capsys.readouterr().out.splitlines()
    broadcasts = [line for line in plan if "BroadcastHashJoin" in line]
    assert broadcasts and all("_word" in line for line in broadcasts)
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [*range(100), None]
    )

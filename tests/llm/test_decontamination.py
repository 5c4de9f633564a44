"""Tests comparing Wu-Manber search and the contamination report with brute-force results."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    make_dataframe,
    generate_text,
    split_words,
)
from tripmill.llm.decontamination import Rules, drop_contaminated, find_contamination
from tripmill.llm.wu_manber import WuManber

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def brute_force_contamination(text: str | None, items: list[tuple]) -> tuple:
    words = split_words(text, WORD_PATTERN)
    matched_positions = set()
    matched_ids = set()
    ngram_index = {}
    for item_id, item_text in items:
        item_words = split_words(item_text, WORD_PATTERN)
        for start in range(max(1, len(item_words) - 9)) if item_words else ():
            ngram_index.setdefault(tuple(item_words[start : start + 10]), set()).add(
                item_id
            )
    for ngram_size in set(map(len, ngram_index)):
        for start in range(len(words) - ngram_size + 1):
            if item_ids := ngram_index.get(tuple(words[start : start + ngram_size])):
                matched_positions.update(range(start, start + ngram_size))
                matched_ids |= item_ids
    return len(words), len(matched_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize(
    ("length", "alphabet"), [(1, 9), (2, 5), (5, 3), (10, 2), (10, 500)]
)
def test_wu_manber_finds_all_occurrences(length, alphabet):
    rng = np.random.default_rng(length)
    text = rng.integers(-1, alphabet, 3000)
    windows = np.lib.stride_tricks.sliding_window_view(text, length)
    patterns = np.unique(
        windows[[0, 255, 256, -1, *rng.integers(0, 2900, length**2)]], axis=0
    )
    matches = zip(*WuManber(patterns).find(text), strict=True)
    assert sorted(matches) == list(
        zip(*(windows[:, None] == patterns).all(axis=2).nonzero())
    )
    assert not len(WuManber(patterns).find(text[: length - 1])[0])


@pytest.mark.parametrize("part_bytes", [10**6, 400])
def test_contamination_matches_brute_force_in_single_or_multiple_passes(
    spark, part_bytes
):
    rng = random.Random(1)
    items = [(item_id, generate_text(rng, 25)) for item_id in (2, 10, 11, 12)]
    items += [
        (3, items[0][1]),
        (4, "Short, one!"),
        (4, "Short, one!"),
        (5, None),
        (6, "?!"),
    ]
    items += [(None, "nameless item"), (7, "ho " * 12)]
    rows = [
        (n, f"{generate_text(rng, 5)} {items[n % 4][1][n:]} {items[n % 3][1][: 4 * n]}")
        for n in range(40)
    ]
    rows += [
        (50, "ends short"),
        (51, "one starts"),
        (52, "HO-" * 30),
        (None, "a nameless item"),
    ]
    rows += [
        *EDGE_CASE_DOCUMENTS,
        rows[0],
        (53, f"{EDGE_CASE_DOCUMENTS[-1][1]} short\none"),
    ]
    texts = {row[0]: row[1] for row in rows}

    benchmark = make_dataframe(spark, items, "benchmark")
    config = Rules(part_bytes=part_bytes)
    report = find_contamination(
        make_dataframe(spark, rows), benchmark, rules=config
    ).collect()

    assert Counter(row.doc_id for row in report) == Counter(row[0] for row in rows)
    for row in report:
        assert (row.n_words, row.n_hit, row.item_ids) == brute_force_contamination(
            texts[row.doc_id], items
        )
        passages = [texts[row.doc_id][span.start : span.end] for span in row.spans]
        assert len(split_words(" ".join(passages), WORD_PATTERN)) == row.n_hit


def test_drop_contaminated_keeps_exactly_the_clean_rows(spark, capsys):
    documents = make_dataframe(
        spark, [*EDGE_CASE_DOCUMENTS, (1, "é: A b, c."), (1, "a b"), (None, "a b c")]
    )
    clean_df = drop_contaminated(
        documents, make_dataframe(spark, [(1, "a b c")], "benchmark")
    )
    assert clean_df.columns == documents.columns
    assert {row.text for row in documents.exceptAll(clean_df).collect()} == {
        "é: A b, c.",
        "a b c",
    }
    assert (
        drop_contaminated(documents, make_dataframe(spark, [], "benchmark")).count()
        == 9
    )
    clean_df.explain()
    assert "Join" not in capsys.readouterr().out

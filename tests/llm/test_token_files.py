"""Test packed token IDs: lossless round trips, random access and parity with the tokenizer."""

import os
import random
import struct
import zlib
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.texts import EDGE_CASE_DOCUMENTS, make_dataframe, generate_text
from tripmill.llm import tokenizing
from tripmill.llm.bit_packing import PackedShard, pack, unpack, write_shard
from tripmill.llm.task_files import whole_file
from tripmill.llm.token_files import (
    TokenFileReader,
    read_token_spans,
    read_token_files,
    write_token_files,
)

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [" ", "\n", "'s", "́", "Σ", " ", "<|endoftext|>", "a", "~"]
)


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    path = tokenizer_file(request.param)
    encoder = tokenizing.TextEncoder(path)
    assert encoder.by_word == request.param.startswith("word")
    return encoder, Tokenizer.from_file(path)


@pytest.mark.parametrize("width", range(1, 33))
def test_bit_packing_is_contiguous_and_round_trips(width):
    ids = np.append(
        np.random.default_rng(width).integers(0, 2**width, 28), 2**width - 1
    )
    packed_int = sum(int(value) << index * width for index, value in enumerate(ids))
    assert pack(ids, width) == packed_int.to_bytes(
        (len(ids) * width + 7) // 8, "little"
    )
    assert (unpack(pack(ids, width), width, len(ids)) == ids).all()
    with pytest.raises(ValueError, match="does not fit"):
        pack(ids + 1, width)


def test_shard_supports_arbitrary_range_reads():
    ids = np.arange(40, dtype=np.uint32) * 50
    stream = pa.BufferOutputStream()
    batches = [
        (pa.array([7, None]), np.array([3, 20]), ids[:23]),
        (pa.array([9]), [17], ids[23:]),
    ]
    assert write_shard(stream, batches, width=11, block_ids=6) == (3, 40)
    data = stream.getvalue()
    shard = PackedShard(pa.BufferReader(data))

    assert shard.documents.to_pylist() == [7, None, 9]
    assert shard.document(1).tolist() == ids[3:23].tolist()
    for start in range(41):
        assert all(
            list(shard.ids(start, stop)) == list(ids[start:stop])
            for stop in range(start, 41)
        )
    with pytest.raises(ValueError, match="not a complete file"):
        PackedShard(pa.BufferReader(data[:-1]))


@settings(deadline=None)
@given(
    st.lists(
        st.lists(EDGE_CASE_FRAGMENTS | st.text(max_size=4)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_cached_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == expected


def test_encoding_is_unchanged_after_cache_reset(monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMO_WORDS", 2)
    encoder = tokenizing.TextEncoder(tokenizer_file())
    texts = pa.array(["one two three"])
    expected = encoder.encode(texts)[0].tolist()
    encoder.encode(pa.array(["four five six"]))
    assert encoder.encode(texts)[0].tolist() == expected


def test_edge_case_documents_round_trip_in_order_across_files(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        (doc_id, generate_text(rng, 20)) for doc_id in range(-5, 40)
    ] + EDGE_CASE_DOCUMENTS
    rows += [(9999, "twice"), (9999, "twice"), (None, "no id")]
    shuffled_df = make_dataframe(spark, rng.sample(rows, len(rows)))
    write_token_files(
        shuffled_df, str(tmp_path), tokenizer_file(), end_id=1, files=3, block_ids=100
    )

    tokenizer = Tokenizer.from_file(tokenizer_file())
    encoded = [
        [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 1]
        for row in rows
    ]
    offsets = accumulate(map(len, encoded), initial=0)
    assert read_token_files(spark, str(tmp_path)).orderBy("start").collect() == [
        (row[0], start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)), ids)
        for row, start, ids in zip(rows, offsets, encoded)
    ]
    files = sorted(tmp_path.glob("*.ids"))
    assert [PackedShard(pa.OSFile(str(file))).width for file in files] == [16] * 3
    with pytest.raises(FileExistsError):
        write_token_files(shuffled_df, str(tmp_path), tokenizer_file(), end_id=1)


def test_writer_rolls_over_files_and_spans_cross_file_boundaries(spark, tmp_path):
    rng = random.Random(2)
    path = str(tmp_path / "with space")
    rows = [(doc_id, generate_text(rng, 20)) for doc_id in range(30)]
    options = {"end_id": 1, "files": 1, "block_ids": 16, "file_ids": 100}
    write_token_files(make_dataframe(spark, rows), path, tokenizer_file(), **options)
    tokenizer = Tokenizer.from_file(tokenizer_file())
    encoded = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for _, text in rows
    ]
    all_ids = [token for ids in encoded for token in ids]
    spans = [(start, 250) for start in range(-20, len(all_ids) + 99, 37)] + [
        (5, 0),
        (6, -3),
    ]
    edge_cases = [(None, 1), (1, None), spans[0]]

    result_df = read_token_spans(
        spark.createDataFrame(spans + edge_cases, "start long, n_tokens long"), path
    )

    sizes = [row.n_tokens for row in spark.read.parquet(f"{path}/manifest").collect()]
    assert (
        len(sizes) > 5
        and max(sizes) < 250
        and len(TokenFileReader(path)) == len(all_ids)
    )
    assert [
        row.ids for row in read_token_files(spark, path).orderBy("start").collect()
    ] == encoded
    assert sorted(result_df.collect()) == [
        (start, count, all_ids[max(start, 0) : start + count])
        for start, count in sorted(spans)
    ]


def test_empty_corpus_returns_no_token_ids(spark, tmp_path):
    write_token_files(
        make_dataframe(spark, []), str(tmp_path), tokenizer_file(), end_id=1
    )
    assert TokenFileReader(str(tmp_path)).ids(0, 5).tolist() == []


def test_task_file_writes_are_atomic_and_idempotent(tmp_path):
    with pytest.raises(OSError, match="lost"), whole_file(
        tmp_path.as_uri(), "a.ids"
    ) as stream:
        stream.write(b"half")
        raise OSError("the executor is lost")
    assert not (tmp_path / "a.ids").exists()
    for _ in range(2):
        with whole_file(tmp_path.as_uri(), "a.ids") as stream:
            stream.write(b"whole")
    assert (tmp_path / "a.ids").read_bytes() == b"whole"

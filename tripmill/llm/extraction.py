"""Extract main text from web pages with a recurrent block labeller (after Leonhardt et al., 2020).

A page is a sequence of blocks. Each block's feature vector encodes the tags and attribute words on
its DOM path, its hashed words and its shape. A bidirectional LSTM labels it with full-page context.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.llm.corpus import (
    sample_by_hash,
    broadcast_model,
    select_texts,
    with_sample_texts,
)
from tripmill.llm.html_blocks import PATH_BITS, Block, parse_blocks, encode_path
from tripmill.llm.lstm import BiLstm
from tripmill.llm.page_layouts import LabelledPage, LayoutGenerator, label_by_landmarks
from tripmill.llm.words import WordBatch, lengths_to_segment_ids, slice_text_batches

_WORD_BUCKETS = 64
_SHAPE_FEATURES = 9
_INPUT_SIZE = PATH_BITS + _WORD_BUCKETS + _SHAPE_FEATURES

# Training splits pages into sequences of this many blocks. Inference uses whole pages.
_BLOCKS_PER_SEQUENCE = 48
_SLICE_BYTES = 1024 * 1024


def fit_block_labeller(
    pages: DataFrame,
    id_col: str = "page_id",
    html_col: str = "html",
    main_text_col: str | None = None,
    max_pages: int = 300,
    max_bytes: int = 16 * 1024 * 1024,
    layouts: int = 2000,
    hidden_size: int = 16,
    steps: int = 400,
    seed: int = 0,
) -> BiLstm:
    """Train a block labeller on a sample of at most `max_pages` pages and `max_bytes` of HTML.

    If the pages have ground-truth main text (one block per line), pass its column as
    `main_text_col`. Otherwise labels come from HTML landmarks. Either way, the sample is augmented
    with `layouts` synthetic pages built from its paragraphs (see `page_layouts`). With no training
    text, the labeller keeps every block.
    """
    html_df = _select_html(pages, id_col, html_col)
    sample_df = with_sample_texts(
        sample_by_hash(html_df.select("id"), max_pages), html_df, max_bytes
    )
    blocks_by_page = {
        row["id"]: parse_blocks(row["text"])
        for row in sample_df.orderBy("id").collect()
    }
    if main_text_col:
        ground_truth = select_texts(pages, id_col, main_text_col)
        ground_truth = (
            with_sample_texts(sample_df.select("id"), ground_truth, max_bytes)
            .orderBy("id")
            .collect()
        )
        labelled_pages = [
            _label_from_main_text(blocks_by_page[row["id"]], row["text"])
            for row in ground_truth
        ]
    else:
        labelled_pages = [
            label_by_landmarks(blocks) for blocks in blocks_by_page.values()
        ]
    paragraphs = [block.text for block, is_main in chain(*labelled_pages) if is_main]
    if not paragraphs:
        paragraphs = [
            block.text for block in chain(*blocks_by_page.values()) if not block.linked
        ]
    labeller = BiLstm(_INPUT_SIZE, hidden_size, seed)
    if paragraphs:
        layout_generator = LayoutGenerator(paragraphs, seed)
        labelled_pages += [layout_generator.page() for _ in range(layouts)]
    if sequences := list(_training_sequences(labelled_pages)):
        labeller.fit(sequences, steps)
    else:
        labeller.weights["output"][:] = 0
    return labeller


def extract_main_text(
    pages: DataFrame,
    labeller: BiLstm,
    html_col: str = "html",
    keep_cols: tuple[str, ...] = ("page_id", "url"),
) -> DataFrame:
    """Return `keep_cols`, the main `text` with one block per line, `n_blocks` and `n_main_blocks`.

    Pages are processed without truncation or a shuffle. Null, empty and boilerplate-only pages
    produce empty text. There is exactly one output row per input row, including duplicates.
    """
    input_df = pages.select(
        F.struct(*keep_cols).alias("kept"),
        F.make_valid_utf8(F.col(html_col).cast("string")).alias("text"),
    )
    schema = input_df.select("kept", F.lit(None).cast("string").alias("text")).schema
    schema = schema.add("n_blocks", "long").add("n_main_blocks", "long")
    extracted_df = input_df.mapInArrow(
        partial(_extract, broadcast_model(pages.sparkSession, labeller)), schema
    )
    return extracted_df.select("kept.*", "text", "n_blocks", "n_main_blocks")


def label_blocks(labeller: BiLstm, pages: list[list[Block]]) -> list[np.ndarray]:
    """Return a boolean mask of the main-text blocks for each page."""
    lengths = np.array([len(blocks) for blocks in pages])
    logits = labeller.logits(_vectors(pages), lengths)
    return np.split(logits >= 0, np.cumsum(lengths)[:-1])


def _select_html(pages: DataFrame, id_col: str, html_col: str) -> DataFrame:
    return select_texts(pages, id_col, html_col).withColumn(
        "text", F.make_valid_utf8("text")
    )


def _label_from_main_text(blocks: list[Block], main_text: str) -> LabelledPage:
    lines = {" ".join(line.split()) for line in main_text.split("\n")}
    return [(block, block.text in lines) for block in blocks]


def _training_sequences(
    pages: list[LabelledPage],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for page in filter(None, pages):
        blocks, labels = zip(*page, strict=True)
        split_points = range(_BLOCKS_PER_SEQUENCE, len(page), _BLOCKS_PER_SEQUENCE)
        yield from zip(
            np.split(_vectors([blocks]), split_points),
            np.split(np.float32(labels), split_points),
        )


def _vectors(pages: list[list[Block]]) -> np.ndarray:
    blocks = list(chain(*pages))
    path_bytes = (PATH_BITS + 7) // 8
    paths = b"".join(block.path.to_bytes(path_bytes, "little") for block in blocks)
    paths = np.frombuffer(paths, np.uint8).reshape(len(blocks), path_bytes)
    words = WordBatch(pa.array([block.text for block in blocks], pa.large_string()))
    buckets = words.owners * _WORD_BUCKETS + (words.hashes() % _WORD_BUCKETS).astype(
        np.int64
    )
    bag_of_words = np.bincount(buckets, minlength=len(blocks) * _WORD_BUCKETS).reshape(
        -1, _WORD_BUCKETS
    )
    shape_features = [
        np.ones(len(blocks)),
        np.log1p(np.minimum(words.counts, 200)) / 3,
        words.counts <= 3,
        [block.linked for block in blocks],
        [block.text[-1] in ".!?" for block in blocks],
        ["©" in block.text for block in blocks],
        *_container_features(
            blocks,
            lengths_to_segment_ids(np.array([len(page) for page in pages])),
            words.counts,
        ),
    ]
    feature_groups = [
        np.unpackbits(paths, axis=1, count=PATH_BITS, bitorder="little"),
        bag_of_words / np.maximum(words.counts, 3)[:, None],
        np.column_stack(shape_features),
    ]
    return np.hstack(feature_groups, dtype=np.float32)


def _container_features(
    blocks: list[Block], page_indices: np.ndarray, word_counts: np.ndarray
) -> list[np.ndarray]:
    """Return each block's container features: `<h1>` flag, log block count and page word share."""
    container_ids = np.array([block.container for block in blocks], np.int64)
    _, container_indices = np.unique(
        page_indices << 32 | container_ids, return_inverse=True
    )
    h1_mask = encode_path("<h1>")
    return [
        np.bincount(container_indices, [block.path & h1_mask > 0 for block in blocks])[
            container_indices
        ]
        > 0,
        np.log(np.minimum(np.bincount(container_indices), 20))[container_indices] / 2,
        np.bincount(container_indices, word_counts)[container_indices]
        / np.bincount(page_indices, word_counts)[page_indices],
    ]


def _extract(
    labeller: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        pages = [parse_blocks(page) for page in batch["text"].to_pylist()]
        labels = label_blocks(labeller.value, pages)
        main_texts = [
            [block.text for block in compress(*page)] for page in zip(pages, labels)
        ]
        yield pa.record_batch(
            {
                "kept": batch["kept"],
                "text": pa.array(map("\n".join, main_texts), batch["text"].type),
                "n_blocks": [len(blocks) for blocks in pages],
                "n_main_blocks": [len(texts) for texts in main_texts],
            }
        )

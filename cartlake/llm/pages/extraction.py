"""Train the content model on labelled pages and use it to extract the main text from a DataFrame of pages."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.llm.batches import sizes_to_offsets, slice_batch
from cartlake.llm.pages import dom, features, tree_crf
from cartlake.llm.tasks import arrow_array_udf

LABELLED_PAGES = 1000


def train(
    labelled_pages: DataFrame, max_pages: int = LABELLED_PAGES
) -> tree_crf.TreeModel:
    """Train a tree CRF on at most `max_pages` rows whose `html` marks content with `features.LABEL_ATTRIBUTE`.

    `layouts.labelled_layouts` generates such pages. Pages are parsed on the executors, and only the node features
    and labels are collected to the driver.
    """

    @arrow_array_udf("binary")
    def encode_labelled_nodes(html_batch: pa.Array) -> pa.Array:
        pages = (dom.parse(html.as_py()) for html in html_batch)
        matrices = (
            np.column_stack(
                [features.extract_features(page), features.extract_labels(page)]
            )
            for page in pages
        )
        return pa.array(
            [matrix.astype(np.int32).tobytes() for matrix in matrices], pa.binary()
        )

    sample_df = (
        labelled_pages.select("html")
        .dropna()
        .orderBy(F.xxhash64("html"))
        .limit(max_pages)
    )
    rows = sample_df.select(encode_labelled_nodes("html")).collect()
    if not rows:
        raise ValueError("there is no labelled page to learn from")
    matrices = [
        np.frombuffer(encoded, np.int32).reshape(-1, features.ROW_WIDTH + 1)
        for (encoded,) in rows
    ]
    forest = features.build_forest([matrix[:, :-1] for matrix in matrices])
    return tree_crf.fit(forest, np.concatenate([matrix[:, -1] for matrix in matrices]))


def extract_main_text(
    pages: DataFrame, model: tree_crf.TreeModel, min_probability: float = 0.5
) -> DataFrame:
    """Add the main `text` of each row's full `html` and its length in code points as `n_chars`, without a shuffle.

    Blocks whose marginal probability of being content is at least `min_probability` are joined by single spaces in
    document order. The text is empty for null or empty HTML and for pages without an article. Malformed and deeply
    nested markup is supported, and duplicate rows are preserved. Input columns named `text` or `n_chars` are
    overwritten and all others pass through. Empty input produces an empty DataFrame.
    """
    broadcast_model = pages.sparkSession.sparkContext.broadcast(model)

    @arrow_array_udf("string")
    def extract_text(html: pa.Array) -> pa.Array:
        results = (
            extract_batch_texts(
                chunk.to_pylist(), broadcast_model.value, min_probability
            )
            for chunk in slice_batch(html)
        )
        return pa.array([text for texts in results for text in texts], pa.string())

    return pages.withColumn(
        "text", extract_text(F.coalesce("html", F.lit("")))
    ).withColumn("n_chars", F.length("text").cast("long"))


def extract_batch_texts(
    html_batch: list[str], model: tree_crf.TreeModel, min_probability: float = 0.5
) -> list[str]:
    """Return the main text of each page in a batch, running inference on all the DOM trees at once."""
    pages = [dom.parse(html) for html in html_batch]
    probs, _ = model.marginals(
        features.build_forest([features.extract_features(page) for page in pages])
    )
    content_masks = np.split(
        probs >= min_probability,
        sizes_to_offsets([len(page.nodes) for page in pages])[1:-1],
    )
    return [
        " ".join(
            node.text
            for node, is_content in zip(page.nodes, mask.tolist())
            if is_content and node.text
        )
        for page, mask in zip(pages, content_masks)
    ]

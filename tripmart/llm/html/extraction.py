"""Extract main text by scoring DOM nodes with boosted trees and decoding a consistent selection.

Pages are independent, so extraction runs in one pass with no shuffle, in batches bounded by bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.html.features import Forest, feature_matrix
from tripmart.llm.html.model import NodeModel, fit_node_model, build_training_pages
from tripmart.llm.kernels.words import byte_slices, decode_texts, unflatten_lists


def extract_main_text(pages: DataFrame, model: NodeModel | None = None) -> DataFrame:
    """Add a `text` column with the article in `html`, minus menus, notices, ads, forms and comments.

    Character references are decoded, whitespace within a block is collapsed, and blocks are
    joined with newlines in document order. A page that is null, empty or has no article yields an
    empty string. Identical pages yield identical text. If `model` is omitted, one is fitted on
    `build_training_pages(pages)`.
    """
    model = model or fit_node_model(build_training_pages(pages))

    @F.arrow_udf("string")
    def extract(html: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_extract_main_text_batch(html[rows], model) for rows in byte_slices(html)]
        )

    return pages.withColumn("text", extract("html"))


def decode(forest: Forest, log_odds: np.ndarray) -> np.ndarray:
    """Return the most likely node mask in which every selected node's ancestors are also selected.

    Bottom-up, a node's gain is its log-odds plus its children's positive gains. Top-down, a node
    is selected if it and all its ancestors have positive gain. High-scoring paragraphs can thus
    outweigh a low-scoring wrapper, while an article-like comment is dropped with its section.
    """
    gain = forest.below(log_odds, floor=0.0)
    return forest.above(gain <= 0) == 0


def _extract_main_text_batch(html: pa.Array, model: NodeModel) -> pa.Array:
    forest = Forest(decode_texts(html))
    selected = np.flatnonzero(
        decode(forest, model.log_odds(feature_matrix(forest))) & forest.is_text
    )
    blocks = pa.array([forest.nodes[i].text for i in selected], pa.string())
    return pc.binary_join(
        unflatten_lists(len(html), forest.page[selected], blocks), "\n"
    )

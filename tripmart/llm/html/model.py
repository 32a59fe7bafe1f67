"""Gradient-boosted trees, fitted with Spark ML, that predict whether a DOM node contains main text.

The training set is a bounded number of labelled pages: rows of `html` and its main `text`. When
there are no manual labels, `build_training_pages` labels corpus pages with unambiguous markup and
adds synthetic pages to cover ambiguous layouts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.html.features import Forest, feature_matrix, node_features
from tripmart.llm.html.layouts import made_up_page
from tripmart.llm.kernels.words import byte_slices, decode_texts
from tripmart.storage.scratch import ScratchTables, create_scratch_folder

# These limits apply only to the training set. Extraction processes every page, regardless of size.
CORPUS_PAGES = 150
SYNTHETIC_PAGES = 3_000
MAX_TRAINING_PAGE_BYTES = 1_000_000

_TRAINING_TASKS = 6


@dataclass(frozen=True)
class NodeModel:
    """A tree ensemble stored as flat arrays. Both `children` of a leaf point to the leaf itself."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray
    depth: int

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds that each node (a row of `feature_matrix`) contains main text."""
        flat_features = features.ravel()
        row_offsets = np.arange(len(features)) * features.shape[1]
        margin = np.zeros(len(features))
        for node in self.roots:
            for _ in range(self.depth):
                goes_right = (
                    flat_features[row_offsets + self.feature[node]]
                    > self.threshold[node]
                )
                node = self.children[2 * node + goes_right]
            margin += self.value[node]
        return 2 * margin

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory, so that later crawls are extracted consistently."""
        row = {name: np.asarray(field).tolist() for name, field in vars(self).items()}
        spark.createDataFrame(pa.Table.from_pylist([row])).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NodeModel:
        row = spark.read.parquet(path).first().asDict()
        depth = row.pop("depth")
        return cls(
            **{name: np.array(field) for name, field in row.items()}, depth=depth
        )


def build_training_pages(
    pages: DataFrame,
    corpus_pages: int = CORPUS_PAGES,
    made_up_pages: int = SYNTHETIC_PAGES,
) -> DataFrame:
    """Label up to `corpus_pages` pages by their markup and add `made_up_pages` synthetic pages."""

    def label_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                _extract_article_label(html) for html in decode_texts(batch["html"])
            ]
            yield batch.append_column("text", pa.array(texts, pa.string())).drop_null()

    def generate_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            html, text = zip(*map(made_up_page, batch["id"].to_pylist()))
            yield pa.record_batch({"html": html, "text": text})

    num_buckets = max(1, pages.count() // max(1, 2 * corpus_pages))
    sample = (
        pages.select("html")
        .filter(F.octet_length("html") <= MAX_TRAINING_PAGE_BYTES)
        .filter(F.pmod(F.xxhash64("html"), F.lit(num_buckets)) == 0)
        .orderBy(F.xxhash64("html"))
        .limit(corpus_pages)
    )
    seeds = pages.sparkSession.range(made_up_pages, numPartitions=_TRAINING_TASKS - 1)
    schema = "html string, text string"
    return sample.mapInArrow(label_pages, schema).union(
        seeds.mapInArrow(generate_pages, schema)
    )


def fit_node_model(
    labelled_pages: DataFrame, num_trees: int = 16, max_depth: int = 10
) -> NodeModel:
    """Fit on all input rows. A node is positive if it contains a block equal to a line of `text`."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in byte_slices(batch["html"]):
                forest = Forest(decode_texts(batch["html"][rows]))
                main_lines = [
                    set(text.split("\n")) for text in decode_texts(batch["text"][rows])
                ]
                is_main = [
                    node.text in main_lines[page]
                    for node, page in zip(forest.nodes, forest.page)
                ]
                label = forest.below(forest.is_text & is_main) > 0
                columns = {
                    "features": list(feature_matrix(forest)),
                    "label": label.astype(float),
                }
                yield pa.record_batch(columns)

    classifier = GBTClassifier(
        maxIter=num_trees,
        maxDepth=max_depth,
        stepSize=0.5,
        minInstancesPerNode=20,
        seed=0,
    )
    with ScratchTables() as scratch:
        nodes = scratch.store(
            labelled_pages.mapInArrow(featurize, "features array<double>, label double")
        )
        gbt_model = classifier.fit(
            nodes.withColumn("features", array_to_vector("features"))
        )
    return _load_tree_arrays(labelled_pages.sparkSession, gbt_model)


def _extract_article_label(html: str) -> str | None:
    """Return the article text to use as a label, or None if the markup is ambiguous.

    The page must have exactly one `article`, which contains the headline. Apart from marked
    boilerplate and comments, it must have no link-heavy blocks and no text in generic containers
    off the headline's path.
    """
    forest = Forest([html])
    features = node_features(forest)
    is_main = (
        forest.is_text
        & (features["in_article"] > 0)
        & (features["marks_off_headline"] == 0)
    )
    is_unambiguous = (
        np.count_nonzero(features["article"] & ~forest.is_text) == 1
        and features["h1"][is_main].any()
        and not features["boxes_off_headline"][is_main].any()
        and (features["link_density"][is_main] < 0.9).all()
    )
    return (
        "\n".join(forest.nodes[i].text for i in np.flatnonzero(is_main))
        if is_unambiguous
        else None
    )


def _load_tree_arrays(
    spark: SparkSession, gbt_model: GBTClassificationModel
) -> NodeModel:
    """Save the Spark ML model and read its trees back, so that tasks can score NumPy arrays."""
    model_dir = create_scratch_folder(spark, "trees") / "model"
    gbt_model.write().save(model_dir.path)
    nodes = (
        spark.read.parquet((model_dir / "data").path)
        .select("treeID", "nodeData.*")
        .select(
            "*",
            "split.featureIndex",
            F.get("split.leftCategoriesOrThreshold", 0).alias("at"),
        )
        .toArrow()
        .sort_by([("treeID", "ascending"), ("id", "ascending")])
    )
    tree_ids = nodes["treeID"].to_numpy()
    node_indices = np.arange(len(nodes))[:, None]
    roots = np.unique(tree_ids, return_index=True)[1]
    children = np.column_stack([nodes["leftChild"], nodes["rightChild"]])
    return NodeModel(
        roots=roots,
        feature=np.maximum(nodes["featureIndex"].to_numpy(), 0).astype(np.int64),
        threshold=nodes["at"].fill_null(0.0).to_numpy(),
        children=np.where(
            children < 0, node_indices, children + roots[tree_ids][:, None]
        ).ravel(),
        value=nodes["prediction"].to_numpy()
        * np.array(gbt_model.treeWeights)[tree_ids],
        depth=gbt_model.getMaxDepth(),
    )

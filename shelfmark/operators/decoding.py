"""Taxonomy-aware decoding: back off to a high-confidence ancestor, or maximize the expected HDA credit.

Spark joins the model's classes to their taxonomy paths. That subset of the tree is sent to tasks with the model,
where probabilities are rolled up level by level, in time linear in the number of nodes.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfmark.models.arrays import sum_rows
from shelfmark.models.classifier import Classifier, softmax
from shelfmark.operators.encoding import map_batches, to_struct_array, with_model_output
from shelfmark.operators.lookups import gathered
from shelfmark.operators.scoring import model_dictionary
from shelfmark.operators.taxonomy import with_path
from shelfmark.settings import require
from shelfmark.sources.tables import collect_model_table

_MAX_NODES = 2_000_000


class _Level(NamedTuple):
    """The nodes of one tree level grouped by parent, with each group's parent and size."""

    children: np.ndarray
    parents: np.ndarray
    sibling_counts: np.ndarray


@dataclass(frozen=True, eq=False)
class _ClassTree:
    """A model's classes and their ancestors. Nodes are indices into ``ids``; ``below_roots`` is ordered top-down."""

    ids: np.ndarray
    levels: np.ndarray
    class_nodes: np.ndarray
    below_roots: list[_Level]

    @classmethod
    def of(cls, model: Classifier, index: DataFrame) -> "_ClassTree":
        nodes = (
            with_path(gathered(model_dictionary(index.sparkSession, model.head)), index)
            .selectExpr("path", "posexplode(path) AS (steps, id)")
            .selectExpr(
                "id",
                "get(path, steps + 1) AS parent_id",
                "size(path) - 1 - steps AS level",
            )
            .distinct()
        )
        table = collect_model_table(
            nodes.fillna(0), _MAX_NODES, "the model's part of the tree"
        ).sort_by("id")
        ids = table["id"].to_numpy()
        levels = table["level"].to_numpy()
        parents = np.searchsorted(ids, table["parent_id"].to_numpy())
        by_parent = np.argsort(parents, kind="stable")
        by_level = (
            by_parent[levels[by_parent] == level]
            for level in range(1, levels.max() + 1)
        )
        child_levels = [
            _Level(children, *np.unique(parents[children], return_counts=True))
            for children in by_level
        ]
        return cls(
            ids, levels, np.searchsorted(ids, model.head.categories), child_levels
        )

    def roll_up(self, probabilities: np.ndarray, decay: float = 1.0) -> np.ndarray:
        """Sum subtree probabilities per node and product, discounted by ``decay`` for each level below the node."""
        sums = np.zeros((len(self.ids), len(probabilities)))
        sums[self.class_nodes] = probabilities.T
        for children, parents, sibling_counts in reversed(self.below_roots):
            sums[parents] += decay * sum_rows(sums, children, sibling_counts)
        return sums


def predict_confident_ancestor(
    products: DataFrame, model: Classifier, index: DataFrame, threshold: float = 0.8
) -> DataFrame:
    """Add the deepest ``node_id`` whose subtree probability is at least ``threshold``.

    Also adds the node's ``level`` and probability ``mass``. All three are null if no root meets the threshold.
    """
    require(
        threshold > 0.5, "threshold must exceed 0.5, or several branches could reach it"
    )
    tree = _ClassTree.of(model, index)

    def predict_batch(
        inputs: pa.Array, model: Classifier, tree: _ClassTree
    ) -> pa.Array:
        nodes = np.empty(len(inputs), np.int64)
        masses = np.empty(len(inputs))
        for rows, logits in model.head.logit_blocks(model.encoder.vectors(inputs)):
            subtree_probs = tree.roll_up(softmax(logits))
            nodes[rows] = (
                (subtree_probs >= threshold) * (tree.levels[:, None] + 1)
            ).argmax(axis=0)
            masses[rows] = subtree_probs[nodes[rows], np.arange(len(logits))]
        below_threshold = masses < threshold
        return to_struct_array(
            node_id=pa.array(tree.ids[nodes], mask=below_threshold),
            level=pa.array(tree.levels[nodes], mask=below_threshold),
            mass=pa.array(masses, mask=below_threshold),
        )

    output = map_batches(
        predict_batch,
        model.encoder.input(),
        "node_id bigint, level int, mass double",
        model,
        tree,
    )
    return with_model_output(products, "_placed", output).selectExpr(
        "* EXCEPT (_placed)", "_placed.*"
    )


def predict_max_expected_credit(
    products: DataFrame, model: Classifier, index: DataFrame
) -> DataFrame:
    """Add the class that maximizes expected HDA credit as ``predicted_label``, along with its ``expected_credit``."""
    tree = _ClassTree.of(model, index)
    decay = math.exp(-1)

    def predict_batch(
        inputs: pa.Array, model: Classifier, tree: _ClassTree
    ) -> pa.Array:
        labels = np.empty(len(inputs), np.int64)
        max_credits = np.empty(len(inputs))
        for rows, logits in model.head.logit_blocks(model.encoder.vectors(inputs)):
            credits = tree.roll_up(softmax(logits), decay)
            # A child inherits its parent's credit, except that true classes in its own subtree are one level closer.
            for children, parents, sibling_counts in tree.below_roots:
                credits[children] = (
                    credits[parents.repeat(sibling_counts)]
                    + (1 - decay) * credits[children]
                )
            class_credits = credits[tree.class_nodes]
            labels[rows], max_credits[rows] = class_credits.argmax(
                axis=0
            ), class_credits.max(axis=0)
        return to_struct_array(
            predicted_label=model.head.categories[labels], expected_credit=max_credits
        )

    output = map_batches(
        predict_batch,
        model.encoder.input(),
        "predicted_label bigint, expected_credit double",
        model,
        tree,
    )
    return with_model_output(products, "_chosen", output).selectExpr(
        "* EXCEPT (_chosen)", "_chosen.*"
    )

"""Mine hard negatives for contrastive training: differently labeled rows that score just below an anchor's positives.

Candidates are hash-partitioned into shards and anchors into blocks, both of bounded size, so frequent labels or
vectors do not cause skew. Each task searches one shard's cover tree for one block and returns only the local top k
per anchor. Merging these gives the exact global top k.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    desc,
    expr,
    floor,
    row_number,
    sort_array,
    struct,
    transform,
)

from shelfmark.llm.cover_tree import LEAF_ROWS, CoverTree
from shelfmark.llm.workspace import materialize_result, workspace
from shelfmark.models.arrays import sizes, slices
from shelfmark.session import get_shuffle_partitions

ANCHOR_BATCH_SIZE = 2048

_TASKS_PER_PARTITION = 16
_MATCH_SCHEMA = "anchor_id bigint, window bigint, match_id bigint, score bigint"


@dataclass(frozen=True)
class MiningConfig:
    """Mining settings, including the number of ``positives`` per anchor and ``negatives`` per positive.

    A negative must score between ``min_percent`` and ``max_percent`` of its positive's score: lower-scoring rows give
    no training signal, and higher-scoring ones are often mislabeled positives. Each component ``x`` is quantized to
    ``floor(scale * x)``, so scores are integers and ties are exact. A task holds about ``tile_numbers`` vector
    components for candidates, and the same number for anchors.
    """

    positives: int = 5
    negatives: int = 3
    min_percent: int = 50
    max_percent: int = 95
    scale: int = 256
    tile_numbers: int = 1 << 21

    def __post_init__(self):
        if min(self.positives, self.negatives, self.scale, self.tile_numbers) < 1:
            raise ValueError(
                "positives, negatives, scale and tile_numbers must be at least 1"
            )
        if not 0 <= self.min_percent <= self.max_percent <= 100:
            raise ValueError("the percentages must ascend from 0 to 100")


DEFAULT_MINING = MiningConfig()


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, config: MiningConfig = DEFAULT_MINING
) -> DataFrame:
    """Build training triples from rows with an integer ``vec_id``, an ``embedding`` and an integer ``label``.

    The result has ``anchor_id``, ``positive_id``, ``rank`` (1-based), ``negative_id``, ``positive_score`` and
    ``negative_score``. Scores are inner products with the anchor, ranked in descending order with ties broken by lowest
    ID. Positives are the top-scoring rows with the anchor's label, excluding the anchor itself. A positive with no
    negative in its score window produces no triple, which is always the case when it scores below zero.

    Rows with a null ID, label or vector, or with a null or non-finite component, are dropped. Shorter vectors,
    including empty ones, are zero-padded. Rows are deduplicated by ID, keeping the lowest (label, vector). Other
    columns are ignored, and empty input returns no triples. Vectors whose scores could overflow 64 bits raise an error.
    """
    is_valid = "vec_id IS NOT NULL AND label IS NOT NULL AND forall(embedding, x -> abs(x) < double('inf'))"
    quantized = transform("embedding", lambda x: floor(x.cast("double") * config.scale))
    labeled_vector = struct(
        col("label").cast("bigint").alias("label"), quantized.alias("vector")
    )
    vectors = embeddings.filter(is_valid).groupBy(
        col("vec_id").cast("bigint").alias("vec_id")
    )
    vectors = vectors.agg(
        F.min(labeled_vector).alias("own"), bool_or(is_anchor).alias("is_anchor")
    )

    with workspace(embeddings.sparkSession, "hard-negatives") as work:
        vectors = work.store(vectors.select("vec_id", "own.*", "is_anchor"))
        tiles = _Tiles.over(vectors, config.tile_numbers)
        anchors = vectors.filter("is_anchor").selectExpr(
            "vec_id AS anchor_id", "label AS own_label", "vector AS query"
        )
        positive_queries = anchors.selectExpr(
            "*", f"array({1 - 2**63}L) AS lows", f"array({2**63 - 1}L) AS highs"
        )
        positives = tiles.best(positive_queries, config.positives, same_label=True)
        ranked_matches = sort_array(collect_list(struct("rank", "match_id", "score")))
        positives = work.store(
            positives.groupBy("anchor_id").agg(ranked_matches.alias("positives"))
        )

        template = "transform(positives.score, score -> bigint({}(CAST(score AS DECIMAL(19, 0)) * {} / 100))) AS {}"
        bounds = template.format("ceil", config.min_percent, "lows"), template.format(
            "floor", config.max_percent, "highs"
        )
        negative_queries = anchors.join(
            positives.selectExpr("anchor_id", *bounds), "anchor_id"
        )
        triples = tiles.best(negative_queries, config.negatives, same_label=False).join(
            positives, "anchor_id"
        )
        triples = triples.selectExpr(
            "anchor_id",
            "positives[window].match_id AS positive_id",
            "rank",
            "match_id AS negative_id",
            "positives[window].score AS positive_score",
            "score AS negative_score",
        )
        return materialize_result(triples, "triples")


@dataclass(frozen=True)
class _Tiles:
    """A tiled cross join of ``shards`` partitions of the ``candidates`` with ``blocks`` partitions of the anchors."""

    candidates: DataFrame
    width: int
    shards: int
    blocks: int

    @classmethod
    def over(cls, df: DataFrame, components_per_tile: int) -> "_Tiles":
        num_rows, num_anchors, width = df.selectExpr(
            "count(*)", "count_if(is_anchor)", "max(size(vector))"
        ).first()
        tile_rows = max(1, components_per_tile // max(width or 0, 16))
        min_shards = min(
            df.sparkSession.sparkContext.defaultParallelism, num_rows // (4 * LEAF_ROWS)
        )
        shards = max(1, min_shards, math.ceil(num_rows / tile_rows))
        blocks = max(1, math.ceil(num_anchors / tile_rows))
        return cls(df.drop("is_anchor"), width or 0, shards, blocks)

    def best(self, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return the top ``k`` non-self matches per anchor and window, as ``_MATCH_SCHEMA`` plus a ``rank`` column."""
        num_tiles = self.shards * self.blocks
        width = self.width
        num_tasks = min(
            num_tiles,
            _TASKS_PER_PARTITION * get_shuffle_partitions(anchors.sparkSession),
        )

        def replicate_to_tiles(
            df: DataFrame, first_tile: str, num_copies: int, step: int
        ):
            tile = expr(
                f"explode(sequence(int({first_tile}), int({first_tile}) + {(num_copies - 1) * step}, {step}))"
            )
            return (
                df.withColumn("tile", tile)
                .repartitionById(num_tasks, "tile")
                .groupBy("tile")
            )

        def search(shard: pa.Table, block: pa.Table) -> pa.Table:
            return _search_tile(shard, block, width, k, same_label)

        shards = replicate_to_tiles(
            self.candidates,
            f"pmod(xxhash64(vec_id), {self.shards})",
            self.blocks,
            self.shards,
        )
        blocks = replicate_to_tiles(
            anchors,
            f"pmod(xxhash64(anchor_id), {self.blocks}) * {self.shards}",
            self.shards,
            1,
        )
        rank = row_number().over(
            Window.partitionBy("anchor_id", "window").orderBy(desc("score"), "match_id")
        )
        return (
            shards.cogroup(blocks)
            .applyInArrow(search, _MATCH_SCHEMA)
            .withColumn("rank", rank)
            .filter(f"rank <= {k}")
        )


def _search_tile(
    shard: pa.Table, block: pa.Table, width: int, k: int, same_label: bool
) -> pa.Table:
    matches = [np.empty((4, 0), np.int64)]
    if len(shard) and len(block):
        shard = shard.sort_by("vec_id")
        tree = CoverTree(_to_padded_matrix(shard["vector"], width))
        for batch in slices(len(block), ANCHOR_BATCH_SIZE):
            matches.append(
                _search_anchors(tree, shard, block[batch], width, k, same_label)
            )
    return pa.table(
        list(np.concatenate(matches, axis=1)),
        ["anchor_id", "window", "match_id", "score"],
    )


def _search_anchors(
    tree: CoverTree,
    shard: pa.Table,
    anchors: pa.Table,
    width: int,
    k: int,
    same_label: bool,
) -> np.ndarray:
    ids = shard["vec_id"].to_numpy()
    labels = shard["label"].to_numpy()
    anchor_ids = anchors["anchor_id"].to_numpy()
    anchor_labels = anchors["own_label"].to_numpy()

    def is_eligible_pair(anchor: np.ndarray, row: np.ndarray) -> np.ndarray:
        return ((anchor_labels[anchor] == labels[row]) == same_label) & (
            anchor_ids[anchor] != ids[row]
        )

    # Pad anchors that have fewer windows with empty ranges (low=1, high=0).
    num_windows = sizes(anchors["lows"].combine_chunks()).max()
    low = _to_padded_matrix(anchors["lows"], num_windows, 1)
    high = _to_padded_matrix(anchors["highs"], num_windows, 0)
    matches = tree.search(
        _to_padded_matrix(anchors["query"], width), low, high, k, is_eligible_pair
    )
    return np.stack(
        [anchor_ids[matches.query], matches.window, ids[matches.row], matches.score]
    )


def _to_padded_matrix(
    column: pa.ChunkedArray, width: int, fill_value: int = 0
) -> np.ndarray:
    lists = column.combine_chunks()
    matrix = np.full((len(lists), width), fill_value, np.int64)
    matrix[np.arange(width) < sizes(lists)[:, None]] = lists.flatten().to_numpy()
    return matrix

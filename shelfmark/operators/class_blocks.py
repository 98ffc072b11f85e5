"""Score vectors against an arbitrarily large softmax head, one block of classes at a time.

Each task scores a group of vectors against a block, keeping only the block's top-k classes and log-sum-exp for each
vector. These partial results merge exactly, so no process has to hold all classes or all of a product's scores in
memory.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfmark.functions.sql import let
from shelfmark.models.arrays import TILE_ROWS, affine, from_matrix, slices, to_matrix
from shelfmark.models.classifier import top_k_indices
from shelfmark.operators.sections import Tables, partition_by_bundle, map_sections
from shelfmark.operators.term_vectors import DeferredEncoding, map_shards
from shelfmark.session import get_task_count

# Fixed number of classes per BLAS call, so floating-point rounding does not depend on the block size.
_TILE_CLASSES = 128
_SCORES_PER_BATCH = 1 << 18
_SCORES_PER_TASK = 1 << 32

_TOP_K_SCHEMA = (
    "categories array<bigint>, costs array<double>, sums array<double>, own double"
)

Reduce = Callable[[pa.Table, pa.Table, np.ndarray], dict]


@dataclass(frozen=True)
class BlockedHead:
    """A softmax head of ``class_count`` ``(label, cat_id, weights, bias)`` rows, in blocks of ``block_rows`` labels."""

    classes: DataFrame
    class_count: int
    block_rows: int

    def logits(self, vectors: DataFrame) -> DataFrame:
        """Return the raw ``logits`` for each ``row`` of ``vectors`` and each block, starting at ``first_label``."""

        def to_logit_columns(
            rows: pa.Table, block: pa.Table, logits: np.ndarray
        ) -> dict:
            first_label = pa.repeat(block["label"][0], len(rows))
            return {
                "row": rows["row"],
                "first_label": first_label,
                "logits": from_matrix(logits),
            }

        schema = "row bigint, first_label int, logits array<double>"
        return self._map_tiles(
            vectors.select("row", "embedding"), to_logit_columns, schema
        )

    @property
    def rows_at_once(self) -> int:
        """Target number of vectors for one task to score against a block."""
        return math.ceil(_SCORES_PER_TASK / self.block_rows)

    def top(self, vectors: DeferredEncoding, k: int) -> DataFrame:
        """Return ``vectors`` with the top ``k`` ``categories`` and their ``confidences``, normalized over all classes.

        Ties go to the lower label. ``loss`` is the cross-entropy for the row's ``cat_id``, or null for an unknown
        class. Blocks are streamed through the task that encodes each bundle, so the vectors are never shuffled.
        """
        num_bundles = vectors.bundles.count
        encode = vectors.encode

        def score_bundle(sections: Tables) -> Tables:
            yield _with_top_k(encode(next(sections)), sections, k)

        explode_bundles = (
            f"explode(slice(sequence(0, {num_bundles}), 1, {num_bundles})) AS bundle"
        )
        blocks = self.classes.selectExpr(
            "*", explode_bundles, f"int(label DIV {self.block_rows}) + 1 AS section"
        )
        bundled_df = partition_by_bundle(
            [vectors.rows.withColumn("section", lit(0)), blocks], vectors.bundles.tasks
        )
        top_k_df = map_sections(
            bundled_df, score_bundle, f"{vectors.schema}, {_TOP_K_SCHEMA}"
        )
        logsumexp = let(
            "peak",
            "array_max(sums)",
            "peak + ln(aggregate(sums, 0D, (total, x) -> total + exp(x - peak)))",
        )
        return top_k_df.withColumn("log_sum", expr(logsumexp)).selectExpr(
            "* EXCEPT (costs, sums, own, log_sum)",
            "transform(costs, cost -> exp(-cost - log_sum)) AS confidences",
            "log_sum - own AS loss",
        )

    def _map_tiles(self, vectors: DataFrame, reducer: Reduce, schema: str) -> DataFrame:
        """Score each group of the materialized ``vectors`` against each block, applying ``reducer`` per batch."""
        spark = vectors.sparkSession
        num_blocks = math.ceil(self.class_count / self.block_rows)
        rows_per_group = min(_SCORES_PER_BATCH, self.rows_at_once)
        num_groups = math.ceil(
            max(
                vectors.count() / rows_per_group,
                spark.sparkContext.defaultParallelism / num_blocks,
            )
        )
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def replicate(df: DataFrame, start: str, count: int, step: int) -> DataFrame:
            return df.selectExpr(
                "*",
                f"explode(sequence({start}, {start} + {(count - 1) * step}, {step})) AS shard",
            )

        def score_shard(rows: pa.Table, block: pa.Table) -> pa.Table:
            block = block.sort_by("label")
            tables = (
                pa.table(reducer(batch, block, logits), arrow_schema)
                for batch, logits in _score_block(rows, block)
            )
            return pa.concat_tables([arrow_schema.empty_table(), *tables])

        vector_shards = replicate(
            vectors,
            f"int(pmod(xxhash64(row), {num_groups})) * {num_blocks}",
            num_blocks,
            1,
        )
        class_shards = replicate(
            self.classes, f"int(label DIV {self.block_rows})", num_groups, num_blocks
        )
        return map_shards(
            vector_shards,
            class_shards,
            get_task_count(spark, num_groups * num_blocks),
            score_shard,
            schema,
        )


def _with_top_k(rows: pa.Table, blocks: Tables, k: int) -> pa.Table:
    """Add the ``_TOP_K_SCHEMA`` columns.

    ``blocks`` arrive in ascending label order, so a stable sort breaks ties in favor of the lower label.
    """
    costs = np.empty((len(rows), 0))
    categories = np.empty((len(rows), 0), np.int64)
    logsumexps = []
    target_logits = np.zeros(len(rows))
    has_target = np.zeros(len(rows), bool)
    for block in blocks:
        block = block.sort_by("label")
        targets = (
            pc.index_in(rows["cat_id"], block["cat_id"].combine_chunks())
            .fill_null(-1)
            .to_numpy()
        )
        scored = _score_block(
            pa.table({"embedding": rows["embedding"], "truth": targets}), block
        )
        partials = [
            _reduce_logits(logits, batch["truth"].to_numpy(), k)
            for batch, logits in scored
        ]
        top_k, top_costs, logsumexp, block_logits = map(np.concatenate, zip(*partials))
        costs = np.hstack([costs, top_costs])
        categories = np.hstack([categories, block["cat_id"].to_numpy()[top_k]])
        order = np.argsort(costs, axis=1, kind="stable")[:, :k]
        costs = np.take_along_axis(costs, order, 1)
        categories = np.take_along_axis(categories, order, 1)
        target_logits = np.where(targets < 0, target_logits, block_logits)
        has_target = has_target | (targets >= 0)
        logsumexps.append(logsumexp)
    array_columns = {
        "categories": categories,
        "costs": costs,
        "sums": np.sort(np.column_stack(logsumexps), axis=1),
    }
    for name, matrix in array_columns.items():
        rows = rows.append_column(name, from_matrix(matrix))
    return rows.append_column("own", pa.array(target_logits, mask=~has_target))


def _reduce_logits(
    logits: np.ndarray, targets: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return each row's top-k column indices, their negated logits, its log-sum-exp and its target logit."""
    row_indices = np.arange(len(logits))
    row_max = logits.max(axis=1)
    top_k = top_k_indices(logits.copy(), k)
    logsumexp = row_max + np.log(np.exp(logits - row_max[:, None]).sum(axis=1))
    return (
        top_k,
        -logits[row_indices[:, None], top_k],
        logsumexp,
        logits[row_indices, targets],
    )


def _score_block(
    rows: pa.Table, block: pa.Table
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    width = len(block["weights"][0])
    padding = -len(block) % _TILE_CLASSES
    weights = np.pad(
        to_matrix(block["weights"].combine_chunks(), width).astype(np.float64),
        ((0, padding), (0, 0)),
    )
    bias = np.pad(block["bias"].to_numpy(), (0, padding))
    for batch in slices(len(rows), max(4 * TILE_ROWS, _SCORES_PER_BATCH // len(bias))):
        vectors = to_matrix(rows["embedding"][batch].combine_chunks(), width)
        tiles = [
            affine(vectors, weights[tile], bias[tile])
            for tile in slices(len(bias), _TILE_CLASSES)
        ]
        yield rows[batch], np.hstack(tiles)[:, : len(block)]

"""Join products to a partitioned table of term vectors.

Products are split into bundles within their existing partitions, and each bundle's distinct terms are joined to the
vectors. A vector is therefore shuffled once per bundle rather than once per occurrence. This also limits skew: even a
term shared by all products contributes only one row per bundle to the join. Products carry positions in the bundle's
term dictionary instead of the term strings.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from shelfmark.functions.sql import columns
from shelfmark.models.arrays import from_matrix, sizes, sum_rows, to_lists, to_matrix
from shelfmark.models.partitioned import PartitionedModel
from shelfmark.operators.sections import (
    Tables,
    estimate_task_count,
    partition_by_bundle,
    map_sections,
    map_to_tables,
    select_non_null,
)
from shelfmark.sources.storage import checkpoint

# Per-bundle limits on the total elements in the mean vectors and on the number of term occurrences.
_MAX_BUNDLE_VALUES = 1 << 25
_MAX_BUNDLE_TERM_OCCURRENCES = 1 << 24

_BUNDLE_SCHEMA = (
    "bundle int, positions array<int>, position int, term string, uses bigint"
)


class Bundles(NamedTuple):
    """Checkpointed products grouped into ``count`` bundles.

    Attributes:
        products: ``bundle`` and the input columns, with ``terms`` replaced by ``positions`` in the bundle's dictionary.
        terms: the term dictionaries, as ``bundle``, ``position``, ``term`` and the occurrence count ``uses``.
        rows, uses: the total number of products and of term occurrences, respectively.
    """

    products: DataFrame
    terms: DataFrame
    count: int
    rows: int
    uses: int

    @classmethod
    def of(
        cls,
        products: DataFrame,
        model: PartitionedModel,
        max_rows: int = _MAX_BUNDLE_VALUES,
    ) -> "Bundles":
        """Build bundles limited to ``max_rows`` products and roughly ``model.part_rows`` distinct terms each."""
        base_schema = products.drop("terms").schema
        split_fn = partial(
            _split_into_bundles,
            min(max_rows, 1 + _MAX_BUNDLE_VALUES // model.width),
            model.part_rows,
        )
        bundled = map_to_tables(
            products, split_fn, f"{base_schema.toDDL()}, {_BUNDLE_SCHEMA}"
        )
        bundled = checkpoint(bundled.withColumn("origin", spark_partition_id()))
        aggs = (
            "min(bundle) AS first",
            "max(bundle) AS last",
            "count(positions) AS rows",
            "nvl(sum(uses), 0) AS uses",
        )
        stats = bundled.groupBy("origin").agg(*columns(*aggs)).collect()
        bundle_id, num_bundles = _contiguous_ids("bundle", stats)
        bundled = bundled.withColumn("bundle", bundle_id.cast("int"))
        products = bundled.filter("positions IS NOT NULL").select(
            "bundle", *base_schema.names, "positions"
        )
        terms = bundled.filter("positions IS NULL").select(
            "bundle", "position", "term", "uses"
        )
        return cls(
            products,
            terms,
            num_bundles,
            sum(row.rows for row in stats),
            sum(row.uses for row in stats),
        )

    @property
    def size(self) -> int:
        """Estimated size of the products in bytes during sorting."""
        return 128 * self.rows + 4 * self.uses

    @property
    def tasks(self) -> int:
        return estimate_task_count(self.products.sparkSession, self.count, self.size)


def _split_into_bundles(
    max_rows: int, max_terms: int, batches: Iterator[pa.RecordBatch]
) -> Tables:
    """Yield one task's products in input order, following each bundle with its term dictionary."""
    bundle_id, num_rows, terms, counts = (
        0,
        0,
        pa.array([], pa.string()),
        np.zeros(0, np.int64),
    )

    def iter_chunks() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_ids = (
                np.cumsum(sizes(batch["terms"])) // max_terms
                + np.arange(len(batch)) // max_rows
            )
            starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
            yield from (
                batch[start:stop] for start, stop in pairwise([*starts, len(batch)])
            )

    def build_term_table() -> pa.Table:
        key_cols = {
            "bundle": np.full(len(terms), bundle_id),
            "position": np.arange(len(terms)),
        }
        return pa.table(key_cols | {"term": terms, "uses": counts})

    for chunk in iter_chunks():
        tokens = chunk["terms"].flatten().cast(pa.string())
        encoded = pa.concat_arrays([terms, tokens]).dictionary_encode()
        exceeds_limit = (
            num_rows + len(chunk) > max_rows
            or counts.sum() + len(tokens) > _MAX_BUNDLE_TERM_OCCURRENCES
        )
        if num_rows and (exceeds_limit or len(encoded.dictionary) > max_terms):
            yield build_term_table()
            bundle_id, num_rows, terms, counts, encoded = (
                bundle_id + 1,
                0,
                terms[:0],
                counts[:0],
                tokens.dictionary_encode(),
            )
        positions, terms, num_rows = (
            encoded.indices.to_numpy()[len(terms) :],
            encoded.dictionary,
            num_rows + len(chunk),
        )
        counts = np.pad(counts, (0, len(terms) - len(counts))) + np.bincount(
            positions, minlength=len(terms)
        )
        new_cols = {
            "bundle": np.full(len(chunk), bundle_id),
            "positions": to_lists(positions, sizes(chunk["terms"])),
        }
        yield pa.table(dict(zip(chunk.schema.names, chunk.columns)) | new_cols)
    yield build_term_table()


def _contiguous_ids(id_col: str, id_ranges: list[Row]) -> tuple[Column, int]:
    """Map each ``origin`` partition's ``first``..``last`` range to contiguous ids from 0; return the column and count."""
    offsets = [0] * (1 + max((row.origin for row in id_ranges), default=0))
    total = 0
    for row in sorted(id_ranges):
        offsets[row.origin], total = total - row.first, total + row.last - row.first + 1
    return (
        expr(
            f"{id_col} + array({', '.join(f'{offset}L' for offset in offsets)})[origin]"
        ),
        total,
    )


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition ``df`` by ``key`` only if a partition holds more than twice the average row count per core."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    counts = (
        df.select(spark_partition_id().alias("origin"))
        .groupBy("origin")
        .count()
        .collect()
    )
    is_balanced = max((count for _, count in counts), default=0) * cores <= 2 * sum(
        count for _, count in counts
    )
    return df if is_balanced else df.repartition(cores, key)


def assign_term_ids(bundles: Bundles) -> tuple[DataFrame, DataFrame]:
    """The stored products with the ``ids`` of their terms, and the vocabulary as ``term``, ``id`` and ``uses``."""
    counts = bundles.terms.groupBy("term").agg(F.sum("uses").alias("uses"))
    indexed = checkpoint(
        counts.withColumns(
            {"id": monotonically_increasing_id(), "origin": spark_partition_id()}
        )
    )
    id_ranges = (
        indexed.groupBy("origin")
        .agg(*columns("min(id) AS first", "max(id) AS last"))
        .collect()
    )
    term_id, num_terms = _contiguous_ids("id", id_ranges)
    id_type = "int" if num_terms < 1 << 31 else "bigint"
    base_schema = bundles.products.drop("bundle", "positions").schema
    vocabulary = indexed.select("term", term_id.cast(id_type).alias("id"), "uses")

    def map_positions_to_ids(sections: Tables) -> Tables:
        for table in sections:
            items = select_non_null(table, "positions", *base_schema.names)
            terms = select_non_null(table, "position", "id")
            position_lists = items["positions"].combine_chunks()
            ids = terms.sort_by("position")["id"].to_numpy()
            yield items.append_column(
                "ids",
                to_lists(
                    ids[position_lists.flatten().to_numpy()], sizes(position_lists)
                ),
            )

    term_ids = bundles.terms.join(vocabulary, "term").select("bundle", "position", "id")
    partitioned = partition_by_bundle(
        (df.withColumn("section", lit(0)) for df in (bundles.products, term_ids)),
        bundles.tasks,
    )
    return (
        checkpoint(
            map_sections(
                partitioned,
                map_positions_to_ids,
                f"{base_schema.toDDL()}, ids array<{id_type}>",
            )
        ),
        vocabulary,
    )


def map_shards(
    left: DataFrame,
    right: DataFrame,
    num_tasks: int,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup both DataFrames by ``shard`` and apply ``func``, distributing shards evenly over ``num_tasks`` tasks."""
    # Re-alias the columns to avoid ambiguous references when one side derives from the other.
    aliased = (
        df.select(*(col(name).alias(name) for name in df.columns))
        for df in (left, right)
    )
    left, right = (
        df.repartitionById(num_tasks, "shard").groupBy("shard") for df in aliased
    )
    return left.cogroup(right).applyInArrow(func, schema)


class DeferredEncoding(NamedTuple):
    """Mean vectors computed lazily in the consuming task, because they are much larger than their inputs.

    ``encode`` converts the ``rows`` of one of the ``bundles`` into a table with the given ``schema``.
    """

    bundles: Bundles
    rows: DataFrame
    encode: Callable[[pa.Table], pa.Table]
    schema: str


def encode_terms(
    products: DataFrame, model: PartitionedModel, max_rows: int
) -> DeferredEncoding:
    """Replace ``terms`` with their mean ``embedding`` and a ``known_terms`` count, in bundles of up to ``max_rows``.

    Vectors are summed in term order, so identical term lists give identical results regardless of their bundle.
    """
    bundles = Bundles.of(products, model, max_rows)
    dim = model.width
    base_schema = products.drop("terms").schema
    vectors = bundles.terms.join(model.terms, "term").select(
        "bundle", "position", "vector"
    )

    def encode(table: pa.Table) -> pa.Table:
        items = select_non_null(table, "positions", *base_schema.names)
        terms = select_non_null(table, "position", "vector")
        position_lists = items["positions"].combine_chunks()
        known_positions = terms["position"].to_numpy()
        positions = position_lists.flatten().to_numpy()
        lengths = sizes(position_lists)
        term_matrix = np.zeros((positions.max(initial=0) + 1, dim), np.float32)
        is_known = np.zeros((len(term_matrix), 1), np.int64)
        term_matrix[known_positions], is_known[known_positions] = (
            to_matrix(terms["vector"].combine_chunks(), dim),
            1,
        )
        known_counts = sum_rows(is_known, positions, lengths)
        means = sum_rows(term_matrix, positions, lengths)
        means /= np.maximum(known_counts, 1).astype(np.float32)
        encoded = items.select(base_schema.names).append_column(
            "embedding", from_matrix(means)
        )
        return encoded.append_column("known_terms", pa.array(known_counts[:, 0]))

    combined = bundles.products.unionByName(vectors, allowMissingColumns=True)
    return DeferredEncoding(
        bundles,
        combined,
        encode,
        f"{base_schema.toDDL()}, embedding array<float>, known_terms bigint",
    )

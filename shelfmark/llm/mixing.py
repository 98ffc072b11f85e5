"""Mix sources by temperature sampling and emit the result as a document stream. No Python runs on executors."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    greatest,
    lit,
    octet_length,
    pmod,
    posexplode,
    regexp_count,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from shelfmark.llm.corpus import WORD, keyed_rows, coalesce_empty, unpack_rows
from shelfmark.llm.workspace import (
    broadcast_if_small,
    materialize_result,
    scalar,
    workspace,
)
from shelfmark.operators.ranking import with_running_sums

_HALVINGS_PER_PASS, _PASSES = 6, 5


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for temperature-based source mixing.

    A source's weight is its token share raised to an exponent between 0 and 1, then normalised. The exponent is the
    largest at which the entropy of the weights reaches ``target_entropy``, given as a fraction of the entropy of
    uniform weights. It is increased if any source would otherwise repeat more than ``max_epochs`` times within
    ``budget_tokens``, which defaults to the corpus size. ``block_tokens`` is the approximate block size.
    """

    target_entropy: float = 0.95
    max_epochs: float = 4.0
    budget_tokens: int | None = None
    block_tokens: int = 1 << 16
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 <= self.target_entropy <= 1
            or min(self.max_epochs, self.block_tokens) <= 0
        ):
            raise ValueError(
                "the target entropy must be between 0 and 1, and epochs and block size positive"
            )


DEFAULT_MIXTURE = MixtureConfig()


def mix_sources(
    documents: DataFrame,
    config: MixtureConfig = DEFAULT_MIXTURE,
    tokens: Column | None = None,
) -> DataFrame:
    """Sample ``documents`` by source weight, returning one row each time a document is sampled.

    ``tokens`` is the token count of a row and defaults to its word count.

    Each source's documents are hashed into blocks. Every epoch uses a new permutation of the blocks and of the
    documents within each block, and the source's stream ends exactly at its token budget. Sample counts within a
    source therefore differ by at most one, and every source gets its weight, even if it is a single very long text.

    Adds these columns, replacing any input columns of the same name:

    - ``n_tokens``: the document's token count.
    - ``tokens_taken``: same as ``n_tokens``, except for the document that exhausts the budget. Its text is not
      truncated.
    - ``epoch``: the zero-based epoch.
    - ``token_offset``: the offset in the source's stream.
    - ``weight`` and ``exponent``: the source's weight and the exponent used to compute it.
    - ``position``: a sort key in [0, 1) that interleaves the sources in proportion to their weights.

    The result does not depend on partitioning. A null source is treated as its own source, duplicate rows are separate
    documents, and rows without tokens, such as null and blank texts, are never sampled. Empty input gives empty
    output. Raises ``ValueError`` if the budget exceeds ``max_epochs`` times the corpus size.
    """
    token_count = (
        regexp_count(coalesce_empty(), lit(WORD))
        if tokens is None
        else greatest(tokens, lit(0))
    )
    keyed_df = keyed_rows(
        documents,
        struct("source").alias("origin"),
        token_count.cast("bigint").alias("tokens"),
    )
    block_id = pmod(xxhash64("doc", lit(config.seed)), "blocks")

    with workspace(documents.sparkSession, "mixing") as work:
        doc_sizes = work.store(keyed_df.drop("row"))
        source_totals = work.store(
            doc_sizes.groupBy("origin")
            .agg(F.sum("tokens").alias("supply"))
            .filter("supply > 0")
        )
        plan = materialize_result(_source_plan(source_totals, config), "mixture")
        plan = broadcast_if_small(plan, octet_length(to_json("origin")) + 64)
        blocks = doc_sizes.join(plan, "origin").groupBy(
            "origin", block_id.alias("block"), "supply", "budget"
        )
        schedule = materialize_result(
            _permuted_blocks(blocks.agg(F.sum("tokens").alias("held")), config.seed),
            "block-order",
        )

    sampled_df = keyed_df.join(plan, "origin").withColumn("block", block_id)
    sampled_df = sampled_df.join(schedule.hint("shuffle_hash"), ["origin", "block"])
    block_window = Window.partitionBy("origin", "block", "epoch").orderBy(
        xxhash64("doc", "lot"), "doc", "tokens"
    )
    end_offset = col("block_offset") + F.sum("tokens").over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    sampled_df = sampled_df.withColumn("offset", end_offset - col("tokens")).filter(
        "tokens > 0 AND offset < budget"
    )
    sampled_df = sampled_df.withColumn(
        "taken", F.expr("least(tokens, budget - offset)")
    )
    output_exprs = {
        "n_tokens": "tokens",
        "tokens_taken": "taken",
        "epoch": "epoch",
        "token_offset": "offset",
        "weight": "weight",
        "exponent": "exponent",
        "position": "(offset + taken / 2) / budget",
    }
    return unpack_rows(
        sampled_df, {name: F.expr(expr) for name, expr in output_exprs.items()}
    )


def _source_plan(sources: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute each source's ``weight``, token ``budget`` and number of ``blocks``."""
    num_sources, total_tokens, min_tokens = sources.agg(
        count("*"), F.sum("supply"), F.min("supply")
    ).first()
    budget = (
        (total_tokens or 0) if config.budget_tokens is None else config.budget_tokens
    )
    if num_sources and budget > config.max_epochs * total_tokens:
        raise ValueError(
            f"{budget:,} tokens need more than {config.max_epochs} epochs of {total_tokens:,}"
        )
    exponent = (
        _bisect_exponent(sources, config, num_sources, min_tokens, budget)
        if num_sources > 1
        else 1.0
    )
    raw_weight = F.pow("supply", lit(exponent))
    weight = raw_weight / (scalar(sources, F.sum(raw_weight)) or 1)
    return sources.withColumns(
        {
            "exponent": lit(exponent),
            "weight": weight,
            "budget": F.round(weight * budget).cast("bigint"),
            "blocks": ceil(col("supply") / config.block_tokens),
        }
    )


def _bisect_exponent(
    sources: DataFrame,
    config: MixtureConfig,
    num_sources: int,
    min_tokens: int,
    budget: int,
) -> float:
    """Find the exponent for the entropy target and the epoch limit by bisection.

    Entropy and the smallest source's epoch count both decrease as the exponent increases, so one search covers both.
    The sources are never collected: each pass aggregates them at every exponent its bisection steps could visit.
    """
    low, high, num_steps = 0.0, 1.0, 1 << _HALVINGS_PER_PASS
    for _ in range(_PASSES):
        grid = [low + (high - low) * step / num_steps for step in range(num_steps + 1)]
        grid_df = sources.select(
            "supply", posexplode(lit(grid)).alias("step", "exponent")
        )
        grid_df = grid_df.groupBy("step").agg(
            F.expr("sum(pow(supply, exponent))"),
            F.expr("sum(pow(supply, exponent) * exponent * ln(supply))"),
        )
        sums_by_step = {
            step: (total, weighted_logs)
            for step, total, weighted_logs in grid_df.collect()
        }
        left, right = 0, num_steps
        while right - left > 1:
            mid = (left + right) // 2
            total, weighted_logs = sums_by_step[mid]
            exceeds_entropy = math.log(
                total
            ) - weighted_logs / total > config.target_entropy * math.log(num_sources)
            exceeds_max_epochs = (
                min_tokens ** grid[mid] / total * budget
                > config.max_epochs * min_tokens
            )
            left, right = (
                (mid, right) if exceeds_entropy or exceeds_max_epochs else (left, mid)
            )
        low, high = grid[left], grid[right]
    return high


def _permuted_blocks(blocks: DataFrame, seed: int) -> DataFrame:
    """Return a row per block and epoch within the budget.

    ``lot`` is the block's pseudorandom sort key, and ``block_offset`` is its token offset in the source's stream.
    """
    epochs = F.expr("explode(sequence(0, int((budget - 1) DIV supply)))")
    schedule = blocks.filter("budget > 0").withColumn("epoch", epochs)
    schedule = schedule.withColumn(
        "lot", xxhash64("origin", "block", "epoch", lit(seed))
    )
    # Split the sort key into 256 ranges to distribute the running sum over a large source.
    schedule = with_running_sums(
        schedule,
        {"end": "held"},
        ["lot", "block"],
        ["origin", "epoch"],
        shiftright("lot", 56),
    )
    schedule = schedule.withColumn(
        "block_offset", F.expr("epoch * supply + end - held")
    )
    return schedule.filter("block_offset < budget").select(
        "origin", "block", "epoch", "lot", "block_offset"
    )

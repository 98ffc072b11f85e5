"""Cache embeddings so that classifier heads can be trained and applied without rerunning the encoder."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shelfmark.models.encoders import TextEncoder
from shelfmark.operators.encoding import embedding
from shelfmark.operators.products import union_datasets, with_optional_columns
from shelfmark.session import get_shuffle_partitions
from shelfmark.sources.tables import read_products
from shelfmark.sources.versions import publish_table


def embed_products(
    spark: SparkSession, paths: Mapping[str, str], encoder: TextEncoder, output: str
) -> DataFrame:
    """Publish and return ``(dataset, hash_id, embedding)`` for every row of the named product files."""
    datasets = {
        name: with_optional_columns(read_products(spark, path)).select(
            "hash_id", *encoder.text_columns
        )
        for name, path in paths.items()
    }
    # Repartition so that file sizes don't determine parallelism; a transformer costs far more per row than a shuffle.
    texts = union_datasets(datasets).repartition(get_shuffle_partitions(spark))
    return publish_table(
        texts.select("dataset", "hash_id", embedding(encoder).alias("embedding")),
        output,
    )

"""A classifier with weights stored in DataFrames, so neither its vocabulary nor its classes must fit on one machine."""

import math
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame

TERM_SCHEMA = "term string, vector array<float>"
CLASS_SCHEMA = "label int, cat_id bigint, weights array<float>, bias float"

# Minimum partition count, so that small and large models follow the same code path.
MIN_PARTS = 4


@dataclass(frozen=True, eq=False)
class PartitionedModel:
    """A softmax head over the mean embedding of a product's in-vocabulary terms (the zero vector if there are none).

    Attributes:
        terms: one ``TERM_SCHEMA`` row per unigram and bigram, keyed by its text. Terms are not hashed or pruned.
        classes: one ``CLASS_SCHEMA`` row per label from 0 to ``class_count`` - 1, holding the head and label mapping.
        part_rows: approximate maximum rows of either table held by one task. Does not affect predictions.
    """

    kind: ClassVar[str] = "partitioned_terms"
    terms: DataFrame
    classes: DataFrame
    width: int
    class_count: int
    text_columns: tuple[str, ...]
    part_rows: int

    def parts(self, n_rows: int) -> int:
        """Return the number of partitions to use for ``n_rows`` rows."""
        return max(MIN_PARTS, math.ceil(n_rows / self.part_rows))

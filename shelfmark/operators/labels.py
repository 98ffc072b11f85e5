"""Class counts, label dictionaries and category filters. A null ``cat_id`` means the row is unlabeled.

Models identify classes by a dense ``label`` index; all other code uses ``cat_id``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, expr

from shelfmark.functions.sql import columns, quoted
from shelfmark.operators.lookups import lookup, materialize
from shelfmark.operators.ranking import with_rank, with_totals


def labeled(products: DataFrame) -> DataFrame:
    return products.filter("cat_id IS NOT NULL")


def categories(products: DataFrame) -> DataFrame:
    """Return the distinct non-null ``cat_id`` values."""
    return labeled(products).select("cat_id").distinct()


def class_counts(products: DataFrame) -> DataFrame:
    """Return the ``row_count`` of each category."""
    return labeled(products).groupBy("cat_id").agg(*columns("count(*) AS row_count"))


def class_shares(products: DataFrame) -> DataFrame:
    """Return ``class_counts`` with each category's ``share`` of the labeled rows."""
    counts_df = with_totals(class_counts(products), {"total": "sum(row_count)"})
    return counts_df.selectExpr("cat_id", "row_count", "row_count / total AS share")


def label_dictionary(products: DataFrame) -> DataFrame:
    """Index the categories from 0 in ascending numeric order, returning ``(cat_id, label, num_classes)``."""
    ranked_df = with_rank(materialize(categories(products)), "place", ["cat_id"])
    return ranked_df.selectExpr(
        "cat_id", "int(place - 1) AS label", "int(place_total) AS num_classes"
    )


def extend_dictionary(dictionary: DataFrame, products: DataFrame) -> DataFrame:
    """Append new categories from ``products`` to ``dictionary`` without changing existing labels."""
    entries_df = dictionary.select("cat_id", "label").unionByName(
        labeled(products).select("cat_id"), allowMissingColumns=True
    )
    merged_df = materialize(
        entries_df.groupBy("cat_id").agg(*columns("max(label) AS old_label"))
    )
    ranked_df = with_rank(merged_df, "place", [asc_nulls_last("old_label"), "cat_id"])
    return ranked_df.selectExpr(
        "cat_id",
        "coalesce(old_label, int(place - 1)) AS label",
        "old_label IS NULL AS is_new",
    )


def encode_labels(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add the ``label`` of each row's category, or null if it is not in the dictionary."""
    lookup_df = lookup(materialize(dictionary), "cat_id", "label")
    return df.join(lookup_df, "cat_id", "left").select(
        *map(quoted, df.columns), "label"
    )


def decode_labels(
    df: DataFrame, dictionary: DataFrame, name: str = "decoded_cat_id"
) -> DataFrame:
    """Map each row's ``label`` back to its category id, added as the column ``name``."""
    lookup_df = lookup(materialize(dictionary), "label", f"cat_id AS {name}")
    return df.join(lookup_df, "label", "left").select(*map(quoted, df.columns), name)


def filter_categories(products: DataFrame, allowed_categories: DataFrame) -> DataFrame:
    """Return the products whose ``cat_id`` is in ``allowed_categories``."""
    filtered_df = products.join(
        lookup(materialize(allowed_categories), "cat_id"), "cat_id", "left_semi"
    )
    return filtered_df.select(*map(quoted, products.columns))


def drop_rare_classes(products: DataFrame, min_rows: int = 2) -> DataFrame:
    """Return the products whose category has at least ``min_rows`` rows."""
    return filter_categories(
        products, class_counts(products).filter(f"row_count >= {min_rows}")
    )


def keep_known_categories(products: DataFrame, known: DataFrame) -> DataFrame:
    """Keep products that are unlabeled or whose category is in ``known``, which must not contain duplicates."""
    lookup_df = lookup(materialize(known), "cat_id", "true AS _known")
    filtered_df = products.join(lookup_df, "cat_id", "left").filter(
        "_known OR cat_id IS NULL"
    )
    return filtered_df.select(*map(quoted, products.columns))


def _train_test_counts(train: DataFrame, test: DataFrame) -> DataFrame:
    combined_df = train.selectExpr("cat_id", "true AS in_train").union(
        test.selectExpr("cat_id", "false")
    )
    count_exprs = columns(
        "count_if(in_train) AS train_rows", "count_if(NOT in_train) AS test_rows"
    )
    return combined_df.groupBy("cat_id").agg(*count_exprs)


def category_overlap(train: DataFrame, test: DataFrame) -> DataFrame:
    """Return each category's train and test row counts, with the numbers of train, test and common categories."""
    presence_sql = "CASE WHEN test_rows = 0 THEN 'train_only' WHEN train_rows = 0 THEN 'test_only' ELSE 'both' END"
    return with_totals(
        _train_test_counts(labeled(train), labeled(test)).withColumn(
            "presence", expr(presence_sql)
        ),
        {
            "train_categories": "count_if(train_rows > 0)",
            "test_categories": "count_if(test_rows > 0)",
            "common_categories": "count_if(presence = 'both')",
        },
    )


def category_coverage(products: DataFrame, known: DataFrame) -> DataFrame:
    """Return a one-row summary of what ``keep_known_categories`` would keep and drop from ``products``."""
    return _train_test_counts(labeled(known), products).selectExpr(
        "count_if(train_rows > 0) AS known_categories",
        "count_if(test_rows > 0 AND cat_id IS NOT NULL) AS input_categories",
        "count_if(train_rows > 0 AND test_rows > 0) AS common_categories",
        "coalesce(sum(test_rows), 0) AS input_rows",
        "coalesce(sum(IF(train_rows > 0 OR cat_id IS NULL, test_rows, 0)), 0) AS kept_rows",
        "input_rows - kept_rows AS dropped_rows",
    )

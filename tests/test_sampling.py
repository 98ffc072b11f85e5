from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import desc, expr

from shelfmark.operators import draws, labels, sampling
from shelfmark.queries import preparation
from shelfmark.settings import PreparationConfig
from tests.support import (
    query_duckdb_rows,
    make_labeled_products,
    allocate_quotas,
    rows,
    make_df,
)

CLASS_SIZES = {1: 50, 2: 30, 3: 15, 4: 5, 5: 2}


def count_rows_by(df, *columns):
    return Counter(row if len(columns) > 1 else row[0] for row in rows(df, *columns))


def test_label_encoding_uses_numeric_order_and_round_trips(spark, either_size):
    dictionary = labels.label_dictionary(
        make_labeled_products(spark, {100: 1, 2: 3, 10: 2, None: 2, 2**40: 1, 0: 1})
    )
    assert rows(dictionary) == [
        (0, 0, 5),
        (2, 1, 5),
        (10, 2, 5),
        (100, 3, 5),
        (2**40, 4, 5),
    ]
    input_df = make_df(spark, "cat_id bigint", [(10,), (10,), (7,), (None,)])
    decoded = labels.decode_labels(
        labels.encode_labels(input_df, dictionary), dictionary
    )
    assert rows(decoded) == [
        (7, None, None),
        (10, 2, 10),
        (10, 2, 10),
        (None, None, None),
    ]


def test_extend_dictionary_preserves_existing_labels(spark):
    products = make_labeled_products(spark, {30: 2, 1: 1, 50: 1, None: 1})
    extended = labels.extend_dictionary(
        make_df(spark, "cat_id bigint, label int", [(50, 0), (20, 1)]), products
    )
    assert rows(extended) == [
        (1, 2, True),
        (20, 1, False),
        (30, 3, True),
        (50, 0, False),
    ]
    assert rows(
        labels.extend_dictionary(extended, products), "cat_id", "label"
    ) == rows(extended, "cat_id", "label")


def test_category_filters(spark, either_size):
    products = make_labeled_products(spark, {1: 2, 2: 1, 3: 3, None: 4})
    assert count_rows_by(labels.drop_rare_classes(products), "cat_id") == {1: 2, 3: 3}
    known = labels.categories(make_labeled_products(spark, {2: 5, 9: 1, None: 1}))
    assert count_rows_by(labels.keep_known_categories(products, known), "cat_id") == {
        2: 1,
        None: 4,
    }
    assert rows(labels.category_coverage(products, known)) == [(2, 3, 1, 10, 5, 5)]


def test_stratified_sample_uses_largest_remainder_allocation(spark, either_size):
    sample = sampling.stratified_sample(
        make_labeled_products(spark, CLASS_SIZES | {None: 40})
    )
    assert count_rows_by(sample, "cat_id") == {1: 5, 2: 3, 3: 1, 4: 1}


@pytest.mark.parametrize(
    ("sizes", "fraction", "kept"),
    [(CLASS_SIZES, 1.5, 102), ({1: 9}, 0.1, 0), ({None: 3}, 0.5, 0)],
)
def test_full_and_empty_samples(spark, sizes, fraction, kept):
    assert (
        sampling.stratified_sample(
            make_labeled_products(spark, sizes), fraction
        ).count()
        == kept
    )


def test_quotas_do_not_overflow_on_trillions_of_rows(spark):
    sizes = {1: 3 * 10**12 + 7, 2: 10**12 + 1, 3: 9, 4: 9}
    counts = make_df(spark, "cat_id bigint, row_count bigint", sizes.items())
    actual = dict(
        rows(
            sampling.sample_quotas(counts, "row_count", 0.1, "quota"), "cat_id", "quota"
        )
    )
    assert +Counter(actual) == allocate_quotas(sizes, sum(sizes.values()) // 10)


@pytest.mark.parametrize("band", [draws.BAND_DEVIATIONS, 0.02])
def test_cap_keeps_first_rows_in_random_order_even_if_cutoff_is_outside_band(
    spark, monkeypatch, band
):
    monkeypatch.setattr(draws, "BAND_DEVIATIONS", band)
    products = spark.range(60_000).selectExpr(
        "string(id) AS hash_id", "IF(id < 30, 9, least(id % 6, 3)) AS cat_id"
    )
    row_number_expr = (
        "row_number() OVER (PARTITION BY cat_id ORDER BY draw, hash_id) AS place"
    )
    ranked = products.withColumn("draw", draws.random_sort_key("cap", 42)).selectExpr(
        "*", row_number_expr
    )
    expected = rows(ranked.filter("place <= 1500"), "hash_id", "cat_id")
    assert rows(sampling.cap_per_class(products.repartition(5), 1500)) == expected


@pytest.mark.parametrize(
    "order", ["xxhash64(hash_id)", "xxhash64(hash_id) % 9"], ids=["uniform", "tied"]
)
def test_histogram_refinement_with_few_bins_matches_row_number(
    spark, monkeypatch, order
):
    histograms, build_histogram = [], draws._histogram
    monkeypatch.setattr(draws, "BINS", 8)
    monkeypatch.setattr(
        draws,
        "_histogram",
        lambda *args: histograms.append(build_histogram(*args)) or histograms[-1],
    )
    products = spark.range(30_000).selectExpr(
        "string(id) AS hash_id", "least(id % 3, 1) AS cat_id"
    )
    plan = make_df(spark, "cat_id bigint, size bigint", [(0, 10_000), (1, 20_000)])
    actual = draws.with_segment(
        products, plan, ["cat_id"], "size", ["3000", "10000"], expr(order)
    )
    row_number_expr = (
        f"row_number() OVER (PARTITION BY cat_id ORDER BY {order}, hash_id)"
    )
    assert rows(actual) == rows(
        products.selectExpr(
            "*", f"int({row_number_expr} > 3000) + int({row_number_expr} > 10000)"
        )
    )
    assert len(histograms) > 1
    assert all(
        histogram.filter("cat_id = 1 AND _id IS NULL").count() <= 2 * 8 + 5
        for histogram in histograms
    )


def test_sampling_raises_on_row_count_mismatch(spark):
    with pytest.raises(Exception, match="not of its planned size"):
        sampling.random_split(make_labeled_products(spark, CLASS_SIZES), row_count=5000)


def test_sampling_raises_on_null_hash_id(spark):
    products = make_df(
        spark, "hash_id string, cat_id bigint", [("a", 1), (None, 1), ("b", 1)]
    ).repartition(2)
    with pytest.raises(Exception, match="need a hash_id on every row"):
        sampling.cap_per_class(products, 2).count()


@pytest.mark.parametrize("cap", [None, 0, -1])
def test_cap_can_be_disabled(spark, cap):
    assert (
        count_rows_by(
            sampling.cap_per_class(
                make_labeled_products(spark, CLASS_SIZES | {None: 1}), cap
            ),
            "cat_id",
        )
        == CLASS_SIZES
    )


def test_cap_report_flags_first_capped_categories_as_examples(spark):
    report = sampling.cap_report(
        make_labeled_products(spark, {1: 3, 2: 2, 3: 5, 4: 4, None: 9}),
        cap=2,
        examples=2,
    )
    assert rows(report) == [
        (1, 3, 2, True, True, 3, 4),
        (2, 2, 2, False, False, 3, 4),
        (3, 5, 2, True, True, 3, 4),
        (4, 4, 2, True, False, 3, 4),
    ]


def test_stratified_split_is_proportional(spark):
    split = sampling.stratified_split(
        make_labeled_products(spark, {1: 50, 2: 30, 3: 15, 4: 5, None: 3})
    )
    expected = {"test": (10, 6, 3, 1), "val": (5, 3, 2, 0), "train": (35, 21, 10, 4)}
    assert count_rows_by(split, "split_method", "split", "cat_id") == {
        ("stratified", name, cat_id): size
        for name, sizes in expected.items()
        for cat_id, size in enumerate(sizes, 1)
        if size
    }


@pytest.mark.parametrize(
    ("sizes", "expected"),
    [
        (CLASS_SIZES, (21, 11, 70)),
        ({1: 99, 2: 1}, (20, 10, 70)),
        (dict.fromkeys(range(10), 4), (8, 4, 28)),
        ({1: 1}, (1, 0, 0)),
    ],
    ids=[
        "one row left after the test draw",
        "one-row class",
        "fewer places than classes",
        "single row",
    ],
)
def test_split_falls_back_to_random(spark, sizes, expected):
    split = sampling.stratified_split(make_labeled_products(spark, sizes | {None: 2}))
    expected_counts = {
        ("random", name): size
        for name, size in zip(("test", "val", "train"), expected)
        if size
    }
    assert count_rows_by(split, "split_method", "split") == expected_counts


def test_random_split_depends_on_seed_but_not_on_partitioning(spark):
    products = make_labeled_products(spark, CLASS_SIZES)
    baseline = rows(sampling.random_split(products))
    assert (
        rows(sampling.random_split(products.orderBy(desc("hash_id")).repartition(7)))
        == baseline
    )
    assert rows(sampling.random_split(products, seed=1)) != baseline


@pytest.mark.parametrize(
    "settings",
    [{"fraction": 0}, {"test_size": 0.6, "val_size": 0.4}, {"val_size": -0.1}],
)
def test_invalid_settings_are_rejected(settings):
    with pytest.raises(ValueError):
        PreparationConfig(**settings)


def assert_whole_batches(batches, batch_size, epochs):
    """Assert that batch slots are contiguous and training rows are reshuffled each epoch.

    Return the sorted ``(hash_id, split)`` pairs.
    """
    ordered_ids = defaultdict(list)
    for split, epoch, batch_no, slot, hash_id in rows(
        batches, "split", "epoch", "batch_no", "slot", "hash_id"
    ):
        assert (batch_no, slot) == divmod(len(ordered_ids[split, epoch]), batch_size)
        ordered_ids[split, epoch].append(hash_id)
    assert ordered_ids.keys() == {
        ("val", 0),
        ("test", 0),
        *(("train", epoch) for epoch in range(epochs)),
    }
    orders = [ordered_ids["train", epoch] for epoch in range(epochs)]
    assert len(set(map(tuple, orders))) == epochs and all(
        sorted(order) == sorted(orders[0]) for order in orders
    )
    return sorted(
        (hash_id, split)
        for split in ("train", "val", "test")
        for hash_id in ordered_ids[split, 0]
    )


@pytest.fixture(scope="module")
def sizes(data_dir):
    return dict(
        query_duckdb_rows(
            data_dir,
            "SELECT cat_id, count(*) FROM labeled_products WHERE cat_id NOT NULL GROUP BY 1",
        )
    )


@pytest.fixture(scope="module")
def frequent(sizes):
    return Counter({cat_id: size for cat_id, size in sizes.items() if size >= 2})


class TestOnTheTrainingFile:
    def test_stratified_sample(self, spark, data_dir, sizes):
        sample = preparation.stratified_sample(spark, data_dir)
        assert count_rows_by(sample.distinct(), "cat_id") == allocate_quotas(
            sizes, sum(sizes.values()) // 10
        )

    def test_cap_per_class(self, spark, data_dir, sizes):
        capped = preparation.cap_per_class(spark, data_dir)
        assert count_rows_by(capped, "cat_id") == {
            cat_id: min(size, 1000) for cat_id, size in sizes.items()
        }

    def test_stratified_split(self, spark, data_dir, frequent):
        test = allocate_quotas(frequent, -(-frequent.total() // 5))
        val = allocate_quotas(frequent - test, -(-(frequent - test).total() // 8))
        method = "stratified" if min((frequent - test).values()) >= 2 else "random"
        actual = rows(
            preparation.stratified_split(spark, data_dir),
            "split",
            "cat_id",
            "split_method",
        )
        assert {row[2] for row in actual} == {method}
        for name, expected in {
            "test": test,
            "val": val,
            "train": frequent - test - val,
        }.items():
            class_counts = Counter(
                cat_id for split, cat_id, _ in actual if split == name
            )
            assert (
                class_counts == expected
                if method == "stratified"
                else class_counts.total() == expected.total()
            )

    def test_random_split(self, spark, data_dir, sizes):
        total = sum(sizes.values())
        test = -(-total // 5)
        val = -(-(total - test) // 8)
        actual = count_rows_by(preparation.random_split(spark, data_dir), "split")
        assert actual == {"test": test, "val": val, "train": total - test - val}

    def test_prepare_dataset_and_export_training_batches(
        self, spark, data_dir, sizes, frequent
    ):
        prepared = preparation.prepare_dataset(spark, data_dir)
        quotas = allocate_quotas(frequent, frequent.total() // 10)
        label_by_category = {cat_id: n for n, cat_id in enumerate(sorted(sizes))}
        expected = {
            (cat_id, label_by_category[cat_id]): min(size, 1000)
            for cat_id, size in quotas.items()
        }
        assert count_rows_by(prepared, "cat_id", "label") == expected
        batches = preparation.export_training_batches(spark, data_dir)
        assert assert_whole_batches(batches, 64, 10) == rows(
            prepared, "hash_id", "split"
        )

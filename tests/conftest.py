import os
import random

import pytest

from shelfmark.operators import fitting, lookups
from shelfmark.operators.taxonomy import index_tree
from shelfmark.session import build_session
from shelfmark.sources import schemas
from tests.odd_tables import write_edge_case_tables
from tests.support import NOUNS, PARENTS, make_df


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*,2]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.driver.memory": "3g",
            # The suite runs thousands of tiny jobs that are too short to benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    path = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(path)
    return str(path)


@pytest.fixture(scope="session")
def tree(spark):
    return make_df(spark, "cat_id bigint, parent_id bigint", PARENTS.items())


@pytest.fixture(scope="session")
def index(tree):
    return index_tree(tree)


@pytest.fixture(scope="session")
def products(spark):
    rng = random.Random(0)
    adjectives = ["новый", "red", ""]
    titles = [
        (f"{rng.choice(adjectives)} {noun} {i % 7}", cat_id)
        for i in range(60)
        for cat_id, noun in NOUNS.items()
    ]
    titles += [
        (None, 100),
        ("", 101),
        (" ", 20),
        ("🎁" * 500, 20),
        ("чехол", None),
        ("чехол", 20),
    ]
    return make_df(
        spark,
        schemas.PRODUCTS,
        [(f"p{i}", title, None, cat_id) for i, (title, cat_id) in enumerate(titles)],
    )


@pytest.fixture(scope="session")
def untrained(products):
    return fitting.init_text_classifier(
        products, fitting.collect_classes(products), width=8
    )


@pytest.fixture
def nothing_is_small(monkeypatch):
    """Set the small-table threshold to zero so that operators use their fully distributed code path."""
    monkeypatch.setattr(lookups, "SMALL_TABLE_BYTES", 0)


@pytest.fixture(params=["small", "large"])
def either_size(request):
    if request.param == "large":
        request.getfixturevalue("nothing_is_small")

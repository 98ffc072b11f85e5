import random

import pytest

from shelfmark.operators import releases, taxonomy
from shelfmark.plans.releases import apply_release, check_release, load_release
from shelfmark.sources import schemas, storage
from shelfmark.sources.versions import VersionStore, read_latest
from tests.support import PARENTS, assert_rows, get_path_to_root, rows, make_df

EDGES_SCHEMA = "cat_id bigint, parent_id bigint"


def make_csv_lines(spark, lines):
    return make_df(spark, schemas.CATEGORY_CSV_LINES, enumerate(lines))


def parse_accepted_lines(spark, lines):
    return releases.filter_accepted_lines(
        releases.parse_release(make_csv_lines(spark, lines))
    )


def test_paths_end_at_a_root_or_a_missing_parent(tree, either_size):
    expected = [
        (
            node,
            get_path_to_root(node),
            get_path_to_root(node)[-1],
            len(get_path_to_root(node)) - 1,
        )
        for node in PARENTS
    ]
    assert_rows(taxonomy.category_paths(taxonomy.index_tree(tree)), expected)


def test_index_tree_supports_arbitrary_depth_and_ids(spark):
    chain = [0, *random.Random(1).sample(range(1, 2**40), 139)]
    index = taxonomy.index_tree(
        make_df(spark, EDGES_SCHEMA, zip(chain, [*chain[1:], None]))
    )
    assert rows(index, "cat_id", "path") == sorted(
        (node, chain[n:]) for n, node in enumerate(chain)
    )


@pytest.mark.parametrize(
    ("edges", "message"),
    [
        ([(5, 6), (6, 5), (1, None)], "5 lies on or below a cycle"),
        ([(7, 7)], "7 lies on or below a cycle"),
        ([(3, 1), (3, 2)], "3 has conflicting parents"),
        ([(3, 1), (3, None)], "3 has conflicting parents"),
    ],
)
def test_invalid_trees_are_rejected(spark, edges, message):
    with pytest.raises(taxonomy.InvalidTreeError, match=message):
        taxonomy.index_tree(make_df(spark, EDGES_SCHEMA, edges))


def test_edges_are_deduplicated(spark):
    tree = make_df(spark, EDGES_SCHEMA, [(3, 1), (3, 1), (1, None), (None, 1)])
    assert rows(taxonomy.parent_edges(tree)) == [(3, 1)]
    assert rows(taxonomy.level_distribution(taxonomy.index_tree(tree))) == [
        (0, 1),
        (1, 1),
    ]


def test_counts_roll_up_to_every_ancestor(spark, index):
    counts = make_df(
        spark,
        "cat_id bigint, row_count bigint",
        [(1000, 3), (10, 2), (71, 1), (999, 4)],
    )
    actual = {row[0]: row[1:] for row in rows(taxonomy.subtree_counts(counts, index))}
    assert actual.keys() == {*PARENTS, 70, 999}
    assert actual[1] == (True, 0, 0, 5, 2)
    assert actual[10] == (True, 1, 2, 5, 2)
    assert actual[10000] == (True, 4, 0, 0, 0)
    assert actual[70] == (False, 0, 0, 1, 1)
    assert actual[999] == (False, 0, 4, 4, 1)


def test_with_category_levels(spark, index):
    products = make_df(
        spark, "cat_id bigint", [(10000,), (10,), (70,), (999,), (None,)]
    )
    assert rows(taxonomy.with_category_levels(products, index, levels=3)) == [
        (10, 1, 10, None, "inner"),
        (70, 70, None, None, "not_in_tree"),
        (999, 999, None, None, "not_in_tree"),
        (10000, 1, 10, 100, "leaf"),
        (None, None, None, None, "unlabeled"),
    ]


def test_release_lines_are_parsed_strictly(spark, tmp_path):
    # The invalid lines are synthetic test data.
    cases = {
        "": ("blank",),
        releases.HEADER: ("header",),
        "1,,Root": ("ok", 1, None, "Root"),
        " 2 , 1.00 , padded ": ("ok", 2, 1, " padded "),
        '"-3","  ","a, ""b"""': ("ok", -3, None, 'a, "b"'),
        '0000000000000000000004,"",""': ("ok", 4, None, None),
        f"{2**63 - 1},0,": ("ok", 2**63 - 1, 0, None),
        '5,1,"' + 'x""' * 20_000 + '"': ("ok", 5, 1, 'x"' * 20_000),
        f"{2**63},1,a": ("bad_id",),
        ",1,a": ("bad_id",),
        "+6,1,a": ("bad_id",),
        "٦,1,a": ("bad_id",),
        "6\t,1,a": ("bad_id",),
        "6,1.5,a": ("bad_parent",),
        "6,1e1,a": ("bad_parent",),
        "6,1": ("malformed",),
        "6,1,a,b": ("malformed",),
        '6,1,a"b': ("malformed",),
        '6,1,"a': ("malformed",),
        '6,1, "a"': ("malformed",),
        " ": ("malformed",),
    }
    parsed = load_release(make_csv_lines(spark, cases), str(tmp_path))
    assert rows(parsed) == [
        (n, *case, None, None, None)[:5] for n, case in enumerate(cases.values())
    ]
    rejected = spark.read.parquet(
        f"{VersionStore(spark, str(tmp_path)).latest()}/rejected"
    )
    reasons = {line: status for line, (status, *_) in cases.items() if status != "ok"}
    assert dict(rows(rejected, "line_text", "status")) == reasons


def test_check_release_reports_every_node_error_type(spark, tmp_path, either_size):
    lines = "1,,a 1,,again 2,1,b 3,2,c 4,3,d 5,4,e 6,5,f 7,7,g 8,9,h 9,8,i 10,9,j 11,1,k 11,,l 12,11,m 13,99,n 14,13,o"
    validation_results = check_release(
        parse_accepted_lines(spark, lines.split()), str(tmp_path)
    )
    assert rows(validation_results) == [
        (1, None, 2, 0, "ok"),
        *((node, node - 1, 1, node - 1, "ok") for node in range(2, 6)),
        (6, 5, 1, 5, "too_deep"),
        (7, 7, 1, None, "cycle"),
        (8, 9, 1, None, "cycle"),
        (9, 8, 1, None, "cycle"),
        (10, 9, 1, None, "below_broken"),
        (11, None, 2, None, "conflict"),
        (12, 11, 1, None, "below_broken"),
        (13, 99, 1, 1, "missing_parent"),
        (14, 13, 1, 2, "missing_parent"),
    ]
    version_dir = VersionStore(spark, str(tmp_path)).latest()
    assert (
        storage.read_json(spark, f"{version_dir}/report.json")["fit_for_metrics"]
        is False
    )
    assert [child for child, _ in rows(spark.read.parquet(f"{version_dir}/edges"))] == [
        2,
        3,
        4,
        5,
        6,
        13,
        14,
    ]


def test_long_cycles_are_distinguished_from_their_descendants(spark):
    edges = [(n, (n + 1) % 37) for n in range(37)] + [
        (n, n - 1) for n in range(37, 200)
    ]
    statuses = rows(
        releases.validate_release(make_df(spark, EDGES_SCHEMA, edges)),
        "cat_id",
        "status",
    )
    assert statuses == [(n, "cycle" if n < 37 else "below_broken") for n in range(200)]


def test_apply_release_is_idempotent(spark, tmp_path):
    existing_rows = [
        (1, None, "Root"),
        (2, 1, "Two"),
        (3, 1, None),
        (4, 1, "Four"),
        (5, 1, "Five"),
    ]
    release = parse_accepted_lines(
        spark,
        [
            "1,,old name",
            "1,,Root",
            "2,1,two",
            "3,2,",
            "4,4,Loop",
            "6,3,Six",
            "7,7,Loop",
        ],
    )
    merged = apply_release(
        make_df(spark, schemas.CATEGORY_TREE, existing_rows), release, str(tmp_path)
    )
    assert rows(merged) == [
        (1, None, "Root", "unchanged"),
        (2, 1, "two", "renamed"),
        (3, 2, None, "moved"),
        (4, 1, "Four", "held"),
        (5, 1, "Five", "absent"),
        (6, 3, "Six", "added"),
    ]
    reapplied = rows(
        apply_release(read_latest(spark, str(tmp_path)), release, str(tmp_path))
    )
    assert [row[:3] for row in reapplied] == [row[:3] for row in rows(merged)]
    assert {row[3] for row in reapplied} == {"unchanged", "held", "absent"}

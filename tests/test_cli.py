import json

import pytest

from shelfmark import cli
from shelfmark.settings import (
    PartitioningConfig,
    PreparationConfig,
    TrackingConfig,
    TrainingConfig,
    read_settings,
)
from shelfmark.sources import schemas
from shelfmark.sources.model_store import get_production_version
from shelfmark.sources.versions import VersionStore, read_latest
from tests.support import rows, make_df


def test_settings_precedence_is_overrides_then_file_then_defaults(tmp_path):
    config_path = tmp_path / "run.toml"
    config_path.write_text(
        "preparation.fraction = 0.5\ntracking.keep_best = 3\n[training]\nmax_epochs = 4\npatience = 2\n"
    )
    overrides = [
        "training.max_epochs=20",
        "training.monitor=val_hda",
        "preparation.class_cap=null",
    ]
    assert read_settings(str(config_path), overrides) == (
        PreparationConfig(fraction=0.5, class_cap=None),
        TrainingConfig(max_epochs=20, patience=2, monitor="val_hda"),
        TrackingConfig(keep_best=3),
        PartitioningConfig(),
    )


@pytest.mark.parametrize(
    "override",
    ["epochs", "model.width=3", "training.epochs=3", "training.max_epochs=many"],
)
def test_invalid_settings_fail_fast(override, capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["prepare", "--products", "in", "--output", "out", override])
    assert capsys.readouterr().err.startswith("shelfmark: ")


def test_end_to_end_from_staging_to_inference(spark, tree, tmp_path, capsys):
    def run_cli(command_line):
        cli.main(command_line.replace("~", str(tmp_path)).split())
        return json.loads(capsys.readouterr().out)

    products = [
        (f"p{n}", ("чайник", "lamp")[n % 2], None, (100, 20)[n % 2]) for n in range(100)
    ]
    make_df(spark, schemas.PRODUCTS, products).write.parquet(f"{tmp_path}/products")
    tree.write.parquet(f"{tmp_path}/tree")

    assert set(
        run_cli(
            "stage --data-dir ~/data --sources tree.csv=~/tree products=~/products"
        ).values()
    ) == {"copied"}
    input_args = "--products ~/data/products --tree ~/data/tree.csv"
    train_command = f"train {input_args} --run ~/run --registry ~/models preparation.fraction=1 training.max_epochs=2"
    with pytest.raises(SystemExit, match="3"):
        run_cli(f"{train_command} --stop-after 0")
    train_result = run_cli(f"{train_command} training.tasks=1")
    assert train_result["test_hda"] == 1
    assert (
        run_cli(f"infer {input_args} --model ~/models --output ~/out")["metrics"][
            "accuracy"
        ]
        == 1
    )

    make_df(spark, schemas.PRODUCTS, products[:10]).write.parquet(f"{tmp_path}/holdout")
    retrain_result = run_cli(
        f"retrain {input_args} --holdout ~/holdout --registry ~/models --cycle ~/cycle training.max_epochs=1"
    )
    assert (
        retrain_result["train_rows"],
        retrain_result["candidate_f1"],
        retrain_result["promoted"],
    ) == (90, 1, False)
    cli.main(["promote", "--registry", f"{tmp_path}/models", "--version", "2"])
    assert get_production_version(spark, f"{tmp_path}/models").number == 2

    cv_result = run_cli(
        f"cross-validate {input_args} --output ~/folds --folds 2 --min-confidence 0.5 training.max_epochs=1"
    )
    assert (cv_result["folds"], cv_result["min_confidence"]) == (2, 0.5)
    self_train_args = "--unlabeled ~/holdout --holdout ~/holdout --registry ~/models --output ~/adopted --min-confidence 0.5"
    assert (
        run_cli(f"self-train {input_args} {self_train_args} training.max_epochs=1")[
            "train_rows"
        ]
        == 110
    )
    run_cli(
        "train-large --products ~/products --registry ~/large training.max_epochs=1 partitioning.width=8"
    )
    assert (
        run_cli(f"infer {input_args} --model ~/large --output ~/out --keep-unknown")[
            "model_terms"
        ]
        == 2
    )


def test_release_merges_csv_and_reports_rejected_line_numbers(
    spark, tree, tmp_path, capsys
):
    tree.write.parquet(f"{tmp_path}/tree")
    (tmp_path / "new.csv").write_text(
        "cat_id,parent_id,cat_name\n1,,\n\n3,1.0,first\n3,1,second\n"
    )
    cli.main(
        f"release --csv {tmp_path}/new.csv --tree {tmp_path}/tree --output {tmp_path}/out".split()
    )
    assert json.loads(capsys.readouterr().out) == {
        "unchanged": 1,
        "added": 1,
        "absent": 11,
    }
    assert (3, 1, "second", "added") in rows(read_latest(spark, f"{tmp_path}/out/tree"))
    rejected_df = spark.read.parquet(
        f"{VersionStore(spark, f'{tmp_path}/out/lines').latest()}/rejected"
    )
    assert rows(rejected_df, "line_no", "status") == [(1, "header"), (3, "blank")]


@pytest.mark.parametrize(
    "line",
    [
        "follow-scores --feed {inbox} --model {data} --model-name version_7",
        "follow-catalog --feed {inbox} --products {data}/labeled_products.parquet",
        "follow-capped-set --products {inbox} --cap 5",
        "follow-quality --log {inbox} --tree {tree}",
        "follow-unseen --feed {inbox} --model {data} --model-name version_7 --tree {tree}",
        "follow-feedback --log {inbox} --feed {inbox} --tree {tree}",
        "follow-runs --log {inbox}",
    ],
)
def test_stream_starts_and_stops_on_empty_input(spark, odd_dir, tmp_path, line):
    (tmp_path / "inbox").mkdir()
    args = line.format(
        inbox=tmp_path / "inbox", data=odd_dir, tree=f"{odd_dir}/category_tree.parquet"
    ).split()
    cli.main([*args, "--output", f"{tmp_path}/out"])
    assert (tmp_path / "out/progress").is_dir() and not spark.streams.active


def test_query_command_writes_all_rows(spark, data_dir, tmp_path):
    cli.main(
        [
            "query",
            "--name",
            "model_text",
            "--data-dir",
            data_dir,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    output_path = f"{tmp_path}/out"
    source_path = f"{data_dir}/labeled_products.parquet"
    assert (
        spark.read.parquet(output_path).count()
        == spark.read.parquet(source_path).count()
    )

"""Settings for the preparation and training jobs, validated on construction."""

import json
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path
from typing import NamedTuple

DEFAULT_SEED = 42


def require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


def get_metric_sign(mode: str) -> int:
    """Return 1 for 'max' and -1 for 'min', so that a higher signed metric is always better."""
    require(mode in ("max", "min"), f"mode must be 'max' or 'min', not {mode!r}")
    return 1 if mode == "max" else -1


def check_split_sizes(test_size: float, val_size: float) -> None:
    require(
        test_size >= 0 and val_size >= 0 and test_size + val_size < 1,
        "test_size and val_size must not be negative and must leave rows to train on",
    )


@dataclass(frozen=True)
class PreparationConfig:
    """Settings for filtering, sampling and splitting labeled products for training.

    Attributes:
        min_class_rows: categories with fewer rows are dropped.
        fraction: fraction of the remaining rows to sample; 1 or more keeps them all.
        class_cap: maximum rows per category; None, zero or a negative value disables the cap.
        test_size, val_size: fractions of the retained rows assigned to the test and validation splits.
    """

    min_class_rows: int = 2
    fraction: float = 0.1
    class_cap: int | None = 1000
    test_size: float = 0.2
    val_size: float = 0.1
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        require(self.fraction > 0, "fraction must be positive")
        check_split_sizes(self.test_size, self.val_size)


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for training a classifier.

    Attributes:
        max_epochs: maximum number of passes over the training rows.
        shards, shard_rows: each epoch splits the rows into shards, trains them in parallel and averages their
            updates. Uses ``shards`` shards, or as many as needed for about ``shard_rows`` rows per shard.
        tasks: number of tasks that process the shards; sized to the cluster by default. Does not affect the weights.
        batch_size: rows per gradient step.
        sampled_classes: number of randomly sampled classes scored per step in addition to the batch's own. All
            classes are scored if there are no more than this. Reported losses always cover all classes.
        dropout: fraction of the encoder outputs zeroed in each step.
        frozen: name prefixes of the parameters to freeze; each must match at least one parameter.
        rate_factors: learning rate multipliers by parameter name prefix; the longest matching prefix applies.
        monitor, mode: the metric used to select the best epoch, and whether to maximize ('max') or minimize ('min') it.
        patience: training stops early after this many consecutive epochs without improvement.
        plateau_patience, plateau_factor: the learning rate is multiplied by ``plateau_factor`` whenever
            the validation loss has not improved for more than ``plateau_patience`` epochs.
    """

    max_epochs: int = 10
    learning_rate: float = 0.2
    shards: int = 8
    shard_rows: int = 250_000
    tasks: int | None = None
    batch_size: int = 64
    sampled_classes: int = 1024
    dropout: float = 0.1
    frozen: tuple[str, ...] = ()
    rate_factors: Mapping[str, float] = field(default_factory=dict)
    monitor: str = "val_f1"
    mode: str = "max"
    patience: int = 3
    plateau_patience: int = 2
    plateau_factor: float = 0.5
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        get_metric_sign(self.mode)
        require(
            self.max_epochs >= 1 and self.patience >= 1,
            "max_epochs and patience must be at least 1",
        )
        require(self.learning_rate > 0, "learning_rate must be positive")
        for name in ("shards", "shard_rows", "batch_size", "sampled_classes"):
            require(getattr(self, name) >= 1, f"{name} must be at least 1")
        require(self.tasks is None or self.tasks >= 1, "tasks must be at least 1")
        require(0 <= self.dropout < 1, "dropout must be at least 0 and below 1")
        require(
            not isinstance(self.frozen, str), "frozen must be a list of name prefixes"
        )
        require(
            isinstance(self.rate_factors, Mapping),
            "rate_factors must map name prefixes to numbers",
        )

    def rate_of(self, param_name: str) -> float:
        """Return the effective learning rate for the named parameter."""
        prefix = max(
            filter(param_name.startswith, self.rate_factors), key=len, default=None
        )
        return self.learning_rate * self.rate_factors.get(prefix, 1)


@dataclass(frozen=True)
class TrackingConfig:
    """Experiment tracking settings for a training run. These do not affect the weights.

    Attributes:
        log_every: log metrics for every Nth batch instead of for the whole train split once per epoch.
        dump_scores: store the raw class scores of the logged batches and of the validation and test products.
        record_steps: store the training step that used each product in each epoch.
        keep_best: number of best checkpoints to retain, in addition to the latest. None retains all.
        tags: free-form tags for the run.
    """

    log_every: int | None = None
    dump_scores: bool = False
    record_steps: bool = False
    keep_best: int | None = None
    tags: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        require(
            self.log_every is None or self.log_every >= 1,
            "log_every must be at least 1",
        )
        require(
            self.keep_best is None or self.keep_best >= 1,
            "keep_best must be at least 1",
        )
        require(isinstance(self.tags, Mapping), "tags must map names to values")


@dataclass(frozen=True)
class PartitioningConfig:
    """Settings for a model whose weights are partitioned across the cluster.

    Attributes:
        width: term embedding dimension.
        part_rows: approximate maximum number of term embeddings or classes per task, and the maximum per file.
    """

    width: int = 32
    part_rows: int = 1 << 18

    def __post_init__(self) -> None:
        require(
            self.width >= 1 and self.part_rows >= 1,
            "width and part_rows must be at least 1",
        )


class Settings(NamedTuple):
    preparation: PreparationConfig
    training: TrainingConfig
    tracking: TrackingConfig
    partitioning: PartitioningConfig


def read_settings(
    config_path: str | None = None, overrides: Sequence[str] = ()
) -> Settings:
    """The defaults, changed by a TOML file and then by overrides such as ``training.max_epochs=20``.

    An override's value is read as JSON, or else as plain text.
    """
    sections = (
        tomllib.loads(Path(config_path).read_text(encoding="utf-8"))
        if config_path
        else {}
    )
    for override in overrides:
        key, equals, raw_value = override.partition("=")
        section, dot, name = key.partition(".")
        require(
            bool(equals and dot), f"{override} is not of the form SECTION.NAME=VALUE"
        )
        try:
            value = json.loads(raw_value)
        except json.JSONDecodeError:
            value = raw_value
        sections.setdefault(section, {})[name] = value
    unknown_sections = sections.keys() - set(Settings._fields)
    require(
        not unknown_sections,
        f"unknown sections of settings: {', '.join(sorted(unknown_sections))}",
    )
    try:
        return Settings(
            *(
                config_cls(**sections.get(name, {}))
                for name, config_cls in Settings.__annotations__.items()
            )
        )
    except TypeError as error:
        raise ValueError(
            f"a setting is unknown or has the wrong type: {error}"
        ) from error

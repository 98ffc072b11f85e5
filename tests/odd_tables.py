"""Generate a small edge-case dataset for tests. All data is synthetic, and malformed values are intentional.

Covers nulls in every nullable column, duplicate rows, ties, extreme IDs and numbers, and a tree dozens of levels deep.
Most titles and cached vectors remain predictive of their category, so models can be trained on the data.
"""

import random
from datetime import datetime, timedelta
from math import inf, nan

import numpy as np
import pyarrow.parquet as pq

from shelfmark.sources.schemas import TABLES
from tests.support import make_arrow_table

NOUNS = {
    -(2**63): "стол",
    -1: "чай",
    0: "нож",
    3: "мяч",
    17: "lamp",
    30: "лак",
    59: "сок",
}
NOUNS |= {555: "бак", 2**63 - 1: "мел"}
CENTERS = dict(zip(NOUNS, np.random.default_rng(0).normal(0, 0.2, (len(NOUNS), 32))))
MODELS = {
    "version_1": [0, 3],
    "version_6": [*NOUNS][:6],
    "version_7": sorted({*NOUNS, 12} - {30}),
}
MISSING_PARENT = 777

EDGE_CASE_TEXTS = [
    *[
        None,
        "",
        " ",
        "None",
        "\r",
        "a\r\nb",
        '"',
        "\\",
        '{"broken',
        "[SEP] ##а",
        "¿а—ч…$+^`|~",
        "а\x00а",
    ],
    *[
        "а\x1cа\N{LINE SEPARATOR}а\x85а\N{NARROW NO-BREAK SPACE}а\N{ZERO WIDTH SPACE}а",
        "\N{IDEOGRAPHIC SPACE}",
    ],
    *["🎁" * 100, "а" * 100, "а" * 101, "а," * 300],
]
EDGE_CASE_VECTORS = [
    None,
    [],
    [0.0] * 32,
    [1.0] * 31,
    [1.0] * 31 + [None],
    [nan] * 32,
    [inf] * 32,
]


class _RowGenerator:
    """Generate reproducible random table rows from a fixed seed."""

    def __init__(self):
        self.random = random.Random(3)
        self.noise = np.random.default_rng(3)

    def one_of(self, *choices):
        return self.random.choice(choices)

    def category(self):
        return self.one_of(
            *NOUNS,
            3,
            3,
            3,
            self.one_of(None, MISSING_PARENT, self.random.randrange(60)),
        )

    def text(self, cat_id):
        return (
            self.one_of(*EDGE_CASE_TEXTS)
            if self.random.random() < 0.15
            else f"{NOUNS.get(cat_id, 'Ча')}, ааа"
        )

    def product(self):
        return self.one_of(
            None, "", "new", *(f"{prefix}{n}" for prefix in "tv" for n in range(1, 9))
        )

    def time(self):
        timestamp = datetime(2025, 3, 2) + timedelta(
            self.random.randrange(16), 0, self.one_of(0, 0, 1, -1)
        )
        return self.one_of(None, *[timestamp] * 8)

    def redelivered(self, rows):
        rows += self.random.choices(rows, k=len(rows) // 2)
        return self.random.sample(rows, len(rows))

    def products(self, prefix, count):
        labels = [self.category() for _ in range(count)]
        return [
            (f"{prefix}{n}", self.text(label), self.text(label), label)
            for n, label in enumerate(labels)
        ]

    def vectors(self, products):
        def make_vector(cat_id):
            valid_vector = (
                CENTERS.get(cat_id, 0) + self.noise.normal(0, 0.1, 32)
            ).tolist()
            return (
                self.one_of(*EDGE_CASE_VECTORS)
                if self.random.random() < 0.1
                else valid_vector
            )

        return [(product[0], make_vector(product[3])) for product in products[::2]]

    def tree(self):
        parents = {0: None, 1: MISSING_PARENT, -1: None, 2**63 - 1: 17, -(2**63): -1}
        parents |= {n: n - self.one_of(1, 1, 2) for n in range(2, 60)}
        return [
            (*edge, self.one_of(None, "", " a", '"', "a\r\nb"))
            for edge in parents.items()
        ]

    def release(self):
        def make_id():
            edge_case_id = self.one_of(
                "", "-0", "007", "1.0", "1.", '"3"', " 4 ", '" 5"', "x", str(2**63)
            )
            return self.one_of(edge_case_id, str(self.random.randrange(40, 140)))

        lines = [
            ",".join(
                [make_id(), make_id(), self.one_of("", " a", '""', '""""', '"', "a,b")]
            )
            for _ in range(150)
        ]
        lines += [f"{1000 + n},{1001 + n},chain" for n in range(20)] + [
            f"{2000 + n},{2001 - n},loop" for n in (0, 1)
        ]
        return [
            (7 * n - 50, line)
            for n, line in enumerate([*lines, "", "\r", "17,-1,moved\n"])
        ]

    def vocabulary(self):
        vectors = {
            token: self.noise.normal(0, 0.2, 32)
            for token in "[UNK] а ##а Ч [SEP] , [ [CLS] $ [PAD]".split()
        }
        vectors |= {noun: 2 * CENTERS[cat_id] for cat_id, noun in NOUNS.items()}
        return [
            ((5 - n) * 2**33, token, vector.tolist())
            for n, (token, vector) in enumerate(vectors.items())
        ]

    def heads(self):
        return [
            (
                name,
                label,
                cat_id,
                (3 * CENTERS.get(cat_id, 0) + self.noise.normal(0, 0.5, 32)).tolist(),
                label / 9,
            )
            for name, categories in MODELS.items()
            for label, cat_id in enumerate(categories)
        ][::-1]

    def event(self, event_id):
        label = self.category()
        marketplace = self.one_of(None, "", "a", "A")
        deleted = self.one_of(None, False, True)
        return (
            event_id,
            self.product(),
            marketplace,
            self.time(),
            deleted,
            self.text(label),
            self.text(label),
            label,
        )

    def prediction(self, prediction_id):
        deployment = self.one_of(None, "", "live", "live", "Live")
        marketplace = self.one_of(None, "", "all")
        confidence = self.one_of(
            None, nan, inf, -inf, 0.0, 1.0, 0.3, 0.7, 55.0, self.random.random()
        )
        cat_ids = (self.category(), self.category())
        return (
            prediction_id,
            deployment,
            self.product(),
            marketplace,
            self.time(),
            *cat_ids,
            confidence,
        )

    def example(self, example_id):
        model = self.one_of("version_1", "version_6", "version_6", "unknown")
        scores = [0.0, -0.0, 1.0, 1.0, 2.5, -2000.0, 3e38, -3e38] * 6 + [None, nan, inf]
        logits = self.one_of(
            None,
            [],
            [1.0],
            *[self.random.choices(scores, k=len(MODELS.get(model, "ab")))] * 9,
        )
        batch_key = (
            self.one_of(0, 1, 2**31 - 1),
            self.one_of("train", "val", "test"),
            self.one_of(0, 1),
        )
        return (
            example_id,
            self.one_of("", "r"),
            model,
            *batch_key,
            self.one_of(None, -1, 0, 0, 1, 1, 5, 2**31 - 1),
            logits,
        )

    def call(self, call_id):
        def make_entry():
            name = self.one_of(
                None,
                "",
                "val_f1",
                "val_f1",
                "val_f1",
                "val_loss",
                "train_loss",
                "test_f1",
                "test_hda",
            )
            value = self.one_of(
                None, nan, inf, -inf, *[0.0, 0.5, self.random.randrange(10) / 10] * 9
            )
            return self.one_of(
                None,
                *[
                    {
                        "metric": name,
                        "num_value": value,
                        "text_value": self.one_of(None, "1"),
                    }
                ]
                * 9,
            )

        run_fields = (
            self.one_of("", "a", "B", "я", "Ｚ", "🎁", *map(str, range(20))),
            self.one_of(None, "", "e"),
        )
        step_fields = (
            self.one_of(None, *range(-1, 12)),
            self.one_of(None, 0, 1, 2**62),
            self.time() or datetime(2025, 3, 1),
        )
        return (
            call_id,
            *run_fields,
            *step_fields,
            self.one_of(
                None, *[[make_entry() for _ in range(self.random.randrange(5))]] * 5
            ),
        )


def write_edge_case_tables(output_dir):
    generator = _RowGenerator()
    labeled = generator.products("t", 1500)
    holdout = generator.products("v", 300)
    ids = [*range(-300, 300), 2**63 - 1, -(2**63)]
    tables = {
        "labeled_products": labeled,
        "holdout_products": holdout,
        "unlabeled_products": generator.redelivered(
            [(generator.product(), *row[1:3]) for row in generator.products("u", 100)]
        ),
        "product_vectors": generator.vectors(labeled + holdout),
        "category_tree": generator.tree(),
        "category_csv_lines": generator.release(),
        "encoder_vocab": generator.vocabulary(),
        "classifier_heads": generator.heads(),
        "product_feed": generator.redelivered([generator.event(n) for n in ids[-120:]]),
        "prediction_log": generator.redelivered([generator.prediction(n) for n in ids]),
        "eval_logits": [generator.example(n) for n in ids],
        "metric_log": generator.redelivered([generator.call(n) for n in ids]),
    }
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(TABLES[name], rows), f"{output_dir}/{name}.parquet"
        )

"""Schemas for every table the library reads."""

PRODUCTS = "hash_id string, source_name string, attributes string, cat_id bigint"
UNLABELED_PRODUCTS = "hash_id string, source_name string, attributes string"
PRODUCT_FEED = """
    event_id bigint, hash_id string, marketplace string, changed_at timestamp, is_deleted boolean,
    source_name string, attributes string, cat_id bigint
"""
PRODUCT_VECTORS = "hash_id string, embedding array<float>"

CATEGORY_TREE = "cat_id bigint, parent_id bigint, cat_name string"
CATEGORY_CSV_LINES = "line_no bigint, line_text string"

ENCODER_VOCAB = "token_id bigint, token string, embedding array<float>"
CLASSIFIER_HEADS = "model_name string, label_index int, cat_id bigint, weights array<float>, bias float"
TRANSFORMER_WEIGHTS = (
    "tensor_id bigint, tensor_name string, shape array<int>, weights array<float>"
)

PREDICTION_LOG = """
    prediction_id bigint, deployment string, hash_id string, marketplace string, scored_at timestamp,
    cat_id bigint, predicted_cat_id bigint, confidence double
"""
EVAL_LOGITS = """
    example_id bigint, run_id string, model_name string, epoch int, split string, batch_no int,
    label_index int, logits array<float>
"""
METRIC_LOG = """
    call_id bigint, run_id string, experiment string, epoch int, step bigint, logged_at timestamp,
    metrics array<struct<metric: string, num_value: double, text_value: string>>
"""

TABLES = {
    "labeled_products": PRODUCTS,
    "holdout_products": PRODUCTS,
    "unlabeled_products": UNLABELED_PRODUCTS,
    "product_feed": PRODUCT_FEED,
    "product_vectors": PRODUCT_VECTORS,
    "category_tree": CATEGORY_TREE,
    "category_csv_lines": CATEGORY_CSV_LINES,
    "encoder_vocab": ENCODER_VOCAB,
    "classifier_heads": CLASSIFIER_HEADS,
    "transformer_weights": TRANSFORMER_WEIGHTS,
    "prediction_log": PREDICTION_LOG,
    "eval_logits": EVAL_LOGITS,
    "metric_log": METRIC_LOG,
}

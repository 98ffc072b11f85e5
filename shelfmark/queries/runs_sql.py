"""DuckDB reference SQL for ``queries.runs``."""

from shelfmark.queries.shared_sql import (
    EPOCH_SCORES_CTE,
    HDA_SCORES_CTE,
    QUALITY_CTE,
    TOP_THREE_COLUMNS,
)

# scores: one row per example and class, limited to examples whose logits are all finite.
_SCORES_CTE = """
cells AS (
    SELECT example_id, model_name, len(logits) AS width, unnest(logits)::DOUBLE AS logit,
           generate_subscripts(logits, 1) - 1 AS label_index
    FROM eval_logits WHERE len([x FOR x IN logits IF isfinite(x)]) = len(logits)
),
scores AS (
    SELECT *, exp(shifted) / sum(exp(shifted)) OVER example AS probability,
           ln(sum(exp(shifted)) OVER example) - shifted AS loss,
           row_number() OVER (PARTITION BY example_id ORDER BY logit DESC, label_index) AS place
    FROM (SELECT *, logit - max(logit) OVER (PARTITION BY example_id) AS shifted FROM cells)
    WINDOW example AS (PARTITION BY example_id)
)
"""

# decoded: scores joined to category IDs, where the logit count matches the model's class count.
# examples: examples with a valid label, along with that label's loss and rank (`place`).
_EXAMPLES_CTE = f"""
{_SCORES_CTE},
decoded AS (
    FROM scores JOIN (SELECT model_name, label_index, cat_id, count(*) OVER (PARTITION BY model_name) AS width
                      FROM classifier_heads) USING (model_name, label_index, width)
),
examples AS (
    SELECT run_id, epoch, split, batch_no, cat_id, predicted_cat_id, loss, place
    FROM eval_logits JOIN decoded USING (example_id, label_index)
    JOIN (SELECT example_id, cat_id AS predicted_cat_id FROM decoded WHERE place = 1) USING (example_id)
)
"""

_QUALITY_AND_LOSS = "quality JOIN (SELECT part, avg(loss) AS loss FROM answers GROUP BY part) USING (part)"

SOFTMAX_PROBABILITIES = f"""
WITH {_SCORES_CTE},
lists AS (SELECT example_id, list(probability ORDER BY label_index) AS probabilities FROM scores GROUP BY example_id)
SELECT example_id, probabilities FROM eval_logits LEFT JOIN lists USING (example_id)
"""

TOP_THREE_CLASSES = f"""
WITH {_EXAMPLES_CTE}
SELECT example_id, {TOP_THREE_COLUMNS} FROM eval_logits LEFT JOIN decoded USING (example_id) GROUP BY example_id
"""

SPLIT_METRICS = f"""
WITH RECURSIVE {_EXAMPLES_CTE}, answers AS (SELECT *, struct_pack(run_id, epoch, split) AS part FROM examples),
{HDA_SCORES_CTE}, {QUALITY_CTE}
SELECT part.run_id, part.epoch, part.split, row_count, loss, accuracy, f1_score, hda_score,
       CASE WHEN part.split = 'test' THEN exact_match_rate END AS exact_match_rate,
       CASE WHEN part.split = 'test' THEN partial_match_rate END AS partial_match_rate,
       CASE WHEN part.split = 'test' THEN mean_level_diff END AS mean_level_diff
FROM {_QUALITY_AND_LOSS}
"""

TRAINING_BATCH_METRICS = f"""
WITH RECURSIVE {_EXAMPLES_CTE},
answers AS (SELECT *, struct_pack(run_id, epoch, batch_no) AS part FROM examples WHERE split = 'train'),
{HDA_SCORES_CTE}, {QUALITY_CTE}
SELECT part.run_id, part.epoch, part.batch_no, row_count, loss, accuracy, f1_score, hda_score FROM {_QUALITY_AND_LOSS}
"""

CLASS_CROSS_ENTROPY = f"""
WITH {_EXAMPLES_CTE}
SELECT run_id, split, cat_id, count(*) AS row_count, avg(loss) AS mean_loss, max(loss) AS max_loss
FROM (FROM examples QUALIFY epoch = max(epoch) OVER (PARTITION BY run_id, split)) GROUP BY ALL
"""

TOP_K_ACCURACY = f"""
WITH {_EXAMPLES_CTE}
SELECT run_id, epoch, split, count(*) AS row_count, avg((place <= 1)::INT) AS top_1_accuracy,
       avg((place <= 2)::INT) AS top_2_accuracy, avg((place <= 3)::INT) AS top_3_accuracy
FROM examples GROUP BY ALL
"""

METRIC_HISTORY = f"""
WITH {EPOCH_SCORES_CTE}
SELECT run_id, step, metric, num_value AS metric_value, epoch, logged_at::TIMESTAMP AS logged_at
FROM entries WHERE metric IS NOT NULL AND NOT isnan(num_value)
QUALIFY row_number() OVER (PARTITION BY run_id, step, metric ORDER BY call_id DESC, place DESC) = 1
"""

BEST_EPOCHS = f"""
WITH {EPOCH_SCORES_CTE}
SELECT run_id, count(*) AS scored_epochs, best_epoch, best_val_f1, max(epoch) AS last_epoch,
       last(score ORDER BY epoch) AS last_val_f1
FROM epoch_scores JOIN run_bests USING (run_id) GROUP BY ALL
"""

EARLY_STOP_EPOCHS = f"""
WITH {EPOCH_SCORES_CTE},
compared AS (
    SELECT *, NOT EXISTS (FROM epoch_scores e WHERE e.run_id = s.run_id AND e.epoch < s.epoch AND e.score >= s.score)
              AS improves
    FROM epoch_scores s
),
stops AS (
    SELECT run_id, min(epoch) FILTER (NOT lively) AS stop_epoch
    FROM (SELECT *, bool_or(improves) OVER (PARTITION BY run_id ORDER BY epoch ROWS 2 PRECEDING) AS lively
          FROM compared)
    GROUP BY run_id
)
SELECT run_id, stop_epoch, max(epoch) FILTER (improves AND (epoch > stop_epoch) IS NOT TRUE) AS best_epoch,
       max(score) FILTER ((epoch > stop_epoch) IS NOT TRUE) AS best_val_f1,
       count(*) FILTER (epoch > stop_epoch) AS epochs_saved
FROM compared JOIN stops USING (run_id) GROUP BY run_id, stop_epoch
"""

TOP_CHECKPOINTS = f"""
WITH {EPOCH_SCORES_CTE}
SELECT *, (row_number() OVER (PARTITION BY run_id ORDER BY score DESC, epoch))::INT AS checkpoint_rank,
       lead(epoch) OVER (PARTITION BY run_id ORDER BY epoch) IS NULL AS is_last
FROM epoch_scores QUALIFY checkpoint_rank <= 3 OR is_last
"""

LEARNING_RATE_SCHEDULE = f"""
WITH RECURSIVE {EPOCH_SCORES_CTE},
losses AS (
    SELECT run_id, epoch, last(num_value ORDER BY call_id, place) AS score,
           row_number() OVER (PARTITION BY run_id ORDER BY epoch) AS n
    FROM entries WHERE metric = 'val_loss' AND epoch IS NOT NULL AND NOT isnan(num_value) GROUP BY run_id, epoch
),
steps AS (
    SELECT run_id, n, score AS lowest, 0::BIGINT AS stale, 0 AS waited, false AS lowered, 1::DOUBLE AS rate
    FROM losses WHERE n = 1
    UNION ALL
    SELECT s.run_id, l.n, least(lowest, score), if(score < lowest, 0, stale + 1),
           if(score < lowest OR waited = 2, 0, waited + 1), score >= lowest AND waited = 2,
           if(score >= lowest AND waited = 2, rate / 2, rate)
    FROM steps s JOIN losses l ON l.run_id = s.run_id AND l.n = s.n + 1
)
SELECT run_id, epoch, score, stale AS stale_epochs, lowered AS is_lowered, rate AS rate_factor
FROM losses JOIN steps USING (run_id, n)
"""

RUN_LEADERBOARD = f"""
WITH {EPOCH_SCORES_CTE},
names AS (SELECT run_id, last(experiment ORDER BY call_id) AS experiment FROM metric_log GROUP BY run_id),
tests AS (
    SELECT run_id, last(num_value ORDER BY call_id, place) FILTER (metric = 'test_f1') AS test_f1,
           last(num_value ORDER BY call_id, place) FILTER (metric = 'test_hda') AS test_hda
    FROM entries WHERE NOT isnan(num_value) GROUP BY run_id
)
SELECT run_id, experiment, row_number() OVER (PARTITION BY experiment ORDER BY best_val_f1 DESC, run_id) AS run_rank,
       best_epoch, best_val_f1, test_f1, test_hda
FROM run_bests JOIN names USING (run_id) JOIN tests USING (run_id)
"""

LEARNING_CURVES = f"""
WITH {EPOCH_SCORES_CTE},
kept AS (
    SELECT experiment, run_id, metric, epoch, last(num_value ORDER BY call_id, place) AS value
    FROM entries WHERE metric IS NOT NULL AND epoch IS NOT NULL AND isfinite(num_value) GROUP BY ALL
)
SELECT experiment, metric, epoch, count(*) AS run_count, avg(value) AS mean_value, min(value) AS min_value,
       max(value) AS max_value
FROM kept GROUP BY ALL
"""

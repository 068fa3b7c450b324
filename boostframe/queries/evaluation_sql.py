"""DuckDB reference queries for the evaluation jobs."""

from boostframe.queries.shared_sql import (
    FLOWER_VECTORS,
    HAS_PROBABILITY,
    ensemble_name_predicate,
    passenger_vectors_sql,
    rank_auc_sql,
    scored,
    tree_traversal_ctes,
)

_DISTINCT_SCORES = f"""(
    SELECT DISTINCT score_id, scorer, probability[2] AS p, survived FROM score_log
    WHERE scorer IS NOT NULL AND survived IN (0, 1) AND {HAS_PROBABILITY}
)"""
_LABELLED_FLOWERS = f"{FLOWER_VECTORS} WHERE label_index IS NOT NULL"

ROC_AUC_SQL = rank_auc_sql(_DISTINCT_SCORES, ["scorer"])

ROC_AUC_INTERVAL_SQL = f"""
WITH placed AS (
    SELECT scorer, survived, if(
        survived = 1,
        (sum(1 - survived) OVER (scorers ORDER BY p) - sum(1 - survived) OVER equals / 2)
            / sum(1 - survived) OVER scorers,
        (sum(survived) OVER (scorers ORDER BY p DESC) - sum(survived) OVER equals / 2) / sum(survived) OVER scorers
    ) AS placement
    FROM {_DISTINCT_SCORES} WINDOW scorers AS (PARTITION BY scorer), equals AS (PARTITION BY scorer, p)
    QUALIFY least(sum(survived) OVER scorers, sum(1 - survived) OVER scorers) >= 2
)
SELECT scorer, avg(placement) FILTER (survived = 1) AS auc,
    sqrt(var_samp(placement) FILTER (survived = 1) / sum(survived)
        + var_samp(placement) FILTER (survived = 0) / sum(1 - survived)) AS std_error,
    greatest(auc - 1.96 * std_error, 0) AS auc_low, least(auc + 1.96 * std_error, 1) AS auc_high
FROM placed GROUP BY scorer"""

ROC_CURVE_SQL = f"""
SELECT scorer, row_number() OVER falling AS point_no, p AS threshold,
    (sum(ones) OVER falling)::bigint AS true_positives, (sum(zeros) OVER falling)::bigint AS false_positives,
    true_positives / nullif(sum(ones) OVER scorers, 0) AS tpr,
    false_positives / nullif(sum(zeros) OVER scorers, 0) AS fpr
FROM (SELECT scorer, p, sum(survived) AS ones, sum(1 - survived) AS zeros FROM {_DISTINCT_SCORES} GROUP BY ALL)
WINDOW scorers AS (PARTITION BY scorer), falling AS (PARTITION BY scorer ORDER BY p DESC)"""

PRECISION_RECALL_AREA_SQL = f"""
SELECT scorer, max(true_positives) / max(true_positives + false_positives) AS positive_share, sum(strip) AS area
FROM (
    SELECT *,
        (tpr - lag(tpr, 1, 0) OVER points) * (hit_rate + coalesce(lag(hit_rate) OVER points, hit_rate)) / 2 AS strip
    FROM (SELECT *, true_positives / (true_positives + false_positives) AS hit_rate FROM ({ROC_CURVE_SQL}))
    WINDOW points AS (PARTITION BY scorer ORDER BY point_no)
) GROUP BY scorer"""

BEST_THRESHOLD_SQL = f"""
SELECT * FROM (
    SELECT scorer, threshold,
        2 * true_positives / (true_positives + false_positives + max(true_positives) OVER (PARTITION BY scorer)) AS f1,
        true_positives + false_positives AS flagged, true_positives
    FROM ({ROC_CURVE_SQL}) WHERE tpr IS NOT NULL
) QUALIFY row_number() OVER (PARTITION BY scorer ORDER BY f1 DESC, threshold DESC) = 1"""

CALIBRATION_BINS_SQL = f"""
SELECT scorer, least(floor(10 * p), 9)::int AS bin_no, count(*) AS entry_count, avg(p) AS mean_probability,
    avg(survived) AS positive_rate, avg((p - survived) ^ 2) AS brier
FROM {_DISTINCT_SCORES} GROUP BY ALL"""

AUC_BY_SEGMENT_SQL = f"""{scored(f"{passenger_vectors_sql()} WHERE survived IN (0, 1)", "passenger_main")},
segments AS (
    SELECT unnest(['all', 'pclass', 'sex', 'embarked']) AS field_name,
        unnest(['all', pclass::varchar, sex, embarked]) AS segment, m[1] AS p, survived
    FROM scored
)
{rank_auc_sql("(SELECT * FROM segments WHERE segment IS NOT NULL)", ["field_name", "segment"])}"""

CONFUSION_MATRIX_SQL = f"""{scored(_LABELLED_FLOWERS, "flower_main")}
SELECT true_class, predicted_class, count(id) AS flower_count,
    count(id) / nullif(sum(count(id)) OVER (PARTITION BY true_class), 0) AS share_of_true,
    count(id) / nullif(sum(count(id)) OVER (PARTITION BY predicted_class), 0) AS share_of_predicted
FROM (SELECT (range // 3)::int AS true_class, (range % 3)::int AS predicted_class FROM range(9))
LEFT JOIN scored ON class_index = true_class AND best = predicted_class GROUP BY 1, 2"""

FARE_ERRORS_SQL = f"""{scored(f"{passenger_vectors_sql()} WHERE isfinite(fare) AND pclass IS NOT NULL", "passenger_fare")}
SELECT pclass, count(*) AS passenger_count, avg(m[1] - fare) AS mean_error, avg(abs(m[1] - fare)) AS mae,
    sqrt(avg((m[1] - fare) ^ 2)) AS rmse, if(min(fare) < max(fare), 1 - rmse ^ 2 / var_pop(fare), NULL) AS r2
FROM scored GROUP BY 1"""

LOSS_BY_ROUND_SQL = f"""{scored(_LABELLED_FLOWERS, "flower_main")},
staged AS (
    SELECT id, round_no, list(margin ORDER BY class_no) AS m
    FROM (SELECT *, base_margin + sum(leaf_value) OVER (PARTITION BY id, class_no ORDER BY round_no) AS margin
        FROM scored_leaves)
    GROUP BY ALL
)
SELECT round_no, count(*) AS flower_count, avg(ln(list_sum([exp(a) FOR a IN m])) - m[class_index + 1]) AS log_loss,
    count(*) FILTER (list_position(m, list_max(m)) - 1 <> class_index) AS error_count
FROM staged JOIN scored_vectors USING (id) GROUP BY 1"""

MODEL_COMPARISON_SQL = f"""
WITH RECURSIVE {tree_traversal_ctes("one", FLOWER_VECTORS, ensemble_name_predicate("flower_main"))},
{tree_traversal_ctes("two", FLOWER_VECTORS, ensemble_name_predicate("flower_next"))}
SELECT one.best AS main_class, two.best AS next_class, count(*) AS flower_count,
    count(one.class_index) AS labelled_count,
    count(*) FILTER (one.class_index = one.best) AS main_right,
    count(*) FILTER (one.class_index = two.best) AS next_right,
    avg(list_max([abs(one.p[k] - two.p[k]) FOR k IN [1, 2, 3]])) AS mean_gap
FROM one JOIN two USING (id) GROUP BY 1, 2"""

"""DuckDB reference queries for the feature engineering jobs."""

from boostframe.queries.shared_sql import (
    FLOWER_VECTORS,
    CATEGORICAL_COLUMNS,
    pipeline_labels_sql,
    fitted_labels_sql,
    passenger_vectors_sql,
)

CATEGORY_DICTIONARIES_SQL = fitted_labels_sql("passengers")

FLOWER_TRAINING_TABLE_SQL = f"""
SELECT flower_id, status, if(status = 'ok', x, NULL) AS features, if(status = 'ok', class_index, NULL) AS class_index
FROM (
    SELECT *, CASE WHEN class_index IS NULL THEN 'bad_label'
        WHEN len([value FOR value IN x IF value IS NULL OR isnan(value)]) > 0 THEN 'bad_feature' ELSE 'ok' END AS status
    FROM ({FLOWER_VECTORS})
)"""

FLOWER_EXAMPLES_SQL = f"SELECT features, class_index FROM ({FLOWER_TRAINING_TABLE_SQL}) WHERE status = 'ok'"

PASSENGER_TRAINING_TABLE_SQL = f"""
WITH fitted AS ({fitted_labels_sql("passengers")}),
complete AS (SELECT * FROM passengers WHERE COLUMNS(*) IS NOT NULL
    AND NOT (isnan(survived) OR isnan(age) OR isnan(fare)))
SELECT passenger_id, survived, x AS features FROM ({passenger_vectors_sql("complete", "fitted")})"""

UNLABELLED_PASSENGER_INDEXES_SQL = f"""
WITH labelled AS (SELECT * FROM passengers WHERE survived IN (0, 1)), fitted AS ({fitted_labels_sql("labelled")})
SELECT passenger_id, sex_index, ticket_index, cabin_index, embarked_index
FROM ({passenger_vectors_sql("passengers", "fitted")}) WHERE survived IS NULL OR survived NOT IN (0, 1)"""

SAVED_STAGES_APPLY_SQL = f"""
SELECT passenger_id, [if(isnan(value), NULL, value) FOR value IN x] AS features
FROM ({passenger_vectors_sql("passengers", pipeline_labels_sql("passenger_legacy"))})"""

UNSEEN_CATEGORY_RATES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS field_name, count(*) FILTER ({name} IS NULL) AS null_rows,
        count({name}) FILTER (label_text IS NULL) AS unseen_rows,
        count(DISTINCT {name}) FILTER (label_text IS NULL) AS unseen_labels,
        (SELECT count(*) FROM saved_labels ANTI JOIN passengers ON label_text = {name} WHERE field_name = '{name}')
            AS unused_labels,
        (null_rows + unseen_rows) / nullif(count(*), 0) AS bucket_share
    FROM passengers LEFT JOIN saved_labels ON saved_labels.field_name = '{name}' AND label_text = {name}"""
    for name in CATEGORICAL_COLUMNS
)

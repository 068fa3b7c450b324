"""DuckDB reference queries for the scoring jobs."""

from boostframe.queries.shared_sql import (
    FLOWER_VECTORS,
    HAS_PROBABILITY,
    pipeline_labels_sql,
    pipeline_stages_sql,
    ensemble_name_predicate,
    passenger_vectors_sql,
    scored,
    tree_traversal_ctes,
)

FLOWER_SCORES_SQL = f"""{scored(FLOWER_VECTORS, "flower_main")}
SELECT flower_id, p[1] AS p0, p[2] AS p1, p[3] AS p2, best AS prediction, label_text AS predicted_species
FROM scored LEFT JOIN saved_labels ON field_name = 'species' AND label_index = best"""

PASSENGER_SCORES_SQL = f"""{scored(passenger_vectors_sql(), "passenger_main")}
SELECT passenger_id, [-m[1], m[1]] AS raw_prediction, [1 - p[1], p[1]] AS probability, (m[1] > 0)::int AS prediction
FROM passengers JOIN scored USING (passenger_id)"""

PASSENGER_VECTOR_SCORES_SQL = f"""{scored(passenger_vectors_sql(), "passenger_main")}
SELECT passenger_id, -m[1] AS raw, p[1] AS probability, [p]::float[][] AS arrayed_output
FROM passengers JOIN scored USING (passenger_id)"""

FLOWER_THRESHOLD_CLASSES_SQL = f"""{scored(FLOWER_VECTORS, "flower_main")}
SELECT flower_id, list_position(ratios, list_max(ratios)) - 1 AS prediction, best AS plain_prediction
FROM (SELECT *, [p[1] / 0.4, p[2] / 0.1, p[3] / 0.5] AS ratios FROM scored)"""

_FARE_VECTORS = passenger_vectors_sql(labels=pipeline_labels_sql("fare_legacy"))
_FARE_ENSEMBLE = f"e.ensemble_id = (SELECT max(ensemble_id) FROM {pipeline_stages_sql('fare_legacy')})"
FARE_SCORES_SQL = f"""
WITH RECURSIVE {tree_traversal_ctes("scored", _FARE_VECTORS, _FARE_ENSEMBLE)}
SELECT passenger_id, m[1] AS prediction FROM passengers JOIN scored USING (passenger_id)"""

RAW_MARGIN_COLUMN_SQL = """
SELECT score_id, raw_prediction[1] AS raw, probability[2] AS positive_probability FROM score_log"""

ATTACH_LATEST_SCORES_SQL = f"""
SELECT passenger_id, ticket, score_id, scorer, positive_probability, coalesce(entry_count, 0) AS entry_count
FROM passengers LEFT JOIN (
    SELECT passenger_id, score_id, scorer, probability[2] AS positive_probability,
        count(*) OVER (PARTITION BY passenger_id) AS entry_count
    FROM (SELECT DISTINCT * FROM score_log) WHERE scored_at IS NOT NULL AND {HAS_PROBABILITY}
    QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY scored_at DESC, score_id DESC) = 1
) USING (passenger_id)"""

TOP_SCORED_PASSENGERS_SQL = f"""{scored(passenger_vectors_sql(), "passenger_main")}
SELECT passenger_id, embarked,
    (row_number() OVER (PARTITION BY embarked ORDER BY m[1] DESC, passenger_id))::int AS place,
    p[1] AS probability
FROM scored QUALIFY place <= 20"""

FLOWER_SCORES_UPSERT_SQL = f"""
WITH RECURSIVE {tree_traversal_ctes("earlier", f"{FLOWER_VECTORS} WHERE measured_at < '2025-04-01'", ensemble_name_predicate("flower_main"))},
{tree_traversal_ctes("later", f"{FLOWER_VECTORS} WHERE measured_at >= '2025-03-25' OR measured_at IS NULL", ensemble_name_predicate("flower_next"))}
SELECT id AS flower_id, if(later.best IS NULL, 'flower_main', 'flower_next') AS ensemble_name,
    coalesce(later.best, earlier.best) AS prediction, list_max(coalesce(later.p, earlier.p)) AS probability,
    if(later.best IS NULL, NULL, earlier.best) AS previous_prediction
FROM earlier FULL JOIN later USING (id)"""

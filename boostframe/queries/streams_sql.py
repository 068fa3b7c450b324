"""DuckDB reference queries that compute each streaming job's final output from all input in a single batch."""

from boostframe.queries.shared_sql import (
    BAG_ENTRIES,
    FLOWER_VECTORS,
    HAS_PROBABILITY,
    csv_fields,
    integer,
    number,
    passenger_vectors_sql,
    scored,
    tree_traversal_ctes,
)

STREAM_BAG_SCORES_SQL = f"""
WITH RECURSIVE {tree_traversal_ctes("scored", BAG_ENTRIES, "e.ensemble_id = v.ensemble_id")}
SELECT bag_id, ensemble_id,
    if(array_features IS NULL OR task IS NULL, NULL, coalesce(outputs, []))::float[][] AS arrayed_output
FROM (SELECT DISTINCT ON (bag_id) * FROM feature_bags) LEFT JOIN ensembles USING (ensemble_id)
LEFT JOIN (SELECT bag_id, list(p ORDER BY entry_no) AS outputs FROM scored GROUP BY 1) USING (bag_id)"""

_ACCEPTED_LINES = f"""(
    SELECT line_id, {integer("f[1]")} AS passenger_id, {number("f[3]")} AS pclass, f[5] AS sex, {number("f[6]")} AS age,
        {number("f[7]")} AS sib_sp, {number("f[8]")} AS par_ch, f[9] AS ticket, {number("f[10]")} AS fare,
        f[11] AS cabin, f[12] AS embarked
    FROM ({csv_fields("passenger_lines")}) WHERE len(f) = 12 AND passenger_id IS NOT NULL
)"""
STREAM_CSV_SCORES_SQL = f"""{scored(passenger_vectors_sql(_ACCEPTED_LINES, key="line_id"), "passenger_main")}
SELECT passenger_id, p[1] AS probability, (m[1] > 0)::int AS prediction FROM scored"""

STREAM_HOURLY_CLASSES_SQL = f"""{scored(f"{FLOWER_VECTORS} WHERE measured_at IS NOT NULL", "flower_main")}
SELECT measured_at::date AS measured_on, hour(measured_at)::int AS hour_no, best AS prediction,
    count(*) AS flower_count,
    count(*) FILTER (len([value FOR value IN x IF value IS NULL OR isnan(value)]) > 0) AS incomplete_count,
    avg(p[best + 1]) AS mean_probability
FROM scored GROUP BY ALL"""

STREAM_DAILY_QUALITY_SQL = f"""
SELECT scorer, scored_at::date AS scored_on, count(*) AS entry_count,
    avg(((p > 0.5) = (survived = 1))::int) AS accuracy,
    avg(-ln(greatest(if(survived = 1, p, 1 - p), 1e-15))) AS log_loss
FROM (SELECT DISTINCT score_id, scorer, scored_at, probability[2] AS p, survived FROM score_log WHERE {HAS_PROBABILITY})
WHERE scorer IS NOT NULL AND scored_at IS NOT NULL AND survived IN (0, 1) GROUP BY ALL"""

STREAM_LATEST_SCORES_SQL = f"""
SELECT passenger_id, scorer, score_id, probability[2] AS positive_probability FROM score_log
WHERE passenger_id IS NOT NULL AND scorer IS NOT NULL AND scored_at IS NOT NULL AND {HAS_PROBABILITY}
QUALIFY row_number() OVER (PARTITION BY passenger_id, scorer ORDER BY scored_at DESC, score_id DESC) = 1"""

"""DuckDB reference queries for the explainability jobs."""

from boostframe.queries.shared_sql import (
    DISTINCT_PASSENGERS,
    passenger_vectors_sql,
    scored,
)

FEATURE_IMPORTANCE_SQL = """
SELECT *, total_gain / nullif(sum(total_gain) OVER (PARTITION BY ensemble_id), 0) AS gain_share
FROM (
    SELECT ensemble_id, feature_no, count(node_no) AS split_count, coalesce(sum(gain), 0) AS total_gain,
        coalesce(sum(cover), 0) AS total_cover
    FROM (SELECT ensemble_id, unnest(range(num_features))::int AS feature_no FROM ensembles)
    LEFT JOIN tree_nodes USING (ensemble_id, feature_no) GROUP BY 1, 2
)"""

LEAF_ASSIGNMENTS_SQL = f"""{scored(passenger_vectors_sql(), "passenger_small")}
SELECT id AS passenger_id, round_no, node_no, leaf_value FROM scored_leaves"""

_PASSENGER_AGE_GRID = f"(SELECT * EXCLUDE (age), unnest(range(5, 80, 10)) AS age FROM {DISTINCT_PASSENGERS} WHERE pclass IS NOT NULL)"
PARTIAL_DEPENDENCE_SQL = f"""{scored(passenger_vectors_sql(_PASSENGER_AGE_GRID, key="row_number() OVER ()"), "passenger_main")}
SELECT pclass, age::int AS set_age, count(*) AS passenger_count, avg(p[1]) AS mean_probability
FROM scored GROUP BY 1, 2"""

"""DuckDB reference queries for the bag jobs."""

from boostframe.queries.shared_sql import (
    BAG_ENTRIES,
    FLOWER_VECTORS,
    ensemble_name_predicate,
    scored,
    tree_traversal_ctes,
)

BAG_SCORES_SQL = f"""{scored(BAG_ENTRIES, "flower_main")}
SELECT bag_id, plot_id, if(array_features IS NULL, NULL, coalesce(outputs, []))::float[][] AS arrayed_output
FROM feature_bags
LEFT JOIN (SELECT bag_id, list(p ORDER BY entry_no) AS outputs FROM scored GROUP BY 1) USING (bag_id)"""

BAG_FLATTEN_SQL = f"""
SELECT bag_id, entry_no::int AS entry_no, v.width, v.indices, v.vals::float[] AS vals FROM ({BAG_ENTRIES})"""

BAG_MARGINS_ROUTED_SQL = f"""
WITH RECURSIVE {tree_traversal_ctes("scored", BAG_ENTRIES, "e.ensemble_id = v.ensemble_id")}
SELECT bag_id, task, if(array_features IS NULL OR task IS NULL, NULL, coalesce(margins, [])) AS arrayed_margins
FROM (SELECT DISTINCT ON (bag_id) * FROM feature_bags) LEFT JOIN ensembles USING (ensemble_id)
LEFT JOIN (SELECT bag_id, list(m ORDER BY entry_no) AS margins FROM scored GROUP BY 1) USING (bag_id)"""

BAG_POOLED_CLASS_SQL = f"""{scored(BAG_ENTRIES, "flower_main")}
SELECT *, if(scored > 0, list_position([p0, p1, p2], greatest(p0, p1, p2)) - 1, NULL) AS prediction
FROM (
    SELECT bag_id, count(m)::int AS scored, (count(entry_no) - count(m))::int AS skipped,
        avg(p[1]) AS p0, avg(p[2]) AS p1, avg(p[3]) AS p2
    FROM (SELECT DISTINCT bag_id FROM feature_bags) LEFT JOIN scored USING (bag_id) GROUP BY 1
)"""

_SPARSE_VECTORS = f"{BAG_ENTRIES} WHERE v.indices IS NOT NULL AND v.width = 4"
_ZERO_FILLED_VECTORS = (
    f"SELECT id, [coalesce(value, 0) FOR value IN x] AS x FROM ({_SPARSE_VECTORS})"
)
SPARSE_ZERO_EFFECT_SQL = f"""
WITH RECURSIVE {tree_traversal_ctes("gaps", _SPARSE_VECTORS, ensemble_name_predicate("flower_main"))}, {tree_traversal_ctes("zeros", _ZERO_FILLED_VECTORS, ensemble_name_predicate("flower_main"))}
SELECT (4 - len(gaps.v.indices))::int AS absent_slots, gaps.best AS class_if_missing, zeros.best AS class_if_zero,
    count(*) AS vector_count
FROM gaps JOIN zeros USING (id) GROUP BY ALL"""

_PLOT_DAY_VECTORS = (
    f"{FLOWER_VECTORS} WHERE plot_id IS NOT NULL AND measured_at IS NOT NULL"
)
_ARRAY_AGGREGATES = """list(flower_id ORDER BY measured_at, flower_id) AS flower_ids,
    list(p::float[] ORDER BY measured_at, flower_id) AS arrayed_output"""

PLOT_DAY_BAGS_SQL = f"""{scored(_PLOT_DAY_VECTORS, "flower_main")}
SELECT plot_id, measured_at::date AS measured_on, {_ARRAY_AGGREGATES} FROM scored GROUP BY 1, 2"""

PLOT_DAY_BAG_PAGES_SQL = f"""{scored(_PLOT_DAY_VECTORS, "flower_main")}
SELECT plot_id, measured_at::date AS measured_on, page_no, {_ARRAY_AGGREGATES}
FROM (
    SELECT *, (row_number() OVER plot_day - 1) // 64 AS page_no FROM scored
    WINDOW plot_day AS (PARTITION BY plot_id, measured_at::date ORDER BY measured_at, flower_id)
) GROUP BY 1, 2, 3"""

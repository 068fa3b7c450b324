"""DuckDB reference queries for the model store jobs."""

_STAGES = """(
    SELECT *, if(json_valid(meta_json), meta_json, NULL)::json AS meta,
        try_cast(regexp_extract(folder, '^([0-9]+)_', 1) AS int) AS place,
        regexp_extract(folder, '^[0-9]+_(.*)', 1) AS uid
    FROM saved_stages
)"""
_DATA_COLUMNS = """(
    SELECT column_name FROM (DESCRIBE flowers) UNION SELECT column_name FROM (DESCRIBE passengers)
)"""

STAGE_CATALOG_SQL = f"""
WITH listed AS (
    SELECT chain_id, unnest(uids) AS uid, (generate_subscripts(uids, 1) - 1)::int AS listed_position
    FROM (
        SELECT chain_id,
            json_extract_string(if(json_valid(meta_json), meta_json, NULL), '$.paramMap.stageUids[*]') AS uids
        FROM saved_chains
    )
)
SELECT chain_id, uid, listed_position, place AS folder_position, json_extract_string(meta, '$.class') AS stage_class,
    CASE WHEN place IS NULL THEN 'no_folder' WHEN listed_position IS NULL THEN 'unlisted'
         WHEN place = listed_position THEN 'ok' ELSE 'moved' END AS status
FROM listed FULL JOIN (SELECT * FROM {_STAGES} WHERE place IS NOT NULL) USING (chain_id, uid)"""

UNSUPPORTED_SETTINGS_SQL = f"""
WITH settings AS (
    SELECT *, json_extract_string(meta, '$.paramMap.' || setting) AS chosen, try_cast(chosen AS double) AS n
    FROM (
        SELECT *, unnest([
            'meta_json', 'booster', 'tree_method', 'grow_policy', 'eta', 'subsample', 'max_depth', 'lambda', 'rate_drop'
        ]) AS setting
        FROM {_STAGES} WHERE contains(folder, 'Boosted')
    )
)
SELECT stage_id, setting, chain_id FROM settings
WHERE if(setting = 'meta_json', meta IS NULL, chosen IS NOT NULL AND NOT coalesce(CASE setting
    WHEN 'booster' THEN chosen = 'gbtree' WHEN 'tree_method' THEN chosen = 'auto'
    WHEN 'grow_policy' THEN chosen = 'depthwise' WHEN 'max_depth' THEN n >= 1 AND NOT isnan(n)
    WHEN 'lambda' THEN n >= 0 AND NOT isnan(n) WHEN 'rate_drop' THEN n = 0 ELSE n > 0 AND n <= 1 END, false))"""

CHAIN_COLUMN_CHECK_SQL = f"""
WITH stages AS (SELECT *, meta -> '$.paramMap' AS params FROM {_STAGES} WHERE place IS NOT NULL),
outputs AS (
    SELECT stage_id, chain_id, place, 'output_exists' AS problem,
        unnest(json_extract_string(params, ['$.outputCol', '$.predictionCol', '$.rawPredictionCol'])) AS column_name
    FROM stages
),
inputs AS (
    SELECT stage_id, chain_id, place, 'missing_input' AS problem, unnest(list_concat(
        json_extract_string(params, ['$.inputCol', '$.featuresCol']), json_extract_string(params, '$.inputCols[*]')
    )) AS column_name
    FROM stages
)
SELECT DISTINCT stage_id, column_name, problem, chain_id FROM (FROM inputs UNION ALL FROM outputs) used
WHERE column_name IS NOT NULL AND (problem = 'output_exists') = (column_name IN {_DATA_COLUMNS} OR EXISTS (
    FROM outputs made WHERE made.chain_id = used.chain_id AND made.column_name = used.column_name
        AND made.place < used.place
))"""

ENSEMBLE_SAVE_RELOAD_SQL = """
WITH RECURSIVE routed AS (
    SELECT *, '' AS route FROM tree_nodes WHERE node_no = 0
    UNION ALL
    SELECT n.*, r.route || if(n.node_no = r.left_no, 'L', 'R')
    FROM routed r JOIN tree_nodes n ON n.ensemble_id = r.ensemble_id AND n.round_no = r.round_no
        AND n.class_no = r.class_no AND n.node_no IN (r.left_no, r.right_no)
)
SELECT ensemble_name, round_no, class_no, route, task, base_margin, feature_no, threshold, missing_left, leaf_value
FROM routed JOIN ensembles USING (ensemble_id)"""

"""DuckDB SQL fragments shared by the reference queries."""

from collections.abc import Sequence

NUMBER_PATTERN = r"' *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN) *'"
CATEGORICAL_COLUMNS = ("sex", "ticket", "cabin", "embarked")
FLOWER_VECTOR = "[sepal_length, sepal_width, petal_length, petal_width]"
DISTINCT_PASSENGERS = "(SELECT DISTINCT * FROM passengers)"
# Parquet statistics exclude NaN, so DuckDB may treat the range predicate as always true and optimize it away.
HAS_PROBABILITY = "probability[2] BETWEEN 0 AND 1 AND NOT isnan(probability[2])"

FLOWER_VECTORS = f"""
SELECT flower_id AS id, {FLOWER_VECTOR} AS x, flowers.*, label_index AS class_index
FROM flowers LEFT JOIN saved_labels ON field_name = 'species' AND label_text = species"""

BAG_ENTRIES = """
SELECT bag_id || ':' || entry_no AS id, bag_id, ensemble_id, entry_no, v,
    CASE WHEN v.indices IS NULL THEN v.vals
         ELSE [v.vals[list_position(v.indices, slot)] FOR slot IN range(v.width)] END AS x
FROM (
    SELECT bag_id, ensemble_id, generate_subscripts(array_features, 1) - 1 AS entry_no, unnest(array_features) AS v
    FROM (SELECT DISTINCT ON (bag_id) * FROM feature_bags)
)"""


def number(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, {NUMBER_PATTERN}) THEN try_cast(trim({text}) AS double) END"


def integer(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, ' *[+-]?[0-9]+ *') THEN try_cast(trim({text}) AS bigint) END"


def csv_fields(table: str) -> str:
    """Build a query that parses a table's non-blank CSV lines into a list `f` of unquoted fields."""
    return f"""
    SELECT line_id, file_name, [
        nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS f
    FROM {table} WHERE trim(line_text, ' ') <> ''"""


def fitted_labels_sql(source: str) -> str:
    """Build a query that indexes the categorical passenger values in `source` by descending frequency."""
    unpivot_sql = " UNION ALL ".join(
        f"SELECT '{name}' AS field_name, {name} AS label_text FROM {source}"
        for name in CATEGORICAL_COLUMNS
    )
    return f"""
    SELECT field_name, label_text,
        row_number() OVER (PARTITION BY field_name ORDER BY count(*) DESC, label_text) - 1 AS label_index,
        count(*) AS row_count
    FROM ({unpivot_sql}) WHERE label_text IS NOT NULL GROUP BY field_name, label_text"""


def passenger_vectors_sql(
    source: str = DISTINCT_PASSENGERS,
    labels: str = "saved_labels",
    key: str = "passenger_id",
) -> str:
    """Build a query that adds the four category indexes, the feature vector `x`, and `key` as `id` to `source`."""
    index_exprs = ", ".join(
        f"coalesce({name}_in.label_index, (SELECT count(*) FROM {labels} WHERE field_name = '{name}')) AS {name}_index"
        for name in CATEGORICAL_COLUMNS
    )
    joins = " ".join(
        f"LEFT JOIN {labels} {name}_in ON {name}_in.field_name = '{name}' AND {name}_in.label_text = p.{name}"
        for name in CATEGORICAL_COLUMNS
    )
    return f"""
    SELECT {key} AS id, *,
        [pclass, sex_index, age, sib_sp, par_ch, ticket_index, fare, cabin_index, embarked_index]::double[] AS x
    FROM (SELECT p.*, {index_exprs} FROM {source} p {joins})"""


def pipeline_stages_sql(pipeline_name: str) -> str:
    return f"(SELECT s.* FROM saved_stages s JOIN saved_chains c USING (chain_id) WHERE chain_name = '{pipeline_name}')"


def pipeline_labels_sql(pipeline_name: str) -> str:
    """Build a subquery that returns a saved pipeline's indexer labels in the saved_labels schema."""
    return f"""(
        SELECT json_extract_string(meta_json, '$.paramMap.inputCol') AS field_name, unnest(label_list) AS label_text,
            generate_subscripts(label_list, 1) - 1 AS label_index
        FROM (SELECT CASE WHEN json_valid(meta_json) THEN meta_json END AS meta_json, label_list
            FROM {pipeline_stages_sql(pipeline_name)})
    )"""


def ensemble_name_predicate(ensemble_name: str) -> str:
    return f"e.ensemble_name = '{ensemble_name}'"


def tree_traversal_ctes(name: str, vectors_sql: str, ensemble_predicate: str) -> str:
    """Build CTEs that score each (id, x) row of `vectors_sql` with the ensemble `e` matching `ensemble_predicate`.

    `<name>_leaves` has one row per vector and tree. `<name>` has one row per vector, with all input columns,
    the margins `m`, the outputs `p` and the predicted class `best`.
    """
    return f"""
    {name}_vectors AS MATERIALIZED ({vectors_sql}),
    {name}_steps AS (
        SELECT v.id, v.x, e.missing_value, e.base_margin, e.task, n.*
        FROM {name}_vectors v JOIN ensembles e ON {ensemble_predicate} AND len(v.x) = e.num_features
        JOIN tree_nodes n ON n.ensemble_id = e.ensemble_id AND n.node_no = 0
        UNION ALL
        SELECT s.id, s.x, s.missing_value, s.base_margin, s.task, n.*
        FROM (SELECT *, x[feature_no + 1] AS value FROM {name}_steps WHERE feature_no >= 0) s
        JOIN tree_nodes n ON n.ensemble_id = s.ensemble_id AND n.round_no = s.round_no AND n.class_no = s.class_no
            AND n.node_no = CASE
                WHEN s.value IS NULL OR isnan(s.value) OR s.value = s.missing_value
                    THEN if(s.missing_left, s.left_no, s.right_no)
                ELSE if(s.value::float <= s.threshold, s.left_no, s.right_no) END
    ),
    {name}_leaves AS (SELECT * EXCLUDE (x) FROM {name}_steps WHERE feature_no < 0),
    {name} AS (
        SELECT v.*, m, list_position(m, list_max(m)) - 1 AS best, CASE task
            WHEN 'multiclass' THEN [exp(a - list_max(m)) / list_sum([exp(b - list_max(m)) FOR b IN m]) FOR a IN m]
            WHEN 'binary' THEN [1 / (1 + exp(-m[1]))] ELSE m END AS p
        FROM {name}_vectors v LEFT JOIN (
            SELECT id, task, list(margin ORDER BY class_no) AS m
            FROM (SELECT id, task, class_no, any_value(base_margin) + sum(leaf_value) AS margin FROM {name}_leaves
                GROUP BY ALL)
            GROUP BY ALL
        ) USING (id)
    )"""


def scored(vectors_sql: str, ensemble_name: str) -> str:
    """Build a WITH clause that defines the `scored` and `scored_leaves` CTEs."""
    return f"WITH RECURSIVE {tree_traversal_ctes('scored', vectors_sql, ensemble_name_predicate(ensemble_name))}"


def rank_auc_sql(source: str, group_keys: Sequence[str]) -> str:
    """Build a query that computes ROC AUC per group from `p` and `survived` using the rank-sum formula."""
    group_by = ", ".join(group_keys)
    return f"""
    SELECT {group_by}, count(*) FILTER (survived = 1) AS positives, count(*) FILTER (survived = 0) AS negatives,
        (sum(mid_rank) FILTER (survived = 1) - positives * (positives + 1) / 2)
            / nullif(positives * negatives, 0) AS auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY p)
            + (count(*) OVER (PARTITION BY {group_by}, p) - 1) / 2 AS mid_rank
        FROM {source}
    ) GROUP BY {group_by}"""

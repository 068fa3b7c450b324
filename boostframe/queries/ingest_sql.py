"""DuckDB reference queries for the ingestion jobs."""

from boostframe.datasets import FLOWER_FIELDS, PASSENGER_FIELDS
from boostframe.queries.shared_sql import NUMBER_PATTERN, csv_fields, integer, number

_TYPE_PARSERS = {"bigint": integer, "double": number, "string": str}
_MISSING_CONDITIONS = {
    name: (
        f"({name} IS NULL OR isnan({name}))"
        if data_type == "double"
        else f"({name} IS NULL)"
    )
    for name, data_type in PASSENGER_FIELDS.items()
}
_MISSING_COUNT = " + ".join(
    f"{condition}::int" for condition in _MISSING_CONDITIONS.values()
)


def _cast_fields_sql(fields: dict[str, str]) -> str:
    return ", ".join(
        f"{_TYPE_PARSERS[data_type](f'f[{i}]')} AS {name}"
        for i, (name, data_type) in enumerate(fields.items(), 1)
    )


FLOWER_CSV_LOAD_SQL = f"""
SELECT {_cast_fields_sql(FLOWER_FIELDS)},
    len(f) <> 5 OR len([field FOR field IN f[1:4] IF NOT regexp_full_match(field, {NUMBER_PATTERN})]) > 0 AS malformed
FROM ({csv_fields("flower_lines")})"""

PASSENGER_CSV_LOAD_SQL = f"""
SELECT {_cast_fields_sql(PASSENGER_FIELDS)}
FROM ({csv_fields("passenger_lines")})"""

PASSENGER_CSV_TYPES_SQL = f"""
SELECT file_name, field_no::int AS field_no,
    CASE WHEN count(field) = 0 THEN 'empty'
         WHEN bool_and(regexp_full_match(field, '[+-]?[0-9]+')) THEN 'integer'
         WHEN bool_and(regexp_full_match(field, {NUMBER_PATTERN})) THEN 'double' ELSE 'string' END AS inferred_type,
    count(field) AS value_count
FROM (SELECT *, f[field_no + 1] AS field
    FROM (SELECT *, unnest(range(12)) AS field_no FROM ({csv_fields("passenger_lines")})))
GROUP BY 1, 2"""

PASSENGER_INCOMPLETE_REPORT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(*) FILTER ({condition}) AS missing_rows,
        count(*) FILTER ({condition} AND gaps = 1) AS sole_cause_rows, count(*) FILTER (gaps = 0) AS complete_rows,
        count(*) AS total_rows
    FROM (SELECT *, {_MISSING_COUNT} AS gaps FROM passengers)"""
    for name, condition in _MISSING_CONDITIONS.items()
)

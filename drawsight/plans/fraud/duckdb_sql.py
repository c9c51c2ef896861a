"""Independent DuckDB reference SQL for validating the Spark fraud queries."""

from drawsight.sources.catalog import ACTIVITY_METRICS

_VALID_PREDICATE = "loe_di <> 'NA' AND gender IN ('m', 'f')"
_NUMERIC_FIELDS = [*ACTIVITY_METRICS, "incomplete_flag"]


def _parse_number_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, ' *-?[0-9]+([.][0-9]+)? *') THEN CAST({expr} AS DOUBLE) END"


def _category_index_sql(column: str, predicate: str = "true") -> str:
    return f"""(
        SELECT CAST(count(*) AS INTEGER) FROM (SELECT DISTINCT {column} AS value FROM antifrauddata WHERE {predicate})
        WHERE value < a.{column} OR value IS NULL AND a.{column} IS NOT NULL)"""


CLEAN_FEATURES = f"""
SELECT row_id, row_number() OVER (ORDER BY row_id) AS position,
       CASE WHEN 5 * position <= 4 * count(*) OVER () THEN 'train' ELSE 'test' END AS split,
       CASE WHEN {_parse_number_sql("incomplete_flag")} = 1 THEN 1 ELSE 0 END AS label, CAST(gender = 'm' AS INTEGER) AS gender,
       {", ".join(f"coalesce({_parse_number_sql(name)}, 0) AS {name}" for name in ACTIVITY_METRICS)},
       {_category_index_sql("course_id")} AS course_slot, {_category_index_sql("final_cc_cname_di")} AS country_slot,
       {_category_index_sql("loe_di", "loe_di <> 'NA'")} AS education_slot
FROM antifrauddata a WHERE {_VALID_PREDICATE}"""

MISSING_PROFILE = f"""
SELECT field, count(*) FILTER (text IS NULL) AS null_rows, count(*) FILTER (text = '') AS blank_rows,
       count(*) FILTER (text = 'NA') AS na_rows, count(number) AS number_rows,
       count(*) FILTER (text NOT IN ('', 'NA') AND number IS NULL) AS other_rows,
       min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value,
       avg(coalesce(number, 0)) AS filled_mean
FROM (SELECT field, trim(raw, ' ') AS text, {_parse_number_sql("raw")} AS number
      FROM (SELECT unnest({_NUMERIC_FIELDS}) AS field, unnest([{", ".join(_NUMERIC_FIELDS)}]) AS raw
            FROM antifrauddata))
GROUP BY field"""

WORKING_SAMPLE = f"""
SELECT row_id, course_id, final_cc_cname_di, loe_di, gender, incomplete_flag
FROM antifrauddata WHERE {_VALID_PREDICATE} ORDER BY row_id LIMIT 30000"""

PHRASES = """
SELECT *, CAST(strlen(phrase) AS INTEGER) AS n_bytes
FROM (SELECT line_id, CAST(generate_subscripts(pieces, 1) - 1 AS INTEGER) AS position, unnest(pieces) AS phrase
      FROM (SELECT line_id, string_split(translate(line_text, '，、： ', ',,,,'), ',') AS pieces
            FROM file_lines WHERE file_name = 'phrases'))
WHERE strlen(phrase) > 1"""

TRADE_TIMES = """
SELECT tradeid, time IS NOT NULL AS well_formed, coalesce(epoch_ms(time), 0) AS epoch_ms,
       CAST(time AS DATE) - 7 AS week_before,
       CASE WHEN registertime > 0 THEN epoch_ms(time) - 1000 * registertime END AS member_age_ms
FROM (SELECT DISTINCT tradeid, userid, try_strptime(tradetime, '%Y-%m-%d %H:%M:%S') AS parsed,
             CASE WHEN strftime(parsed, '%Y-%m-%d %H:%M:%S') = tradetime AND year(parsed) > 0 THEN parsed END AS time
      FROM tradedata)
LEFT JOIN antifraud_registerinfo ON id = userid"""

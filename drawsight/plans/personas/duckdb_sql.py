"""Independent DuckDB reference SQL for validating the Spark persona queries."""

from drawsight.plans.personas.profiles import CATEGORICAL_FIELDS, FIELDS, TIME_FIELDS

_NUMERIC_COLUMNS = (
    "age",
    "income",
    "family_size",
    "kids_num",
    "stay_time",
    "bounce_rate",
    "active_degree",
    "amount",
)

_USABLE_CTE = f"""
WITH usable AS (
    SELECT * REPLACE ({", ".join(
        f"CASE CAST({time}[:2] AS INTEGER) // 8 WHEN 0 THEN '00-07' WHEN 1 THEN '08-15' ELSE 'other' END AS {time}"
        for time in TIME_FIELDS
    )})
    FROM personas
    WHERE gender IN ('男', '女') AND marriage IN ('已婚', '未婚')
      AND regexp_matches(COLUMNS({list(TIME_FIELDS)}), '^[0-9][0-9]')
      AND isfinite(CAST(COLUMNS({list(_NUMERIC_COLUMNS)}) AS DOUBLE))
      AND COLUMNS({list(CATEGORICAL_FIELDS)}) IS NOT NULL
)"""

FIRST_CUSTOMERS = """
SELECT id, CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS position, name, gender, age, login_date
FROM personas QUALIFY position <= 1000"""

VOCABULARIES = f"""
SELECT field, value, count(*) AS row_count,
       CAST(row_number() OVER (PARTITION BY field ORDER BY value) - 1 AS INTEGER) AS slot,
       CAST(row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, value) - 1 AS INTEGER) AS frequency_rank
FROM (SELECT unnest({list(CATEGORICAL_FIELDS)}) AS field, unnest([{", ".join(CATEGORICAL_FIELDS)}]) AS value FROM personas)
WHERE value IS NOT NULL GROUP BY field, value"""

FEATURE_MATRIX = f"""{_USABLE_CTE}, numbers AS (
    SELECT id, unnest({["gender", "marriage", *_NUMERIC_COLUMNS]}) AS feature,
           unnest([CAST(gender = '女' AS DOUBLE), CAST(marriage = '未婚' AS DOUBLE), {", ".join(_NUMERIC_COLUMNS)}]) AS value
    FROM usable
), ones AS (
    SELECT id, unnest([{", ".join(f"'{name}=' || {name}" for name in (*TIME_FIELDS, *CATEGORICAL_FIELDS))}]) AS feature FROM usable
)
SELECT id, feature, (value - min_value) / (max_value - min_value) AS scaled, min_value, max_value
FROM numbers JOIN (SELECT feature, min(value) AS min_value, max(value) AS max_value FROM numbers GROUP BY feature)
USING (feature)
WHERE value > min_value
UNION ALL
SELECT id, feature, 1, 0, 1 FROM ones QUALIFY count(*) OVER (PARTITION BY feature) < (SELECT count(*) FROM usable)"""

_TYPICAL_VALUE_EXPRS = {
    "address": "address",
    "gender": "CASE WHEN 2 * count(*) FILTER (gender = '男') > count(*) THEN '男' ELSE '女' END",
    "marriage": "CASE WHEN 2 * count(*) FILTER (marriage = '未婚') > count(*) THEN '未婚' ELSE '已婚' END",
    **{name: f"avg({name})" for name in _NUMERIC_COLUMNS},
}
_MODE_SUBQUERY = "(SELECT {0} FROM usable o WHERE o.address = u.address GROUP BY {0} ORDER BY count(*) DESC, {0} LIMIT 1)"

REGION_PROFILES = f"""{_USABLE_CTE}
SELECT count(*) AS members, {", ".join(f"{_TYPICAL_VALUE_EXPRS.get(name, _MODE_SUBQUERY.format(name))} AS {name}" for name in FIELDS)}
FROM usable u GROUP BY address"""

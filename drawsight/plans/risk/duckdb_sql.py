"""Independent DuckDB SQL reference implementations of the risk queries, for comparison with the Spark results."""

from drawsight.plans.risk.levels import METRIC_THRESHOLDS


def _band_sql(metric: str) -> str:
    return f"CAST(len([cut FOR cut IN {list(METRIC_THRESHOLDS[metric])} IF {metric} > cut AND NOT isnan({metric})]) AS INTEGER)"


BANDS = f"[{', '.join(map(_band_sql, METRIC_THRESHOLDS))}]"
_METRIC_NAMES = str(list(METRIC_THRESHOLDS))
_NUMERIC_COLUMNS = ["age", *METRIC_THRESHOLDS]

WITH_SCORINGS = """
WITH scorings AS (
    SELECT *, prediction = '重度沉迷' AS severe, row_number() OVER w AS place,
           lead(prediction) OVER w AS next_prediction, count(*) FILTER (prediction <> '重度沉迷') OVER w AS island
    FROM (SELECT DISTINCT * FROM antiaddiction_result)
    WINDOW w AS (PARTITION BY account ORDER BY preds_time, result_uuid)
), streaks AS (
    SELECT *, CAST(count(*) FILTER (severe) OVER (PARTITION BY account, island ORDER BY place) AS INTEGER) AS streak
    FROM scorings
)"""


def level_counts_sql(condition: str) -> str:
    """Build the SQL for a province report's four level counts, over the rows that match ``condition``."""
    return f"""
    count(*) FILTER ({condition} AND prediction = '正常') AS normalnum,
    count(*) FILTER ({condition} AND prediction = '轻度沉迷') AS mildlynum,
    count(*) FILTER ({condition} AND prediction = '中度沉迷') AS moderatenum,
    count(*) FILTER ({condition} AND prediction = '重度沉迷') AS heavynum"""


WORST_METRIC_LABELS = f"""
SELECT account, list_max(bands) AS label,
       CASE WHEN label > 0 THEN {_METRIC_NAMES}[list_position(bands, label)] END AS worst_metric,
       CAST(len([band FOR band IN bands IF band = 3]) AS INTEGER) AS severe_metrics
FROM (SELECT account, {BANDS} AS bands FROM user_index)"""

BAND_COUNTS = f"""
SELECT metric, band, count(absent) AS row_count, count(*) FILTER (absent) AS missing,
       row_count / nullif((SELECT count(*) FROM user_index), 0) AS share
FROM (SELECT metric, unnest([0, 1, 2, 3]) AS band FROM (SELECT unnest({_METRIC_NAMES}) AS metric))
LEFT JOIN (
    SELECT unnest({_METRIC_NAMES}) AS metric, unnest({BANDS}) AS band,
           coalesce(isnan(unnest([{", ".join(METRIC_THRESHOLDS)}])), true) AS absent
    FROM user_index
) USING (metric, band)
GROUP BY metric, band"""

PAIR_AUDIT = """
WITH accounts AS (
    SELECT account, bool_or(gender IS NULL OR citytype IS NULL) AS null_key,
           (SELECT count(*) FROM userinfo i WHERE i.account = a.account) AS info_rows,
           (SELECT count(*) FROM user_index x WHERE x.account = a.account) AS index_rows,
           (SELECT count(*) FROM userinfo i JOIN user_index USING (account, gender, citytype)
            WHERE i.account = a.account) AS pairs
    FROM (SELECT account, gender, citytype FROM userinfo UNION SELECT account, gender, citytype FROM user_index) a
    WHERE account IS NOT NULL GROUP BY account
)
SELECT account, info_rows, index_rows, pairs,
       CASE WHEN info_rows = 0 THEN 'no_profile' WHEN index_rows = 0 THEN 'no_metrics'
            WHEN pairs > 1 THEN 'multiplied' WHEN null_key THEN 'null_key' ELSE 'key_mismatch' END AS reason
FROM accounts WHERE pairs <> 1"""

RULE_COMPARISON = f"""
WITH predicted AS (
    SELECT label, unnest({_METRIC_NAMES} || ['worst']) AS rule, unnest(bands || [list_max(bands)]) AS prediction
    FROM (SELECT label, {BANDS} AS bands FROM antiaddiction_train WHERE label BETWEEN 0 AND 3)
), levels AS (
    SELECT rule, count(*) AS labelled, count(*) FILTER (prediction = label) AS hits,
           (SELECT count(*) FROM predicted o WHERE o.rule = p.rule AND o.prediction = p.label) AS claimed
    FROM predicted p GROUP BY rule, label
)
SELECT rule, CAST(sum(labelled) AS BIGINT) AS row_count, sum(hits) / sum(labelled) AS accuracy,
       avg(hits / labelled) AS recall_score,
       coalesce(2 * accuracy * recall_score / nullif(accuracy + recall_score, 0), 0) AS accuracy_recall_f1,
       avg(2 * hits / (labelled + claimed)) AS macro_f1
FROM levels GROUP BY rule"""

WORST_BAND_REPORT = f"""
WITH levels AS (
    SELECT CAST(band AS VARCHAR) AS level,
           count(*) FILTER (label = band AND worst = band) AS tp,
           count(*) FILTER (label <> band AND worst = band) AS fp,
           count(*) FILTER (label = band AND worst <> band) AS fn,
           count(*) FILTER (label <> band AND worst <> band) AS tn, tp + fn AS support,
           coalesce(tp / nullif(tp + fp, 0), 0) AS "precision", coalesce(tp / nullif(support, 0), 0) AS recall,
           coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1
    FROM (SELECT label, list_max({BANDS}) AS worst, unnest([0, 1, 2, 3]) AS band
          FROM antiaddiction_train WHERE label BETWEEN 0 AND 3)
    GROUP BY band
)
SELECT * FROM levels
UNION ALL
SELECT 'weighted', NULL, NULL, NULL, NULL, CAST(sum(support) AS BIGINT), weighted_avg("precision", support),
       weighted_avg(recall, support), weighted_avg(f1, support)
FROM levels"""

SCALED_FEATURES = f"""
WITH genders AS (
    SELECT gender, row_number() OVER (ORDER BY count(*) DESC, gender) - 1 AS place
    FROM antiaddiction_train WHERE gender IS NOT NULL GROUP BY gender
), filled AS (
    SELECT id, label, coalesce(place, (SELECT count(*) FROM genders)) AS gender,
           {", ".join(f"CASE WHEN isfinite(CAST({n} AS DOUBLE)) THEN {n} ELSE 0e0 END AS {n}" for n in _NUMERIC_COLUMNS)}
    FROM antiaddiction_train LEFT JOIN genders USING (gender)
)
SELECT id, label, CAST(gender AS INTEGER) AS gender_index,
       {", ".join(
           f"coalesce(({n} - min({n}) OVER ()) / nullif(max({n}) OVER () - min({n}) OVER (), 0), 0.5) AS {n}"
           for n in ["age", "gender", *METRIC_THRESHOLDS]
       )}
FROM filled"""

ACCOUNT_BLOCK = """
WITH numbered AS (
    SELECT id, account, label, CAST(account AS BIGINT) AS number
    FROM antiaddiction_train WHERE regexp_full_match(account, '[0-9]{1,18}')
)
SELECT id, account, label,
       (SELECT min(number) + greatest(0, max(number) - min(number) - 10000) // 4 FROM numbered) AS block_start
FROM numbered
QUALIFY number - min(number) OVER () - greatest(0, max(number) OVER () - min(number) OVER () - 10000) // 4
        BETWEEN 1 AND 9999"""

STREAKS = f"""{WITH_SCORINGS}
SELECT result_uuid, account, preds_time, streak, status AS stored_status, status <> streak AS differs FROM streaks"""

EPISODES = f"""{WITH_SCORINGS}
SELECT account, CAST(row_number() OVER (PARTITION BY account ORDER BY island) AS INTEGER) AS episode_no,
       max(streak) AS scorings, min(preds_time) AS first_time, min(preds_time) FILTER (streak = 3) AS alert_time,
       max(preds_time) AS last_time, last(next_prediction ORDER BY place) AS ended_by
FROM streaks WHERE severe GROUP BY account, island HAVING count(*) >= 3"""

TRANSITIONS = f"""{WITH_SCORINGS}
SELECT prediction AS from_level, next_prediction AS to_level, count(*) AS moves, count(DISTINCT account) AS accounts,
       count(*) / sum(count(*)) OVER (PARTITION BY prediction) AS share
FROM scorings WHERE next_prediction IS NOT NULL GROUP BY prediction, next_prediction"""

OPEN_ALERTS = f"""{WITH_SCORINGS}
SELECT account, provincename, preds_time, status,
       CAST(row_number() OVER (PARTITION BY provincename ORDER BY status DESC, account) AS INTEGER) AS province_rank,
       (SELECT min(cityname) FROM userinfo u WHERE u.account = s.account) AS cityname,
       (SELECT max(age) FROM userinfo u WHERE u.account = s.account) AS age
FROM scorings s WHERE next_prediction IS NULL AND status > 2"""

MODEL_USAGE = f"""{WITH_SCORINGS}, due AS (
    SELECT strftime(start_time, '%Y-%m-%d %H:%M:%S') AS since,
           last(model_record_uuid ORDER BY start_time, model_record_uuid) AS due_model
    FROM dm_modelinfo WHERE model_type = '分类模型' GROUP BY since
)
SELECT model_uuid, model_uuid IN (SELECT model_record_uuid FROM dm_modelinfo) AS registered, count(*) AS scorings,
       count(DISTINCT account) AS accounts, count(*) FILTER (severe) / count(*) AS severe_share,
       count(*) FILTER (due_model IS DISTINCT FROM model_uuid) AS stale
FROM scorings ASOF LEFT JOIN due ON preds_time >= since GROUP BY model_uuid"""

PROVINCE_REPORT = f"""
SELECT md5(to_json(['province report', '2017-06-10', provincename])) AS uuid, '2017-06-10' AS run_date,
       min(provinceid) AS provinceid, provincename, {level_counts_sql("contains(preds_time, '2017-06-10')")},
       count(*) FILTER (status > 2) AS alertnum
FROM antiaddiction_result WHERE provincename IS NOT NULL GROUP BY provincename"""

HISTORICAL_REPORTS = f"""
SELECT run_date, provincename, {level_counts_sql("day = run_date")},
       count(*) FILTER (day <= run_date AND status > 2) AS alertnum,
       count(*) FILTER (day = run_date AND status > 2) AS day_alerts
FROM (SELECT *, preds_time[:10] AS day,
             unnest((SELECT list(DISTINCT preds_time[:10]) FROM antiaddiction_result)) AS run_date
      FROM antiaddiction_result WHERE provincename IS NOT NULL)
GROUP BY run_date, provincename"""

RENUMBERED_REGISTRY = """
SELECT * EXCLUDE (modelnumber),
       printf('%s||%s%03d', split_part(modelnumber, '||', 1), strftime(run_date, '%Y%m%d'), serial) AS new_number,
       new_number <> modelnumber AS changed
FROM (SELECT model_record_uuid, model_type, CAST(start_time AS DATE) AS run_date, modelnumber,
             CAST(row_number() OVER (PARTITION BY model_type, run_date ORDER BY start_time, model_record_uuid)
                  AS INTEGER) AS serial
      FROM dm_modelinfo)"""

CURRENT_STREAKS = f"""{WITH_SCORINGS}
SELECT account, place AS scorings, preds_time, prediction, streak, streak > 2 AS alert
FROM streaks WHERE next_prediction IS NULL"""

DAILY_LEVELS = f"""
SELECT preds_time[:10] AS run_date, provincename, {level_counts_sql("true")}, count(*) FILTER (status > 2) AS day_alerts
FROM (SELECT DISTINCT * FROM antiaddiction_result) WHERE provincename IS NOT NULL GROUP BY ALL"""

PROVINCE_LABELS = f"""
SELECT x.account, i.account IS NOT NULL AS matched, provincename, list_max({BANDS}) AS label
FROM user_index x LEFT JOIN userinfo i ON i.account = x.account AND i.gender = x.gender AND i.citytype = x.citytype"""

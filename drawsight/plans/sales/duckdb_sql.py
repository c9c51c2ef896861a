"""Independent DuckDB SQL reference implementations, used to validate the Spark sales queries."""

WITH_TOTALS = """
WITH RECURSIVE reports AS (
    SELECT *, CAST(saledrawnumber AS INTEGER) AS drawnum
    FROM drawsalegrandtotal
    WHERE cityname IS NOT NULL AND gameid IS NOT NULL AND drawsaleamount IS NOT NULL
      AND regexp_full_match(saledrawnumber, '[0-9]{7}')
), totals AS (
    SELECT cityname, gameid, drawnum, sum(drawsaleamount) AS amount FROM reports GROUP BY ALL
), series AS (
    SELECT *, row_number() OVER w AS t, count(*) OVER (PARTITION BY cityname, gameid) AS n,
           amount - lag(amount) OVER w AS step, lag(drawnum) OVER w AS previous_draw,
           lag(amount) OVER w AS s1, lag(amount, 2) OVER w AS s2, lag(amount, 3) OVER w AS s3,
           lag(amount, 9) OVER w AS s9, lag(amount, 10) OVER w AS s10
    FROM totals WINDOW w AS (PARTITION BY cityname, gameid ORDER BY drawnum)
), calendar AS (
    SELECT gameid, drawnum, row_number() OVER (PARTITION BY gameid ORDER BY drawnum) AS place
    FROM totals GROUP BY gameid, drawnum
), forms AS (
    SELECT cityname, gameid, 'level' AS form, t, n, amount AS z FROM series
    UNION ALL SELECT cityname, gameid, 'difference', t, n, step FROM series WHERE t > 1
), coming AS (
    SELECT cityname, gameid, min(drawnum) AS first_draw, max(drawnum) AS last_draw,
           CAST(count(*) AS INTEGER) AS points, arg_max(amount, t) AS last_amount,
           last_amount + (last_amount - arg_min(amount, t)) / (points - 1) AS forecast,
           stddev_pop(step) FILTER (t > n - 9) AS std_error
    FROM series WHERE n >= 3 AND t > n - 10 GROUP BY cityname, gameid
)"""

_WITH_RULE_ERRORS = f"""{WITH_TOTALS}, errors AS (
    SELECT cityname, gameid, t, amount, preference, method, scaled - 126 * amount AS scaled_error, scaled_next
    FROM series, LATERAL (VALUES
        (1, 'drift10', 126 * s1 + 14 * (s1 - s10), 126 * amount + 14 * (amount - s9)),
        (2, 'drift3', 126 * s1 + 63 * (s1 - s3), 126 * amount + 63 * (amount - s2)),
        (3, 'line3', 42 * (4 * s1 + s2 - 2 * s3), 42 * (4 * amount + s1 - 2 * s2)),
        (4, 'origin3', 36 * (3 * s1 + 2 * s2 + s3), 36 * (3 * amount + 2 * s1 + s2))
    ) AS rules(preference, method, scaled, scaled_next)
    WHERE t > 10
)"""

_CITY_IDENTITIES = """
SELECT DISTINCT ON (cityname) cityname, provinceid, provincename, cityid
FROM drawsalegrandtotal WHERE cityname IS NOT NULL
ORDER BY cityname, provinceid NULLS LAST, provincename NULLS LAST, cityid NULLS LAST"""


def three_lags_sql(sales_table: str, draws: str) -> str:
    """Return SQL for the sales total ``s0`` and lagged totals ``s1`` to ``s3`` of each city, game and draw."""
    lag_sums = ", ".join(
        f"sum(drawsaleamount) FILTER (saledrawnumber = CAST(drawnum - {k} AS VARCHAR)) AS s{k}"
        for k in range(4)
    )
    return f"""
    SELECT cityname, gamename, drawnum, {lag_sums}, avg(drawsaleamount) AS game_mean,
           CAST(trunc(coalesce(nullif(s1, 0), 4500)) AS DOUBLE) AS d1,
           CAST(trunc(coalesce(nullif(s2, 0), 4600)) AS DOUBLE) AS d2,
           CAST(trunc(coalesce(nullif(s3, 0), 4700)) AS DOUBLE) AS d3
    FROM (SELECT cityname, unnest(['双色球', '七乐彩']) AS gamename, drawnum
          FROM (SELECT cityname, unnest([{draws}]) AS drawnum
                FROM (SELECT DISTINCT cityname FROM {sales_table} WHERE cityname IS NOT NULL)))
    LEFT JOIN {sales_table} USING (cityname, gamename)
    GROUP BY cityname, gamename, drawnum"""


_SHORT_FORECAST_LAGS = three_lags_sql("drawsalegrandtotal", "2017053, 2017054, 2017055")

_REPORT_COLUMNS = """
drawnum, '2017-06-10' AS preds_time, provincename, provinceid, cityname, cityid, gamename,
(SELECT min(gameid) FROM drawsalegrandtotal s WHERE s.gamename = cells.gamename) AS gameid, 'draw' AS period"""

ARIMA_FORECASTS = """
WITH sums AS (
    SELECT cityname, gameid, saledrawnumber, sum(drawsaleamount) AS amount FROM drawsalegrandtotal GROUP BY ALL
), cities AS (
    SELECT cityname, avg(amount) AS city_mean, CAST(unnest(range(2017057, 2017067)) AS INTEGER) AS lotterynum
    FROM (SELECT cityname, sum(drawsaleamount) AS amount FROM drawsalegrandtotal
          GROUP BY cityname, gamename, saledrawnumber)
    WHERE cityname IS NOT NULL GROUP BY cityname
), lags AS (
    SELECT lotterynum, cityname, gamename, gameid,
           coalesce(avg(amount), any_value(city_mean)) AS stand_in,
           coalesce(sum(amount) FILTER (saledrawnumber = CAST(lotterynum - 1 AS VARCHAR)), stand_in) AS s1,
           coalesce(sum(amount) FILTER (saledrawnumber = CAST(lotterynum - 10 AS VARCHAR)), stand_in) AS s10,
           coalesce(sum(amount) FILTER (saledrawnumber = CAST(lotterynum AS VARCHAR)), 0) AS s0
    FROM (SELECT *, unnest(['10001', '10003']) AS gameid, unnest(['双色球', '七乐彩']) AS gamename FROM cities)
    LEFT JOIN sums USING (cityname, gameid)
    GROUP BY lotterynum, cityname, gamename, gameid
)
SELECT lotterynum, cityname, gamename, gameid, s10 + (s10 - s1) / 9 AS forecast_amount,
       s1 + (s1 - s10) / 9 AS forward_amount, CAST(s0 AS DOUBLE) AS true_amount
FROM lags"""

SHORT_FORECASTS = f"""
SELECT md5(to_json(['short forecast', '2017-06-10', cityname, gamename, CAST(drawnum AS VARCHAR)])) AS uuid,
       {_REPORT_COLUMNS}, d3 + (d3 - d1) / 2 AS forecast_amount, d1 + (d1 - d3) / 2 AS forward_amount,
       CAST(s0 AS DOUBLE) AS true_amount
FROM ({_SHORT_FORECAST_LAGS}) AS cells JOIN ({_CITY_IDENTITIES}) USING (cityname)
WHERE cityname <> ''"""

TREND_FORECASTS = f"""
WITH RECURSIVE cells AS (
    SELECT *, coalesce(s1, game_mean, city_mean) AS y1, coalesce(s2, game_mean, city_mean) AS y2,
           coalesce(s3, game_mean, city_mean) AS y3,
           y1 + 2 * y2 + 3 * y3 AS newest_first, y3 + 2 * y2 + 3 * y1 AS oldest_first
    FROM ({three_lags_sql("drawsalegrandtotal", "2017053, 2017054, 2017055, 170510066")})
    JOIN (SELECT cityname, avg(drawsaleamount) AS city_mean FROM drawsalegrandtotal GROUP BY ALL) USING (cityname)
), descent(s, t, w, finished) AS (
    SELECT DISTINCT unnest([newest_first, oldest_first]), 0, CAST(0 AS DOUBLE), false FROM cells
    UNION ALL
    SELECT s, t + 1, w - move, t = 99 OR (t > 0 AND abs(move) < 0.001 * greatest(abs(w - move), 1))
    FROM (SELECT *, 0.1 / sqrt(t + 1) * (14 * w - s) / 3 AS move FROM descent WHERE NOT finished)
), fitted AS (
    SELECT s, round_even(4 * w, 2) AS amount FROM descent WHERE finished
)
SELECT md5(to_json(['trend forecast', '2017-06-10', cityname, gamename, CAST(drawnum AS VARCHAR)])) AS uuid,
       {_REPORT_COLUMNS},
       (SELECT amount FROM fitted WHERE s = newest_first) AS forecast_amount,
       (SELECT amount FROM fitted WHERE s = oldest_first) AS forward_amount,
       CAST(coalesce(s0, 0) AS DOUBLE) AS true_amount
FROM cells JOIN ({_CITY_IDENTITIES}) USING (cityname)"""

LINEAR_FORECASTS = f"""
SELECT cityname, gamename, drawnum, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       round(intercept + 8 * slope, 2) AS forecast_amount, round(intercept, 2) AS forward_amount
FROM (SELECT *, unnest([1, 2, 3]) AS x, unnest([d1, d2, d3]) AS y FROM ({_SHORT_FORECAST_LAGS}))
WHERE cityname <> '' GROUP BY cityname, gamename, drawnum"""

DAILY_BACKTEST = """
WITH days AS (
    SELECT cityname, gamename, saletime, CAST(sum(daysaleamount) * 100 AS HUGEINT) // (100 * count(*)) AS value
    FROM daysalegrandtotal WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
), windows AS (
    SELECT own.*, list(past.value ORDER BY past.saletime) AS y
    FROM days own JOIN days past USING (cityname, gamename)
    WHERE own.saletime - past.saletime BETWEEN 1 AND 7 GROUP BY ALL
)
SELECT cityname, gamename, saletime AS forecast_date, CAST(len(y) AS INTEGER) AS days_used,
       CAST((y[-1] * (len(y) - 1) + y[-1] - y[1]) // (len(y) - 1) AS BIGINT) AS forecast_value,
       CAST(value AS BIGINT) AS true_value
FROM windows WHERE len(y) >= 2"""

DAILY_SERIES = """
WITH days AS (
    SELECT cityname, gamename, saletime, count(*) AS row_count, avg(daysaleamount) AS mean_amount
    FROM (SELECT * FROM daysalegrandtotal WHERE COLUMNS(*) IS NOT NULL)
    WHERE saletime >= DATE '2016-10-01' AND saletime < DATE '2016-10-01' + 365 GROUP BY ALL
)
SELECT own.*, own.saletime - 7 AS week_before, past.mean_amount AS week_before_amount
FROM days own LEFT JOIN days past
  ON past.cityname = own.cityname AND past.gamename = own.gamename AND past.saletime = own.saletime - 7"""

NEXT_DRAW_FORECASTS = f"""{WITH_TOTALS}
SELECT cityname, gameid, last_draw, points, forecast, std_error,
       forecast - 1.96 * std_error AS lower, forecast + 1.96 * std_error AS upper
FROM coming"""

PROVINCE_FORECASTS = f"""{WITH_TOTALS}
SELECT provincename, gameid, count(*) AS cities, CAST(sum(last_amount) AS DOUBLE) AS last_amount,
       sum(forecast) AS forecast,
       sum(forecast) / nullif(sum(sum(forecast)) OVER (PARTITION BY gameid), 0) AS national_share
FROM coming
JOIN (SELECT cityname, coalesce(min(provincename), '') AS provincename FROM drawsalegrandtotal GROUP BY cityname)
USING (cityname)
GROUP BY provincename, gameid"""

RULE_ERRORS = f"""{_WITH_RULE_ERRORS}
SELECT gameid, method, count(*) AS forecasts, avg(abs(scaled_error)) / 126 AS mae,
       sqrt(avg((scaled_error / 126) ** 2)) AS rmse, avg(scaled_error) / 126 AS bias,
       sum(abs(scaled_error)) / 126 / nullif(sum(abs(amount)), 0) AS wape
FROM errors GROUP BY ALL"""

BEST_RULES = f"""{_WITH_RULE_ERRORS}
SELECT cityname, gameid, CAST(count(*) AS INTEGER) AS forecasts, method, avg(abs(scaled_error)) / 126 AS mae,
       arg_max(scaled_next, t) / 126 AS next_forecast
FROM errors GROUP BY cityname, gameid, method, preference
QUALIFY row_number() OVER (PARTITION BY cityname, gameid ORDER BY sum(abs(scaled_error)), preference) = 1"""

INTERVAL_BREACHES = f"""{WITH_TOTALS}
SELECT cityname, gameid, drawnum, CAST(amount AS DOUBLE) AS amount, s1 + (s1 - s10) / 9 AS forecast, std_error,
       CASE WHEN amount > forecast THEN 'above' ELSE 'below' END AS direction
FROM (SELECT *, stddev_pop(step) OVER (PARTITION BY cityname, gameid ORDER BY t
                                       ROWS BETWEEN 9 PRECEDING AND 1 PRECEDING) AS std_error FROM series)
WHERE abs(9 * amount - 10 * s1 + s10) > 9 * 1.96 * std_error"""

DIFFERENCES = f"""{WITH_TOTALS}
SELECT cityname, gameid, drawnum, previous_draw, CAST(amount AS DECIMAL(28, 2)) AS amount,
       CAST(step AS DECIMAL(28, 2)) AS difference
FROM series WHERE t > 1"""

COVERAGE = f"""{WITH_TOTALS}, spans AS (
    SELECT cityname, gameid, min(drawnum) AS first_draw, max(drawnum) AS last_draw,
           CAST(count(*) AS INTEGER) AS present, CAST(sum(gap) AS INTEGER) AS missing,
           CAST(max(gap) AS INTEGER) AS longest_gap
    FROM (SELECT *, (SELECT count(*) FROM calendar c
                     WHERE c.gameid = s.gameid AND c.drawnum > s.previous_draw AND c.drawnum < s.drawnum) AS gap
          FROM series s)
    GROUP BY ALL
)
SELECT *, (SELECT CAST(count(*) AS INTEGER) FROM calendar c
           WHERE c.gameid = spans.gameid AND c.drawnum > last_draw) AS draws_behind
FROM spans"""

LAG_FEATURES = f"""{WITH_TOTALS}, placed AS (
    SELECT * FROM totals JOIN calendar USING (gameid, drawnum)
)
SELECT p.cityname, p.gameid, c.drawnum, CAST(sum(amount) FILTER (p.place = c.place) AS DOUBLE) AS amount,
       {", ".join(
           f"coalesce(sum(amount) FILTER (p.place = c.place - {k}), avg(amount) FILTER (p.place < c.place)) AS s{k}"
           for k in range(1, 11)
       )},
       CAST(10 - count(*) FILTER (c.place - p.place BETWEEN 1 AND 10) AS INTEGER) AS filled
FROM placed p JOIN calendar c ON c.gameid = p.gameid AND c.place >= p.place
GROUP BY p.cityname, p.gameid, c.drawnum HAVING min(p.drawnum) < c.drawnum"""

CALENDAR_FORECASTS = f"""
SELECT cityname, gameid, drawnum, s1 + (s1 - s10) / 9 AS forecast, amount, filled FROM ({LAG_FEATURES})"""

IMPUTATION_MEANS = """
WITH sold AS (
    SELECT * FROM drawsalegrandtotal WHERE cityname IS NOT NULL AND drawsaleamount IS NOT NULL
), by_game AS (
    SELECT cityname, gameid, sum(amount) / sum(reports) AS game_row_mean, avg(amount) AS game_draw_mean
    FROM (SELECT cityname, gameid, saledrawnumber, sum(drawsaleamount) AS amount, count(*) AS reports
          FROM sold GROUP BY ALL)
    GROUP BY ALL
), by_city AS (
    SELECT cityname, sum(amount) / sum(reports) AS city_row_mean, avg(amount) AS city_draw_mean,
           unnest(['10001', '10003']) AS gameid
    FROM (SELECT cityname, gamename, saledrawnumber, sum(drawsaleamount) AS amount, count(*) AS reports
          FROM sold GROUP BY ALL)
    GROUP BY cityname
)
SELECT cityname, gameid, game_row_mean, game_draw_mean, city_row_mean, city_draw_mean
FROM by_city LEFT JOIN by_game USING (cityname, gameid)"""

CITIES = f"""
SELECT *, city_ids > 1 OR provinces > 1 AS ambiguous
FROM ({_CITY_IDENTITIES})
JOIN (SELECT cityname, count(DISTINCT cityid) AS city_ids, count(DISTINCT provincename) AS provinces,
             count(*) AS row_count
      FROM drawsalegrandtotal GROUP BY cityname) USING (cityname)"""

DRAW_TOTALS = f"""{WITH_TOTALS}
SELECT cityname, gameid, drawnum, CAST(sum(drawsaleamount) AS DECIMAL(28, 2)) AS amount, count(*) AS row_count,
       max(reporttime) AS last_report
FROM reports GROUP BY ALL"""

RECENT_DRIFT = f"{WITH_TOTALS} SELECT cityname, gameid, points, first_draw, last_draw, forecast FROM coming"

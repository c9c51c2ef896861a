"""Small tables of edge-case rows: nulls, duplicates, ties, hot keys, malformed text and degenerate series.

All data is synthetic, including the addresses, phone numbers, tokens and corrupted text.
"""

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from drawsight.plans.risk.levels import METRIC_THRESHOLDS, LEVEL_NAMES
from drawsight.sources import catalog
from tests.helpers import write_records

DRAWS = [*range(2016149, 2016154), *range(2017040, 2017067)]
EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    "a ",
    "A",
    'say "hi", \\',
    "two\nlines",
    "😀",
    "\uffee",
    "a=b/c",
]

# Sales totals as a function of the draw's index, for series that are edge cases for statistics.
SERIES_SHAPES = {
    "constant": lambda index: Decimal("1234.56"),
    "zero": lambda index: Decimal(0),
    "line": lambda index: Decimal("0.10") * index + Decimal("1000000.07"),
    "seesaw": lambda index: Decimal(100 + index % 2 * 50),
    "square": lambda index: Decimal(index * index),
    "cents": lambda index: Decimal(index * 7 % 5) / 100,
    "negative": lambda index: Decimal(index * 37 % 11) * Decimal("-10.55"),
    "late jump": lambda index: Decimal(500 if index == len(DRAWS) - 1 else 10),
}


def write_all_tables(output_dir, seed=0):
    """Write every input table to ``output_dir`` and return its path."""
    generators = {
        catalog.DRAW_SALES: draw_sales,
        catalog.DAY_SALES: day_sales,
        catalog.PROFILES: accounts,
        catalog.BEHAVIOUR: accounts,
        catalog.LABELLED_ACCOUNTS: labelled_accounts,
        catalog.SCORINGS: scorings,
        catalog.REGISTRY: registry,
        catalog.CUSTOMERS: customers,
        catalog.ACTIVITY: activity,
        catalog.MEMBERS: members,
        catalog.TRADES: trades,
        catalog.FILE_LINES: file_lines,
    }
    for table, generate_rows in generators.items():
        rng = random.Random(f"{seed} {table.name}")
        rows = generate_rows(rng)
        rng.shuffle(rows)
        write_records(output_dir, table, rows)
    return str(output_dir)


def maybe_edge_case(rng, value, edge_cases, probability=0.1):
    return rng.choice(edge_cases) if rng.random() < probability else value


def add_duplicates(rng, rows):
    return rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * 20


def draw_sales(rng):
    def make_report(city, game, draw, amount):
        return {
            "provinceid": rng.choice([None, "1", "10", "2"]),
            "provincename": (
                None if city == "zero" else rng.choice([None, "乙省", f"{city}省"])
            ),
            "cityid": rng.choice([None, "7", "70"]),
            "cityname": city,
            "gameid": game[0],
            "gamename": game[1],
            "saledrawnumber": draw,
            "drawsaleamount": amount,
            "stationid": rng.choice(EDGE_CASE_NAMES),
            "reporttime": maybe_edge_case(
                rng, datetime(2017, 4, 25) + timedelta(days=rng.randrange(45)), [None]
            ),
        }

    games = [("10001", "双色球"), ("10003", "七乐彩")]
    edge_case_games = [
        (None, "双色球"),
        ("10001", None),
        ("010", "七乐彩"),
        ("", "双色球 "),
        ("游戏/1 ", "x' OR '1'='1"),
    ]
    edge_case_draws = [
        None,
        "",
        "NA",
        " 2017052",
        "2017052\n",
        "２０１７０５２",
        "+201705",
    ]
    edge_case_draws += ["170510065", "170510066", "0000007"]
    noisy_rows = [
        make_report(
            maybe_edge_case(
                rng, rng.choice(["首都", "首都", "甲市", "乙市"]), EDGE_CASE_NAMES, 0.3
            ),
            maybe_edge_case(rng, rng.choice(games), edge_case_games),
            maybe_edge_case(rng, str(rng.choice(DRAWS)), edge_case_draws),
            maybe_edge_case(
                rng, Decimal(rng.randrange(-5_000, 900_000)) / 100, [None, Decimal(0)]
            ),
        )
        for _ in range(900)
    ]
    series_rows = [
        make_report(name, games[0], str(draw), shape(index))
        for name, shape in SERIES_SHAPES.items()
        for index, draw in enumerate(DRAWS)
    ]
    new_city_row = {
        **make_report("newcomer", games[1], "2017054", Decimal("0.99")),
        "reporttime": datetime(2017, 6, 9),
    }
    return [
        *add_duplicates(rng, noisy_rows),
        *series_rows,
        new_city_row,
        make_report("no amounts", games[0], "2017052", None),
    ]


def day_sales(rng):
    edge_case_dates = [None, date(2016, 9, 30), date(2017, 9, 30), date(2017, 10, 1)]
    rows = [
        {
            "saletime": maybe_edge_case(
                rng,
                date(2016, 9, 27) + timedelta(days=rng.randrange(40)),
                edge_case_dates,
            ),
            "cityname": maybe_edge_case(rng, "首都", EDGE_CASE_NAMES, 0.6),
            "gamename": maybe_edge_case(rng, "双色球", [None, "", "七乐彩"]),
            "daysaleamount": maybe_edge_case(
                rng,
                Decimal(rng.randrange(-900, 900)) / 100,
                [None, Decimal("99999999999.99")],
            ),
        }
        for _ in range(400)
    ]
    return add_duplicates(rng, rows)


def account(rng):
    edge_case_accounts = [
        None,
        "",
        "1000001 ",
        "A1",
        "0001004000",
        "1" * 19,
        "1004000\n",
        "-5",
    ]
    row = {
        "account": maybe_edge_case(
            rng, str(1_000_001 + 250 * rng.randrange(90)), edge_case_accounts
        ),
        "age": maybe_edge_case(rng, rng.randrange(18, 80), [None, 0, -1]),
        "gender": maybe_edge_case(rng, rng.choice("男女"), [None, "", "M", "男 "], 0.2),
        "provinceid": rng.choice([None, "1", "2"]),
        "provincename": rng.choice([None, "", "甲省", "乙省"]),
        "cityname": rng.choice(EDGE_CASE_NAMES),
        "citytype": maybe_edge_case(rng, "一线", [None, "二线"], 0.2),
    }
    for metric, thresholds in METRIC_THRESHOLDS.items():
        edge_case_values = [
            None,
            math.nan,
            math.inf,
            -math.inf,
            *map(float, thresholds),
        ]
        row[metric] = maybe_edge_case(
            rng, rng.uniform(0, thresholds[0]), edge_case_values, 0.2
        )
    return row


def accounts(rng):
    return add_duplicates(rng, [account(rng) for _ in range(150)])


def labelled_accounts(rng):
    rows = [
        {
            **account(rng),
            "id": 3 * index - 50,
            "label": rng.choice([0, 0, 1, 3, 3, -1, 7]),
        }
        for index in range(200)
    ]
    return [
        {**row, "account": row["account"] or "?", "avgbetmultiple": 5.0} for row in rows
    ]


def scorings(rng):
    def make_scoring(index):
        scored_at = datetime(2017, 5, 20) + timedelta(hours=12 * rng.randrange(44))
        return {
            "result_uuid": f"{rng.getrandbits(96):024x}{index:08x}",
            "model_uuid": f"model{rng.randrange(45)}",
            "algorithm": "随机森林",
            "account": rng.choice(
                [
                    "monitor",
                    "always severe",
                    rng.choice(["", "a", "a ", *map(str, range(200))]),
                ]
            ),
            "provinceid": rng.choice([None, "1", "10", "2"]),
            "provincename": rng.choice([None, "", "甲省", "甲省", "乙省"]),
            "prediction": maybe_edge_case(
                rng, LEVEL_NAMES[3], [*LEVEL_NAMES[:3], "", "重度沉迷 "], 0.25
            ),
            "preds_time": maybe_edge_case(
                rng, str(scored_at), ["", "soon", "on 2017-06-10", "2017-06-10"], 0.02
            ),
            "status": rng.randrange(-1, 6),
        }

    rows = [make_scoring(index) for index in range(6_000)]
    rows = [
        (
            {**row, "prediction": LEVEL_NAMES[3]}
            if row["account"] == "always severe"
            else row
        )
        for row in rows
    ]
    null_province_row = {
        **make_scoring(len(rows)),
        "preds_time": "2017-01-01 00:00:00",
        "provincename": None,
    }
    return add_duplicates(rng, [*rows, null_province_row])


def registry(rng):
    def make_entry(index):
        start = datetime(2017, 5, 21) + timedelta(
            days=5 * rng.randrange(5), microseconds=rng.choice([0, 0, 500])
        )
        return {
            "model_record_uuid": f"model{index}",
            "model_type": maybe_edge_case(
                rng, "分类模型", ["分类模型 ", "", "聚类模型"], 0.4
            ),
            "algorithm": "随机森林",
            "modelnumber": rng.choice(
                ["RandomForest||20170521001", "", "plain", "a|||b||c", "||", "100%s"]
            ),
            "runtype": "自动运行",
            "runuser": "System",
            "start_time": start,
            "end_time": rng.choice([None, start]),
            "model_file_path": rng.choice([None, "", "/models/a/"]),
        }

    return [make_entry(index) for index in range(40)]


def customers(rng):
    def make_customer(segment):
        def maybe_dirty(value, *edge_cases):
            return maybe_edge_case(rng, value, [None, *edge_cases], 0.02)

        numeric_columns = ("income", "stay_time", "bounce_rate", "amount")
        categorical_columns = ("job", "address", "payment", "risk")
        times = ("07:59", "08:00:00", "15:59", "16:00", "24:00", "99")
        return {
            "name": rng.choice(EDGE_CASE_NAMES),
            "gender": maybe_dirty(rng.choice("男女"), "未知"),
            "marriage": maybe_dirty(rng.choice(["已婚", "未婚"]), ""),
            "age": maybe_dirty(20 + 10 * segment + rng.randrange(5)),
            "family_size": maybe_dirty(rng.randrange(1, 4)),
            "kids_num": 2,
            "active_degree": -3.5,
            "login_time": maybe_dirty(rng.choice(times), "7:00", "", "０8"),
            "trade_time": maybe_dirty(f"{4 * segment:02d}:00"),
            "education": "only one",
            "game_id": maybe_dirty(rng.choice(["1", "2"])),
            "reputation": maybe_dirty("AB"[segment % 2]),
            **{
                name: maybe_dirty(
                    rng.gauss(100 * segment - 200, 20), math.nan, math.inf
                )
                for name in numeric_columns
            },
            **{
                name: maybe_edge_case(rng, f"{name}{segment}", EDGE_CASE_NAMES)
                for name in categorical_columns
            },
        }

    rows = add_duplicates(rng, [make_customer(rng.randrange(5)) for _ in range(300)])
    return [{**row, "id": 7 * index - 100} for index, row in enumerate(reversed(rows))]


def activity(rng):
    edge_case_numbers = [None, "", "  ", "NA", " NA ", "NaN", "n/a"]
    edge_case_numbers += [" 7 ", "12+", "1e3", ".5", "5.", "-2.50", "3\n", "\t4", "１"]

    def make_record():
        flagged = rng.random() < 0.3
        metrics = catalog.ACTIVITY_METRICS
        return {
            "course_id": maybe_edge_case(rng, "course", EDGE_CASE_NAMES, 0.3),
            "final_cc_cname_di": maybe_edge_case(
                rng, "Velania", [None, "NA", "Tarvania"], 0.3
            ),
            "loe_di": maybe_edge_case(rng, "Degree", [None, "NA", "na", ""], 0.3),
            "gender": maybe_edge_case(rng, rng.choice("mf"), [None, "M", "o", "m "]),
            **{
                name: maybe_edge_case(
                    rng, str(rng.randrange(3) + 3 * flagged), edge_case_numbers
                )
                for name in metrics
            },
            "nforum_posts": rng.choice([None, "none"]),
            "incomplete_flag": rng.choice(
                ["1", " 1", "1.0", "01"] if flagged else [None, "0", "2", "NA", "1+"]
            ),
        }

    rows = add_duplicates(rng, [make_record() for _ in range(1_500)])
    rows.append(
        {**make_record(), "course_id": "only tested", "loe_di": "Degree", "gender": "m"}
    )
    return [{**row, "row_id": index**2 - 1_000} for index, row in enumerate(rows)]


def members(rng):
    times = [None, 0, -5, 1_400_000_000, 1_600_000_000]
    tokens = [None, "", "t"]
    return [
        {"id": index, "registertime": rng.choice(times), "tokenid": rng.choice(tokens)}
        for index in range(60)
    ]


def trades(rng):
    times = [
        *(
            "2017-03-12 02:30:00",
            "2016-02-29 23:59:59",
            "1969-12-31 23:59:59",
            "1582-10-10 00:00:00",
        ),
        *(
            "0001-01-08 00:00:00",
            "9999-12-31 23:59:59",
            "0000-01-01 00:00:00",
            "2017-02-29 00:00:00",
        ),
        *(
            "2017-05-12 24:00:00",
            "2017-05-12 23:59:60",
            "2017-13-01 00:00:00",
            "2017-5-12 01:02:03",
        ),
        *(
            " 2017-05-12 01:02:03",
            "2017-05-12 01:02:03\n",
            "2017-05-12T01:02:03",
            "2017-05-12",
            "",
            None,
        ),
    ]
    rows = [
        {
            "tradeid": index,
            "userid": rng.choice([None, 3, rng.randrange(70)]),
            "ip": rng.choice(
                [None, "", "unknown", "192.0.2.1", "192.0.2.1", f"198.51.100.{index}"]
            ),
            "tokenid": rng.choice([None, "", f"token{index % 9}"]),
            "tradetime": rng.choice(times),
        }
        for index in range(250)
    ]
    return add_duplicates(rng, rows)


def file_lines(rng):
    account_lines = [
        *(
            "\ufeff1|192.0.2.1|000|t",
            "",
            " ",
            "id|ip|phone|tokenid",
            "7|||t",
            "7|a|b|",
            "7|a|b",
            "7|a|b|c|",
            "|||",
        ),
        *(
            '8|"a|b"|t',
            "007| a | b | t ",
            "1" * 18 + "|a|b|t",
            "1" * 19 + "|a|b|t",
            "9|a\nb|c|t",
            "9|a\rb|c|t",
        ),
    ]
    phrase_lines = [
        "",
        "，、： ,",
        "a,b",
        "字",
        "é,é",
        "甲乙，丙、丁：戊 己,庚。辛:壬\t癸　子",
        "😀 |",
        "长，" * 300,
    ]
    lines = [
        *(("accounts", line) for line in account_lines),
        *(("phrases", line) for line in phrase_lines),
    ]
    lines.append(("phrases ", "别的"))
    return [
        {"line_id": index, "file_name": name, "line_text": text}
        for index, (name, text) in enumerate(add_duplicates(rng, lines))
    ]

"""Source table definitions. Output tables are defined alongside the jobs that write them."""

from drawsight.sources.schema import (
    BIGINT,
    DATE,
    DOUBLE,
    INT,
    MONEY,
    STRING,
    TIMESTAMP,
    Table,
    columns,
)

METRICS = (
    "avgdailyvisit",
    "avgdailyvisittime",
    "ratioofvisitwith3page",
    "avgdailyvisitsatworktime",
    "avgdailyvisitsatofftime",
    "avgdailymoney",
    "maxdailymoney",
    "avgweekvisitsatofftime",
    "avgbetmultiple",
    "maxbetmultiple",
    "avgweekbuycount",
)
_METRIC_TYPES = dict.fromkeys(METRICS, DOUBLE)

ACTIVITY_METRICS = (
    "viewed",
    "explored",
    "grade",
    "nevents",
    "ndays_act",
    "nplay_video",
    "nchapters",
    "nforum_posts",
)

# Sales per outlet, game and draw.
DRAW_SALES = Table(
    "drawsalegrandtotal",
    columns(
        provinceid=STRING,
        provincename=STRING,
        cityid=STRING,
        cityname=STRING,
        gameid=STRING,
        gamename=STRING,
        saledrawnumber=STRING,
        drawsaleamount=MONEY,
        stationid=STRING,
        reporttime=TIMESTAMP,
    ),
)

# Sales per city, game and day.
DAY_SALES = Table(
    "daysalegrandtotal",
    columns(saletime=DATE, cityname=STRING, gamename=STRING, daysaleamount=MONEY),
)

# Account holder demographics and location.
PROFILES = Table(
    "userinfo",
    columns(
        account=STRING,
        age=INT,
        gender=STRING,
        provinceid=STRING,
        provincename=STRING,
        cityname=STRING,
        citytype=STRING,
    ),
)

# Current behavioural metrics per account.
BEHAVIOUR = Table(
    "user_index",
    columns(account=STRING, age=INT, gender=STRING, citytype=STRING, **_METRIC_TYPES),
)

# Accounts labelled with an addiction level from 0 (normal) to 3 (severe).
LABELLED_ACCOUNTS = Table(
    "antiaddiction_train",
    columns(id=BIGINT, **PROFILES.types, **_METRIC_TYPES, label=INT),
    key=("id",),
)

# Account scoring history. Rows with the same result_uuid are exact duplicates.
SCORINGS = Table(
    "antiaddiction_result",
    columns(
        result_uuid=STRING,
        model_uuid=STRING,
        algorithm=STRING,
        account=STRING,
        provinceid=STRING,
        provincename=STRING,
        prediction=STRING,
        preds_time=STRING,
        status=INT,
    ),
    key=("result_uuid",),
)

# Model registry, with one row per training run.
REGISTRY = Table(
    "dm_modelinfo",
    columns(
        model_record_uuid=STRING,
        model_type=STRING,
        algorithm=STRING,
        num_trees=INT,
        max_depth=INT,
        modelnumber=STRING,
        runtype=STRING,
        runuser=STRING,
        start_time=TIMESTAMP,
        end_time=TIMESTAMP,
        take_time=INT,
        model_file_path=STRING,
    ),
    key=("model_record_uuid",),
)

# Customer profiles for segmentation.
CUSTOMERS = Table(
    "personas",
    columns(
        id=BIGINT,
        name=STRING,
        gender=STRING,
        age=INT,
        income=DOUBLE,
        job=STRING,
        address=STRING,
        education=STRING,
        marriage=STRING,
        family_size=INT,
        kids_num=INT,
        login_date=DATE,
        login_time=STRING,
        stay_time=DOUBLE,
        bounce_rate=DOUBLE,
        active_degree=DOUBLE,
        amount=DOUBLE,
        trade_time=STRING,
        game_id=STRING,
        payment=STRING,
        risk=STRING,
        reputation=STRING,
    ),
    key=("id",),
)

# Activity columns used by the fraud classifiers. Numeric metrics arrive as strings.
ACTIVITY = Table(
    "antifrauddata",
    columns(
        row_id=BIGINT,
        course_id=STRING,
        final_cc_cname_di=STRING,
        loe_di=STRING,
        gender=STRING,
        **dict.fromkeys(ACTIVITY_METRICS, STRING),
        incomplete_flag=STRING,
    ),
    key=("row_id",),
)

# Registered members; registertime is in Unix epoch seconds.
MEMBERS = Table(
    "antifraud_registerinfo",
    columns(
        id=BIGINT,
        registertime=BIGINT,
        deviceid=STRING,
        ip=STRING,
        phone=STRING,
        tokenid=STRING,
    ),
    key=("id",),
)

# Member trades. Rows with the same tradeid are exact duplicates.
TRADES = Table(
    "tradedata",
    columns(tradeid=BIGINT, userid=BIGINT, ip=STRING, tokenid=STRING, tradetime=STRING),
)

# Raw lines from incoming text files.
FILE_LINES = Table(
    "file_lines",
    columns(line_id=BIGINT, file_name=STRING, line_text=STRING),
    key=("line_id",),
)

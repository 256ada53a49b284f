"""Explicit schemas for the input and output tables. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

CLIENT = "sk_id_curr"
LOAN = "sk_id_prev"
MONTH = "months_balance"
DPD = "sk_dpd"
LOAN_MONTH_KEY = (LOAN, MONTH)

_BIGINT = LongType()
_INT = IntegerType()
_DOUBLE = DoubleType()
_STRING = StringType()
_TIMESTAMP = TimestampType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The lender's application table: one row per client, with columns in source file order.
APPLICATIONS = _build_schema(
    sk_id_curr=_BIGINT,
    target=_INT,
    name_contract_type=_STRING,
    code_gender=_STRING,
    flag_own_car=_STRING,
    flag_own_realty=_STRING,
    cnt_children=_INT,
    amt_income_total=_DOUBLE,
    amt_credit=_DOUBLE,
    amt_annuity=_DOUBLE,
    amt_goods_price=_DOUBLE,
    name_education_type=_STRING,
    name_family_status=_STRING,
    name_income_type=_STRING,
    name_housing_type=_STRING,
    days_birth=_INT,
    days_employed=_INT,
    days_registration=_DOUBLE,
    days_id_publish=_INT,
    occupation_type=_STRING,
    cnt_fam_members=_DOUBLE,
    region_rating_client=_INT,
    ext_source_1=_DOUBLE,
    ext_source_2=_DOUBLE,
    ext_source_3=_DOUBLE,
    obs_30_cnt_social_circle=_DOUBLE,
    def_30_cnt_social_circle=_DOUBLE,
    obs_60_cnt_social_circle=_DOUBLE,
    def_60_cnt_social_circle=_DOUBLE,
    amt_req_credit_bureau_year=_DOUBLE,
)

# The monthly loan extract (panel data): the expected grain is one row per loan and month.
LOAN_MONTHS = _build_schema(
    sk_id_prev=_BIGINT,
    sk_id_curr=_BIGINT,
    months_balance=_INT,
    cnt_instalment=_DOUBLE,
    cnt_instalment_future=_DOUBLE,
    name_contract_status=_STRING,
    sk_dpd=_INT,
    sk_dpd_def=_INT,
)

# The published provisions: one row per client.
ECL_RESULTS = _build_schema(
    sk_id_curr=_BIGINT,
    pd=_DOUBLE,
    lgd=_DOUBLE,
    ead=_DOUBLE,
    ecl=_DOUBLE,
    score=_DOUBLE,
    ifrs9_stage=_INT,
)
ECL_HISTORY = StructType([*_build_schema(as_of_month=_INT), *ECL_RESULTS])

LOAN_STAGES = _build_schema(
    sk_id_prev=_BIGINT,
    sk_id_curr=_BIGINT,
    current_stage=_INT,
    max_dpd=_INT,
    deciding_reports=ArrayType(_build_schema(months_balance=_INT, sk_dpd=_INT)),
)
CLIENT_STAGES = _build_schema(
    sk_id_curr=_BIGINT, current_stage=_INT, max_dpd=_INT, num_loans=_BIGINT
)

_ENVELOPE = _build_schema(
    message_id=_BIGINT, sent_at=_TIMESTAMP, received_at=_TIMESTAMP
)
APPLICATION_FEED = StructType(
    [*_ENVELOPE, *[field for field in APPLICATIONS if field.name != "target"]]
)
LOAN_FEED = StructType([*_ENVELOPE, *LOAN_MONTHS])

CSV_LINES = _build_schema(
    line_id=_BIGINT, file_name=_STRING, line_no=_INT, line_text=_STRING
)

SCORECARD_TERMS = _build_schema(
    term_id=_BIGINT,
    model_name=_STRING,
    feature=_STRING,
    weight=_DOUBLE,
    fill_value=_DOUBLE,
)
STRESS_SCENARIOS = _build_schema(
    scenario_id=_BIGINT,
    scenario_name=_STRING,
    pd_multiplier=_DOUBLE,
    likelihood=_DOUBLE,
)

# Application columns used as features in probability of default (PD) models.
NUMERIC_INPUTS = (
    "ext_source_1",
    "ext_source_2",
    "ext_source_3",
    "amt_income_total",
    "amt_credit",
    "amt_annuity",
    "days_birth",
    "days_employed",
    "cnt_children",
    "region_rating_client",
    "obs_30_cnt_social_circle",
    "def_30_cnt_social_circle",
    "amt_req_credit_bureau_year",
)
CATEGORY_INPUTS = ("name_education_type", "name_family_status", "name_income_type")

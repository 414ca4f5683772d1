"""Declared schemas of the nine network inputs and the survey table.

Typed tables use these schemas directly.  Raw exports are mapped onto them:
comma-separated exports by header name (``EXPORT_HEADERS``) and headerless
tab-separated record feeds by field position (the schema's field order).
Codes in the record feeds stay text here; operators parse them with
``cellscope.functions.code_int`` where a value is needed.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

S, D, L = StringType(), DoubleType(), LongType()
TS = TimestampNTZType()


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


GSM_COUNTERS = _schema(
    ("period_start", TS), ("bsc_name", S), ("lac", S), ("ci", S),
    ("sd_ok", D), ("sd_att", D), ("tch_ok", D), ("tch_att", D),
)

WCDMA_COUNTERS = _schema(
    ("period_start", TS), ("rnc_id", S), ("wbts_id", S),
    ("rrc_ok", D), ("rrc_att", D), ("ps_rab_ok", D), ("ps_rab_att", D),
    ("cs_rab_ok", D), ("cs_rab_att", D),
)

LTE_COUNTERS = _schema(
    ("period_start", TS), ("enb_id", S), ("cell_id", S),
    ("rrc_ok", D), ("rrc_att", D), ("erab_ok", D), ("erab_att", D),
    ("csfb_redirect", D), ("csfb_handover", D), ("csfb_setup_att", D), ("csfb_modify_att", D),
    ("ul_lost", D), ("ul_total", D), ("dl_lost", D), ("dl_total", D),
)

SITES = _schema(
    ("eci", S), ("site_name", S), ("site_type", S), ("scenario", S),
    ("longitude", D), ("latitude", D), ("city", S),
)

CONTRACTS = _schema(
    ("billing_date", S), ("msisdn", S), ("birthday", S), ("gender", S), ("plan_name", S),
    ("star_level", S), ("tenure", S), ("agreement_type", S), ("agreement_id", S),
    ("agreement_name", S), ("contract_start", S), ("contract_end", S),
    ("terminal_brand", S), ("terminal_model", S),
)

BILLING = _schema(
    ("billing_month", S), ("msisdn", S), ("service_type", S), ("revenue", DecimalType(18, 4)),
)

MEASUREMENTS = _schema(
    ("eci", S), ("imsi", S), ("mr_type", S), ("rsrp", D), ("rsrq", D),
    ("orig_lon", D), ("orig_lat", D), ("longitude", D), ("latitude", D),
    ("planid", S), ("ds", S), ("hs", S), ("city", S),
)

SIGNALLING = _schema(
    ("eci", S), ("imsi", S), ("msisdn", S), ("imei", S), ("procedure_type", S),
    ("release_time", S), ("release_cause", S),
    ("orig_lon", D), ("orig_lat", D), ("longitude", D), ("latitude", D),
    ("ds", S), ("hs", S), ("city", S),
)

HTTP_RECORDS = _schema(
    ("starttime", TS), ("endtime", TS), ("imsi", S), ("msisdn", S), ("imei", S), ("tac", S),
    ("eci", S), ("app_type", S), ("app_subtype", S), ("app_status", S), ("l4_protocol", S),
    ("data_ul", L), ("data_dl", L), ("synack_latency", L), ("ack_latency", L),
    ("tcp_conn_flag", S), ("first_req_delay", L), ("first_req_resp_delay", L),
    ("first_packet_latency", L), ("last_content_latency", L), ("http_status", S),
    ("host", S), ("uri", S), ("user_agent", S), ("content_type", S), ("relocation_uri", S),
    ("orig_lon", D), ("orig_lat", D), ("longitude", D), ("latitude", D),
    ("planid", S), ("ds", S), ("hs", S), ("city", S),
)

SURVEY_RESPONSES = _schema(
    ("response_id", L), ("msisdn", S), ("survey_time", TS), ("channel", S),
    ("score", IntegerType()), ("comment", S),
)

SCHEMAS: dict[str, StructType] = {
    "gsm_counters": GSM_COUNTERS,
    "wcdma_counters": WCDMA_COUNTERS,
    "lte_counters": LTE_COUNTERS,
    "sites": SITES,
    "contracts": CONTRACTS,
    "billing": BILLING,
    "measurements": MEASUREMENTS,
    "signalling": SIGNALLING,
    "http_records": HTTP_RECORDS,
    "survey_responses": SURVEY_RESPONSES,
}

# Header names of the operator's comma-separated exports, mapped to our
# column names.  Headers already equal to one of our names are kept as they are.
EXPORT_HEADERS: dict[str, dict[str, str]] = {
    "gsm_counters": {
        "sd占用次数": "sd_ok",
        "sd请求": "sd_att",
        "tch占用次数": "tch_ok",
        "tch请求": "tch_att",
    },
    "wcdma_counters": {
        "rrc成功次数": "rrc_ok",
        "rrc尝试次数": "rrc_att",
        "ps域rab成功次数": "ps_rab_ok",
        "ps域rab尝试次数": "ps_rab_att",
        "cs域rab成功次数": "cs_rab_ok",
        "cs域rab尝试次数": "cs_rab_att",
    },
    "lte_counters": {
        "lncel_enb_id": "enb_id",
        "lncel_lcr_id": "cell_id",
        "rrc_succ": "rrc_ok",
        "erab_succ": "erab_ok",
        "CSFB_REDIR_CR_ATT": "csfb_redirect",
        "CSFB_PSHO_UTRAN_ATT": "csfb_handover",
        "UE_CTX_SETUP_ATT_CSFB": "csfb_setup_att",
        "UE_CTX_MOD_ATT_CSFB": "csfb_modify_att",
        "上行丢包数": "ul_lost",
        "上行PDCP包总数": "ul_total",
        "下行丢包数": "dl_lost",
        "下行PDCP包总数": "dl_total",
    },
    "contracts": {
        "账期日期": "billing_date",
        "设备号码": "msisdn",
        "客户出生日期": "birthday",
        "客户性别": "gender",
        "套餐名称": "plan_name",
        "客户星级": "star_level",
        "在网时长": "tenure",
        "协议类型": "agreement_type",
        "协议ID": "agreement_id",
        "协议名字": "agreement_name",
        "协议生效时间": "contract_start",
        "协议失效时间": "contract_end",
        "终端品牌": "terminal_brand",
        "终端型号": "terminal_model",
    },
    "billing": {
        "账期月份": "billing_month",
        "电话号码": "msisdn",
        "业务类型": "service_type",
        "当月总收入": "revenue",
    },
    "sites": {
        "sitetype": "site_type",
        "SCENARIO": "scenario",
    },
}

# Columns an export must carry for the jobs that read it.
REQUIRED: dict[str, tuple[str, ...]] = {
    "gsm_counters": ("lac", "ci", "sd_ok", "sd_att", "tch_ok", "tch_att"),
    "wcdma_counters": ("rnc_id", "wbts_id", "rrc_ok", "rrc_att", "ps_rab_ok", "ps_rab_att",
                       "cs_rab_ok", "cs_rab_att"),
    "lte_counters": ("enb_id", "cell_id", "rrc_ok", "rrc_att", "erab_ok", "erab_att",
                     "csfb_redirect", "csfb_handover", "csfb_setup_att", "csfb_modify_att",
                     "ul_lost", "ul_total", "dl_lost", "dl_total"),
    "contracts": ("msisdn", "birthday", "gender", "plan_name", "star_level", "tenure",
                  "agreement_type", "contract_start", "contract_end"),
    "billing": ("msisdn", "service_type", "revenue"),
    "sites": ("eci", "site_type", "scenario"),
}

# Headerless tab-separated feeds: fields are named by position in schema order.
RECORD_FEEDS = ("measurements", "signalling", "http_records")

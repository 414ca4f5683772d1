"""Typing of raw inputs for downstream jobs.

Each function takes an input as read (all text codes still text) and returns
the typed rows, and for the record feeds also the quarantine: every row, as
read, holding a code or time that cannot be read.  Unreadable values become
NULL in the typed rows, which stay in the main output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellscope.functions import BLANK_PATTERN, WHOLE_NUMBER_PATTERN, blank_to_null, code_int, text_date
from cellscope.functions.dates import birth_date, text_timestamp
from cellscope.operators.lookup import broadcast_if_small

HTTP_CODES = ("app_type", "app_subtype", "app_status", "l4_protocol", "tcp_conn_flag", "http_status")
HTTP_IDS = ("imsi", "msisdn", "imei", "tac", "eci", "host")
SIGNALLING_CODES = ("procedure_type", "release_cause")
SIGNALLING_IDS = ("eci", "imsi", "msisdn", "imei")


def unreadable_code(c: str) -> Column:
    """Non-blank text that is not a whole number."""
    col = F.col(c)
    return F.coalesce(~col.rlike(BLANK_PATTERN) & ~col.rlike(WHOLE_NUMBER_PATTERN), F.lit(False))


def unreadable_time(c: str) -> Column:
    col = F.col(c)
    return F.coalesce(~col.rlike(BLANK_PATTERN) & text_timestamp(col).isNull(), F.lit(False))


def _any(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def type_http_records(http: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Codes to integers, blank identities to NULL; plus the quarantined rows."""
    cols = []
    for c in http.columns:
        if c in HTTP_CODES:
            cols.append(code_int(c).alias(c))
        elif c in HTTP_IDS:
            cols.append(blank_to_null(c).alias(c))
        else:
            cols.append(F.col(c))
    quarantine = http.where(_any([unreadable_code(c) for c in HTTP_CODES]))
    return http.select(*cols), quarantine


def type_signalling(signalling: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Codes to integers, release time to a UTC timestamp, blank identities to NULL."""
    cols = []
    for c in signalling.columns:
        if c in SIGNALLING_CODES:
            cols.append(code_int(c).alias(c))
        elif c == "release_time":
            cols.append(text_timestamp(c).alias(c))
        elif c in SIGNALLING_IDS:
            cols.append(blank_to_null(c).alias(c))
        else:
            cols.append(F.col(c))
    bad = _any([unreadable_code(c) for c in SIGNALLING_CODES] + [unreadable_time("release_time")])
    return signalling.select(*cols), signalling.where(bad)


def type_measurements(measurements: DataFrame, sites: DataFrame) -> DataFrame:
    """Blank SIM identities to NULL and a flag for samples on listed cells.

    The cell list is reduced to distinct cells before the join, so a cell
    listed twice does not duplicate its samples.
    """
    listed = broadcast_if_small(sites.select("eci").distinct().withColumn("known_cell", F.lit(True)))
    cols = [blank_to_null(c).alias(c) if c == "imsi" else F.col(c) for c in measurements.columns]
    return (
        measurements.join(listed, "eci", "left")
        .select(*cols, F.coalesce(F.col("known_cell"), F.lit(False)).alias("known_cell"))
    )


def type_contracts(contracts: DataFrame) -> DataFrame:
    """The text columns unchanged plus parsed snapshot, birth, start and end dates."""
    return contracts.select(
        *contracts.columns,
        text_date("billing_date", "yyyyMMdd").alias("snapshot_date"),
        birth_date("birthday").alias("birth_date"),
        text_date("contract_start", "yyyy-MM-dd").alias("contract_start_date"),
        text_date("contract_end", "yyyy-MM-dd").alias("contract_end_date"),
    )


def type_billing(billing: DataFrame) -> DataFrame:
    """Blank service types to NULL and the month's first day; numbers kept as given."""
    return billing.select(
        "billing_month", "msisdn",
        blank_to_null("service_type").alias("service_type"),
        "revenue",
        text_date("billing_month", "yyyyMM").alias("month_start"),
    )

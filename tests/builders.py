"""Small hand-built tables for tests, typed by the declared schemas.

All names, SSNs and ids built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from matchbook.sources.schemas import SNAPSHOT_SCHEMA, SOURCE_SCHEMAS


def frame(spark: SparkSession, ddl: str, rows: list[dict]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def carrier_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    base = {"recon_month": "202612", "carrier_name": "KAPA", "processing_status": "P",
            "source_file_name": "made-up-file.csv", "created_dt": dt.datetime(2026, 12, 2)}
    return frame(spark, SOURCE_SCHEMAS["carrier_feed"], [{**base, **r} for r in rows])


def snapshot_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    base = {"recon_month": "202612", "carrier_name": "KAPA", "processing_status": "P",
            "batch_run_id": 1001}
    out = []
    for r in rows:
        row = {**base, **r}
        row.setdefault("seq_num", row["person_mbrsh_id"])
        out.append(row)
    return frame(spark, SNAPSHOT_SCHEMA, out)


JAN = dt.date(2026, 1, 1)
MAR = dt.date(2026, 3, 31)
APR = dt.date(2026, 4, 1)


def person(n: int) -> dict:
    """Made-up name and birth date number n."""
    return {"first_na": f"First{n}", "last_na": f"Last{n}",
            "birth_dt": dt.date(1980, 1, 1) + dt.timedelta(days=n)}


def ids(ssn=None, claim=None, n=None, plan="A", start=JAN, end=None) -> dict:
    """A (SSN, claim, name and birth date, plan, start, end) tuple as columns."""
    out = {"mbr_ssn_num": ssn, "subscr_ssn_num": ssn or "999000000", "plan_cd": plan,
           "cov_end_dt": end}
    out.update(person(n) if n else {"first_na": "Nobody", "last_na": "Nobody",
                                    "birth_dt": dt.date(1970, 1, 1)})
    return out

"""Data-quality checks: counts, fill rates, load gates, duplicate keys and audits of
keys, schemas and date columns.

All are single grouped or global aggregations, which Spark runs as a partial
aggregation per task plus a small final one, so none moves data rows to one place.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchbook.functions.expressions import MISSING_KEY, as_text, percent
from matchbook.sources.schemas import SOURCE_KEYS, SOURCE_SCHEMAS, column_types


def row_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per key (e.g. month, or month and batch)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))


def status_breakdown(df: DataFrame) -> DataFrame:
    """Rows per (status, created by, updated by), largest first."""
    keys = ["processing_status", "created_by", "updated_by"]
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
            .orderBy(F.col("rows").desc(), *[F.col(k).asc_nulls_first() for k in keys]))


STATUS_BREAKDOWN_SQL = """
SELECT processing_status, created_by, updated_by, count(*) AS rows
FROM carrier_feed GROUP BY ALL
ORDER BY rows DESC, processing_status NULLS FIRST, created_by NULLS FIRST, updated_by NULLS FIRST
"""


def filled(c: str) -> Column:
    """Count of non-null values (an empty string counts as filled)."""
    return F.count(F.col(c))


# Fill-rate columns of the snapshot and the names they are reported under.
FILL_COLUMNS = {"logical_id": "logical_id_pct", "claim_num": "claim_num_pct",
                "member_type": "member_type_pct", "payroll_office_number": "payroll_office_pct",
                "email": "email_pct", "phone_num": "phone_pct"}


def fill_rates(df: DataFrame, columns: Mapping[str, str] | None = None,
               keys: Sequence[str] = ("recon_month",)) -> DataFrame:
    """Percent of filled values per key, rounded half away from zero to 2 places."""
    columns = columns or FILL_COLUMNS
    total = F.count(F.lit(1))
    return df.groupBy(*keys).agg(
        total.alias("total_rows"),
        *[percent(filled(c), total).cast("decimal(5,2)").alias(name)
          for c, name in columns.items()])


def fill_rates_sql(columns: Mapping[str, str] | None = None) -> str:
    """SQL for ``fill_rates`` over the rows given as ``{rows}``; the percent is rounded
    half away from zero in integer arithmetic."""
    columns = columns or FILL_COLUMNS
    pcts = [f"CAST(((20000 * count({c}) + count(*)) // (2 * count(*))) / 100.0 "
            f"AS DECIMAL(5,2)) AS {name}" for c, name in columns.items()]
    return ("SELECT recon_month, count(*) AS total_rows,\n       " + ",\n       ".join(pcts)
            + "\nFROM ({rows}) r GROUP BY recon_month")


@dataclass(frozen=True)
class Gate:
    """One load gate: a metric, a threshold and the direction that passes."""
    name: str
    metric: str          # "rows", "fill:<column>" or "nulls:<column>"
    threshold: float
    at_least: bool = True


# The seven ordered load gates.
DEFAULT_GATES = (
    Gate("row_count", "rows", 1000),
    Gate("logical_id_fill", "fill:logical_id", 99),
    Gate("claim_num_fill", "fill:claim_num", 10),
    Gate("member_type_fill", "fill:member_type", 30),
    Gate("payroll_office_fill", "fill:payroll_office_number", 30),
    Gate("email_fill", "fill:email", 5),
    Gate("missing_logical_id", "nulls:logical_id", 0, at_least=False),
)


def _gate_metric(metric: str) -> Column:
    total = F.count(F.lit(1))
    if metric == "rows":
        return total.cast("decimal(12,2)")
    kind, col = metric.split(":", 1)
    if kind == "fill":
        return percent(filled(col), total).cast("decimal(12,2)")
    if kind == "nulls":
        # sum() of an empty input is null, unlike count_if.
        return F.sum(F.when(F.col(col).isNull(), 1).otherwise(0)).cast("decimal(12,2)")
    raise ValueError(metric)


def quality_gates(df: DataFrame, gates: Sequence[Gate] = DEFAULT_GATES) -> DataFrame:
    """The gates in order: value, threshold, passed (a null value passes) and first failure."""
    metrics = df.agg(*[_gate_metric(g.metric).alias(f"_g{i}") for i, g in enumerate(gates)])
    rows = metrics.select(F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("gate_order"), F.lit(g.name).alias("gate"),
                 F.col(f"_g{i}").alias("value"),
                 F.lit(g.threshold).cast("decimal(12,2)").alias("threshold"),
                 F.lit(g.at_least).alias("_at_least"))
        for i, g in enumerate(gates)])).alias("g")).select("g.*")
    passed = (F.col("value").isNull()
              | F.when(F.col("_at_least"), F.col("value") >= F.col("threshold"))
              .otherwise(F.col("value") <= F.col("threshold")))
    rows = rows.withColumn("passed", passed)
    # Seven metric rows, not data rows: a global window over them is tiny.
    first = F.min(F.when(~F.col("passed"), F.col("gate_order"))).over(Window.partitionBy())
    return rows.select("gate_order", "gate", "value", "threshold", "passed",
                       F.coalesce(F.col("gate_order") == first, F.lit(False)).alias(
                           "first_failure"))


DUPLICATE_KEY_COLUMNS = ("recon_month", "appln_id", "person_mbrsh_id", "plan_cd", "cov_start_dt",
                         "cov_end_dt", "annuitant_num")


def duplicate_keys(df: DataFrame, keys: Sequence[str] = DUPLICATE_KEY_COLUMNS,
                   limit: int | None = 100) -> DataFrame:
    """Keys occurring more than once (each shown as text, null as ``~``), most repeated first."""
    dtypes = dict(df.dtypes)
    shown = [F.coalesce(as_text(k, dtypes[k]), F.lit(MISSING_KEY)).alias(k) for k in keys]
    counted = df.select(*shown).groupBy(*keys).agg(F.count(F.lit(1)).alias("dup_count"))
    out = counted.filter(F.col("dup_count") > 1).orderBy(
        F.col("dup_count").desc(), *[F.col(k).asc() for k in keys])
    return out.limit(limit) if limit is not None else out


DUPLICATE_KEYS_SQL = """
SELECT coalesce(recon_month, '~') AS recon_month,
       coalesce(CAST(appln_id AS VARCHAR), '~') AS appln_id,
       coalesce(person_mbrsh_id, '~') AS person_mbrsh_id,
       coalesce(plan_cd, '~') AS plan_cd,
       coalesce(strftime(cov_start_dt, '%Y-%m-%d'), '~') AS cov_start_dt,
       coalesce(strftime(cov_end_dt, '%Y-%m-%d'), '~') AS cov_end_dt,
       coalesce(annuitant_num, '~') AS annuitant_num,
       count(*) AS dup_count
FROM carrier_feed GROUP BY ALL HAVING count(*) > 1
ORDER BY dup_count DESC, 1, 2, 3, 4, 5, 6, 7
LIMIT 100
"""


def _count_rows(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One labelled row count per table (0 for an empty table)."""
    out = None
    for name, df in tables.items():
        one = _count_rows(df, name.lower())
        out = one if out is None else out.unionByName(one)
    return out


def table_row_counts_sql(names: Sequence[str]) -> str:
    """SQL for ``table_row_counts`` over tables registered under their names."""
    return "\nUNION ALL\n".join(
        f"SELECT '{n.lower()}' AS table_name, count(*) AS rows FROM {n}" for n in names)


def key_audit_one(df: DataFrame, name: str, keys: Sequence[str]) -> DataFrame:
    """Null keys, distinct keys, repeated keys and extra rows of one table's declared key.

    One grouping by the key gives everything: rows with a null key part fall into
    groups flagged as null, and map-side partial aggregation keeps a hot key (or a
    mass of null keys) to one row per task before the shuffle.
    """
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).withColumn("_null", any_null)
    out = groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("_null"), F.col("_n"))), F.lit(0)).cast("long")
        .alias("null_keys"),
        F.count(F.when(~F.col("_null"), 1)).alias("distinct_keys"),
        F.count(F.when(~F.col("_null") & (F.col("_n") > 1), 1)).alias("repeated_keys"))
    return out.select(F.lit(name).alias("table_name"), "rows", "null_keys", "distinct_keys",
                      "repeated_keys",
                      (F.col("rows") - F.col("distinct_keys") - F.col("null_keys"))
                      .alias("extra_rows"))


def key_audit(tables: Mapping[str, DataFrame],
              keys: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Key audit of every table (the first column unless a key is declared)."""
    keys = keys or SOURCE_KEYS
    out = None
    for name, df in tables.items():
        one = key_audit_one(df, name, keys.get(name, (df.columns[0],)))
        out = one if out is None else out.unionByName(one)
    return out


def key_audit_sql(names: Sequence[str],
                  keys: Mapping[str, Sequence[str]] | None = None) -> str:
    """SQL for ``key_audit`` over tables registered under their names."""
    keys = keys or SOURCE_KEYS
    parts = []
    for t in names:
        ks = keys.get(t, (column_types(SOURCE_SCHEMAS[t])[0][0],))
        any_null = " OR ".join(f"{k} IS NULL" for k in ks)
        parts.append(f"""SELECT '{t}' AS table_name, r.rows, r.null_keys, k.distinct_keys,
       k.repeated_keys, r.rows - k.distinct_keys - r.null_keys AS extra_rows
FROM (SELECT count(*) AS rows, count(*) FILTER (WHERE {any_null}) AS null_keys FROM {t}) r,
     (SELECT count(*) AS distinct_keys, count(*) FILTER (WHERE n > 1) AS repeated_keys
      FROM (SELECT count(*) AS n FROM {t} WHERE NOT ({any_null})
            GROUP BY {", ".join(ks)}) g) k""")
    return "\nUNION ALL\n".join(parts)


def _type_name(dtype: str) -> str:
    return {"bigint": "long", "int": "int", "integer": "int", "string": "string",
            "date": "date", "timestamp_ntz": "timestamp_ntz", "timestamp": "timestamp",
            "boolean": "boolean", "double": "double"}.get(dtype, dtype)


def schema_audit(spark: SparkSession, actual: Mapping[str, DataFrame | None],
                 expected: Mapping[str, str] | None = None) -> DataFrame:
    """Each expected (table, column): presence, actual type, type and position checks and
    null count; unexpected columns are listed with a null expected type.

    ``actual`` maps table names to frames read without a declared schema (None when
    the table is missing), so the stored types are what is checked.
    """
    expected = expected or SOURCE_SCHEMAS
    meta_rows = []
    null_frames = []
    for table, ddl in expected.items():
        exp = column_types(ddl)
        df = actual.get(table)
        act = [] if df is None else [(c, _type_name(t)) for c, t in df.dtypes]
        act_pos = {c: i for i, (c, _) in enumerate(act)}
        act_type = dict(act)
        for i, (c, t) in enumerate(exp):
            present = c in act_type
            meta_rows.append((table, c, t, present, act_type.get(c),
                              present and act_type[c] == t, present and act_pos[c] == i))
        exp_names = {c for c, _ in exp}
        for c, t in act:
            if c not in exp_names:
                meta_rows.append((table, c, None, True, t, None, None))
        if df is not None and act:
            nulls = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c, _ in act])
            stack = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                                 F.col(c).cast("long").alias("null_count"))
                                        for c, _ in act]))
            null_frames.append(nulls.select(stack.alias("s")).select(
                F.lit(table).alias("table_name"), "s.column_name", "s.null_count"))
    meta = spark.createDataFrame(meta_rows, "table_name string, column_name string, "
                                 "expected_type string, present boolean, actual_type string, "
                                 "type_ok boolean, position_ok boolean")
    if not null_frames:
        return meta.withColumn("null_count", F.lit(None).cast("long"))
    nulls = null_frames[0]
    for f in null_frames[1:]:
        nulls = nulls.unionByName(f)
    return meta.join(nulls, ["table_name", "column_name"], "left")


TEMPORAL_NAME_PATTERNS = ("%dt%", "%date%", "%month%", "%time%")


def temporal_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Range and null count of every date-like column (by name or type) of every table."""
    out = None
    for table, df in tables.items():
        dtypes = dict(df.dtypes)
        cols = [c for c, t in df.dtypes
                if t in ("date", "timestamp", "timestamp_ntz")
                or any(p.strip("%") in c.lower() for p in TEMPORAL_NAME_PATTERNS)]
        if not cols:
            continue
        aggs = []
        for c in cols:
            text = as_text(c, dtypes[c]) if dtypes[c] != "string" else F.col(c)
            if dtypes[c] in ("date", "timestamp", "timestamp_ntz"):
                lo, hi = as_text(F.min(c), dtypes[c]), as_text(F.max(c), dtypes[c])
            else:
                lo, hi = F.min(text), F.max(text)
            aggs += [lo.alias(f"{c}__min"), hi.alias(f"{c}__max"),
                     F.count(F.when(F.col(c).isNull(), 1)).alias(f"{c}__nulls")]
        one = df.agg(F.count(F.lit(1)).alias("__rows"), *aggs)
        items = F.explode(F.array(*[F.struct(
            F.lit(c).alias("column_name"), F.lit(_type_name(dtypes[c])).alias("data_type"),
            F.col(f"{c}__min").alias("min_value"), F.col(f"{c}__max").alias("max_value"),
            F.col(f"{c}__nulls").alias("nulls")) for c in cols]))
        one = one.select(F.lit(table).alias("table_name"), F.col("__rows").alias("rows"),
                         items.alias("it")).select(
            "table_name", "it.column_name", "it.data_type", "it.min_value", "it.max_value",
            "it.nulls", "rows")
        out = one if out is None else out.unionByName(one)
    return out


def temporal_profile_sql(names: Sequence[str]) -> str:
    """SQL for ``temporal_profile`` over tables registered under their names, with the
    declared column types."""
    parts = []
    for t in names:
        for c, typ in column_types(SOURCE_SCHEMAS[t]):
            if not (typ in ("date", "timestamp", "timestamp_ntz")
                    or any(p.strip("%") in c.lower() for p in TEMPORAL_NAME_PATTERNS)):
                continue
            if typ == "date":
                lo, hi = f"strftime(min({c}), '%Y-%m-%d')", f"strftime(max({c}), '%Y-%m-%d')"
            elif typ.startswith("timestamp"):
                fmt = "'%Y-%m-%d %H:%M:%S.%f'"
                lo, hi = f"strftime(min({c}), {fmt})", f"strftime(max({c}), {fmt})"
            else:
                lo, hi = f"min(CAST({c} AS VARCHAR))", f"max(CAST({c} AS VARCHAR))"
            parts.append(f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
                         f"'{_type_name(typ)}' AS data_type, {lo} AS min_value, "
                         f"{hi} AS max_value, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
                         f"count(*) AS rows FROM {t}")
    return "\nUNION ALL\n".join(parts)

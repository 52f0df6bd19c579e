"""Code-table lookups: code ids, decoding and outbound translation.

The code table (``ref_code``) and the plan catalog are fixed-size dimensions
that do not grow with the data, so adaptive execution broadcasts them by measured
size.  Every lookup is an equi-join on a distinct key, so it can never multiply data rows.
"""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def current_codes(ref: DataFrame) -> DataFrame:
    """Code rows with no effective end date."""
    return ref.filter(F.col("effective_end_date").isNull())


# Control codes the rules test for; their ids are resolved once per code table.
CONTROL_CODES = ("YES", "NO", "SMT", "ACT", "DEN_INI", "CNC", "SUSP", "HOME_PHONE",
                 "MAILING_ADDRESS", "HOME_ADDRESS")

# By table object, so that a run that reads the code table anew sees its new content.
_RESOLVED: WeakKeyDictionary[DataFrame, dict[tuple[str, ...], list[tuple]]] = WeakKeyDictionary()


def _control_rows(ref: DataFrame, codes: tuple[str, ...]) -> list[tuple]:
    """(id, type, code, is_current) of the code rows with the given texts.

    The result is bounded by the number of code texts asked for (a few rows of a
    fixed-size code table), so it is fetched once and reused as literals; the ids
    then fold into filters that reach the Parquet scans.
    """
    known = _RESOLVED.setdefault(ref, {})
    if codes not in known:
        rows = (ref.filter(F.col("reference_code").isin(list(codes)))
                .select("reference_data_id", "reference_type", "reference_code",
                        F.col("effective_end_date").isNull().alias("current")).collect())
        known[codes] = [tuple(r) for r in rows]
    return known[codes]


def code_ids(ref: DataFrame, code: str | list[str], ref_type: str | None = None,
             current_only: bool = True) -> list[int]:
    """Ids of the code rows with the given text (current rows only by default)."""
    codes = [code] if isinstance(code, str) else list(code)
    vocab = CONTROL_CODES if set(codes) <= set(CONTROL_CODES) else tuple(sorted(set(codes)))
    out = set()
    for rid, rtype, rcode, current in _control_rows(ref, vocab):
        if rcode in codes and (ref_type is None or rtype == ref_type) and (
                current or not current_only):
            out.add(int(rid))
    return sorted(out)


def is_code(column: str | Column, ids: list[int]) -> Column:
    """The column holds one of the ids (false for null)."""
    c = F.col(column) if isinstance(column, str) else column
    if not ids:
        return F.lit(False)
    return F.coalesce(c.isin(ids), F.lit(False))


def flag_code(df: DataFrame, column: str, ids: list[int], out: str) -> DataFrame:
    """Add boolean ``out``: ``column`` holds one of ``ids`` (false for null)."""
    return df.withColumn(out, is_code(column, ids))


def decode_code(df: DataFrame, column: str, ref: DataFrame, out: str,
                current_only: bool = False, ref_type: str | None = None) -> DataFrame:
    """Code id to its code text (null when unknown)."""
    rows = current_codes(ref) if current_only else ref
    if ref_type is not None:
        rows = rows.filter(F.col("reference_type") == ref_type)
    lookup = (rows.select(F.col("reference_data_id").alias(f"_{out}_id"),
                                   F.col("reference_code").alias(out)))
    return df.join(lookup, df[column] == lookup[f"_{out}_id"], "left").drop(f"_{out}_id")


def translate_by_id(df: DataFrame, column: str, ref: DataFrame, ref_type: str, out: str,
                    current_only: bool = True, default: str | None = None) -> DataFrame:
    """Code id to its outbound code (``rcno_code``), else the default."""
    rows = ref.filter(F.col("reference_type") == ref_type)
    if current_only:
        rows = current_codes(rows)
    lookup = (rows.select(F.col("reference_data_id").alias(f"_{out}_id"),
                                   F.col("rcno_code").alias(f"_{out}_rc")))
    joined = df.join(lookup, df[column] == lookup[f"_{out}_id"], "left")
    value = F.col(f"_{out}_rc")
    if default is not None:
        value = F.coalesce(value, F.lit(default))
    return joined.withColumn(out, value).drop(f"_{out}_id", f"_{out}_rc")


def translate_by_text(df: DataFrame, column: str, ref: DataFrame, ref_type: str, out: str,
                      current_only: bool = True) -> DataFrame:
    """Code text to its outbound code (``rcno_code``), matched exactly.

    Several current rows with the same text would be ambiguous; the lowest id wins
    so the lookup stays one row per text.
    """
    rows = ref.filter(F.col("reference_type") == ref_type)
    if current_only:
        rows = current_codes(rows)
    lookup = (rows.groupBy(F.col("reference_code").alias(f"_{out}_tx"))
              .agg(F.min_by("rcno_code", "reference_data_id").alias(f"_{out}_rc")))
    joined = df.join(lookup, df[column] == lookup[f"_{out}_tx"], "left")
    return joined.withColumn(out, F.col(f"_{out}_rc")).drop(f"_{out}_tx", f"_{out}_rc")

"""A plain one-row-at-a-time model of inbound matching, used to check the Spark version.

Carrier rows are taken in ascending seq_num; each looks up candidates in the
remaining pool tier by tier, narrows them by ranking the stage flags, and the
survivors leave the pool.
"""

from __future__ import annotations


def _norm(v, fold=False):
    if v is None:
        return None
    if isinstance(v, str):
        t = v.strip()
        if t == "":
            return None
        return t.lower() if fold else t
    return v


def _loose(a, b):
    a, b = _norm(a, True), _norm(b, True)
    return a == b


TIERS = (
    (("mbr_ssn_num",), ("mbr_ssn_num",), False),
    (("annuitant_num",), ("claim_num",), False),
    (("first_na", "last_na", "birth_dt"), ("first_na", "last_na", "birth_dt"), True),
)
STAGES = (
    (("annuitant_num", "claim_num"),),
    (("first_na", "first_na"), ("last_na", "last_na"), ("birth_dt", "birth_dt")),
    (("plan_cd", "plan_cd"),),
    (("cov_start_dt", "cov_str_dt"),),
    (("cov_end_dt", "cov_end_dt"),),
)


def _key(row, cols, fold):
    vals = tuple(_norm(row[c], fold) for c in cols)
    return None if any(v is None for v in vals) else vals


def sequential_matches(carrier_rows: list[dict], snapshots: list[dict]) -> dict[int, tuple]:
    """seq_num -> (match_kind, tier, survivors, linked person_mbrsh_id)."""
    pool = {s["person_mbrsh_id"]: s for s in snapshots}
    out = {}
    for r in sorted(carrier_rows, key=lambda x: x["seq_num"]):
        base = [s for s in pool.values()
                if s["recon_month"] == r["recon_month"]
                and _norm(s["carrier_name"], True) is not None
                and _norm(s["carrier_name"], True) == _norm(r["carrier_name"], True)]
        cands, tier = [], None
        for i, (ccols, scols, fold) in enumerate(TIERS, start=1):
            k = _key(r, ccols, fold)
            if k is None:
                continue
            hits = [s for s in base if _key(s, scols, fold) == k]
            if hits:
                cands, tier = hits, i
                break
        if not cands:
            out[r["seq_num"]] = ("none", None, 0, None)
            continue
        no_ids = _norm(r["mbr_ssn_num"]) is None and _norm(r["annuitant_num"]) is None

        def score(s):
            total = 0
            for i, pairs in enumerate(STAGES):
                ok = all(_loose(r[c], s[sc]) for c, sc in pairs)
                if i == 0:
                    ok = ok or no_ids
                total = total * 2 + (1 if ok else 0)
            return total

        best = max(score(s) for s in cands)
        surv = [s for s in cands if score(s) == best]
        link = max(s["person_mbrsh_id"] for s in surv)
        kind = "exact" if len(surv) == 1 else "multi"
        out[r["seq_num"]] = (kind, tier, len(surv), link)
        for s in surv:
            del pool[s["person_mbrsh_id"]]
    return out

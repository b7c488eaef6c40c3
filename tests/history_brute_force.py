"""Brute-force type-2 history over snapshots, one key at a time, in plain Python.

Written straight from the rules, independently of the Spark step, to test it.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict


def _fmt(ts) -> str:
    return ts.strftime("%Y-%m-%d %H:%M:%S.%f")


def _md5(text: str) -> str:
    return hashlib.md5(text.encode("utf-8")).hexdigest()


def history(rows, strategy="timestamp", invalidate=False, tombstones=False, value_cols=("status", "status_desc"),
            carry_from=None):
    """rows: dicts with dr_no, snapshot_at, status, status_desc, updated_at[, unit].

    Returns version dicts: the value columns, updated_at, version_id,
    valid_from, valid_to (None when open) and is_deleted when tombstones.
    """
    runs = defaultdict(list)
    for r in rows:
        runs[r["snapshot_at"]].append(r)
    versions: dict[int, list[dict]] = defaultdict(list)
    cols = list(value_cols) + ["updated_at"]
    for i, run_time in enumerate(sorted(runs)):
        use_unit = carry_from is not None and run_time >= carry_from
        keep = cols + (["unit"] if use_unit else [])
        per_key = defaultdict(set)
        for r in runs[run_time]:
            per_key[r["dr_no"]].add(tuple(r[c] for c in keep))
        clean = {k: dict(zip(keep, next(iter(v)))) for k, v in per_key.items() if len(v) == 1}
        quarantined = {k for k, v in per_key.items() if len(v) > 1}
        for key, src in clean.items():
            vs = versions[key]
            open_v = [v for v in vs if v["valid_to"] is None]
            o = open_v[0] if open_v else None

            def new(start):
                v = dict(src)
                v["dr_no"] = key
                v["valid_from"] = start
                v["valid_to"] = None
                v["version_id"] = _md5(f"{key}|{_fmt(start)}")
                if tombstones:
                    v["is_deleted"] = "False"
                return v

            if o is None and not vs:
                vs.append(new(src["updated_at"] if strategy == "timestamp" else run_time))
            elif o is not None and tombstones and o.get("is_deleted") == "True":
                close = o["valid_from"]
                start = src["updated_at"] if src["updated_at"] > close else run_time
                o["valid_to"] = start
                vs.append(new(start))
            elif o is None:
                close = max(v["valid_to"] for v in vs)
                if strategy == "timestamp":
                    start = src["updated_at"] if src["updated_at"] > close else run_time
                else:
                    start = run_time
                vs.append(new(start))
            else:
                if strategy == "timestamp":
                    if o["valid_from"] < src["updated_at"]:
                        o["valid_to"] = src["updated_at"]
                        vs.append(new(src["updated_at"]))
                else:
                    if any(o.get(c) != src.get(c) for c in value_cols):
                        o["valid_to"] = run_time
                        vs.append(new(run_time))
        if i > 0 and (invalidate or tombstones):
            for key, vs in versions.items():
                if key in clean or key in quarantined:
                    continue
                for o in [v for v in vs if v["valid_to"] is None]:
                    if tombstones and o.get("is_deleted") == "True":
                        continue
                    o["valid_to"] = run_time
                    if tombstones:
                        t = {c: o.get(c) for c in keep if c in o}
                        t.update(dr_no=key, valid_from=run_time, valid_to=None, is_deleted="True",
                                 version_id=_md5(f"{o['version_id']}|{_fmt(run_time)}"))
                        for c in o:
                            t.setdefault(c, o[c])
                        t["valid_from"], t["valid_to"], t["is_deleted"] = run_time, None, "True"
                        vs.append(t)
    return [v for vs in versions.values() for v in vs]

"""Small panels written out by hand for report tests."""

from __future__ import annotations

from censuskit.sources.tables import PANEL_SCHEMA


def panel(spark, rows):
    full = []
    for r in rows:
        base = dict.fromkeys(PANEL_SCHEMA.fieldNames())
        base.update(r)
        full.append(tuple(base[c] for c in PANEL_SCHEMA.fieldNames()))
    return spark.createDataFrame(full, PANEL_SCHEMA)


def unit(key, year, st, level, name, total, **kw):
    return {"unique_key": key, "year": year, "state_abbr": st, "logrecno": int(key.rsplit("-", 1)[-1]),
            "summary_level": level, "name": name, "total_population": total, **kw}

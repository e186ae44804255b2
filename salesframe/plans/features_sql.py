"""Reference SQL (DuckDB dialect) for the feature queries, over a dense
series x day calendar (every absent day is an explicit 0 row)."""

from __future__ import annotations

from salesframe.plans.features import BASIC_CUTOFFS, BASIC_START, PROMO_BACK, W6
from salesframe.plans.panel_sql import with_base


def _cuts(cutoffs) -> str:
    values = ", ".join(f"(DATE '{c}')" for c in cutoffs)
    return f"cuts AS (SELECT c AS cutoff FROM (VALUES {values}) t(c))"


def basic_features_sql(cutoffs=BASIC_CUTOFFS, start=BASIC_START) -> str:
    def s(cond, what="x"):
        return f"coalesce(sum({what}) FILTER (WHERE {cond}), 0)"
    cols = [f"{s('k = -1')} AS day_1_2017"]
    cols += [f"{s(f'k BETWEEN -{w} AND -1')} / {w} AS mean_{w}_2017" for w in W6]
    cols += [f"CAST({s(f'k BETWEEN -{w} AND -1', 'p')} AS DOUBLE) AS promo_{w}_2017" for w in PROMO_BACK]
    for i in range(7):
        four = ", ".join(str(i - 7 * j) for j in range(1, 5))
        twenty = ", ".join(str(i - 7 * j) for j in range(1, 21))
        cols += [f"{s(f'k IN ({four})')} / 4 AS mean_4_dow{i}_2017",
                 f"{s(f'k IN ({twenty})')} / 20 AS mean_20_dow{i}_2017"]
    cols += [f"CAST({s(f'k = {i}', 'p')} AS INTEGER) AS promo_{i}" for i in range(16)]
    return (with_base(start) + ",\n" + _cuts(cutoffs) + """,
j AS (SELECT d.store_nbr, d.item_nbr, c.cutoff, CAST(d.date - c.cutoff AS INTEGER) AS k,
             d.x, CAST(d.onpromotion AS INTEGER) AS p
      FROM dense d JOIN cuts c ON d.date BETWEEN c.cutoff - 147 AND c.cutoff + 15)
SELECT store_nbr, item_nbr, cutoff, """ + ",\n  ".join(cols) + """
FROM j GROUP BY store_nbr, item_nbr, cutoff""")


BASIC_FEATURES_SQL = basic_features_sql()

"""DuckDB SQL that states, over the stored tables, what a query returns.

One ``<query>.sql`` file per query whose result SQL can state exactly; the
tests compare each query with its SQL over the same Parquet tables.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def result_sql() -> dict[str, str]:
    out = {}
    for name in sorted(os.listdir(_HERE)):
        if name.endswith(".sql"):
            with open(os.path.join(_HERE, name)) as fh:
                out[name[:-4]] = fh.read()
    return out

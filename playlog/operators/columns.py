"""Adding expensive derived columns that are evaluated once.

Catalyst pushes a filter below the projection that defines the column it
tests, substituting the column's expression into the filter.  For cheap
expressions that is right; for a JSON parse or a regex-checked time parse it
makes every row evaluate the expression once per use (filter, then
projection).  A column produced by a generator is an attribute of the
``Generate`` node instead: filters on it stay above, and the expression runs
exactly once per row.  Filters on the other columns still move below the
generator, down to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """``df`` plus column ``name`` = ``expr``, computed once per row."""
    kept = [F.col(c) for c in df.columns if c != name]
    return df.select(*kept, F.explode(F.array(expr)).alias(name))

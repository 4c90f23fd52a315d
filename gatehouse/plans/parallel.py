"""Driver-side helpers that submit independent Spark jobs together."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def run_concurrently(*steps: Callable[[], object]) -> list:
    """Run independent Spark actions as concurrent jobs from driver threads.

    Writes that do not depend on each other then share the cluster instead of
    queueing behind one another.  Results come back in the order given; the
    first failure is raised.
    """
    if len(steps) == 1:
        return [steps[0]()]
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]


def row_counts(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Row counts of several tables in one job (a union of one-row aggregates)."""
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table_name"), "n")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return {r.table_name: int(r.n) for r in out.collect()}

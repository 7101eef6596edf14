"""Sinks: writing stored tables (see ``versions`` for how they are kept).

* ``replace_table`` writes the new contents beside the old ones and makes them
  current in one step; readers never see a partial table, and a build that fails
  or stops leaves the old table as it is.
* ``sorted_write`` stores rows range-partitioned and sorted by a key, so
  the files, taken in name order, hold ascending key ranges and Parquet
  min/max statistics can skip files on key filters.
* ``append_by_target_columns`` appends a batch by the stored column list,
  ignoring extra columns and failing before any write on a missing one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from bazaar.sources import fs, versions


def sorted_rows(
    df: DataFrame, keys: tuple[str, ...] | list[str], nulls_first: bool = True, partitions: int | None = None
) -> DataFrame:
    """Rows range-partitioned and sorted by ``keys`` (NULLs first by default).

    Without ``partitions`` the number of ranges follows the shuffle settings
    and adaptive execution merges small ranges, keeping files near the
    advisory size; a fixed number gives exactly that many ranges.
    """
    order = [F.asc_nulls_first(k) if nulls_first else F.asc_nulls_last(k) for k in keys]
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    return ranged.sortWithinPartitions(*order)


def replace_table(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    sort_keys: tuple[str, ...] | list[str] | None = None,
    partitions: int | None = None,
    checks: dict[str, Column] | None = None,
    columns: list[str] | None = None,
    accept=None,
    operation: str | None = None,
    keep: int = versions.KEPT_VERSIONS,
) -> dict[str, int]:
    """Replace the table at ``path`` with ``df``, safely.

    Returns the metrics observed during the write: ``rows`` plus one count
    per entry of ``checks`` (name -> boolean column counted where true),
    evaluated on ``df`` before it is narrowed to ``columns`` (if given).
    ``accept(metrics)`` may reject the result after the write; the new data
    is then removed and the old table stays.  A write that fails or stops also
    leaves the old table in place.  The new version is recorded as ``operation``
    (``build`` for the first, else ``replace``), and the latest ``keep`` versions
    stay readable.
    """
    path = path.rstrip("/")
    observation = Observation()
    metrics = [F.count(F.lit(1)).alias("rows")]
    metrics += [F.count_if(cond).alias(name) for name, cond in (checks or {}).items()]
    # Observe above the range exchange: the job that samples range bounds
    # runs the plan below it and would count rows a second time.
    rows = sorted_rows(df, sort_keys, partitions=partitions) if sort_keys else df
    rows = rows.observe(observation, *metrics)
    if columns is not None:
        rows = rows.select(*columns)
    part = versions.write_data(rows, path)
    observed = {k: int(v) for k, v in observation.get.items()}
    if accept is not None and not accept(observed):
        fs.remove_own(spark, f"{path}/{part}")
        return observed
    operation = operation or ("replace" if versions.current_version(spark, path) else "build")
    versions.commit(spark, path, operation, (part,), rows.schema.json(), keep)
    return observed


def sorted_write(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    keys: tuple[str, ...] | list[str],
    partitions: int | None = None,
    keep: int = versions.KEPT_VERSIONS,
) -> int:
    """Store ``df`` at ``path`` ordered by ``keys`` (NULLs first); return its rows."""
    return replace_table(spark, df, path, sort_keys=keys, partitions=partitions, keep=keep)["rows"]


def append_by_target_columns(
    spark: SparkSession, batch: DataFrame, path: str, keep: int = versions.KEPT_VERSIONS
) -> int:
    """Append ``batch`` to the table at ``path`` using the table's own columns.

    Columns are bound by name and cast to the stored types; a column the
    table lacks is ignored (the stored schema never changes) and a column
    the batch lacks fails the append before anything is written.  All rows of
    the batch appear at once, as a new version; without rows there is none.
    """
    path = path.rstrip("/")
    stored = versions.current_version(spark, path)
    if stored is None:
        raise ValueError(f"no table is stored at {path}")
    target = versions.read_version(spark, path, stored).schema
    missing = [f.name for f in target.fields if f.name not in batch.columns]
    if missing:
        raise ValueError(f"batch lacks stored columns {missing}; nothing was appended to {path}")
    conformed = batch.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])
    observation = Observation()
    part = versions.write_data(conformed.observe(observation, F.count(F.lit(1)).alias("rows")), path)
    rows = int(observation.get["rows"])
    if rows:
        versions.commit(spark, path, "append", (*stored.parts, part), stored.schema, keep)
    else:
        fs.remove_own(spark, f"{path}/{part}")
    return rows

"""Adding computed columns to a table of texts, one Arrow piece at a time."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PIECE_BYTES = 1 << 20
_shared: set[str] = set()


def share_code(spark: SparkSession) -> None:
    """Send this package to the executors, which needn't have it installed (once per application)."""
    context = spark.sparkContext
    if context.applicationId not in _shared:
        package = Path(__file__).resolve().parents[1]
        archive = os.path.join(tempfile.mkdtemp(prefix="code-"), package.name)
        context.addPyFile(shutil.make_archive(archive, "zip", package.parent, package.name))
        _shared.add(context.applicationId)


def pieces(batch: pa.RecordBatch, column: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose texts hold about ``limit`` bytes each (one row at least)."""
    values = batch.column(column)
    lengths = pc.list_value_length(values) if pa.types.is_list(values.type) else pc.binary_length(values)
    sizes = pc.fill_null(lengths, 0).to_pylist()
    start, held = 0, 0
    for row, size in enumerate(sizes):
        if row > start and held + size > limit:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += size
    if len(sizes) > start:
        yield batch.slice(start)


def annotate(
    df: DataFrame, fields: str, compute: Callable[[pa.RecordBatch], dict[str, list | pa.Array]], column: str = "text"
) -> DataFrame:
    """``df`` with the columns of the DDL text ``fields``, which ``compute`` derives from each piece.

    A column of ``df`` that has the name of a computed one is replaced.
    """
    added = StructType.fromDDL(fields)
    new = {f.name for f in added.fields}
    kept = [f for f in df.schema.fields if f.name not in new]
    schema = StructType(kept + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        target = to_arrow_schema(schema)
        for batch in batches:
            for piece in pieces(batch, column):
                made = compute(piece)
                arrays = []
                for field in target:
                    values = made[field.name] if field.name in new else piece.column(field.name)
                    arrays.append(values if isinstance(values, pa.Array) else pa.array(values, field.type))
                yield pa.RecordBatch.from_arrays(arrays, names=target.names)

    share_code(df.sparkSession)
    return df.mapInArrow(run, schema)


def keep_where(docs: DataFrame, mark: Callable[[DataFrame], DataFrame], condition: str) -> DataFrame:
    """The rows of ``docs`` whose text, once marked, meets the condition; their columns stay as they are."""
    packed = docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("others"))
    kept = mark(packed).where(condition)
    return kept.select(*[F.col("text") if c == "text" else F.col("others").getField(c).alias(c) for c in docs.columns])


def row_id(column: str = "doc_id", text: str = "text"):
    """The id of a row or, where it has none, one made from its text; these come after all real ids."""
    made = F.shiftrightunsigned(F.xxhash64(F.coalesce(text, F.lit(""))), 2).bitwiseOR(F.lit(1 << 62))
    return F.coalesce(F.col(column).cast("long"), made)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name

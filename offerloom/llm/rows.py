"""Python work on texts that leaves every other column as it is."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Rows handed to Python at once, however long their texts are.
ROWS_AT_ONCE = 500


def add_computed(
    df: DataFrame, inputs: Sequence[str], start: Callable[[], Callable[..., Sequence[Sequence]]], fields: str, keep: Sequence[str] | None = None
) -> DataFrame:
    """``df`` with new columns that Python computes from the ``inputs`` columns.

    ``start`` is called once in each task and returns the function that gets
    one list for each input and returns one sequence for each of ``fields``.
    All columns stay, or those named in ``keep``; they pass through as Arrow
    data, so their values and types don't change.  A column named like a new
    one is replaced.
    """
    new = T._parse_datatype_string(fields)
    stay = [f for f in df.schema if f.name not in new.names and (keep is None or f.name in keep)]
    carried = list(dict.fromkeys([*[f.name for f in stay], *inputs]))
    types = to_arrow_schema(new).types

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                made = compute(*(part.column(carried.index(c)).to_pylist() for c in inputs))
                arrays = [part.column(k) for k in range(len(stay))] + [pa.array(v, t) for v, t in zip(made, types)]
                yield pa.RecordBatch.from_arrays(arrays, names=[*(f.name for f in stay), *new.names])

    quoted = [f"`{c}`" for c in carried]
    return df.select(*quoted).mapInArrow(run, T.StructType([*stay, *new.fields]))


def set_aside(df: DataFrame, inputs: Sequence[str]) -> tuple[DataFrame, list[Column]]:
    """``df`` with all columns but ``inputs`` renamed, and the columns that undo it.

    An operator can then add columns of any name and still give back the
    original ones.
    """
    names = {c: c if c in inputs else f"__{k}" for k, c in enumerate(df.columns)}
    return df.select(*(F.col(f"`{c}`").alias(n) for c, n in names.items())), [F.col(n).alias(c) for c, n in names.items()]

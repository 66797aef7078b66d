"""Adding columns to a table by a function of Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Gets a batch with all columns and returns the added ones, in order.
BatchFunction = Callable[[pa.RecordBatch], list[pa.Array]]


def quoted(name: str):
    """A column by its exact name, dots and all."""
    return F.col("`" + name.replace("`", "``") + "`")


def free_name(rows: DataFrame, name: str) -> str:
    """``name``, or a longer one if the table has such a column."""
    while name in rows.columns:
        name += "_"
    return name


def map_rows(source: DataFrame, kept: list[str], added: dict[str, str], run: Callable[[Iterator[pa.RecordBatch]], Iterator[list[pa.Array]]]) -> DataFrame:
    """``mapInArrow`` for any column names: ``run`` yields the ``kept`` and ``added`` columns of some rows.

    Columns travel under numbers, because ``mapInArrow`` can't read names with dots.
    """
    names = source.columns

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        named = (pa.RecordBatch.from_arrays(batch.columns, names=names) for batch in batches)
        for columns in run(named):
            yield pa.RecordBatch.from_arrays(columns, names=[f"c{i}" for i in range(len(columns))])

    types = {f.name: f.dataType.simpleString() for f in source.schema}
    kinds = [*[types[c] for c in kept], *added.values()]
    rows = source.toDF(*[f"c{i}" for i in range(len(names))])
    return rows.mapInArrow(numbered, ", ".join(f"c{i} {kind}" for i, kind in enumerate(kinds))).toDF(*kept, *added)


def add_columns(rows: DataFrame, added: dict[str, str], start: Callable[[], BatchFunction], drop: tuple[str, ...] = ()) -> DataFrame:
    """Add columns (name: type) that a function computes from each batch of rows.

    ``start`` runs once in each task and returns that function.  Input columns with
    the names of the added ones are replaced, those in ``drop`` are read and not
    returned, and all others pass through.
    """
    read = [c for c in rows.columns if c not in added or c in drop]
    kept = [c for c in read if c not in drop]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
        function = start()
        for batch in batches:
            yield [*[batch.column(c) for c in kept], *function(batch)]

    return map_rows(rows.select(*[quoted(c) for c in read]), kept, added, run)

"""Run a function over blocks of texts inside Spark tasks, keeping each row's key columns as they are."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tramline.llm.text_arrays import BLOCK_BYTES, blocks

_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(),
          "boolean": pa.bool_(), "binary": pa.binary(), "array<bigint>": pa.list_(pa.int64())}


def map_texts(rows: DataFrame, work: Callable[[list[bytes]], dict], columns: dict[str, str],
              size: int = BLOCK_BYTES) -> DataFrame:
    """``rows`` without its last column, the text, but with the ``columns`` that ``work`` makes of it.

    ``work`` gets the UTF-8 bytes of about ``size`` bytes of texts at a time
    (null as empty) and returns a value for each text and column. It may return
    another number of rows; its entry ``at`` then names the text of each.
    """
    keys = rows.columns[:-1]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1]]
                       + [f"`{name}` {kind}" for name, kind in columns.items()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, raw in blocks(batch.column(len(keys)).to_pylist(), size):
                made = work(raw)
                at = made.get("at")
                held = [batch.column(i).slice(begin, len(raw)) for i in range(len(keys))]
                if at is not None:
                    held = [column.take(pa.array(at, pa.int64())) for column in held]
                made = [pa.array(made[name], _TYPES[kind]) for name, kind in columns.items()]
                yield pa.RecordBatch.from_arrays(held + made, names=[*keys, *columns])

    return rows.mapInArrow(run, schema)

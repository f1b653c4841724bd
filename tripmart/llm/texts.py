"""Shared plumbing: selecting texts, and mapping them through Arrow in small slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Documents handled at once inside a task; bounds what a worker holds besides the Arrow batch.
SLICE = 256


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and the text alone, a null text as an empty one."""
    return docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def map_texts(texts: DataFrame, work: Callable[[list[str]], dict[str, pa.Array]], columns: dict[str, T.DataType], field: str | None = None) -> DataFrame:
    """Keep the first column and add what ``work`` returns for each slice of texts, one value a text.

    Texts are the second column, or a ``field`` of the first, which then reaches the workers only once.
    """
    id_field = texts.schema.fields[0]
    schema = T.StructType([id_field, *(T.StructField(name, kind) for name, kind in columns.items())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                part = batch.slice(start, SLICE)
                given = part.column(1) if field is None else part.column(0).field(field)
                made = work([text or "" for text in given.to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column(0), *(made[c] for c in columns)], names=schema.names)

    return texts.mapInArrow(run, schema)

"""Running a per-text function over a table in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def map_texts(docs: DataFrame, make: Callable[[], Callable[[str | None], tuple]],
              fields: list[tuple[str, pa.DataType, str]]) -> DataFrame:
    """``doc_id`` and the values that a function derives from each whole text.

    ``make`` runs once per task and returns the function, so a task builds its
    lookup tables and caches once.  ``fields`` gives the name, Arrow type and
    SQL type of each value.  ``doc_id`` passes through untouched, NULL included.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = ", ".join([f"doc_id {id_type}"] + [f"{name} {sql}" for name, _, sql in fields])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            rows = [compute(text.as_py()) for text in batch.column(1)]
            columns = [pa.array([row[i] for row in rows], kind)
                       for i, (_, kind, _) in enumerate(fields)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *columns], ["doc_id", *(name for name, _, _ in fields)])

    return docs.select("doc_id", "text").mapInArrow(run, schema)

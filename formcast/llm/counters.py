"""Fixed-size count tables over a corpus, summed on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from formcast.llm.text import lists

PARTS = 16


def summed_tables(frame: DataFrame, count: Callable[[Iterable[pa.RecordBatch]], dict[str, np.ndarray]]
                  ) -> dict[str, np.ndarray]:
    """Run ``count`` on each partition and add up the tables it returns, by their name.

    The tables' sizes are fixed and divide by ``PARTS``, so what reaches the driver does not
    grow with the corpus; the parts are added in as many tasks.
    """
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, table in count(batches).items():
            yield pa.record_batch({"name": pa.array([name] * PARTS),
                                   "part": pa.array(np.arange(PARTS, dtype=np.int32)),
                                   "total": lists(table.astype(np.int64), np.full(PARTS, len(table) // PARTS))})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[tuple[str, int], np.ndarray] = {}
        for batch in batches:
            keys = zip(batch.column("name").to_pylist(), batch.column("part").to_pylist())
            for key, one in zip(keys, batch.column("total")):
                total[key] = total.get(key, 0) + one.values.to_numpy()
        if total:
            yield pa.record_batch({"name": pa.array([k[0] for k in total]),
                                   "part": pa.array([k[1] for k in total], pa.int32()),
                                   "total": pa.array(list(total.values()), pa.list_(pa.int64()))})

    kind = "name string, part int, total array<bigint>"
    out: dict[str, dict[int, np.ndarray]] = {}
    for row in (frame.mapInArrow(each, kind).repartition(PARTS, "name", "part").mapInArrow(add, kind)
                .toArrow().to_pylist()):
        out.setdefault(row["name"], {})[row["part"]] = np.array(row["total"], np.int64)
    return {name: np.concatenate([parts[k] for k in range(PARTS)]) for name, parts in out.items()}

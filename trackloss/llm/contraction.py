"""Connected components of large link tables, shrunk inside the tasks before anything is shuffled.

A task replaces the links it reads by stars: every node points at the smallest node that the task's
own links reach.  Stars are fewer than links, so the next pass reads more of the graph in each task.
Passes go on while they halve the number of tasks that are needed; when a single one reads the rest,
its stars are the components, and else :func:`~trackloss.llm.components.connected_components` joins
the stars.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackloss.llm.components import connected_components
from trackloss.llm.storage import stored

#: Links that a task holds at once.
HELD = 4_000_000


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All nodes of the links ``(a, b)``, ascending, and the smallest node that each can reach."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = at[: len(a)], at[len(a):]
    root = np.arange(len(nodes))
    while len(x):
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root = root[root]
        x, y = root[x], root[y]
        apart = x != y
        x, y = x[apart], y[apart]
    return nodes, nodes[root]


def _shrink(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stars of a task's links; ``part`` tells those apart that were not seen together."""
    part = TaskContext.get().partitionId() << 24
    held, n = [], 0

    def row_batch(nodes: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(roots), pa.array(np.full(len(nodes), part))], names=["a", "b", "part"])

    for batch in batches:
        held.append(np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in ("a", "b")]))
        n += batch.num_rows
        if n > HELD:
            held = [np.stack(stars(*np.concatenate(held, axis=1)))]
            n = held[0].shape[1]
            if 2 * n > HELD:
                yield row_batch(*held[0])
                held, n, part = [], 0, part + 1
    if n:
        yield row_batch(*stars(*np.concatenate(held, axis=1)))


def components_of(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (``a``, ``b``: long), as
    :func:`~trackloss.llm.components.connected_components` gives it.

    A null end or a link of a node to itself connects nothing, but the node is listed."""
    rest = links.select(F.coalesce("a", "b").alias("a"), F.coalesce("b", "a").alias("b")).where("a is not null")
    before = None
    while True:
        rest = stored(rest.select("a", "b").mapInArrow(_shrink, "a long, b long, part long"), "stars")
        parts = rest.agg(F.countDistinct("part")).first()[0]
        if parts <= 1:
            return rest.select(F.col("a").alias("node"), F.col("b").alias("component"))
        if before is not None and 2 * parts > before:
            return connected_components(rest.select("a", "b"))
        before = parts

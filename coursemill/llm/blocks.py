"""Compare the members of groups in blocks of bounded size.

Members of a large group are dealt to blocks, and every two blocks of a group
meet in one unit of work. So no task holds a whole group, and pairs exist only
inside a task, as matrix entries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Members of a block.
BLOCK = 512


def compare_in_groups(members: DataFrame, sizes: DataFrame, linked: Callable[[pa.Table], np.ndarray],
                      weight: str | None = None, block: int = BLOCK, contents: DataFrame | None = None) -> DataFrame:
    """Links among the members of each group.

    ``members`` has ``group``, a distinct ``id`` in it and what ``linked`` needs;
    ``sizes`` has ``group`` and ``members``, its size. Wide columns that depend on ``id``
    alone belong in ``contents`` (id, ...): they join last and are shuffled only once. ``linked`` gets the rows of
    one unit of work and returns a symmetric boolean matrix. Returns, for each unit
    and each of its linked members, ``id``, ``links`` (how many others, or the sum
    of their ``weight``) and ``root`` (the smallest id that links in the unit reach).
    """
    sized = members.join(sizes, "group").withColumn("_blocks", F.ceil(F.col("members") / block).cast("int"))
    own = F.pmod(F.xxhash64("id"), F.col("_blocks")).cast("int")
    units = (sized.withColumn("_own", own).withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
             .withColumn("_one", F.least("_own", "_other")).withColumn("_two", F.greatest("_own", "_other"))
             .withColumn("_unit", F.xxhash64("group", "_one", "_two")).drop("members", "_blocks", "_other"))
    if contents is not None:
        units = units.join(contents, "id")

    def compare(table: pa.Table) -> pa.RecordBatch | None:
        links = linked(table)
        np.fill_diagonal(links, False)
        ids, own_block = table.column("id").to_numpy(), table.column("_own").to_numpy()
        if table.column("_one")[0] != table.column("_two")[0]:
            # Links within a block belong to the unit that has the block alone.
            links &= own_block[:, None] != own_block
        touched = np.flatnonzero(links.any(1))
        if not len(touched):
            return None
        count = links @ (table.column(weight).to_numpy() if weight else np.ones(len(ids), np.int64))
        return pa.RecordBatch.from_pydict({"id": ids[touched], "links": count[touched].astype(np.int64),
                                           "root": _roots(links, ids)[touched]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sorted_groups(batches, ["_unit", "group", "_one", "_two"]):
            if len(table) > 1 and (found := compare(table)):
                yield found

    return (units.repartition("_unit").sortWithinPartitions("_unit", "group", "_one", "_two")
            .mapInArrow(run, "id long, links long, root long"))


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each key in turn, from batches sorted by it."""
    rest: list[pa.RecordBatch] = []

    def same(a: pa.RecordBatch, i: int, b: pa.RecordBatch, j: int) -> bool:
        return all(a.column(k)[i] == b.column(k)[j] for k in keys)

    for batch in batches:
        if not len(batch):
            continue
        changed = np.zeros(len(batch), bool)
        for k in keys:
            values = batch.column(k).to_numpy()
            changed[1:] |= values[1:] != values[:-1]
        cuts = [0, *np.flatnonzero(changed).tolist(), len(batch)]
        for a, b in zip(cuts, cuts[1:]):
            if rest and not same(rest[-1], 0, batch, a):
                yield pa.Table.from_batches(rest)
                rest = []
            rest.append(batch.slice(a, b - a))
    if rest:
        yield pa.Table.from_batches(rest)


def _roots(links: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that each member reaches."""
    roots = np.full(len(ids), np.iinfo(np.int64).max)
    for start in np.argsort(ids).tolist():
        if roots[start] != np.iinfo(np.int64).max:
            continue
        reached = np.zeros(len(ids), bool)
        new = np.array([start])
        while len(new):
            reached[new] = True
            new = np.flatnonzero(links[new].any(0) & ~reached)
        roots[reached] = ids[start]
    return roots


def lists(column: pa.ChunkedArray) -> list[np.ndarray]:
    """The arrays of a list column."""
    found = []
    for chunk in column.chunks:
        offsets, values = chunk.offsets.to_numpy(), chunk.values.to_numpy()
        found += [values[a:b] for a, b in zip(offsets, offsets[1:])]
    return found

"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Documents with equal shingle sets form a class, so copies cost one set. Classes that share
a MinHash band meet in the group of that band's smallest class, and a signature tree finds
the similar pairs of each group exactly. A group of any size is split into blocks: every
two blocks meet in one task, so that memory per task is bounded and no pair is left out.
Only links that join components leave a task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotgrid.llm import shingles as S
from hotgrid.llm import text as T
from hotgrid.llm.signature_tree import links
from hotgrid.llm.storage import stored
from hotgrid.operators.components import component_edges

SHARE, OF = 75, 100
BLOCK = 1000


def _describe(batch: pa.RecordBatch) -> pa.RecordBatch:
    sets = S.shingle_sets(batch.column("text"))
    size = np.diff(sets.first)
    keys = S.bands(sets)
    begin = np.concatenate(([0], np.cumsum(size > 0) * S.BANDS)).astype(np.int32)
    bands = pa.ListArray.from_arrays(pa.array(begin), pa.array(keys.reshape(-1)))
    return pa.RecordBatch.from_arrays([batch.column("row"), pa.array(size), pa.array(S.digests(sets)), bands], names=["row", "n_shingles", "class", "bands"])


def _groups(classes: DataFrame) -> DataFrame:
    """(class, group, block, block) of the groups in which each class meets others."""
    keyed = classes.select("class", F.explode("bands").alias("band"))
    shared = keyed.groupBy("band").agg(F.min("class").alias("group"), F.max("class").alias("last"))
    met = keyed.join(shared.where("group < last").drop("last"), "band").select("class", "group").distinct()
    sizes = met.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int")
    placed = met.join(sizes.where("blocks > 0"), "group").withColumn("own", own)
    others = placed.select("class", "group", "own", "blocks", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    return others.where("blocks = 1 OR own != other").select(
        "class", F.struct("group", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b")).alias("task")
    )


def _find_links(table: pa.Table) -> pa.Table:
    classes, at = np.unique(table.column("class").to_numpy(), return_index=True)
    tokens = table.column("tokens").take(pa.array(at)).to_pylist()
    pairs = np.array(links([np.frombuffer(t, np.uint64) for t in tokens], SHARE, OF), np.int64).reshape(-1, 2)
    return pa.table({"src": classes[pairs[:, 0]], "dst": classes[pairs[:, 1]]})


def group_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Label each document with the component of near duplicates that it belongs to.

    Two documents link when the sets of their 5-word shingles (words end at white space,
    without the case of A-Z) have a Jaccard similarity of 0.75 or more; a shorter text is
    one shingle. Returns ``row`` (the kept input columns), ``n_shingles``, ``class`` (equal
    for equal sets) and ``component_id``, the smallest id reachable by links.

    One row per input row. Null, empty and blank texts have no shingles and are components
    of their own. Repeated rows are copies like any others. Null ids are kept but never
    name a component that has other ids.
    """
    columns = docs.columns if keep is None else keep
    frame = T.carried(docs.withColumn("near_duplicate_id", T.column(doc_id)), text, [*columns, "near_duplicate_id"])

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_describe, T.slices(batches))

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.slices(batches):
            found = S.shingle_sets(batch.column("text"))
            right = np.flatnonzero(S.digests(found) == batch.column("class").to_numpy())
            tokens = [found.hashes[found.first[i] : found.first[i + 1]].tobytes() for i in right]
            rows = batch.take(pa.array(right))
            yield pa.RecordBatch.from_arrays([rows.column("class"), rows.column("tasks"), pa.array(tokens, pa.binary())], names=["class", "tasks", "tokens"])

    schema = T.result_schema(frame, "n_shingles long, class long, bands array<long>")
    described = stored(frame.mapInArrow(describe, schema), "shingle-classes")
    own_id = F.col("row.near_duplicate_id")
    classes = described.where("n_shingles > 0").groupBy("class").agg(F.min(own_id).alias("id"), F.any_value("bands").alias("bands"))
    tasks = _groups(classes).groupBy("class").agg(F.collect_set("task").alias("tasks"))
    wanted = tasks.join(classes.select("class", "id"), "class")
    texts = docs.select(T.column(doc_id).alias("id"), T.column(text).cast("string").alias("text"))
    found = texts.join(wanted, texts["id"].eqNullSafe(wanted["id"])).select("class", "tasks", "text")
    task_type = tasks.schema["tasks"].dataType.simpleString()
    tokens = found.mapInArrow(sets, f"class long, tasks {task_type}, tokens binary")
    pairs = tokens.select(F.explode("tasks").alias("task"), "class", "tokens").groupBy("task").applyInArrow(_find_links, "src long, dst long")
    stars = component_edges(pairs).groupBy("a").agg(F.min("b").alias("root")).withColumnRenamed("a", "class")
    labels = classes.select("class", "id").join(stars, "class", "left").select("class", "id", F.coalesce("root", "class").alias("root"))
    smallest = labels.groupBy("root").agg(F.min("id").alias("component_id"))
    named = labels.join(smallest, "root").select("class", "component_id")
    row = F.col("row").dropFields("near_duplicate_id").alias("row")
    joined = described.drop("bands").join(named, "class", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(own_id).alias("component_id")
    return joined.select(row, "n_shingles", "class", component)


def keep_one_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each component, the one that names it, with its own columns.

    Of repeated rows with that id, any one stays; texts without words are one row an id, too.
    Ids are whole numbers or null.
    """
    own_id, body = T.column(doc_id).cast("long"), T.column(text).cast("string")
    key = F.struct(F.coalesce(own_id, F.lit(0)).alias("id"), own_id.isNull().alias("none"), F.xxhash64(body).alias("body"))
    # only ids and text go through the grouping; whole rows are dealt once, to meet the chosen ids
    slim = docs.select(own_id.alias("id"), body.alias("text"), key.alias("key"))
    found = group_near_duplicates(slim, "id", "text", keep=["id", "key"])
    chosen = found.where((F.col("n_shingles") == 0) | F.col("row.id").eqNullSafe(F.col("component_id"))).select("row.key").distinct()
    rows = docs.select(F.struct(*[T.column(c) for c in docs.columns]).alias("row"), key.alias("key"))
    return rows.join(chosen, "key", "left_semi").groupBy("key").agg(F.first("row").alias("row")).select("row.*")

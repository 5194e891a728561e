"""Mix sources to target weights by pivotal dependent rounding.

Each source gets a target number of words; its documents are then wanted a
fractional number of times. The whole part is taken as it is. The fractions
are rounded in pairs: words move at random from one document's share to the
other's until one share is 0 or 1, which keeps the source's total and every
document's expectation. A source's documents are dealt to cells of about a
thousand, which leave one open share each; those meet in the cells of the next
level, until each source has one open share, which is rounded to the nearer side.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltaic.llm.words import pieces, split
from voltaic.session import ensure_checkpoint_dir

#: Documents that one cell rounds on average.
CELL_ROWS = 1000


def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For ``mapInArrow``: each document's number of words."""
    for piece in pieces(batches):
        yield pa.RecordBatch.from_pydict({"doc_id": piece.column("doc_id"), "source": piece.column("source"), "size": np.diff(split(piece.column("text")).first)})


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Each source's words and target: ``share`` of all words by weight, none above ``most`` times the source.

    Sources stand in code-point order, null last, and take the weights in
    turn. What a full source can't take is shared again by weight, which
    comes to one level: target = min(most * words, level * weight).
    """
    everything = Window.partitionBy()
    by_source = Window.orderBy(F.col("source").asc_nulls_last())
    by_fill = Window.orderBy("fill", "weight", F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_source) - 1) % len(weights)
    total = F.sum("source_size").over(everything)
    full_before = F.coalesce(F.sum("full").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn + 1).cast("int")))
            .withColumn("full", most * F.col("source_size")).withColumn("fill", F.col("full") / F.col("weight"))
            .withColumn("level", (share * total - full_before) / open_weight)
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("fill"), F.struct("fill", "level"))).over(everything)["level"])
            .select("source", "source_size", F.least("full", F.coalesce(F.col("level") * F.col("weight"), F.col("full"))).alias("target")))


def round_in_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For ``mapInArrow`` on rows sorted by cell and source: one share at most stays open in each."""
    held: dict | None = None
    for batch in batches:
        cells, sources, sizes, shares, draws = (batch.column(c).to_pylist() for c in ("cell", "source", "size", "share", "draw"))
        out, done = [], []  # positions that leave with this batch, and their shares
        if held:
            held["at"] = -1
        carried = held
        for i, (cell, source, size, share, draw) in enumerate(zip(cells, sources, sizes, shares, draws, strict=True)):
            new = {"at": i, "place": (cell, source), "size": size, "share": share}
            if held and held["place"] == new["place"]:
                up = min(size * (1 - share), held["size"] * held["share"])  # words that can move to the new one
                down = min(size * share, held["size"] * (1 - held["share"]))
                moved = up if draw * (up + down) < down else -down
                fills_new = moved == (size * (1 - share) if moved > 0 else -size * share)
                if fills_new:
                    held["share"] = min(1.0, max(0.0, held["share"] - moved / held["size"]))
                    new["share"] = float(moved > 0)
                    new, held = held, new  # the one that is still open goes on
                else:
                    new["share"] = min(1.0, max(0.0, share + moved / size))
                    held["share"] = float(moved < 0)
            if held:
                out.append(held)
            held = new
        rows = pa.Table.from_batches([batch])
        if carried:
            rows = pa.concat_tables([carried["row"], rows])
        shift = 1 if carried else 0
        take = [x["at"] + shift for x in out]
        done = [x["share"] for x in out]
        held["row"] = rows.slice(held["at"] + shift, 1)
        if out:
            left = rows.take(take)
            yield from left.set_column(left.schema.get_field_index("share"), "share", pa.array(done, pa.float64())).to_batches()
    if held:
        yield from held["row"].set_column(held["row"].schema.get_field_index("share"), "share", pa.array([held["share"]], pa.float64())).to_batches()


def draw(seed: int, level: int) -> Column:
    """A number from 0 to 1 that depends on the document, the seed and the level."""
    return F.pmod(F.xxhash64("doc_id", F.lit(seed), F.lit(level)), F.lit(1 << 52)) / float(1 << 52)


def plan_mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """Decide how often each document is taken.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are
    ignored. Returns one row per input row: ``doc_id``, ``source``, ``size``
    (words), ``source_size``, ``target``, ``copies`` (at most ``most``,
    rounded up) and ``taken`` (words, repeats counted). A null text has no
    words; a null source is a source of its own; documents without words
    carry nothing and get the whole part of their copies. The same rows and
    seed give the same mix, on any cluster.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sizes = docs.select("doc_id", "source", "text").mapInArrow(count_words, "doc_id long, source string, size long").checkpoint()
    targets = source_targets(sizes, weights, share, most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    few = targets.count() <= 10_000
    rows = (sizes.join(F.broadcast(targets) if few else targets, sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"])
            .withColumn("whole", F.floor(rate)).withColumn("share", rate - F.col("whole")))
    columns = ["doc_id", "source", "size", "source_size", "target", "whole", "share"]
    undecided = (F.col("share") > 0) & (F.col("share") < 1) & (F.col("size") > 0)
    settled, unsettled, level = [rows.filter(~undecided).withColumn("share", F.lit(0.0)).select(columns)], rows.filter(undecided).select(columns), 0
    while True:
        cells = unsettled.groupBy(F.col("source").alias("of")).agg(F.count("*").alias("open")).checkpoint()
        if (cells.agg(F.max("open")).first()[0] or 0) <= 1:
            break
        placed = (unsettled.join(F.broadcast(cells) if few else cells, F.col("source").eqNullSafe(F.col("of")))
                  .withColumn("cell", F.pmod(F.xxhash64("doc_id", F.lit(level)), F.ceil(F.col("open") / CELL_ROWS))).withColumn("draw", draw(seed, level))
                  .select(*columns, "cell", "draw").repartition("source", "cell").sortWithinPartitions("cell", "source", F.desc("size"), "doc_id"))
        kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in placed.schema)
        rounded = placed.mapInArrow(round_in_pairs, kinds).select(columns).checkpoint()
        settled.append(rounded.filter(~undecided))
        unsettled, level = rounded.filter(undecided), level + 1
    settled.append(unsettled.withColumn("share", F.round("share")))
    out = settled[0]
    for part in settled[1:]:
        out = out.union(part)
    return out.withColumn("copies", F.col("whole") + F.col("share").cast("long")).select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def take_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """The documents as often as the plan takes them; rows that share an id are each taken alike."""
    copies = plan.groupBy("doc_id").agg(F.max("copies").alias("_copies")).filter("_copies > 0")
    return (docs.join(copies, docs["doc_id"].eqNullSafe(copies["doc_id"])).drop(copies["doc_id"])
            .withColumn("_copies", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).drop("_copies"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document enters a mix of 150 % of all words, sources weighing 3, 1, 2 in turn."""
    return plan_mix(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("source")

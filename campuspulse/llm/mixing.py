"""Mix sources to target sizes by balanced sampling with the cube method.

Every document is wanted a fractional number of times: its source's target
over its source's size.  The whole part is taken outright.  What is left is an
inclusion probability, and the cube method turns the probabilities of a block
of documents into zeros and ones by steps that leave the expected number of
words and of documents unchanged.  Two documents of a block stay undecided; the
undecided of many blocks form the next blocks, until one small landing problem
of ten documents per source remains, which is settled by trying its outcomes.

Defined results: a null text has size zero; documents without words are taken
or left like others; a null source is a source of its own, ordered last;
identical rows (same id, source and text) get the same number of copies;
reruns agree, however the rows are dealt out.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campuspulse.llm.text import count_words, cut_lineage, read_table, text_of

#: Documents that one flight decides together.
BLOCK_ROWS = 4096
#: Documents of a source's last block that stay out of the flight, so that the landing has a choice of outcomes.
LANDING = 8
UNIT = ("doc_id", "source", "text_hash")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """``sizes`` (``source``, ``source_size``) with each source's ``target``.

    Sources in order of their names get the weights in turn and split ``share``
    of all sizes by them.  No target exceeds ``most`` times its source's size:
    the sources with the least room per weight are filled first, and the others
    split what remains.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*(F.lit(float(w)) for w in weights)), (F.row_number().over(in_order) - 1) % len(weights))
    room = sizes.select("source", "source_size", weight.alias("weight")).withColumn("room", most * F.col("source_size"))
    by_room = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    everything, before = Window.partitionBy(), by_room.rowsBetween(Window.unboundedPreceding, -1)
    level = (share * F.sum("source_size").over(everything) - F.coalesce(F.sum("room").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    levels = room.withColumn("level", F.when(F.col("room") >= level * F.col("weight"), level))
    common = F.max("level").over(everything)  # the first source that is not filled sets it for all after it
    return levels.select("source", "source_size",
                         F.least("room", F.coalesce(common * F.col("weight"), F.col("room"))).alias("target"))


def fly(chance: np.ndarray, size: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Move the probabilities of a block to zero or one, but for two at most.

    Three undecided documents leave one direction in which neither their
    number nor their words change; going along it, one way or the other at
    random, settles at least one of them.
    """
    chance, held, draw = chance.tolist(), [], iter(draws.tolist())
    settled = 1e-9
    for k in range(len(chance)):
        if settled < chance[k] < 1 - settled:
            held.append(k)
        while len(held) == 3:
            a, b, c = held
            way = [size[b] - size[c], size[c] - size[a], size[a] - size[b]]
            if not any(way):
                way = [1.0, -1.0, 0.0]
            up = min((1 - chance[i]) / w if w > 0 else chance[i] / -w for i, w in zip(held, way) if w)
            down = min(chance[i] / w if w > 0 else (1 - chance[i]) / -w for i, w in zip(held, way) if w)
            step = up if next(draw) * (up + down) < down else -down
            for i, w in zip(held, way):
                chance[i] += step * w
            held = [i for i in held if settled < chance[i] < 1 - settled]
    return np.where(np.abs(np.array(chance) - np.round(chance)) <= settled, np.round(chance), chance)


def land(chance: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Settle the last undecided documents: of the outcomes with the number due, the one nearest to the words due."""
    open_ = np.nonzero((chance > 0) & (chance < 1))[0]
    outcomes = np.array(list(product((0.0, 1.0), repeat=len(open_))))
    off = np.abs(outcomes.sum(axis=1) - chance[open_].sum())
    words = np.abs(outcomes @ size[open_] - chance[open_] @ size[open_])
    chance[open_] = outcomes[np.where(off <= 1, words, np.inf).argmin()]
    return chance


def _deciding(turn: int, last: bool) -> Callable[[pa.Table], pa.Table]:
    """The flight of one block, and the landing too if it is a source's last."""

    def decide(group: pa.Table) -> pa.Table:
        group = group.sort_by([("text_hash", "ascending"), ("doc_id", "ascending")])
        size = group["size"].to_numpy().astype(float)
        draws = np.random.default_rng([turn, len(group), group["text_hash"][0].as_py() & 0xFFFFFFFF])
        chance = group["chance"].to_numpy().copy()
        flying = np.nonzero((chance > 0) & (chance < 1))[0][: -LANDING if last else None]
        chance[flying] = fly(chance[flying], size[flying], draws.random(2 * len(flying) + 1))
        at = group.schema.get_field_index("chance")
        return group.set_column(at, "chance", pa.array(land(chance, size) if last else chance)).drop_columns(["block"])

    return decide


def balanced_choice(units: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``units`` (the columns of ``UNIT``, ``size``, ``chance``) with ``chance`` made zero or one."""
    schema = units.schema
    most = units.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    done, turn = None, 0
    while most:
        blocks = -(-most // block_rows)

        block = F.pmod(F.xxhash64("text_hash", "doc_id", F.lit(turn)), F.lit(blocks))
        units = cut_lineage(units.withColumn("block", block).groupBy("source", "block").applyInArrow(_deciding(turn, blocks == 1), schema))
        settled, units = units.filter("chance in (0, 1)"), units.filter("chance not in (0, 1)")
        done = settled if done is None else done.union(settled)
        most, turn = (0 if blocks == 1 else units.groupBy("source").count().agg(F.max("count")).first()[0] or 0), turn + 1
    return units if done is None else done


def mix(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text",
        weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``doc`` (a row's columns), ``size``, ``source_size``, ``target`` and ``copies``, how often the mix takes the row."""
    sized = docs.select(F.struct("*").alias("doc"), F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                        F.xxhash64(text).alias("text_hash"), count_words(text_of(text)).alias("size"))
    units = cut_lineage(sized.groupBy(*UNIT).agg(F.sum("size").alias("size")))
    targets = source_targets(units.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    targets = cut_lineage(targets).withColumn(
        "wanted", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    wanted = units.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    chance = F.col("wanted") - F.floor("wanted")
    chosen = balanced_choice(wanted.select(*UNIT, F.col("size").cast("long"), chance.alias("chance")))
    chosen = chosen.select(*(F.col(c).alias(f"of_{c}") for c in UNIT), "chance")
    return sized.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).join(
        chosen, F.expr(" and ".join(f"{c} <=> of_{c}" for c in UNIT))).select(
        "doc", "size", "source_size", "target", (F.floor("wanted") + F.col("chance")).cast("long").alias("copies"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as the mix takes it."""
    return mix(docs).filter("copies > 0").select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words the mix takes of every document, and its source's size and target."""
    return mix(read_table(spark, base, "documents")).select(
        F.col("doc.doc_id").alias("doc_id"), "size", "source_size", "target",
        (F.col("copies") * F.col("size")).alias("taken"))

"""Mixing sources to target weights by balanced sampling (the cube method).

Each document gets an expected number of copies.  The whole part is certain;
the fraction is an inclusion probability.  The cube method moves these
probabilities to 0 or 1, a few documents at a time, always in a direction that
changes neither the expected number of words nor of documents.  Blocks of a
source are worked on side by side, what each block leaves undecided forms new
blocks, and a dozen documents per source are chosen last so that the totals fit.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docket.llm.expressions import words
from docket.session import checkpoint_root, numbered

#: Documents of a source that one task balances at a time.
BLOCK = 5000
#: Documents that wait for the last choice of a source.
LANDING = 10
_EDGE = 1e-9


def _direction(sizes: list[float]) -> tuple[float, float, float]:
    """A way to change three probabilities that keeps their sum and total size."""
    a, b, c = sizes
    way = (c - b, a - c, b - a)
    most = max(map(abs, way))
    return (way[0] / most, way[1] / most, way[2] / most) if most else (1.0, -1.0, 0.0)


def balance(size: np.ndarray, chance: np.ndarray, rng: np.random.Generator, land: bool) -> np.ndarray:
    """Move inclusion probabilities to 0 or 1; at most two stay fractional.

    The sums of ``chance`` and ``chance * size`` stay as they are.  With
    ``land`` all are decided: a few documents of various sizes wait until the
    others are done, and then join the last two in the choice whose size and
    number come nearest to what is due.
    """
    p, draw = chance.astype(float).tolist(), rng.random(len(chance)).tolist()
    s, active = size.astype(float).tolist(), []
    open_rows = np.flatnonzero((chance > _EDGE) & (chance < 1 - _EDGE))
    waiting = {*open_rows[np.linspace(0, len(open_rows) - 1, min(LANDING, len(open_rows))).astype(int)]} if land else set()
    for i in range(len(p)):
        if not _EDGE < p[i] < 1 - _EDGE:
            p[i] = float(round(p[i]))
            continue
        if i in waiting:
            continue
        active.append(i)
        while len(active) == 3:
            way = _direction([s[j] for j in active])
            up = min((1 - p[j]) / w if w > 0 else -p[j] / w for j, w in zip(active, way, strict=True) if w)
            down = min(p[j] / w if w > 0 else (p[j] - 1) / w for j, w in zip(active, way, strict=True) if w)
            step = up if draw[i] * (up + down) < down else -down
            for j, w in zip(active, way, strict=True):
                p[j] = min(1.0, max(0.0, p[j] + step * w))
                if not _EDGE < p[j] < 1 - _EDGE:
                    p[j] = float(round(p[j]))
            active = [j for j in active if 0 < p[j] < 1]
    if land:
        last = np.array(active + sorted(waiting), np.int64)
        out, due = np.array(p), np.array(p)[last]
        picks = np.arange(1 << len(last))[:, None] >> np.arange(len(last)) & 1
        miss = np.abs((picks - due) @ size[last].astype(float)) + np.abs((picks - due).sum(axis=1))
        out[last] = picks[miss.argmin()]
        return out
    return np.array(p)


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """One row ``(source, source_size, n, target)`` per source.

    Sources in code point order, null last, get the ``weights`` in turn.  They
    share ``share`` times all words by weight, but none gets more than
    ``most`` times its own; what that leaves over is shared again.
    """
    checkpoint_root(sizes.sparkSession)
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    # Numbered within ranges of sources, so that no task holds them all.
    ranged = totals.withColumn("last", F.col("source").isNull()).repartitionByRange("last", "source").withColumn(
        "part", F.spark_partition_id()).checkpoint()
    before, offset = 0, {}
    for part, n in sorted(ranged.groupBy("part").count().collect()):
        offset[part], before = before, before + n
    if not offset:
        return ranged.select("source", "source_size", "n", F.lit(0.0).alias("target"))
    shift = F.element_at(F.create_map(*[F.lit(x) for pair in offset.items() for x in pair]), F.col("part"))
    place = shift + F.row_number().over(Window.partitionBy("part").orderBy("last", "source")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    weighted = ranged.select("source", "source_size", "n", weight.alias("weight")).checkpoint()

    level, full = 0.0, -1
    cap = F.col("source_size") * float(most)
    while True:
        capped = cap <= level * F.col("weight")
        now = weighted.agg(
            F.sum("source_size"), F.count_if(capped), F.sum(F.when(capped, cap).otherwise(0.0)),
            F.sum(F.when(capped, 0.0).otherwise(F.col("weight")))).first()
        if now[1] == full or not now[3]:
            break
        full, level = now[1], (share * now[0] - now[2]) / now[3]
    return weighted.select("source", "source_size", "n", F.least(cap, level * F.col("weight")).alias("target"))


def _mover(turn: int, block: int) -> Callable[[tuple, pa.Table], pa.Table]:
    """Balances one block of a source, largest documents first."""

    def move(key: tuple, part: pa.Table) -> pa.Table:
        source, number = (k.as_py() for k in key)
        part = part.sort_by([("size", "descending"), ("id", "descending")])
        rng = np.random.default_rng([zlib.crc32(str(source).encode()), number, turn])
        blocks = part["blocks"][0].as_py()
        chance = balance(part["size"].to_numpy(), part["chance"].to_numpy(), rng, land=blocks == 1)
        for name, new in (("chance", chance), ("blocks", np.full(len(part), -(-2 * blocks // block)))):
            part = part.set_column(part.column_names.index(name), name, pa.array(new))
        return part

    return move


def balanced_copies(rows: DataFrame, block: int = BLOCK, apart: tuple[Column, ...] = ()) -> DataFrame:
    """Turn ``expected`` copies into whole numbers ``copies``, balanced by source.

    ``rows`` has at least ``source``, ``size``, ``expected``, ``n`` (documents
    of the source) and ``id``, which orders rows of one size and so makes
    reruns agree.  A document gets ``expected`` copies rounded up or down.
    Other columns are kept.  ``apart`` deals rows to different blocks that
    ``id`` and ``size`` would send to the same one.
    """
    checkpoint_root(rows.sparkSession)
    whole = F.floor("expected")
    left = rows.withColumn("copies", whole).withColumn("chance", F.col("expected") - whole)
    done, turn = left.filter("chance = 0"), 0
    left = left.filter("chance > 0").withColumn("blocks", F.ceil(F.col("n") / block))
    while True:
        dealt = left.withColumn("block", F.pmod(F.xxhash64("id", "size", F.lit(turn), *apart), F.col("blocks")))
        moved = dealt.groupBy("source", "block").applyInArrow(_mover(turn, block), dealt.schema).drop("block").checkpoint()
        done = done.unionByName(
            moved.filter("chance in (0, 1)").withColumn("copies", F.col("copies") + F.col("chance").cast("bigint")).drop("blocks"))
        left, turn = moved.filter("chance not in (0, 1)"), turn + 1
        if left.isEmpty():
            return done.drop("chance", "expected", "n")


def n_words(text: Column) -> Column:
    return F.size(words(text)).cast("bigint")


def mix_report(
    docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """Per document the words that a mix of all sources takes from it.

    Sizes are words.  The mix has ``share`` times as many words as there are;
    see ``source_targets`` for how sources share them.  Every document is
    taken a whole number of times, at most ``most`` rounded up.  The words
    taken from a source differ from its target by less than the size of a
    few of its smallest documents.

    Null and empty texts have size 0 and take nothing.  Documents without a
    source are a source of their own.  Repeated rows are balanced one by one.
    An empty table gives an empty result.
    """
    return _mixed(docs, weights, share, most).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def _mixed(
    docs: DataFrame, weights: tuple[float, ...], share: float, most: float, also: tuple[str, ...] = (), apart: tuple[Column, ...] = ()
) -> DataFrame:
    """The copies of each row, with the columns ``also`` of ``docs``."""
    sizes = docs.select(F.col("doc_id").alias("id"), "source", n_words(F.col("text")).alias("size"), *also).checkpoint()
    targets = source_targets(sizes, list(weights), share, most)
    joined = sizes.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source"))).select(
        "id", "d.source", "size", "source_size", "n", "target", *also,
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("expected"))
    return balanced_copies(joined, apart=apart)


def mix_documents(
    docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """The documents that a mix takes, with a column ``copies``: how many times.

    See ``mix_report`` for the options.  Each row has its own copies, also if
    its id is null or repeated.  A column of ``docs`` already named ``copies``
    is replaced.
    """
    checkpoint_root(docs.sparkSession)
    rows = numbered(docs.drop("copies"), "mix")
    number = rows.columns[-1]
    # Many rows may have no id; their numbers spread them over the blocks.
    apart = F.when(F.col("id").isNull(), F.col(number))
    taken = _mixed(rows, weights, share, most, (number,), (apart,)).filter("copies > 0")
    return rows.join(taken.select(number, "copies"), number).drop(number)

"""Two-way additive models fitted across many tasks.

A value is a common mean plus an effect of each of two factors, say driver and
car. The effects that minimise squared errors plus squared effects solve a
linear system whose matrix has a row for every level of both factors. It is
never built. The first factor is eliminated, since given the other one each of
its effects is a plain quotient, and the rest is solved by conjugate gradients,
which only need sums over the pairs of levels that occur.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.workspace import checkpoint_root

#: Greatest error of an effect, in units of the value.
ACCURACY = 1e-4
MOST_STEPS = 500


def _pairs(rows: DataFrame, first: str, second: str, value: str) -> DataFrame:
    """One row for each pair of levels: count and sum, and those of its whole first level."""
    level = Window.partitionBy("first")
    return (rows.groupBy(F.col(first).alias("first"), F.col(second).alias("second"))
            .agg(F.count(F.lit(1)).cast("double").alias("n"), F.sum(value).cast("double").alias("total"))
            .withColumns({"level_n": F.sum("n").over(level), "level_total": F.sum("total").over(level)}))


def _applied(pairs: DataFrame, state: DataFrame, vector: str) -> DataFrame:
    """(second, pulled): what ``vector`` moves each second level by, through the first ones."""
    moved = F.sum(F.col("n") * F.col(vector)).over(Window.partitionBy("first"))
    return (pairs.join(state.select("second", vector), "second")
            .select("second", (F.col("n") * moved / (F.col("level_n") + 1)).alias("part"))
            .groupBy("second").agg(F.sum("part").alias("pulled")))


def two_way_effects(rows: DataFrame, first: str, second: str, value: str,
                    accuracy: float = ACCURACY) -> tuple[float | None, DataFrame]:
    """The common mean, and (``first``, n, total, effect) for each level of the first factor.

    The penalty makes every eigenvalue of the system 1 at least, so no effect is
    further off than the length of the residual, which ends the search. Rows must have both levels and a value. The pairs of levels are kept with
    their first level together, so a step costs one pass over them and one
    exchange of sums for each second level. Every step is stored in the
    checkpoint folder. An empty table has no mean and no levels.
    """
    checkpoint_root(rows.sparkSession)
    pairs = _pairs(rows, first, second, value).checkpoint().repartition("first").persist()
    try:
        over = F.col("n") / (F.col("level_n") + 1)
        state = pairs.groupBy("second").agg(
            (F.sum("n") + 1).alias("weight"), F.sum(F.col("n") * over).alias("own"),
            (F.sum("n") - F.sum(over * F.col("level_n"))).alias("common"),
            (F.sum("total") - F.sum(over * F.col("level_total"))).alias("r"),
        ).withColumn("scale", F.col("weight") - F.col("own")).withColumns({c: F.lit(0.0) for c in ("x", "p", "s")})
        state = state.checkpoint()
        sums = state.agg(F.sum("common").alias("h"), F.sum("r").alias("r")).first()
        if sums.h is None:
            return None, pairs.select(F.col("first").alias(first), "n", "total", F.col("n").alias("effect")).limit(0)
        # The mean is one more unknown, kept here as plain numbers.
        h, mean = sums.h, {"x": 0.0, "p": 0.0, "s": 0.0, "r": sums.r}
        before, step = 0.0, 1.0
        for _ in range(MOST_STEPS):
            state = state.withColumn("z", F.col("r") / F.col("scale"))
            pulled = _applied(pairs, state, "z")
            state = state.join(pulled, "second").withColumn(
                "w", F.col("weight") * F.col("z") - F.col("pulled")).drop("pulled").checkpoint()
            dot = lambda a, b: F.sum(F.col(a) * F.col(b))
            rr, rz, wz, gz = state.agg(dot("r", "r"), dot("r", "z"), dot("w", "z"), dot("common", "z")).first()
            if rr + mean["r"] ** 2 <= accuracy ** 2:
                break
            z = mean["r"] / h
            w = h * z + gz
            size = rz + mean["r"] * z
            follow = size / before if before else 0.0
            step = size / (wz + z * gz + z * w - (follow * size / step if before else 0.0))
            before = size
            mean["p"], mean["s"] = z + follow * mean["p"], w + follow * mean["s"]
            mean["x"], mean["r"] = mean["x"] + step * mean["p"], mean["r"] - step * mean["s"]
            state = (state.withColumn("p", F.col("z") + follow * F.col("p"))
                     .withColumn("s", F.col("w") + z * F.col("common") + follow * F.col("s"))
                     .withColumn("x", F.col("x") + step * F.col("p"))
                     .withColumn("r", F.col("r") - step * F.col("s")).drop("z", "w"))
        else:
            raise ArithmeticError(f"no solution within {MOST_STEPS} steps")
        found = pairs.join(state.select("second", "x"), "second").groupBy("first").agg(
            F.sum("n").alias("n"), F.sum("total").alias("total"), F.sum(F.col("n") * F.col("x")).alias("others"))
        effect: Column = (F.col("total") - mean["x"] * F.col("n") - F.col("others")) / (F.col("n") + 1)
        return mean["x"], found.select(F.col("first").alias(first), "n", "total", effect.alias("effect")).checkpoint()
    finally:
        pairs.unpersist()

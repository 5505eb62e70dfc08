"""What changes a player's risk of dying: a proportional-hazards model over all players of recorded matches."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropzone.functions import lenient_int
from dropzone.operators import current_rows, unique_events

COVARIATES = ("team_size", "points")
SLICE_MICROS = 1_000_000
MOST_STEPS = 50
TOLERANCE = 1e-9
RESULT = "covariate string, coefficient double, std_error double, hazard_ratio double"


def observed_players(export: DataFrame, matches: DataFrame, feed: DataFrame) -> DataFrame:
    """Players of matches with a record and telemetry: ``time`` observed in microseconds, whether they ``died``, and the covariates.

    Survivors are observed for the length of the match.  ``points`` are counted
    in hundreds; players without readable points are left out.
    """
    rows = current_rows(export.select("Id", "loadedAt", "matchId", "groupId", "rankPoints", "winPoints"))
    rows = rows.withColumn("team_size", F.count("*").over(Window.partitionBy("matchId", "groupId")))
    rank, win = lenient_int("rankPoints"), lenient_int("winPoints")
    rows = rows.where(rank.isNotNull() & win.isNotNull()).select("Id", "matchId", "team_size", (F.greatest(rank, win) / 100).alias("points"))
    events = unique_events(feed.select("event_id", "receivedAt", "matchId", "eventTime", "victimId"))
    deaths = events.groupBy("matchId", F.col("victimId").alias("Id")).agg(F.min("eventTime").alias("death"))
    seen = matches.join(feed.select("matchId").distinct(), "matchId", "left_semi").select("matchId", "startedAt", "matchDuration")
    fates = rows.join(seen, "matchId").join(deaths, ["matchId", "Id"], "left")
    lived = F.unix_micros("death") - F.unix_micros("startedAt")
    return fates.select(
        F.coalesce(lived, F.col("matchDuration").cast("long") * 1_000_000).alias("time"), F.col("death").isNotNull().alias("died"), F.col("team_size").cast("double").alias("team_size"), "points"
    )


def _at_risk(players: DataFrame, names: tuple[str, ...], centre: np.ndarray, spread: np.ndarray, beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log-likelihood, its gradient and the information at ``beta``, for covariates scaled by ``centre`` and ``spread``.

    Everybody observed at least as long as a player who died was at risk then.
    The sums over these sets are running sums from the longest time down: first
    over slices of a second, whose number depends on the length of a match, then
    within each slice.
    """
    p = len(names)
    xs = [(F.col(c) - float(m)) / float(s) for c, m, s in zip(names, centre, spread, strict=True)]
    risk = F.exp(sum((x * float(b) for x, b in zip(xs, beta, strict=True)), F.lit(0.0)))
    pairs = [(i, j) for i in range(p) for j in range(i, p)]
    sums = {"w": risk} | {f"w{i}": risk * x for i, x in enumerate(xs)} | {f"w{i}_{j}": risk * xs[i] * xs[j] for i, j in pairs}
    dead = {f"x{i}": F.when(F.col("died"), x).otherwise(0.0) for i, x in enumerate(xs)}
    times = players.select("time", F.col("died").cast("long").alias("deaths"), *(e.alias(n) for n, e in (sums | dead).items())).groupBy("time")
    times = times.agg(*(F.sum(n).alias(n) for n in ("deaths", *sums, *dead))).withColumn("slice", F.floor(F.col("time") / SLICE_MICROS))
    slices = times.groupBy("slice").agg(*(F.sum(n).alias(n) for n in sums))
    longer = Window.orderBy(F.col("slice").desc()).rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("slice", *(F.coalesce(F.sum(n).over(longer), F.lit(0.0)).alias(f"later_{n}") for n in sums))
    within = Window.partitionBy("slice").orderBy(F.col("time").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sets = times.select("slice", "deaths", *dead, *(F.sum(n).over(within).alias(n) for n in sums)).join(slices, "slice").where("deaths > 0")
    sets = sets.select("deaths", *dead, *((F.col(n) + F.col(f"later_{n}")).alias(n) for n in sums))
    d, w = F.col("deaths"), F.col("w")
    means = [F.col(f"w{i}") / w for i in range(p)]
    row = sets.agg(
        F.sum(sum((F.col(f"x{i}") * float(b) for i, b in enumerate(beta)), F.lit(0.0)) - d * F.log(w)),
        *(F.sum(F.col(f"x{i}") - d * means[i]) for i in range(p)),
        *(F.sum(d * (F.col(f"w{i}_{j}") / w - means[i] * means[j])) for i, j in pairs),
    ).first()
    information = np.zeros((p, p))
    for (i, j), value in zip(pairs, row[1 + p :], strict=True):
        information[i, j] = information[j, i] = value
    return row[0], np.array(row[1 : 1 + p]), information


def proportional_hazards(players: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """Cox model of ``time`` and ``died`` on the columns ``names``: coefficient, standard error and hazard ratio of each.

    Deaths at the same time share one risk set (Breslow's rule).  All values are
    null where no unique finite solution exists: without deaths, with constant
    or dependent covariates, or where a covariate orders the deaths perfectly.
    ``players`` is read once per step, so it should be a stored table.
    """
    spark = players.sparkSession
    none = spark.createDataFrame([(c, None, None, None) for c in names], RESULT)
    first = players.agg(F.count_if("died"), *(F.avg(c) for c in names), *(F.stddev_pop(c) for c in names)).first()
    deaths, centre, spread = first[0], first[1 : 1 + len(names)], first[1 + len(names) :]
    if not deaths or not all(s and s > 1e-12 * abs(m) for m, s in zip(centre, spread, strict=True)):
        return none
    spread, beta, step = np.array(spread), np.zeros(len(names)), np.zeros(len(names))
    best = -np.inf
    for _ in range(MOST_STEPS):
        likelihood, gradient, information = _at_risk(players, names, centre, spread, beta + step)
        if not likelihood >= best - 1e-9 * abs(best):  # the step went too far
            step = step / 2
            continue
        beta, best = beta + step, likelihood
        if np.linalg.eigvalsh(information)[0] < 1e-9 * deaths:
            return none
        step = np.linalg.solve(information, gradient)
        if np.abs(step).max() < TOLERANCE:
            errors = np.sqrt(np.diag(np.linalg.inv(information))) / spread
            found = zip(names, (beta / spread).tolist(), errors.tolist(), np.exp(beta / spread).tolist(), strict=True)
            return spark.createDataFrame(list(found), RESULT)
    return none

"""Mix document sources to target weights by Pareto order sampling.

Every document has an expected number of copies: its source's target over the
source's size, more for documents that are preferred, never above a maximum.
The whole part is taken for certain. For the remaining fraction, the inclusion
probability, documents are ranked by their random odds over their inclusion
odds, and the first ones are taken until the source's target is full. The
sample's size is therefore fixed while documents keep unequal probabilities.

The random number depends on the document id alone, so reruns agree. Ranks are
counted in fixed intervals; only the interval in which a source becomes full is
looked at document by document.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harbourline.llm.text import stable_uniform

PREFERENCE_STEPS = 64
INTERVALS = 4096
LEAST_CANDIDATES = 256
CLASS_SCHEMA = (
    "mix_source string, mix_step int, source_size long, target double, whole int, chance double, scale double, "
    "sure_until int, open_until int, open_words long"
)
KEY = ["mix_source", "mix_id", "mix_size"]


@dataclass
class MixPlan:
    """``classes``: what holds for each source and preference step; ``chosen``: documents taken where a source gets full."""

    classes: DataFrame
    chosen: DataFrame
    seed: int


def share_targets(sizes: dict[str | None, int], weights: list[float], max_copies: int) -> dict[str | None, float]:
    """Targets that share the total by weight; none exceeds ``max_copies`` times its source's size.

    Weights repeat over the sources in code point order, null last. What a full
    source cannot take is shared again among the others by their weights.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    targets: dict[str | None, float] = {}
    free, left = set(names), float(sum(sizes.values()))
    while free:
        total = sum(weight[s] for s in free)
        full = {s for s in free if left * weight[s] / total > max_copies * sizes[s]}
        if not full:
            return targets | {s: left * weight[s] / total for s in free}
        for s in full:
            targets[s] = float(max_copies * sizes[s])
        left -= sum(targets[s] for s in full)
        free -= full
    return targets


def _expected_copies(words: dict[int, int], target: float, max_copies: int) -> dict[int, float]:
    """Copies for each preference step: in proportion to the step, up to the maximum, adding up to the target."""
    size = sum(words.values())
    if target >= max_copies * size:
        return {k: float(max_copies) for k in words}
    left, capped = target, set()
    while True:
        mass = sum(n * k for k, n in words.items() if k not in capped)
        factor = left / mass if mass else 0.0
        over = {k for k in words if k not in capped and factor * k > max_copies}
        if not over:
            return {k: float(max_copies) if k in capped else factor * k for k in words}
        capped |= over
        left -= max_copies * sum(words[k] for k in over)


def _with_keys(docs: DataFrame, id_col: str, source_col: str, size: Column, preference: Column) -> DataFrame:
    step = F.greatest(F.lit(1), F.least(F.lit(PREFERENCE_STEPS), F.ceil(preference * PREFERENCE_STEPS)))
    return docs.withColumns({
        "mix_id": F.col(id_col), "mix_source": F.col(source_col), "mix_size": size.cast("long"),
        "mix_step": F.coalesce(step, F.lit(1)).cast("int"),
    })


def _with_rank(rows: DataFrame, classes: DataFrame, seed: int) -> DataFrame:
    """Add what holds for the row's class, and its rank: random odds over inclusion odds, mapped to 0 to 1."""
    classes = classes.withColumnsRenamed({"mix_source": "class_source", "mix_step": "class_step"})
    same = F.col("mix_source").eqNullSafe(F.col("class_source")) & (F.col("mix_step") == F.col("class_step"))
    u = stable_uniform(F.col("mix_id"), seed=seed)
    odds = u / (1 - u) * (1 - F.col("chance")) / F.nullif(F.col("chance"), F.lit(0.0)) * F.col("scale")
    rank = F.coalesce(odds / (1 + odds), F.lit(1.0))
    interval = F.when(F.col("chance") > 0, F.least(F.floor(rank * INTERVALS), F.lit(INTERVALS - 1))).otherwise(INTERVALS)
    return (rows.join(classes, same).drop("class_source", "class_step")
            .withColumn("mix_rank", rank).withColumn("mix_interval", interval.cast("int")))


def _fill_source(candidates: pd.DataFrame) -> pd.DataFrame:
    """Go through one source's candidates by rank and take each that still fits into its open words.

    Last comes the one that fills the rest best, if that is closer than leaving it.
    """
    left, taken = int(candidates["open_words"].iloc[0]), []
    candidates = candidates.sort_values(["mix_rank", "mix_id", "mix_size"])
    sizes = candidates["mix_size"] * candidates["n_rows"]
    for words in sizes.tolist():
        taken.append(words <= left)
        left -= words if taken[-1] else 0
    taken = np.array(taken)
    beyond = np.where(taken, np.inf, sizes.to_numpy() - left)
    if beyond.min() < left:
        taken[beyond.argmin()] = True
    return candidates.loc[taken, KEY]


def plan_mix(rows: DataFrame, id_col: str, source_col: str, size: Column, weights: list[float],
             max_copies: int = 3, preference: Column | None = None, seed: int = 0) -> MixPlan:
    """Plan how many copies of each document the mix takes.

    ``weights`` repeat over the sources in code point order (see ``share_targets``).
    ``preference``, from 0 to 1 and rounded up to 64 steps, raises the expected
    copies of a document against others of its source; null counts as the least.
    The driver holds the sizes of each source, a mixture's components, but no
    documents. Repeated rows of one document are taken or left together.
    """
    spark: SparkSession = rows.sparkSession
    keyed = _with_keys(rows, id_col, source_col, size, F.lit(1.0) if preference is None else preference)
    keyed = keyed.select("mix_id", "mix_source", "mix_size", "mix_step")
    words: dict[str | None, dict[int, int]] = defaultdict(dict)
    for r in keyed.groupBy("mix_source", "mix_step").agg(F.sum("mix_size").alias("words")).collect():
        words[r["mix_source"]][r["mix_step"]] = r["words"]
    sizes = {s: sum(w.values()) for s, w in words.items()}
    targets = share_targets(sizes, weights, max_copies)

    classes, fill_up = [], {}
    for source, by_step in words.items():
        copies = _expected_copies(by_step, targets[source], max_copies)
        whole = {k: int(c + 1e-9) for k, c in copies.items()}
        chance = {k: max(0.0, c - whole[k]) if c - whole[k] > 1e-9 else 0.0 for k, c in copies.items()}
        fill_up[source] = round(targets[source] - sum(whole[k] * by_step[k] for k in by_step))
        open_size = sum(by_step[k] for k in by_step if chance[k])
        mean = sum(chance[k] * by_step[k] for k in by_step) / open_size if open_size else 0.5
        classes += [(source, k, sizes[source], targets[source], whole[k], chance[k], mean / (1 - mean)) for k in by_step]

    ranked = _with_rank(keyed, spark.createDataFrame([(*c, 0, 0, 0) for c in classes], CLASS_SCHEMA), seed)
    found = ranked.filter("chance > 0").groupBy("mix_source", "mix_interval").agg(F.sum("mix_size").alias("words"), F.count("*").alias("n")).collect()
    intervals: dict[str | None, dict[int, tuple[int, int]]] = defaultdict(dict)
    for r in found:
        intervals[r["mix_source"]][r["mix_interval"]] = (r["words"], r["n"])
    cuts = {}
    for source in words:
        left, sure, seen = fill_up[source], 0, 0
        by_interval = sorted(intervals[source].items())
        while by_interval and by_interval[0][1][0] <= left and len(by_interval) > 1 and sum(n for _, (_, n) in by_interval[1:]) >= LEAST_CANDIDATES:
            left -= by_interval[0][1][0]
            sure = by_interval.pop(0)[0] + 1
        until = sure
        for k, (_, n) in by_interval:
            if seen >= LEAST_CANDIDATES:
                break
            seen, until = seen + n, k + 1
        cuts[source] = (sure, until, left)
    plan = spark.createDataFrame([(*c, *cuts[c[0]]) for c in classes], CLASS_SCHEMA)
    candidates = (_with_rank(keyed, plan, seed).filter("mix_interval >= sure_until AND mix_interval < open_until")
                  .groupBy(*KEY, "mix_rank", "open_words").agg(F.count("*").alias("n_rows")))
    schema = candidates.select(*KEY).schema
    return MixPlan(plan, candidates.groupBy("mix_source").applyInPandas(_fill_source, schema), seed)


def apply_mix(docs: DataFrame, plan: MixPlan, id_col: str, source_col: str, size: Column,
              preference: Column | None = None) -> DataFrame:
    """Add ``copies``, how often the mix takes the document, with its ``source_size`` and ``target``.

    Sizes and preferences must be those that the plan was made with. Columns of
    these names are replaced.
    """
    added = ("copies", "source_size", "target")
    keyed = _with_keys(docs, id_col, source_col, size, F.lit(1.0) if preference is None else preference)
    whole_row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("mix_row")
    ranked = _with_rank(keyed.select(whole_row, *KEY, "mix_step"), plan.classes, plan.seed)
    chosen = plan.chosen.select(F.struct(*[F.col(c) for c in KEY]).alias("chosen_key"))
    joined = ranked.join(chosen, F.struct(*[F.col(c) for c in KEY]).eqNullSafe(F.col("chosen_key")), "left")
    sampled = (F.col("mix_interval") < F.col("sure_until")) | F.col("chosen_key").isNotNull()
    return joined.withColumn("copies", F.col("whole") + sampled.cast("int")).select(
        *[F.col(f"mix_row.`{c}`").alias(c) for c in docs.columns if c not in added], *added)

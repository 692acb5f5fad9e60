"""Mix data sources according to target weights that change during training.

Training time is the fraction of the stream consumed, from 0 to 1. Each source's weight schedule is integrated: the
total area determines how many words the source contributes, and the area up to a given time is its cumulative demand.
A source's documents are placed in pseudorandom order and repeated as needed. Inverting the demand curve gives each
document's scheduled time, and the demand of all sources at that time is its position in the training stream. No step
processes documents sequentially in stream order, so the only global operation is a range sort.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.naming import named_exprs
from tallyhouse.llm.frames import quoted_column, pack_columns, unpack_columns
from tallyhouse.llm.tasks import run_slices, prepare_workers
from tallyhouse.operators.ordered import add_running_columns
from tallyhouse.operators.rows import deduplicate
from tallyhouse.operators.sizing import get_shuffle_partitions
from tallyhouse.scratch import materialize
from tallyhouse.session import create_local_dataframe

MAX_SOURCES = 100_000
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_PACE_STEPS, _PACE_ROUNDS, _TINY = 128, 50, 1e-100
_SOURCE_PLAN_SCHEMA = (
    "planned string, source_no int, source_size long, source_end long, target double"
)


@dataclass(frozen=True)
class WeightSchedule:
    """A piecewise linear schedule of weights at strictly increasing ``times`` from 0 to 1."""

    times: tuple[float, ...]
    weights: tuple[float, ...]

    def __post_init__(self):
        increasing = (
            len(self.times) == len(self.weights) > 1 and (np.diff(self.times) > 0).all()
        )
        if not (
            increasing
            and (self.times[0], self.times[-1]) == (0, 1)
            and all(0 <= w < np.inf for w in self.weights)
        ):
            raise ValueError(
                "A schedule needs rising times from 0 to 1, each with a weight of at least 0"
            )

    @classmethod
    def ramp(cls, first: float, last: float) -> "WeightSchedule":
        return cls((0, 1), (first, last))

    def area(self, times: np.ndarray | float = 1.0) -> np.ndarray:
        """Return the integral of the weight from 0 to each time."""
        starts, weights, slopes, areas = self._segments()
        segment = np.searchsorted(starts, times, side="right") - 1
        elapsed = times - starts[segment]
        return areas[segment] + elapsed * (
            weights[segment] + slopes[segment] * elapsed / 2
        )

    def time_of(self, areas: np.ndarray) -> np.ndarray:
        """Return the earliest time at which the integral reaches each area."""
        starts, weights, slopes, cumulative_areas = self._segments()
        segment = np.maximum(np.searchsorted(cumulative_areas, areas) - 1, 0)
        remaining = areas - cumulative_areas[segment]
        weight = weights[segment]
        # This form of the quadratic formula stays exact when the slope is 0.
        rate = (
            weight + np.sqrt(np.maximum(weight**2 + 2 * slopes[segment] * remaining, 0))
        ) / 2
        return np.minimum(
            starts[segment]
            + np.divide(remaining, rate, out=np.zeros(len(areas)), where=rate > 0),
            1,
        )

    def _segments(self) -> tuple[np.ndarray, ...]:
        times = np.array(self.times, float)
        weights = np.array(self.weights, float)
        areas = np.diff(times) * (weights[:-1] + weights[1:]) / 2
        return (
            times[:-1],
            weights[:-1],
            np.diff(weights) / np.diff(times),
            np.cumsum(np.append(0, areas[:-1])),
        )


def allocate_capped_budget(
    budget: float, weights: np.ndarray, caps: np.ndarray
) -> np.ndarray:
    """Allocate ``budget`` in proportion to ``weights``, redistributing any excess until no share exceeds its cap."""
    shares = np.zeros(len(weights))
    active = weights > 0
    while active.any():
        shares[active] = (
            (budget - shares[~active].sum()) * weights[active] / weights[active].sum()
        )
        over_cap = shares > caps
        if not over_cap.any():
            break
        shares[over_cap], active = caps[over_cap], active & ~over_cap
    return shares


def normalize_schedules(
    targets: Mapping[WeightSchedule, float],
) -> dict[WeightSchedule, WeightSchedule]:
    """Rescale schedules to word rates that integrate to their ``targets`` and sum to a constant total rate.

    Weights are relative: increasing one reduces the others' shares. Rates are therefore rescaled alternately per time
    step and per schedule (iterative proportional fitting). Targets are met exactly even if a constant total rate is
    infeasible.
    """
    times = np.unique(
        np.concatenate(
            [np.linspace(0, 1, _PACE_STEPS + 1), *(sched.times for sched in targets)]
        )
    )
    rates = np.array(
        [np.interp(times, sched.times, sched.weights) for sched in targets]
    ).reshape(-1, len(times))
    for _ in range(_PACE_ROUNDS):
        rates /= np.maximum(rates.sum(axis=0), _TINY)
        rates *= (
            list(targets.values()) / np.maximum(np.trapezoid(rates, times), _TINY)
        )[:, None]
    return {
        sched: WeightSchedule(tuple(times), tuple(sched_rates))
        for sched, sched_rates in zip(targets, rates)
    }


@dataclass(frozen=True)
class Curriculum:
    """A data mixing plan. It contains no text; `arrange` joins that back in.

    ``documents`` has ``id``, ``key``, ``source``, ``size`` (in words), ``source_size`` and the source's ``target``.
    ``sequence`` has one row per document occurrence, sorted by ``position``: ``id``, ``key``, ``size``, ``epoch``
    (zero-based), ``time`` and ``position``, the approximate number of words before the document's midpoint.
    ``n_words`` is the planned length of the stream.
    """

    documents: DataFrame
    sequence: DataFrame
    n_words: float
    identity: dict[str, Column]

    def usage(self) -> DataFrame:
        """Return each document with its sampled word count (``taken``, including repeats) and ``first_position``."""
        stats = self.sequence.groupBy("key").agg(
            *named_exprs(taken="sum(size)", first_position="min(position)")
        )
        return (
            self.documents.join(stats, "key", "left").fillna({"taken": 0}).drop("key")
        )

    def arrange(self, docs: DataFrame, with_positions: bool = True) -> DataFrame:
        """Return the planned ``docs`` in training order, optionally with ``epoch`` and ``position``.

        There is one row per occurrence. Text is shuffled twice: once to join with its positions and once to sort by
        them. Partitions have roughly equal word counts.
        """
        # The join only reuses the preceding shuffle if both join keys have identical types, including nullability.
        packed = pack_columns(docs, **self.identity).withColumn(
            "key", F.col("key").cast(self.sequence.schema["key"].dataType)
        )
        joined = deduplicate(packed, ["key"], "id").join(
            self.sequence.select("key", "epoch", "position"), "key"
        )
        return unpack_columns(
            _sort_by_position(joined, self.n_words),
            *(["epoch", "position"] if with_positions else []),
        )


def plan_curriculum(
    docs: DataFrame,
    get_schedule: Callable[[int, str | None], WeightSchedule],
    budget_ratio: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> Curriculum:
    """Plan a stream of ``budget_ratio`` times the corpus word count, using each document at most ``max_epochs`` times.

    ``get_schedule`` receives each source's index and name. Sources are indexed in code point order, with null as a
    separate, final source. More than `MAX_SOURCES` sources raises a ``ValueError``. Documents are never split, so a
    source deviates from its target by at most half a document. The plan is deterministic for a given ``seed``
    regardless of partitioning, and position ties are broken by the document's hash.

    Null or empty text has size 0 and is never sampled. Rows are deduplicated on id, source and text; ids may be null.
    Empty input produces an empty plan, and other columns are ignored.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    id_ = quoted_column(id_column)
    text = quoted_column(text_column, "string")
    source = quoted_column(source_column, "string")
    key_columns = {
        "id": id_,
        "key": F.struct(
            id_.alias("id"), F.xxhash64(source, source.isNull(), text).alias("hash")
        ),
    }
    size = F.nvl(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    doc_sizes = materialize(
        pack_columns(docs, **key_columns, source=source, size=size)
        .drop("row")
        .distinct(),
        "sizes",
    )

    source_totals = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size"))
        .orderBy(F.asc_nulls_last("source"))
    )
    sizes = dict(source_totals.limit(MAX_SOURCES + 1).collect())
    if len(sizes) > MAX_SOURCES:
        raise ValueError(
            f"{source_column} has over {MAX_SOURCES} values; group them into fewer sources"
        )
    schedules = [get_schedule(index, name) for index, name in enumerate(sizes)]
    word_counts = np.array(list(sizes.values()), float)
    weights = np.array([schedule.area() for schedule in schedules])
    targets = allocate_capped_budget(
        budget_ratio * word_counts.sum(), weights, max_epochs * word_counts
    )
    plan = zip(
        sizes,
        range(len(sizes)),
        sizes.values(),
        accumulate(sizes.values()),
        targets.tolist(),
    )
    plan = F.broadcast(
        create_local_dataframe(spark, plan, StructType.fromDDL(_SOURCE_PLAN_SCHEMA))
    )
    documents = doc_sizes.join(plan, F.expr("source <=> planned")).drop("planned")

    # Use one running sum across all sources, split into equal ranges, so that a large source cannot cause skew.
    sort_keys = ["source_no", F.xxhash64("key", F.lit(seed)), "key"]
    cumulative = add_running_columns(
        documents.filter("size > 0").drop("source"),
        [],
        sort_keys,
        {"end": F.col("size")},
    )
    occurrences = (
        cumulative.withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
        )
        .withColumn(
            "demand",
            F.expr("(epoch + 1) * source_size - (source_end - end) - size / 2D"),
        )
        .filter("demand <= target")
        .select("id", "key", "size", "epoch", "source_no", "demand")
    )
    positioned = _with_positions(occurrences, schedules, targets).drop(
        "source_no", "demand"
    )
    n_words = float(targets.sum())
    sequence = materialize(_sort_by_position(positioned, n_words), "sequence")
    return Curriculum(
        documents.drop("source_no", "source_end"), sequence, n_words, key_columns
    )


def _sort_by_position(df: DataFrame, n_words: float) -> DataFrame:
    """Range-sort by position. Positions are word offsets, so equal-width ranges balance without a sampling pass."""
    n_partitions = get_shuffle_partitions(df)
    partition_id = F.least(
        F.floor(F.col("position") * n_partitions / (n_words or 1)),
        F.lit(n_partitions - 1),
    )
    return df.repartitionById(
        n_partitions, partition_id.cast("int")
    ).sortWithinPartitions("position", "key", "epoch")


def _with_positions(
    df: DataFrame, schedules: list[WeightSchedule], targets: np.ndarray
) -> DataFrame:
    """Add ``time`` and ``position``. Sources with the same schedule advance together, so they share a demand curve."""
    schedule_targets = Counter()
    for schedule, target in zip(schedules, targets):
        schedule_targets[schedule] += target
    normalized = normalize_schedules(schedule_targets)
    curves = [normalized[schedule] for schedule in schedules]
    overall = WeightSchedule.ramp(0, 0)
    if normalized:
        overall = WeightSchedule(
            curves[0].times,
            tuple(np.sum([sched.weights for sched in normalized.values()], axis=0)),
        )

    def assign_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by("source_no")
            sources = batch["source_no"].to_numpy()
            demand = batch["demand"].to_numpy()
            times = np.zeros(len(batch))
            for rows in run_slices(sources):
                curve = curves[sources[rows.start]]
                target = targets[sources[rows.start]]
                times[rows] = curve.time_of(demand[rows] / target * curve.area())
            yield batch.append_column("time", pa.array(times)).append_column(
                "position", pa.array(overall.area(times))
            )

    return df.mapInArrow(
        assign_positions,
        StructType([*df.schema]).add("time", "double").add("position", "double"),
    )

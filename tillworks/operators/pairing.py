"""Greedy one-to-one matching of left and right events, closest in time first.

No pair spans more than the maximum gap, so each key's events split into independent sessions. A
session with one event per side is paired directly, and one within the task row limit is solved in
memory. Larger sessions have their confirmed pairs removed until they split, using these strategies:

* Join mutual nearest neighbours. This handles any number of events with the same timestamp.
* Solve time slices in parallel, keeping only the pairs that do not depend on other slices.
* Solve slices sequentially, carrying over only the state at each boundary. This handles chains of
  evenly spaced events, where each pair depends on the previous one.

No task exceeds the row limit, and the result is identical to that of a single greedy pass.
"""

from collections.abc import Iterator, Sequence
from itertools import cycle

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tillworks.functions.sql import extend, named
from tillworks.operators.joins import join_dimension
from tillworks.operators.kernels import closest_pairs, solve_slice
from tillworks.operators.ordered import (
    KeyOrder,
    next_non_null,
    previous_non_null,
    row_number,
)
from tillworks.operators.sessions import with_sessions
from tillworks.operators.unions import union_all
from tillworks.settings import TASK_ROWS
from tillworks.sinks.batch_log import BatchLog
from tillworks.sinks.outputs import Output, overwrite_outputs
from tillworks.sinks.workspace import materialize, materialize_with_count, new_folder

_OTHER_SIDE = {"left": "right", "right": "left"}
_EVENT_COLUMNS = ("at", "left_id", "right_id")
_PAIR_COLUMNS = ("left_id", "right_id", "gap")
_IS_UNPAIRED = "gap IS NULL AND at IS NOT NULL"

# An iteration has stalled if more than this fraction of its events remain unpaired, in which case
# the next strategy is used.
_STALL_RATIO = 0.75


def pair_closest(
    left: DataFrame, right: DataFrame, keys: Sequence[str], max_gap: int
) -> DataFrame:
    """Repeatedly pair the two closest unpaired events with equal keys, up to ``max_gap`` apart.

    Both sides need the keys and an integer time ``at``; ``left`` needs a ``left_id`` and ``right``
    a ``right_id``, all non-null. Ties are broken by lowest ``left_id``, then ``right_id``. Returns
    the keys, both ids and the ``gap`` (left time minus right time).
    """
    task_rows = TASK_ROWS.get(left.sparkSession)
    events, count = materialize_with_count(
        union_all([left, right]).select(*keys, *_EVENT_COLUMNS)
    )
    strategies = cycle(
        [
            _pair_mutual_nearest,
            _solve_slices_independently,
            _sweep_slices,
            _sweep_slices_backwards,
        ]
    )
    strategy = next(strategies)

    pairs = []
    while True:
        sessions = _sessionize(events, keys, max_gap)
        fits_task = f"session_rows <= {task_rows}"
        oversized_rows = 0
        if count > task_rows:
            sessions, oversized_rows = materialize_with_count(
                sessions, f"NOT {fits_task}"
            )
        pairs.append(_solve_sessions(sessions.where(fits_task), keys, max_gap))
        if not oversized_rows:
            return union_all(pairs)

        oversized = sessions.where(f"NOT {fits_task}").select(
            *keys, "session", *_EVENT_COLUMNS
        )
        result, count = materialize_with_count(
            strategy(oversized, keys, max_gap), _IS_UNPAIRED
        )
        if count > oversized_rows * _STALL_RATIO:
            strategy = next(strategies)
        pairs.append(result.where("gap IS NOT NULL").select(*keys, *_PAIR_COLUMNS))
        events = result.where(_IS_UNPAIRED).select(*keys, *_EVENT_COLUMNS)


def _order_events(events: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, KeyOrder]:
    tagged = events.selectExpr(
        "*", "coalesce('L' || left_id, 'R' || right_id) AS event"
    )
    return tagged, KeyOrder.of(tagged, keys, ["at", "event"])


def _sessionize(events: DataFrame, keys: Sequence[str], max_gap: int) -> DataFrame:
    return (
        with_sessions(*_order_events(events, keys), max_gap)
        .where("session_rows > 1")
        .drop("event")
    )


def _solve_sessions(
    sessions: DataFrame, keys: Sequence[str], max_gap: int
) -> DataFrame:
    grouped = sessions.groupBy(*keys, "session").agg(
        *named(
            lefts="collect_list(struct(at, left_id)) FILTER (WHERE left_id IS NOT NULL)",
            rights="collect_list(struct(at, right_id)) FILTER (WHERE right_id IS NOT NULL)",
        )
    )
    two_sided = grouped.where("size(lefts) > 0 AND size(rights) > 0")
    direct_pairs = two_sided.where("size(lefts) + size(rights) = 2").selectExpr(
        *keys,
        "lefts[0].left_id AS left_id",
        "rights[0].right_id AS right_id",
        "bigint(lefts[0].at - rights[0].at) AS gap",
    )
    arrow_schema = to_arrow_schema(direct_pairs.schema)

    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = []
            for session in map(pa.StructScalar.as_py, batch.to_struct_array()):
                events = (
                    [tuple(e.values()) for e in session[side]]
                    for side in ("lefts", "rights")
                )
                matches = closest_pairs(*events, max_gap)
                key = {name: session[name] for name in keys}
                pairs += [
                    key | dict(zip(_PAIR_COLUMNS, pair, strict=True))
                    for pair in matches
                ]
            yield pa.RecordBatch.from_pylist(pairs, arrow_schema)

    ambiguous = two_sided.where("size(lefts) + size(rights) > 2")
    return direct_pairs.unionByName(
        ambiguous.mapInArrow(solve_batches, direct_pairs.schema)
    )


def _solve_slices_independently(
    events: DataFrame, keys: Sequence[str], max_gap: int
) -> DataFrame:
    sliced = _slice_sessions(events, keys, TASK_ROWS.get(events.sparkSession))
    return _solve_slices(sliced, keys, max_gap, carry=0)


def _sweep_slices(events: DataFrame, keys: Sequence[str], max_gap: int) -> DataFrame:
    """Solve slices sequentially, one per step, across all sessions at once.

    Each step reads only its own slice and the boundary state carried over from the previous step.
    """
    spark = events.sparkSession
    carry = TASK_ROWS.get(spark) // 4
    folder = new_folder(spark, "pairing")
    sliced = _slice_sessions(events, keys, max(TASK_ROWS.get(spark) - carry - 1, 1))
    # Clear ``before``, since the previous step supplies each slice's lower boundary.
    slices = Output(
        extend(sliced, before="bigint(NULL)"), ["slice"], {"last": "max(slice)"}
    )
    stored = overwrite_outputs(folder, slices=slices)
    slices = stored.read("slices")
    steps = BatchLog(
        spark, f"{folder}/steps", _solve_slices(slices, keys, max_gap, carry).schema
    )
    for step in range(stored.counters["last"] + 1):
        carryover = extend(steps.read_previous(step).where("carried"), slice=f"{step}L")
        rows = union_all([slices.where(f"slice = {step}"), carryover])
        steps.write(step, Output(_solve_slices(rows, keys, max_gap, carry)))
    return steps.read_numbered().where(
        f"carried IS NULL OR batch_no = {stored.counters['last']}"
    )


def _sweep_slices_backwards(
    events: DataFrame, keys: Sequence[str], max_gap: int
) -> DataFrame:
    return extend(
        _sweep_slices(extend(events, at="-at"), keys, max_gap), at="-at", gap="-gap"
    )


def _slice_sessions(events: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    """Split each session into slices of at most ``size`` events.

    A slice's first row holds the previous event's time in ``before``, and its last row holds the
    next event's time in ``after``.
    """
    tagged, order = _order_events(events, [*keys, "session"])
    ranked = order.scan(
        tagged,
        place=row_number(),
        before=previous_non_null("at"),
        after=next_non_null("at"),
    )
    return ranked.selectExpr(
        *events.columns,
        f"(place - 1) DIV {size} AS slice",
        f"if((place - 1) % {size} = 0, bigint(before), NULL) AS before",
        f"if(place % {size} = 0, bigint(after), NULL) AS after",
    )


def _solve_slices(
    rows: DataFrame, keys: Sequence[str], max_gap: int, carry: int
) -> DataFrame:
    session_keys = [*keys, "session"]
    result_cols = (
        "bigint(NULL) AS gap",
        "bigint(NULL) AS before",
        "boolean(NULL) AS carried",
    )
    schema = rows.selectExpr(
        *session_keys, *_EVENT_COLUMNS, *result_cols
    ).schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def solve_group(table: pa.Table) -> pa.Table:
        (key,) = table.select(session_keys)[:1].to_pylist()
        solved = solve_slice(table.to_pylist(), max_gap, carry)
        return pa.Table.from_pylist([key | row for row in solved], arrow_schema)

    return rows.groupBy(*session_keys, "slice").applyInArrow(solve_group, schema)


def _pair_mutual_nearest(
    events: DataFrame, keys: Sequence[str], max_gap: int
) -> DataFrame:
    """Return confirmed pairs, with their ``gap``, and the events that can still be paired.

    When two timestamps are mutual nearest neighbours, their events are paired in id order until
    the first event at another, equally close timestamp would win the tie-break on either side.
    """
    timestamps = events.groupBy(*keys, "at").agg(
        *named(first_left="min(left_id)", first_right="min(right_id)")
    )
    neighbours = {}
    for side in _OTHER_SIDE:
        head = f"if(first_{side} IS NULL, NULL, struct(at, first_{side} AS id))"
        neighbours |= {
            f"{side}_before": previous_non_null(head),
            f"{side}_after": next_non_null(head),
        }
    timestamps = materialize(
        KeyOrder.of(timestamps, keys, ["at"]).scan(timestamps, **neighbours)
    )

    lefts, rights = (
        _find_nearest_candidates(events, timestamps, keys, side, max_gap)
        for side in _OTHER_SIDE
    )
    joined = lefts.join(rights, [*keys, "left_at", "right_at", "rank"], "full")
    is_confirmed = (
        "left_id IS NOT NULL AND right_id IS NOT NULL"
        " AND coalesce(left_id < rival_left, true) AND coalesce(right_id < rival_right, true)"
    )
    format_row = (
        "named_struct('at', {}, 'left_id', {}, 'right_id', {}, 'gap', {})".format
    )
    paired = format_row("left_at", "left_id", "right_id", "left_at - right_at")
    left_only = format_row("left_at", "left_id", "NULL", "NULL")
    right_only = format_row("right_at", "NULL", "right_id", "NULL")
    rows_expr = (
        f"inline(if({is_confirmed}, array({paired}), array({left_only}, {right_only})))"
    )
    return joined.selectExpr(*keys, rows_expr).where(
        "left_id IS NOT NULL OR right_id IS NOT NULL"
    )


def _find_nearest_candidates(
    events: DataFrame,
    timestamps: DataFrame,
    keys: Sequence[str],
    side: str,
    max_gap: int,
) -> DataFrame:
    """Return one side's events that have a candidate match within ``max_gap``.

    Each event gets its rank within its own timestamp and the nearest timestamp on the other side.
    """
    other = _OTHER_SIDE[side]
    candidates_expr = f"""
        sort_array(transform(
            filter(array({other}_before, struct(at, first_{other} AS id), {other}_after),
                   near -> near.id IS NOT NULL AND abs(near.at - at) <= {max_gap}),
            near -> struct(abs(near.at - at) AS gap, near.id AS id, near.at AS at)))"""
    nearest = (
        timestamps.selectExpr(*keys, "at", f"{candidates_expr} AS options")
        .where("size(options) > 0")
        .selectExpr(
            *keys,
            "at",
            f"get(options, 0).at AS {other}_at",
            f"if(get(options, 1).gap = get(options, 0).gap, get(options, 1).id, NULL)"
            f" AS rival_{other}",
        )
    )
    side_events = events.where(f"{side}_id IS NOT NULL").drop(f"{other}_id")
    join_key = [*keys, "at"]
    ranked = KeyOrder.of(side_events, join_key, [f"{side}_id"]).scan(
        side_events, rank=row_number()
    )
    with_nearest = join_dimension(ranked, nearest, join_key, spread_by=[f"{side}_id"])
    return with_nearest.withColumnRenamed("at", f"{side}_at")

"""Compute one period of a Pfair schedule of any length in independent slot ranges, using only built-in functions.

Each slot is assigned to the released block with the earliest deadline. A range that starts mid-period needs to know
which blocks are still pending. Their count, the backlog, depends only on the weights: blocks released minus slots
elapsed. The lowest-priority blocks are served only when no others are pending, so their pending count grows with each
of their releases and shrinks only when the total backlog drops below it. This determines which blocks have been served.

Adjacent streams of equal weight form a group that is served round-robin, and each slot costs one step per group.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS_PER_RANGE = 500

# Each group's last release before `stop`, and the minimum backlog within the range since that release.
_LAST_RELEASES_SQL = """
inline(transform(
    array(transform(sequence(start + 1, stop), slot -> aggregate(
        groups, -slot, (backlog, it) -> backlog + it.members * ((slot * it.weight + period - 1) DIV period)
    ))),
    backlogs -> zip_with(
        groups,
        transform(groups, it -> (stop * it.weight - 1) DIV period),
        (it, block) -> named_struct(
            'release', block * period DIV it.weight,
            'deadline', ((block + 1) * period + it.weight - 1) DIV it.weight,
            'stream', it.stream,
            'members', it.members,
            'block', block,
            'lowest', array_min(
                slice(backlogs, int(greatest(block * period DIV it.weight - start, 0)) + 1, size(backlogs))
            )
        )
    )
)[0])
"""

# Count pending blocks with lower (`>`) or lower or equal (`>=`) priority than `own`. `releases` must be sorted by time.
_WAITING_SQL = """
aggregate(releases, 0L, (waiting, it) -> least(
    waiting + if(it.deadline > own.deadline OR it.deadline = own.deadline AND it.stream {} own.stream, it.members, 0),
    it.lowest
))
"""

_SERVED_SQL = f"""
sort_array(transform(releases, own -> named_struct(
    'stream', own.stream,
    'served', if(start = 0, 0L, own.members * (own.block + 1) - {_WAITING_SQL.format(">=")} + {_WAITING_SQL.format(">")})
))).served
"""

_TURNS_SQL = """
inline(aggregate(
    sequence(start, stop - 1),
    named_struct('served', served, 'turns', CAST(array() AS array<struct<period_slot long, stream long, turn long>>)),
    (state, slot) -> transform(
        array(array_min(transform(groups, (it, place) -> if(
            (state.served[place] DIV it.members) * period DIV it.weight <= slot,
            named_struct(
                'deadline', ((state.served[place] DIV it.members + 1) * period + it.weight - 1) DIV it.weight,
                'place', place
            ),
            NULL
        ))).place),
        chosen -> named_struct(
            'served', transform(state.served, (blocks, place) -> blocks + int(place = chosen)),
            'turns', array_append(state.turns, named_struct(
                'period_slot', slot,
                'stream', groups[chosen].stream + state.served[chosen] % groups[chosen].members,
                'turn', state.served[chosen] DIV groups[chosen].members
            ))
        )
    )[0]
).turns)
"""


def schedule_period(
    spark: SparkSession,
    weights: Sequence[int],
    group_sizes: Sequence[int] | None = None,
) -> DataFrame:
    """Return each `period_slot` with its assigned `stream` (by position in `weights`) and that stream's `turn` number.

    If `group_sizes` is given, each weight applies to that many consecutive streams.
    """
    group_sizes = group_sizes or [1] * len(weights)
    period = sum(weight * count for weight, count in zip(weights, group_sizes))
    groups = [
        {"stream": stream, "weight": weight, "members": count}
        for stream, weight, count in zip(
            accumulate(group_sizes, initial=0), weights, group_sizes
        )
    ]
    constants = {
        "groups": F.from_json(
            F.lit(json.dumps(groups)),
            "array<struct<stream long, weight long, members long>>",
        ),
        "period": F.lit(period).cast("long"),
        "stop": F.least(F.col("start") + SLOTS_PER_RANGE, F.lit(period)),
    }
    # Ranges are small but compute-heavy, so set the partition count explicitly instead of letting Spark pick by size.
    num_partitions = (
        min(
            math.ceil(period / SLOTS_PER_RANGE),
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        or 1
    )
    ranges = (
        spark.range(0, period, SLOTS_PER_RANGE, num_partitions)
        .toDF("start")
        .withColumns(constants)
    )
    carryover = ranges.selectExpr("stop % period AS start", _LAST_RELEASES_SQL)
    since_release = Window.partitionBy("stream", "block").orderBy(
        F.col("start") == 0, "start"
    )
    carryover = carryover.withColumn(
        "lowest", F.min("lowest").over(since_release)
    ).repartition(num_partitions, "start")
    releases = F.sort_array(
        F.collect_list(
            F.struct("release", "deadline", "stream", "members", "block", "lowest")
        )
    )
    ranges = (
        carryover.groupBy("start")
        .agg(releases.alias("releases"))
        .withColumns(constants)
    )
    return ranges.withColumn("served", F.expr(_SERVED_SQL)).selectExpr(_TURNS_SQL)

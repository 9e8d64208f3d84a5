"""Put documents into equal shards while keeping linked documents together.

Balanced label propagation: documents start spread evenly, then move in
rounds towards the shard that holds most of what they are linked to, as far
as that shard's capacity allows. Links run through hubs (for example the
digest of a text that several documents share), so a group of any size costs
one row per document and never a row per pair. Large groups get their places
first, and small ones move within the room that is left. At the end shards are levelled
to within one document, giving up unlinked documents first.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfrec.operators.split import number_rows
from shelfrec.sources.tables import materialize, read_table

#: A hub is large if it has more documents than this part of a shard.
LARGE_PARTS = 100


def _reserve(counts: dict, shards: int, target: float) -> tuple[dict, list[float]]:
    """Shards of large hubs, as ``(documents, shard)`` pairs, and the room that stays in each shard.

    Hubs that fit into a shard go first, each whole into the fullest shard
    that can take it. The others fill what is left, in as few shards as possible.
    """
    room, parts, too_large = [target] * shards, {}, []
    for hub, count in sorted(counts.items(), key=lambda c: (-c[1], str(c[0]))):
        fitting = [s for s in range(shards) if room[s] >= count]
        if fitting:
            s = min(fitting, key=room.__getitem__)
            parts[hub] = [(count, s)]
            room[s] -= count
        else:
            too_large.append(hub)
    for hub in too_large:
        left, parts[hub] = counts[hub], []
        for s in sorted(range(shards), key=lambda s: -room[s]):
            taken = min(left, room[s])
            if taken > 0:
                parts[hub].append((taken, s))
                room[s] -= taken
                left -= taken
    return parts, room


def _settle_large(placed: DataFrame, shards: int, target: float) -> tuple[DataFrame, list[float]]:
    """Place the documents of large hubs, mark them as ``settled``, and tell the room for others."""
    sizes = placed.where("hub IS NOT NULL").groupBy("hub").count()
    # Fewer than LARGE_PARTS hubs a shard can be so large.
    counts = {r["hub"]: r["count"] for r in sizes.where(F.col("count") > target / LARGE_PARTS).collect()}
    parts, room = _reserve(counts, shards, target)
    rows = []
    for hub, taken in parts.items():
        ends = list(accumulate(n / counts[hub] for n, _ in taken))
        rows.append((hub, [*ends[:-1], 2.0], [s for _, s in taken]))
    shape = T.StructType([placed.schema["hub"]]).add("_ends", T.ArrayType(T.DoubleType())).add("_shards", T.ArrayType(T.IntegerType()))
    plan = F.broadcast(placed.sparkSession.createDataFrame(rows, shape))
    part = F.size(F.filter("_ends", lambda end: end <= _draw("doc_id", -1)))
    settled = placed.join(plan, "hub", "left").withColumns(
        {"shard": F.coalesce(F.get("_shards", part), "shard"), "settled": F.col("_ends").isNotNull()}
    )
    return settled.drop("_ends", "_shards"), room


def _draw(key: str, round_no: int) -> Column:
    """A number from 0 to 1 that follows from ``key`` and the round."""
    return F.pmod(F.xxhash64(key, F.lit(round_no)), F.lit(1 << 20)) / F.lit(float(1 << 20))


def _propagate(placed: DataFrame, shards: int, capacity: list[float], round_no: int, last: bool) -> DataFrame:
    """One round: every small hub may gather in its fullest shard that has room.

    A hub without such a shard is sent to any shard with room. Where more
    documents want into a shard than it has room for, a hash picks the hubs
    that may go, each with all its documents. In the last round all may go.
    """
    votes = placed.where("hub IS NOT NULL AND NOT settled").groupBy("hub", "shard").count()
    size = dict.fromkeys(range(shards), 0) | {r["shard"]: r["n"] for r in votes.groupBy("shard").agg(F.sum("count").alias("n")).collect()}
    free = [max(0.0, capacity[s] - size[s]) for s in range(shards)]
    total = sum(free) or 1.0
    is_open = F.get(F.array(*[F.lit(capacity[s] > 0 and size[s] <= capacity[s]) for s in range(shards)]), F.col("shard"))
    with_room = [s for s in range(shards) if free[s] > 0] or [max(range(shards), key=capacity.__getitem__)]
    ends = list(accumulate(free[s] / total for s in with_room))[:-1]
    anywhere = F.lit(with_room[-1])
    for s, end in reversed(list(zip(with_room, ends))):
        anywhere = F.when(_draw("hub", shards + round_no) < end, F.lit(s)).otherwise(anywhere)
    fullest = F.max_by("shard", F.when(is_open, F.struct("count", F.xxhash64("hub", "shard"))))
    goals = votes.groupBy("hub").agg(fullest.alias("goal")).withColumn("goal", F.coalesce("goal", anywhere))
    # Documents that stay don't take part in the join, where they would all meet in one task.
    stays = F.col("hub").isNull() | F.col("settled")
    wished = placed.where(~stays).join(goals, "hub").unionByName(placed.where(stays).withColumn("goal", F.col("shard")))
    if last:
        return wished.withColumn("shard", F.col("goal")).drop("goal")
    arriving, leaving = [0] * shards, [0] * shards
    for f in wished.where("shard <> goal").groupBy("shard", "goal").count().collect():  # at most shards x shards rows
        arriving[f["goal"]] += f["count"]
        leaving[f["shard"]] += f["count"]
    room = [max(0.0, capacity[s] - size[s] + min(arriving[s], leaving[s])) for s in range(shards)]
    share = [min(1.0, room[s] / arriving[s]) if arriving[s] else 1.0 for s in range(shards)]
    admitted = _draw("hub", round_no) < F.get(F.array(*[F.lit(x) for x in share]), F.col("goal"))
    return wished.withColumn("shard", F.when(admitted, F.col("goal")).otherwise(F.col("shard"))).drop("goal")


def _level(placed: DataFrame, shards: int) -> DataFrame:
    """Even out shard sizes to within one document and number each shard's slots.

    Every shard keeps its first documents up to its target, those of large
    hubs first, then those of small ones;
    the rest fill the free places of smaller shards in order.
    """
    ranked = number_rows(
        placed.withColumns({"alone": F.col("hub").isNull(), "small": ~F.col("settled")}), ["alone", "small", "hub", "doc_id"], group=["shard"], out="place"
    )
    size = dict.fromkeys(range(shards), 0) | {r["shard"]: r["count"] for r in ranked.groupBy("shard").count().collect()}
    n = sum(size.values())
    # The fullest shards take the documents that don't divide evenly.
    by_size = sorted(size, key=lambda s: (-size[s], s))
    target = {s: n // shards + (k < n % shards) for k, s in enumerate(by_size)}
    surplus_from, free_from, surplus, free = [], [], 0, 0
    for s in range(shards):
        surplus_from.append(surplus)
        surplus += max(0, size[s] - target[s])
        free_from.append(free)
        free += max(0, target[s] - size[s])
    at = lambda values: F.get(F.array(*[F.lit(v).cast("long") for v in values]), F.col("shard"))
    targets = at([target[s] for s in range(shards)])
    spare = F.col("place") - targets - 1 + at(surplus_from)  # number among all documents that must move
    new_shard, new_slot = F.lit(None).cast("int"), F.lit(None).cast("long")
    for s in range(shards):
        if target[s] > size[s]:
            here = (spare >= free_from[s]) & (spare < free_from[s] + target[s] - size[s])
            new_shard = F.when(here, F.lit(s)).otherwise(new_shard)
            new_slot = F.when(here, spare - free_from[s] + size[s]).otherwise(new_slot)
    stays = F.col("place") <= targets
    return ranked.withColumns(
        {
            "shard": F.when(stays, F.col("shard")).otherwise(new_shard),
            "slot": F.when(stays, F.col("place") - 1).otherwise(new_slot),
        }
    ).drop("alone", "small", "settled", "place")


def balanced_shards(documents: DataFrame, shards: int = 8, rounds: int = 3, slack: float = 0.25) -> DataFrame:
    """Place documents so that shard sizes differ by at most one row.

    ``documents`` has ``doc_id`` and ``hub``: documents with the same hub are
    linked, NULL means no link. ``slack`` is how far small hubs may overfill a
    shard's room while they move. Adds ``shard`` (0 to ``shards - 1``) and ``slot``
    (0, 1, ... within the shard), which replace columns of these names, and keeps
    all other columns.

    A NULL ``doc_id`` is placed like any other row, repeated rows are placed
    separately, and a hub larger than a shard is spread over several. An
    empty table gives an empty result.
    """
    spread = F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int")
    others = [c for c in documents.columns if c.lower() not in ("doc_id", "hub", "shard", "slot")]
    # Other columns travel together, so that their names can't clash with those used on the way.
    packed = documents.select("doc_id", "hub", F.struct(F.lit(0).alias("_"), *others).alias("others"))
    placed = materialize(packed.withColumn("shard", spread), "shards")
    placed, room = _settle_large(placed, shards, placed.count() / shards)
    capacity = [r * (1 + slack) for r in room]
    for k in range(rounds):
        placed = materialize(_propagate(placed, shards, capacity, k, k == rounds - 1), "shards")
    kept = [F.col(f"others.`{c}`") if c in others else F.col(c) for c in documents.columns if c.lower() not in ("shard", "slot")]
    return _level(placed, shards).select(*kept, "shard", "slot")


def shard_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Put all documents into eight shards, copies of a text together.

    Shards hold equal numbers of documents, give or take one. ``size`` is the
    text's UTF-8 bytes plus one; a NULL text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    facts = read_table(spark, base_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.md5(text.cast("binary")).alias("digest"),
    )
    facts = materialize(facts, "facts")
    shared = facts.groupBy("digest").count().where("count > 1").select("digest", F.col("digest").alias("hub"))
    placed = balanced_shards(facts.join(shared, "digest", "left").drop("digest"))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )

"""Shards of equal row counts that keep linked documents together, by balanced label propagation.

Documents are linked if they share a link value; for the documents table, if their texts are equal. Every
document starts in a shard given by a hash of its id. In each round a join tells linked documents in which
shard most of their neighbours are, and they move there, as far as that shard's quota allows; so fewer and
fewer links are cut. A shard whose quota is used up takes no more, and the next round's moves go to others. Rounds
end when nobody wants to move.

What moves is a bundle: the documents of one link value in one of 256 cells by id. So the state has few rows
for a link value that a third of all documents share, and such a group spreads over as few shards as can hold it.
Documents without links are never moved for their own sake. They make room: at the end each
shard keeps its quota of rows, linked ones first, and the surplus goes to the shards that lack rows. So row
counts differ by one at most, whatever the rounds did.

Results on odd input: null text is linked like empty text; a null id is an id like any other; rows that share
an id are dealt separately; with fewer documents than shards the last shards are empty; an empty table gives an
empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytrace.llm.ranks import matched, ranked
from skytrace.llm.store import read, stored

SHARDS = 16
CELLS = 256
#: The most rounds of moves. Each costs one join over the linked bundles.
ROUNDS = 20


def _chosen(values: list, at: Column) -> Column:
    """The value at a place of a short list."""
    return F.get(F.array(*(F.lit(value) for value in values)), at)


def _counts(rows: DataFrame, key: str, value: Column, keys: int) -> list[int]:
    """The sum of a value for each key from 0 to keys - 1."""
    found = {row[0]: row[1] for row in rows.groupBy(key).agg(F.sum(value)).collect()}
    return [found.get(n, 0) for n in range(keys)]


def propagated(bundles: DataFrame, quotas: list[int], rounds: int = ROUNDS) -> DataFrame:
    """Move ``bundles`` (link, cell, rows, linked, shard) towards their neighbours; ``linked`` counts the link's rows."""
    shards = len(quotas)
    for turn in range(rounds):
        held = _counts(bundles, "shard", F.col("rows"), shards)
        room = [max(quota - rows, 0) for quota, rows in zip(quotas, held)]
        # A shard that is all but full takes no more, or the last groups would wait for its last places.
        open_ = [n for n in range(shards) if room[n] * 50 > quotas[n]]
        present = bundles.groupBy("link", "shard").agg(F.sum("rows").alias("present"))
        # Equal numbers are settled by a hash, so that all neighbours choose the same shard.
        rank = F.struct("present", F.xxhash64("link", "shard"), "shard")
        best = present.where(F.col("shard").isin(open_)).groupBy("link").agg(F.max(rank).alias("best"))
        asked = bundles.join(present, ["link", "shard"]).join(best, "link", "left")
        wants = (F.col("best.present") >= F.col("present")) & (F.col("best.shard") != F.col("shard"))
        asked = asked.select(*bundles.columns, F.when(wants, F.col("best.shard")).alias("target"))
        # A link has at most CELLS bundles, and those that want to move have one target.
        queue = Window.partitionBy("link", "target")
        ahead = F.sum("rows").over(queue.orderBy("cell")) - F.col("rows")
        asked = asked.withColumn("ahead", ahead / F.sum("rows").over(queue))
        asked = stored(asked, "shard-moves")
        wanted = _counts(asked.where("target is not null"), "target", F.col("rows"), shards)
        if not any(wanted):
            return bundles
        # If room is short, some small groups move as a whole, and of a large group as many bundles as fit.
        share = [min(1.0, free / rows) if rows else 1.0 for free, rows in zip(room, wanted)]
        drawn = F.pmod(F.xxhash64(F.lit(turn), "link"), F.lit(1 << 20)) / (1 << 20)
        place = F.when(F.col("linked") * 64 > max(quotas), F.col("ahead")).otherwise(drawn)
        moves = F.col("target").isNotNull() & (place < _chosen(share, F.col("target")))
        bundles = asked.withColumn("shard", F.when(moves, F.col("target")).otherwise(F.col("shard"))).drop("target", "ahead")
    return bundles


def settled(dealt: DataFrame, quotas: list[int], order: list[str]) -> DataFrame:
    """Give every shard exactly its quota of rows; adds ``slot``, each row's gapless place in its shard.

    A shard's surplus is what stands last in the given order.
    """
    placed = ranked(dealt, ["shard"], order, "shard-slots").withColumnRenamed("rank", "slot").drop("ranks")
    held = _counts(placed, "shard", F.lit(1), len(quotas))
    spare, free, extra, gaps = [], [], 0, 0
    for quota, rows in zip(quotas, held):
        # The surplus rows are numbered through all shards, and so are the free slots.
        spare.append(extra - quota)
        extra += max(rows - quota, 0)
        free.append(gaps)
        gaps += max(quota - rows, 0)
    number = F.when(F.col("slot") >= _chosen(quotas, F.col("shard")), F.col("slot") + _chosen(spare, F.col("shard")))
    placed = placed.withColumn("number", number)
    target, slot = F.col("shard"), F.col("slot")
    for n, (quota, rows) in enumerate(zip(quotas, held)):
        if quota > rows:
            here = (F.col("number") >= free[n]) & (F.col("number") < free[n] + quota - rows)
            target, slot = F.when(here, F.lit(n)).otherwise(target), F.when(here, F.col("number") - free[n] + rows).otherwise(slot)
    return placed.withColumns({"shard": target.cast("int"), "slot": slot.cast("long")}).drop("number")


def sharded(rows: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` and ``slot`` to ``rows``, a stored table with doc_id and a long ``link``, not null."""
    rows = rows.withColumn("cell", F.pmod(F.xxhash64("doc_id"), F.lit(CELLS)).cast("int"))
    total = rows.count()
    quotas = [total // shards + (n < total % shards) for n in range(shards)]
    bundles = rows.groupBy("link", "cell").agg(F.count("*").alias("rows"))
    bundles = bundles.withColumn("linked", F.sum("rows").over(Window.partitionBy("link"))).where("linked > 1")
    first = F.col("cell") % shards
    bundles = propagated(stored(bundles.withColumn("shard", first), "shard-bundles"), quotas)
    dealt = matched(rows, bundles.select("link", "cell", F.col("shard").alias("moved")), ["link", "cell"], "left")
    dealt = dealt.select(*rows.columns, F.coalesce("moved", first).alias("shard"), F.col("moved").isNull().alias("alone"))
    return settled(stored(dealt, "shard-labels"), quotas, ["alone", "link", "doc_id"]).drop("cell", "alone")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in shards of equal row counts, with equal texts together."""
    text = F.coalesce("text", F.lit(""))
    size, crc = (F.octet_length(text) + 1).cast("long"), F.crc32(text.cast("binary"))
    rows = read(spark, folder, "documents").select("doc_id", size.alias("size"), crc.alias("text_crc32"), F.xxhash64(text).alias("link"))
    out = sharded(stored(rows, "shard-documents"))
    return out.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))

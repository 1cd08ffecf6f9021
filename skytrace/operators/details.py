"""Attach detail payloads to flights, and set aside what cannot be attached.

A fetch is *usable* when it returned HTTP 200 with a payload that parses as a JSON object. Each
flight's *chosen* payload is its usable fetch with the greatest ``fetched_at``, then ``fetch_id``.
Both the latest position and the chosen payload are reduced per ``flight_id`` with ``max`` /
``max_by`` aggregates over ordering structs, which Spark computes partially before the shuffle: only
one candidate row per flight and partition crosses the network, whatever the number of snapshots,
retries or duplicate deliveries, and a hot flight cannot overload one task. The two reductions are hash-partitioned on the same key,
so the join between them adds no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytrace.functions import json as J
from skytrace.schemas import POSITION_COLUMNS


def dedupe_positions(positions: DataFrame) -> DataFrame:
    """Distinct rows of the position feed: repeats must be equal in all 21 columns, NULL equal to NULL."""
    return positions.dropDuplicates()


def latest_positions(positions: DataFrame, keys: tuple[str, ...] = ("flight_id",)) -> DataFrame:
    """One row per flight: its row with the greatest ``snapshot_ts``, then ``received_at``.

    Late rows win when their snapshot is the newest. Distinct rows tying on both keys are settled
    by comparing the remaining columns in table order (NULL lowest), so the result is one whole row
    and does not depend on partitioning. The input may have any of the feed's columns: callers select
    the ones they need, so that no others are read or shuffled, and those of the keys alone if only
    the flights matter. Extra columns beyond the feed columns are carried along.
    With ``keys=("snapshot_ts", "flight_id")`` the reduction is per flight and snapshot instead.
    """
    if set(positions.columns) == set(keys):
        return positions.distinct()
    return positions.groupBy(*keys).agg(newest_row(positions.columns).alias("_latest")).select(
        # The keys themselves, not their copies in the row: so Spark knows the result's partitioning.
        *[F.col(c) if c in keys else F.col(f"_latest.{c}") for c in positions.columns]
    )


def newest_row(columns: list[str]) -> F.Column:
    """Aggregate picking the newest row: greatest (snapshot_ts, received_at, other columns in order)."""
    rest = [c for c in columns if c not in ("snapshot_ts", "received_at")]
    return F.max(F.struct("snapshot_ts", "received_at", *rest))


def usable(details: DataFrame) -> F.Column:
    """Predicate: the fetch succeeded and its payload parses as a JSON object; judged fetches know it already."""
    return (F.col("http_status") == 200) & (F.col("fault").isNull() if "fault" in details.columns else J.is_json_object(F.col("payload")))


def _fault(details: DataFrame) -> F.Column:
    """Why the payload of a successful fetch cannot be used: ``null_payload``, ``invalid_json`` or NULL."""
    if "fault" in details.columns:
        return F.col("fault")
    return F.when(F.col("payload").isNull(), "null_payload").when(~J.is_json_object(F.col("payload")), "invalid_json")


def judge_fetches(details: DataFrame) -> DataFrame:
    """The fetch log with ``fault``, what is wrong with a successful fetch's payload; unusable payloads become NULL.

    A job that needs several of the functions below stores this table and passes it to them in place of
    the log. They then give the same results without parsing a payload again, and those that only need
    to know which fetches are usable no longer read the payloads.
    """
    fault = F.when(F.col("http_status") == 200, _fault(details))
    # Made by a generator, so that a payload is parsed once per row and not once per column.
    judged = details.select("fetch_id", "flight_id", "fetched_at", "http_status", "payload", F.explode(F.array(fault)).alias("fault"))
    return judged.withColumn("payload", F.when(usable(judged), F.col("payload")))


def chosen_payloads(details: DataFrame) -> DataFrame:
    """Per flight, the newest usable payload: columns ``flight_id, fetch_id, payload``."""
    return (
        details.where(usable(details))
        .groupBy("flight_id")
        .agg(F.max_by(F.struct("fetch_id", "payload"), F.struct("fetched_at", "fetch_id")).alias("_c"))
        .select("flight_id", "_c.fetch_id", "_c.payload")
    )


def attach_flight_details(positions: DataFrame, details: DataFrame) -> DataFrame:
    """Each flight's latest position with its chosen payload; flights without one are left out.

    Detail rows of flights absent from ``positions`` are ignored by the inner join. The result has the
    feed columns that ``positions`` has.
    """
    columns = [c for c in POSITION_COLUMNS if c in positions.columns]
    latest = latest_positions(positions.select(*columns))
    return latest.join(chosen_payloads(details), "flight_id", "inner").select(*columns, "fetch_id", "payload")


def fetch_history(details: DataFrame) -> DataFrame:
    """Per fetched flight: distinct fetch count, status of the newest fetch, and whether any is usable."""
    return details.groupBy("flight_id").agg(
        F.count_distinct("fetch_id").alias("fetch_attempts"),
        F.max_by("http_status", F.struct("fetched_at", "fetch_id")).alias("last_http_status"),
        F.max(usable(details).cast("int")).alias("_usable"),
    )


def flights_without_details(positions: DataFrame, details: DataFrame) -> DataFrame:
    """Flights of the feed with no usable payload, with their fetch history.

    ``fetch_attempts`` is 0 and ``last_http_status`` NULL for flights never fetched. Together with
    ``attach_flight_details`` this partitions the distinct flight ids of the feed.
    """
    flights = positions.select("flight_id").distinct()
    return (
        flights.join(fetch_history(details), "flight_id", "left")
        .where(F.coalesce(F.col("_usable"), F.lit(0)) == 0)
        .select(
            "flight_id",
            F.coalesce(F.col("fetch_attempts"), F.lit(0)).cast("bigint").alias("fetch_attempts"),
            F.col("last_http_status").cast("int"),
        )
    )


def quarantine_bad_payloads(positions: DataFrame, details: DataFrame) -> DataFrame:
    """Successful fetches whose payload cannot be used, one row per ``fetch_id``, with the reason.

    Checks in order: ``null_payload``, ``invalid_json`` (not a JSON object, e.g. truncated),
    ``unknown_flight`` (the flight is not in the position feed). Other statuses are never quarantined.
    """
    known = positions.select("flight_id").distinct().withColumn("_known", F.lit(True))
    # Payloads are judged where they are read; only ids and reasons go through the join.
    ok = details.where(F.col("http_status") == 200).select("fetch_id", "flight_id", "fetched_at", _fault(details).alias("_fault"))
    ok = ok.join(known, "flight_id", "left")
    reason = F.coalesce("_fault", F.when(F.col("_known").isNull(), "unknown_flight"))
    return (
        ok.select("fetch_id", "flight_id", "fetched_at", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .dropDuplicates(["fetch_id"])
    )


def detect_type_drift(attached: DataFrame) -> DataFrame:
    """Top-level payload keys whose values arrive with two or more JSON kinds.

    Scope is the chosen payload of each attached flight. Each payload object is exploded into its
    top-level (key, value) pairs; kinds are reduced per key with a partial aggregate, so each key's
    kind set (at most seven values) is all that is shuffled.
    """
    return key_kinds(attached).where(F.size("kinds") >= 2)


def fetch_retry_summary(details: DataFrame) -> DataFrame:
    """How many failed fetches flights needed before their first success.

    Per flight (identical repeats counted once), ``failures`` counts distinct fetches with a non-200
    status fetched before the earliest 200 fetch, or is NULL when the flight never succeeded. The
    result counts flights per ``failures`` value.
    """
    by_flight = Window.partitionBy("flight_id")
    first_ok = F.min(F.when(F.col("http_status") == 200, F.col("fetched_at"))).over(by_flight)
    per_flight = (
        details.withColumn("_first_ok", first_ok)
        .groupBy("flight_id")
        .agg(
            F.max("_first_ok").alias("_first_ok"),
            F.count_distinct(
                F.when((F.col("http_status") != 200) & (F.col("fetched_at") < F.col("_first_ok")), F.col("fetch_id"))
            ).alias("_failures"),
        )
        .select(F.when(F.col("_first_ok").isNotNull(), F.col("_failures")).cast("bigint").alias("failures"))
    )
    return per_flight.groupBy("failures").agg(F.count(F.lit(1)).alias("flights"))


def key_kinds(attached: DataFrame) -> DataFrame:
    """Per top-level payload key of the chosen payloads: the sorted set of JSON kinds seen."""
    pairs = attached.select(J.parse_once(F.col("payload")).alias("_v")).where(F.col("_v").isNotNull())
    kv = pairs.select(F.explode(F.try_variant_get("_v", "$", "map<string, variant>")).alias("key", "value"))
    return kv.select("key", J.kind(F.col("value")).alias("kind")).groupBy("key").agg(
        F.array_sort(F.collect_set("kind")).alias("kinds")
    )


def _column_names(keys: list[str]) -> dict[str, str]:
    """``payload_<key>`` for each key; keys that differ only in case get a number after the first."""
    names, seen = {}, set()
    for key in sorted(keys):
        name, n = f"payload_{key}", 1
        while name.lower() in seen:
            n += 1
            name = f"payload_{key}_{n}"
        seen.add(name.lower())
        names[key] = name
    return names


def harmonize_types(attached: DataFrame, null_as_text: bool = False) -> DataFrame:
    """``flight_id`` and one typed ``payload_<key>`` column per top-level payload key.

    A key seen with one JSON kind keeps a native type (integer as bigint, float as double, string,
    boolean; objects and arrays stay VARIANT). A key seen with two or more kinds becomes text:
    strings as they are, other values as their JSON text (``true``, ``1.5``), and JSON null as NULL,
    or as the text ``None`` with ``null_as_text=True``. Absent keys are NULL. Keys that differ only in
    case get columns of their own, told apart by a number.

    The key list is computed by a distributed aggregation and only the (schema-sized) list of keys
    and kinds reaches the driver, to build the projection.
    """
    kinds = {row["key"]: set(row["kinds"]) for row in key_kinds(attached).collect()}
    parsed = attached.select("flight_id", J.parse_once(F.col("payload")).alias("_v")).where(F.col("_v").isNotNull())
    # Built by a generator, so that the map is made once per row and not once per key.
    parsed = parsed.select("flight_id", F.explode(F.array(F.try_variant_get("_v", "$", "map<string, variant>"))).alias("_values"))
    cols = []
    for key, name in _column_names(list(kinds)).items():
        seen, x = kinds[key], F.try_element_at("_values", F.lit(key))
        if len(seen) > 1:
            k = J.kind(x)
            null_value = F.lit("None") if null_as_text else F.lit(None).cast("string")
            value = F.when(k == "string", F.variant_get(x, "$", "string")).when(k == "null", null_value).otherwise(F.to_json(x))
        elif seen == {"integer"}:
            value = F.try_variant_get(x, "$", "bigint")
        elif seen == {"float"}:
            value = F.try_variant_get(x, "$", "double")
        elif seen == {"string"}:
            value = F.variant_get(x, "$", "string")
        elif seen == {"boolean"}:
            value = F.try_variant_get(x, "$", "boolean")
        elif seen == {"null"}:
            value = F.lit(None).cast("string")
        else:
            value = x
        cols.append(value.alias(name))
    return parsed.select("flight_id", *cols)

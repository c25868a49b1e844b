"""App-log collector and decoders.

A raw log line is ``(log_id, received_at, body)`` where body is the JSON text
the app sent.  The collector stamps each line with its receive time and routes
it to the startup or event topic; the decoders turn routed lines into typed
records.  Parsing is one ``from_json`` pass that also detects lines which are
not JSON objects (truncated text, arrays, bare values).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.functions.time import truncate_to_millis, utc_date, utc_hour, utc_midnight

STARTUP_FIELDS = ["mid", "uid", "appid", "area", "os", "ch", "vs"]
EVENT_FIELDS = ["mid", "uid", "appid", "area", "os", "ch", "evid", "pgid", "npgid", "itemid"]
_BODY_FIELDS = ["type"] + sorted(set(STARTUP_FIELDS) | set(EVENT_FIELDS))

# Every body key is read as text: strings as they are, numbers as their JSON text.
BODY_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in _BODY_FIELDS])
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

STARTUP_TOPIC = "startup"
EVENT_TOPIC = "event"


def parse_body(logs: DataFrame, body: str = "body") -> DataFrame:
    """Add ``j`` (the decoded body keys) and ``is_object`` (body is a JSON object)."""
    # Text after a complete value would be ignored, so a mark made from the body must follow it.
    mark = F.xxhash64(body).cast("string")
    text = F.concat(F.lit("["), F.col(body), F.lit(',{"type":"'), mark, F.lit('"}]'))
    parsed = F.from_json(text, T.ArrayType(BODY_SCHEMA), _STRICT)
    alone = (F.size("parsed") == 2) & (F.get("parsed", F.lit(1))["type"] == mark) & F.col(body).rlike(r"^\s*\{")
    return (logs.withColumn("parsed", parsed).withColumn("j", F.when(alone, F.get("parsed", F.lit(0))))
                .withColumn("is_object", F.col("j").isNotNull()).drop("parsed"))


def received_on(logs: DataFrame, first: Column, last: Column) -> DataFrame:
    """Lines received from the UTC date ``first`` to ``last``, both included.

    A range of the stored time, so that a Parquet scan skips the other days.
    """
    at = F.col("received_at")
    return logs.where((at >= utc_midnight(first)) & (at < utc_midnight(F.date_add(last, 1))))


def _has_mid() -> Column:
    return F.col("j.mid").isNotNull() & (F.col("j.mid") != F.lit(""))


def route_topic(type_col: Column) -> Column:
    """'startup' only for type exactly 'startup'; every other or missing type is an event."""
    return F.when(type_col.eqNullSafe(F.lit(STARTUP_TOPIC)), F.lit(STARTUP_TOPIC)) \
        .otherwise(F.lit(EVENT_TOPIC))


def _time_columns(received_at: Column) -> list[Column]:
    ts = truncate_to_millis(received_at)
    return [ts.alias("ts"), utc_date(ts).alias("log_date"), utc_hour(ts).alias("log_hour")]


def decode_lines(logs: DataFrame) -> DataFrame:
    """Typed records of all usable lines, startups and events alike: object bodies with a non-empty mid.

    ``log_type`` is the body's type.  ``ts`` is the receive time truncated to
    milliseconds; the client's own clock is ignored.
    """
    fields = [c for c in _BODY_FIELDS if c != "type"]
    # A generated column is parsed once; conditions on a plain one would parse each body again.
    once = parse_body(logs).select("log_id", "received_at", F.explode(F.array("j")).alias("j"))
    return once.where(F.col("j").isNotNull() & _has_mid()).select(
        "log_id", F.col("j.type").alias("log_type"), *[F.col(f"j.{c}").alias(c) for c in fields],
        *_time_columns(F.col("received_at")))


def is_startup() -> Column:
    """True for decoded lines of type exactly 'startup'; all others are events."""
    return F.col("log_type").eqNullSafe(F.lit(STARTUP_TOPIC))


def decode_startups(logs: DataFrame) -> DataFrame:
    """Typed startup records: one per usable line of type 'startup'."""
    return decode_lines(logs).where(is_startup()).select(
        "log_id", *STARTUP_FIELDS[:6], "log_type", "vs", "ts", "log_date", "log_hour")


def decode_events(logs: DataFrame) -> DataFrame:
    """Typed action records: one per usable line whose type is not exactly 'startup'."""
    return decode_lines(logs).where(~is_startup()).select(
        "log_id", *EVENT_FIELDS[:6], "log_type", *EVENT_FIELDS[6:], "ts", "log_date", "log_hour")


def log_rejects(logs: DataFrame) -> DataFrame:
    """Lines no job can use: 'malformed' (not a JSON object) or 'no_mid' (mid missing, null or '')."""
    parsed = parse_body(logs)
    reason = F.when(~F.col("is_object"), F.lit("malformed")) \
        .when(~_has_mid(), F.lit("no_mid"))
    return (parsed.select("log_id", "received_at", reason.alias("reason"), "body")
                  .where(F.col("reason").isNotNull()))


def stamp_and_route(logs: DataFrame) -> DataFrame:
    """Collector output: each JSON-object line with ``ts`` set to the receive time, and its topic.

    ``value`` keeps every other key and its JSON type; only ``ts`` is replaced by
    the receive time in epoch milliseconds.  ``log_date`` is the UTC receive date.
    """
    parsed, body = parse_body(logs), F.col("body")
    stamp = F.unix_millis(F.col("received_at"))
    keys = F.try_variant_get(F.try_parse_json(body), "$", "map<string,variant>")
    stamped = F.map_concat(F.map_filter(keys, lambda k, v: k != F.lit("ts")),
                           F.create_map(F.lit("ts"), stamp.cast("variant")))
    # Bodies that repeat a key or hold numbers beyond a double keep their text.  The stamp goes to both
    # ends, so that it counts whether a reader takes the first or the last of equal keys.
    inner = F.regexp_extract(body, r"(?s)^\s*\{(.*)\}\s*\z", 1)
    as_text = F.concat(F.lit('{"ts":'), stamp, F.lit(","), inner, F.lit(',"ts":'), stamp, F.lit("}"))
    plain = keys.isNotNull() & ~body.rlike(r"[0-9][eE]\+?[0-9]{3}")
    return parsed.where("is_object").select(
        "log_id",
        route_topic(F.col("j.type")).alias("topic"),
        utc_date(F.col("received_at")).alias("log_date"),
        F.when(plain, F.to_json(stamped)).otherwise(as_text).alias("value"),
    )

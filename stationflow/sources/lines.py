"""Decoder output lines: classification, message parsing and quarantine.

A receiver's decoder prints one line per radio message as a JSON object, mixed
with its own notices and diagnostics. Every line is parsed once into a
VARIANT (``try_parse_json``), which keeps each key's JSON kind, so a number,
a string and a missing key can be told apart without per-row Python. No line
can fail a job: what cannot be read is labelled and sent to quarantine.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.functions.timefmt import parse_event_time

# Station models whose messages are ingested (exact, case-sensitive).
ACCEPTED_MODELS = ("Bresser-5in1",)

# Keys every message must carry, and the JSON kind each must have:
# "string", "number", or "id" (a number or a string).
REQUIRED_KEYS = {
    "time": "string",
    "model": "string",
    "id": "id",
    "battery_ok": "number",
    "temperature_C": "number",
    "humidity": "number",
    "wind_max_m_s": "number",
    "wind_avg_m_s": "number",
    "wind_dir_deg": "number",
    "rain_mm": "number",
    "mod": "string",
    "freq1": "number",
    "freq2": "number",
    "rssi": "number",
    "snr": "number",
    "noise": "number",
}

NUMERIC_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE", "DECIMAL")

# Quarantine reasons, in the order they are tested.
NOT_JSON, MISSING_FIELD, BAD_TYPE = "not_json", "missing_field", "bad_type"

QUARANTINE_SCHEMA = "line_id bigint, receiver_id string, value string, reason string"


def _kind_ok(found: Column, kind: str) -> Column:
    """Whether a JSON kind (``STRING``, ``BIGINT``, ``DECIMAL(4,3)`` ...) is the wanted one; false if absent."""
    kinds = {"string": ("STRING",), "number": NUMERIC_KINDS, "id": ("STRING", *NUMERIC_KINDS)}[kind]
    return F.coalesce(F.substring_index(found, "(", 1).isin(*kinds), F.lit(False))


_FIELDS_TYPE = "struct<" + ",".join(
    f"`{k}`:{'double' if kind == 'number' else 'string'}" for k, kind in REQUIRED_KEYS.items()
) + ">"
_PARTS_TYPE = "struct<" + ",".join(f"`{k}`:variant" for k in REQUIRED_KEYS) + ">"


def _once(*cols: Column) -> Column:
    """Columns computed once per row by a single-row generator (a lateral view)."""
    return F.inline(F.array(F.struct(*cols)))


def spread_scan(lines: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer tasks than the cluster has cores.

    Parsing text is CPU-bound. A large input already arrives in many splits and
    is left alone; a table stored as one or two row groups would otherwise be
    parsed by one task.
    """
    cores = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < cores:
        return lines.repartition(cores)
    return lines


def parse_lines(lines: DataFrame) -> DataFrame:
    """Label every line and extract message fields.

    Adds ``kind`` (``notice``, ``message``, ``malformed`` or ``other``),
    ``is_object``, ``has_time``, ``reason`` (for lines that contain ``time``
    or are JSON objects: NULL when every required key has its kind, else
    ``not_json``, ``missing_field`` or ``bad_type``, the first that applies),
    ``well_formed``, ``accepted`` (well-formed and of an accepted model) and
    the typed message fields. Matching is on the raw text, case-sensitive.
    """
    value = F.col("value")
    # Each step is produced by a one-row generator. Filters on the labels
    # (quarantine, accepted, ...) cannot be pushed through a generator, and
    # later steps cannot be merged into earlier ones, so each line is parsed
    # and each key is checked once, however many labels read the result.
    parsed = lines.select(
        "line_id", "receiver_id", "received_at", "value",
        _once(F.call_function("try_parse_json", F.concat(F.lit("["), value, F.lit(",0]"))).alias("_all")),
    )
    # A line is one JSON value if it parses as the first of two elements, the added 0 being the second.
    element = lambda at: F.call_function("variant_get", F.col("_all"), F.lit(f"$[{at}]"))
    single = element(1).isNotNull() & element(2).isNull()
    parsed = parsed.select(
        "line_id", "receiver_id", "received_at", "value", _once(F.when(single, element(0)).alias("_msg"))
    )
    whole = lambda shape: F.call_function("try_variant_get", F.col("_msg"), F.lit("$"), F.lit(shape))
    parts = parsed.select(
        "line_id", "receiver_id", "received_at", "value",
        _once(whole(_PARTS_TYPE).alias("_parts"), whole(_FIELDS_TYPE).alias("_f")),
    )
    found = {key: F.call_function("schema_of_variant", F.col(f"_parts.{key}")) for key in REQUIRED_KEYS}
    missing = functools.reduce(Column.__or__, [F.col(f"_parts.{key}").isNull() for key in REQUIRED_KEYS])
    checked = parts.select(
        "line_id", "receiver_id", "received_at", "value", "_f", F.col("_parts").isNotNull().alias("is_object"),
        _once(missing.alias("_missing"), *[_kind_ok(found[key], kind).alias(f"_ok_{key}") for key, kind in REQUIRED_KEYS.items()]),
    )
    ok = {key: F.col(f"_ok_{key}") for key in REQUIRED_KEYS}
    typed = checked.select("*", _once(functools.reduce(Column.__and__, ok.values()).alias("well_formed")))

    is_object, well_formed = F.col("is_object"), F.col("well_formed")
    has_time = F.coalesce(value.contains("time"), F.lit(False))
    reason = (
        F.when(~is_object, F.lit(NOT_JSON))
        .when(F.col("_missing"), F.lit(MISSING_FIELD))
        .when(~well_formed, F.lit(BAD_TYPE))
    )
    kind = (
        F.when(F.coalesce(value.startswith("Found"), F.lit(False)), F.lit("notice"))
        .when(has_time & is_object, F.lit("message"))
        .when(has_time, F.lit("malformed"))
        .otherwise(F.lit("other"))
    )
    model = F.when(ok["model"], F.col("_f.model"))
    accepted = well_formed & F.coalesce(model.isin(*ACCEPTED_MODELS), F.lit(False))

    def number(key: str, alias: str | None = None) -> Column:
        return F.when(ok[key], F.col(f"_f.{key}")).alias(alias or key)

    return typed.select(
        "line_id", "receiver_id", "received_at", "value",
        kind.alias("kind"),
        is_object,
        has_time.alias("has_time"),
        F.when(has_time | is_object, reason).alias("reason"),
        well_formed,
        accepted.alias("accepted"),
        model.alias("model"),
        F.when(ok["id"], F.col("_f.id")).alias("model_id"),
        F.when(ok["time"], F.col("_f.time")).alias("time_text"),
        number("battery_ok"), number("temperature_C"), number("humidity"),
        number("wind_max_m_s"), number("wind_avg_m_s"), number("wind_dir_deg"),
        number("rain_mm"),
        F.when(ok["mod"], F.col("_f.mod")).alias("mod"),
        number("freq1"), number("freq2"), number("rssi"), number("snr"), number("noise"),
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """One row per line: ``line_id``, ``receiver_id``, ``kind``."""
    return parse_lines(lines).select("line_id", "receiver_id", "kind")


def receiver_notices(lines: DataFrame) -> DataFrame:
    """Receiver hardware notices (lines starting ``Found``), as info events."""
    notice = lines.where(F.col("value").startswith("Found"))
    text = F.btrim(F.expr("substring(value, 6)"), F.lit(" \t\n\r\f\v"))
    return notice.select("line_id", "receiver_id", "received_at", text.alias("device_text"))


def quarantine_lines(parsed: DataFrame) -> DataFrame:
    """Lines containing ``time`` that are not well-formed messages, with a reason.

    Well-formed messages of other models are not quarantined; they are simply
    not ingested.
    """
    return parsed.where(F.col("has_time") & F.col("reason").isNotNull()).select(
        "line_id", "receiver_id", "value", "reason"
    )


def json_messages(parsed: DataFrame) -> DataFrame:
    """Lines containing ``time``, with ``ok`` and the fields of well-formed ones."""
    ok = F.col("well_formed")

    def keep(c: str, alias: str | None = None) -> Column:
        return F.when(ok, F.col(c)).alias(alias or c)

    return parsed.where(F.col("has_time")).select(
        "line_id",
        ok.alias("ok"),
        keep("model"),
        keep("model_id"),
        keep("time_text"),
        keep("temperature_C", "temperature_c"),
        keep("humidity"),
        keep("rain_mm"),
    )


def model_messages(parsed: DataFrame, models: tuple[str, ...] = ACCEPTED_MODELS) -> DataFrame:
    """JSON-object lines with a ``model`` key equal to one of ``models``."""
    return parsed.where(F.col("is_object") & F.col("model").isin(*models)).select(
        "line_id", "model", "model_id"
    )


def event_times(parsed: DataFrame) -> DataFrame:
    """JSON-object lines with a string ``time``: its text and whole-second UTC timestamp."""
    rows = parsed.where(F.col("is_object") & F.col("time_text").isNotNull())
    return rows.select("line_id", "time_text", parse_event_time(F.col("time_text")).alias("timestamp"))


def accepted_messages(parsed: DataFrame, source_tz: str = "UTC") -> DataFrame:
    """Accepted messages with their event time, ready for normalisation.

    Times without an offset are local in ``source_tz``.
    """
    return parsed.where(F.col("accepted")).select(
        "line_id", "receiver_id", "received_at", "model", "model_id",
        parse_event_time(F.col("time_text"), source_tz).alias("timestamp"),
        "battery_ok", "temperature_C", "humidity", "wind_max_m_s", "wind_avg_m_s",
        "wind_dir_deg", "rain_mm", "mod", "freq1", "freq2", "rssi", "snr", "noise",
    )


MESSAGE_CONTENT = (
    "model_id", "timestamp", "battery_ok", "temperature_C", "humidity", "wind_max_m_s", "wind_avg_m_s",
    "wind_dir_deg", "rain_mm",
)


def merge_receivers(messages: DataFrame) -> DataFrame:
    """One row per radio message heard by several receivers, with its best reception.

    Lines with the same station, time and measures carry the same message.
    The line with the greatest signal-to-noise ratio is kept, ties to the
    smallest ``line_id``. ``heard`` counts the lines, ``receivers`` the
    distinct receivers.
    """
    best = F.max(F.struct(F.col("snr"), (-F.col("line_id")).alias("_order"), "line_id", "receiver_id")).alias("_best")
    merged = messages.groupBy(*MESSAGE_CONTENT).agg(
        best,
        F.count("*").alias("heard"),
        F.countDistinct("receiver_id").alias("receivers"),
        F.min("received_at").alias("first_received_at"),
    )
    return merged.select(
        "_best.line_id", "model_id", "timestamp", "_best.receiver_id", "_best.snr", "heard", "receivers", "first_received_at"
    )

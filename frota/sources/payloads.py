"""Stored feed responses: flatten them into ping records, audit and quarantine them.

A response body is JSON text: an object whose ``veiculos`` key holds the record
array, or a bare array of records.  The body is parsed once per response into
Spark's VARIANT type (``try_parse_json`` gives NULL for invalid text), the
record array is exploded, and numbers are read with ``try_variant_get``,
which casts numeric strings and gives NULL for values it cannot cast.  Text
fields are read from the record's own JSON text, since VARIANT keeps neither
the decimals of a number (``12.0``) nor the order of keys.  Nothing
here runs Python per row: every step is a built-in expression inside the scan
stage, so responses are processed where they are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frota.functions.mixed_times import mixed_format, parse_mixed
from frota.functions.times import epoch_ms_to_text, render_time
from frota.schemas import DOUBLE_KEYS, LONG_KEYS, RECORD_KEYS

REASON_INVALID = "invalid_json"
REASON_SHAPE = "unexpected_shape"
REASON_EMPTY = "empty"

DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _is_object(v: Column) -> Column:
    return F.schema_of_variant(v).startswith("OBJECT")


def _record_array(doc: Column) -> Column:
    """The record array of either response shape; NULL for any other shape."""
    return F.coalesce(
        F.try_variant_get(doc, "$", "array<variant>"),
        F.try_variant_get(doc, "$.veiculos", "array<variant>"),
    )


def whole_json(text: Column) -> Column:
    """Parsed JSON, NULL for invalid text.

    The parser stops after the first value, so text behind it shows only when
    the whole stands inside an array and inside an object.
    """
    inside = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    alone = F.size(F.try_variant_get(inside, "$", "array<variant>")) == 1
    closed = F.try_parse_json(F.concat(F.lit('{"a":'), text, F.lit("}"))).isNotNull()
    return F.when(alone & closed, F.try_parse_json(text))


def parsed_payloads(payloads: DataFrame) -> DataFrame:
    """Responses with the parsed body (``doc``), the record array (``elementos``), the
    JSON text of its elements (``originais``) and the capture time every record
    of the response shares.

    Capture time is ``capturado_em`` read by the mixed-format rules, else the
    time the response was stored.
    """
    doc = whole_json(F.col("corpo"))
    bare = F.try_variant_get(doc, "$", "array<variant>").isNotNull()
    originals = (F.when(bare, F.from_json("corpo", "array<string>"))
                 .otherwise(F.from_json("corpo", "veiculos array<string>")["veiculos"]))
    return payloads.select(
        "payload_id", "fonte", "capturado_em", "recebido_em",
        doc.alias("doc"), originals.alias("originais"),
        capture_time(payloads).alias("captura"),
    ).withColumn("elementos", _record_array(F.col("doc")))


def capture_time(payloads: DataFrame) -> Column:
    """A response's capture time: ``capturado_em`` by the mixed-format rules,
    else the time it was stored."""
    return F.coalesce(parse_mixed(F.col("capturado_em")), F.col("recebido_em").cast("timestamp"))


def latest_capture_text(payloads: DataFrame) -> str | None:
    """Latest capture time of the responses as ``yyyy-MM-dd HH:mm:ss`` (no body parsing)."""
    return payloads.agg(render_time(F.max(capture_time(payloads))).alias("t")).first()["t"]


def record_objects(payloads: DataFrame) -> DataFrame:
    """One row per object element of every response's record array (``registro``), with its text fields as sent (``textos``)."""
    parsed = parsed_payloads(payloads)
    pairs = F.explode(F.arrays_zip(F.col("elementos").alias("registro"), F.col("originais").alias("original")))
    exploded = parsed.select("payload_id", "fonte", "captura", pairs.alias("par")).select("*", "par.registro", "par.original")
    fields = ", ".join(f"{name} string" for name in RECORD_KEYS)
    return (exploded.filter(_is_object(F.col("registro")))
            .select("payload_id", "fonte", "captura", "registro", F.from_json("original", fields).alias("textos")))


def _field(name: str) -> Column:
    """A record field: text as stored (other JSON values as their JSON text),
    numbers from JSON numbers or numeric strings; a JSON boolean is not a
    number and gives NULL."""
    path = f"$.{name}"
    rec = F.col("registro")
    if name in DOUBLE_KEYS or name in LONG_KEYS or name == "dataHora":
        target = "double" if name in DOUBLE_KEYS else "bigint"
        kind = F.schema_of_variant(F.try_variant_get(rec, path, "variant"))
        # a cast to double would also take the suffixes of number types, as in "12d"
        suffixed = (kind == "STRING") & F.try_variant_get(rec, path, "string").rlike(r"[0-9.]\s*[dDfF]\s*\z")
        return F.when((kind != "BOOLEAN") & ~suffixed, F.try_variant_get(rec, path, target))
    return F.col("textos")[name]


def payload_flatten(payloads: DataFrame) -> DataFrame:
    """One row per vehicle record; ``dataHora`` stays epoch milliseconds (bigint)
    and ``timestamp_captura`` is the response's capture time (timestamp)."""
    recs = record_objects(payloads)
    return recs.select(
        "payload_id",
        *[_field(k).alias(k) for k in RECORD_KEYS],
        F.col("captura").alias("timestamp_captura"),
    )


def landing_records(payloads: DataFrame, with_source: bool = False) -> DataFrame:
    """Records as the landing files hold them: epoch event time and capture time
    rendered as UTC ``yyyy-MM-dd HH:mm:ss`` text (fraction dropped; event times
    outside years 1-9999 give NULL)."""
    flat = record_objects(payloads).select(
        "payload_id", "fonte",
        *[_field(k).alias(k) for k in RECORD_KEYS],
        F.col("captura").alias("captura"),
    )
    cols = ["payload_id"] + (["fonte"] if with_source else [])
    return flat.select(
        *cols,
        *[epoch_ms_to_text(F.col(k)).alias(k) if k == "dataHora" else F.col(k) for k in RECORD_KEYS],
        render_time(F.col("captura")).alias("timestamp_captura"),
    )


def payload_quarantine(payloads: DataFrame) -> DataFrame:
    """Responses that yield no records, with the reason."""
    parsed = parsed_payloads(payloads)
    objects = F.size(F.filter(F.col("elementos"), _is_object))
    reason = (F.when(F.col("doc").isNull(), F.lit(REASON_INVALID))
              .when(F.col("elementos").isNull(), F.lit(REASON_SHAPE))
              .when(objects == 0, F.lit(REASON_EMPTY)))
    return (parsed.select("payload_id", "fonte", "recebido_em", reason.alias("motivo"))
            .filter(F.col("motivo").isNotNull()))


def payload_schema_audit(payloads: DataFrame) -> DataFrame:
    """Per record key: records having it, records where it is JSON null, and
    records where it is a quoted decimal number; expected keys never seen get
    a zero row."""
    spark = payloads.sparkSession
    recs = record_objects(payloads)
    pairs = spark.sql(
        "SELECT k.key AS chave, k.value AS valor FROM {recs} r, LATERAL variant_explode(r.registro) k",
        recs=recs,
    )
    is_text = F.schema_of_variant(F.col("valor")) == "STRING"
    text = F.try_variant_get(F.col("valor"), "$", "string")
    seen = pairs.groupBy("chave").agg(
        F.count(F.lit(1)).alias("registros"),
        F.count_if(F.is_variant_null(F.col("valor"))).alias("nulos"),
        F.count_if(is_text & text.rlike(DECIMAL_TEXT)).alias("texto_numerico"),
    )
    expected = spark.createDataFrame([(k,) for k in RECORD_KEYS], "chave string")
    audit = seen.join(expected, "chave", "full_outer")
    return audit.select(
        "chave",
        F.coalesce("registros", F.lit(0)).cast("long").alias("registros"),
        F.coalesce("nulos", F.lit(0)).cast("long").alias("nulos"),
        F.coalesce("texto_numerico", F.lit(0)).cast("long").alias("texto_numerico"),
        F.col("chave").isin(*RECORD_KEYS).alias("esperada"),
    )


def normalize_mixed_times(payloads: DataFrame) -> DataFrame:
    """Capture-time text per response, read into a UTC timestamp, with the format
    that read it; unreadable, empty or NULL text is flagged ``rejeitado``."""
    text = F.col("capturado_em")
    parsed = parse_mixed(text)
    return payloads.select(
        "payload_id",
        text.alias("texto"),
        parsed.alias("capturado_utc"),
        mixed_format(text).alias("formato"),
        parsed.isNull().alias("rejeitado"),
    )


"""Monthly air-quality JSON documents: validation and flattening to hourly rows.

A document holds seven scalars and ``hourly``, a struct of 14 parallel arrays (``time`` and one
per measure). Each document is parsed once with an explicit schema; key presence is checked on
the top-level and ``hourly`` key lists, so a key holding JSON null still counts as present.
Flattening zips the arrays with ``transform`` and ``inline``, linear in the document size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stadtlab.functions import parse_minute_stamp
from stadtlab.operators.cleaning import AIR_MEASURES, AIR_META

DOCUMENT_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType() if kind == "string" else T.DoubleType()) for name, kind in AIR_META]
    + [
        T.StructField(
            "hourly",
            T.StructType(
                [T.StructField("time", T.ArrayType(T.StringType()))]
                + [T.StructField(m, T.ArrayType(T.DoubleType())) for m in AIR_MEASURES]
            ),
        )
    ]
)

HOURLY_COLUMNS = (
    ["location_id", "file_name", "fetched_at", "time"]
    + list(AIR_MEASURES)
    + [name for name, _ in AIR_META]
    + ["year", "month"]
)


END_MARK = "end of document"


def json_value(content: F.Column) -> F.Column:
    """VARIANT [value, mark] if the text is exactly one JSON value, else NULL.

    The parser stops after the first value, so the text is parsed as the first of two array
    elements: anything that follows the value breaks the array or shifts the mark.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), content, F.lit(f',"{END_MARK}"]')))
    second, third = (F.try_variant_get(pair, f"$[{i}]", "string") for i in (1, 2))
    return F.when((second == END_MARK) & third.isNull(), pair)


def parsed_once(docs: DataFrame, **parsed: F.Column) -> DataFrame:
    """Add columns behind a generator, so that later filters use the parsed values instead of parsing again."""
    # Repeated keys are valid JSON; the last one counts.
    docs.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return docs.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in parsed.items()]))))


def validate_json(docs: DataFrame, col: str = "content") -> DataFrame:
    """Syntax check of every document: ``valid``, compact ``normalized`` JSON and an ``error`` text.

    ``try_parse_json`` parses into a VARIANT without failing; its ``to_json`` is compact JSON that
    parses to the same value.
    """
    v = F.col("_pair")
    return parsed_once(docs, _pair=json_value(F.col(col))).select(
        "file_name",
        "fetched_at",
        v.isNotNull().alias("valid"),
        F.when(v.isNotNull(), F.to_json(F.variant_get(v, "$[0]", "variant"))).alias("normalized"),
        F.when(v.isNull(), F.when(F.col(col).isNull(), F.lit("missing document")).otherwise(F.lit("malformed JSON"))).alias("error"),
    )


def _check_reason(content: str = "content") -> F.Column:
    """NULL for a usable document, else the reason it is rejected."""
    top = F.json_object_keys(F.col(content))
    hourly_keys = F.json_object_keys(F.get_json_object(F.col(content), "$.hourly"))
    parsed = F.col("_doc")
    time_size = F.size(parsed["hourly"]["time"])
    reason = F.when(~F.col("_one_value") | top.isNull(), F.lit("malformed JSON or not an object"))
    for name, _ in AIR_META:
        reason = reason.when(~F.array_contains(top, F.lit(name)), F.lit(f"missing key {name}"))
    reason = reason.when(hourly_keys.isNull(), F.lit("missing hourly object"))
    for arr in ("time",) + AIR_MEASURES:
        reason = reason.when(
            ~F.array_contains(hourly_keys, F.lit(arr)) | parsed["hourly"][arr].isNull(), F.lit(f"missing array {arr}")
        )
    for m in AIR_MEASURES:
        reason = reason.when(F.size(parsed["hourly"][m]) != time_size, F.lit(f"length of {m} differs from time"))
    return reason


def check_documents(docs: DataFrame, content: str = "content") -> DataFrame:
    """Parse every document once and attach ``_doc`` (the parsed struct) and ``reject_reason``."""
    text = F.col(content)
    parsed = parsed_once(docs, _doc=F.from_json(text, DOCUMENT_SCHEMA), _one_value=json_value(text).isNotNull())
    checked = parsed.select("*", F.inline(F.array(F.struct(_check_reason(content).alias("reject_reason")))))
    return checked.drop("_one_value")


def flatten_documents(checked: DataFrame) -> DataFrame:
    """One typed row per element of ``time`` of every usable document (see :func:`check_documents`)."""
    doc = F.col("_doc")
    hourly = doc["hourly"]

    def row(t, i):
        fields = [t.alias("time")] + [hourly[m][i].alias(m) for m in AIR_MEASURES]
        return F.struct(*fields)

    good = checked.filter(F.col("reject_reason").isNull())
    meta = []
    for name, kind in AIR_META:
        value = doc[name]
        if kind == "int":
            value = F.when(value == F.floor(value), value.try_cast("int"))
        meta.append(value.alias(name))
    exploded = good.select(
        "location_id",
        "file_name",
        F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"),
        *meta,
        F.inline(F.transform(hourly["time"], row)),
    )
    typed = exploded.withColumn("time", parse_minute_stamp("time"))
    typed = typed.withColumn("year", F.year("time")).withColumn("month", F.month("time"))
    return typed.select(*HOURLY_COLUMNS)


def rejected_documents(checked: DataFrame) -> DataFrame:
    """Quarantine output: the documents that give no rows, with the reason."""
    return checked.filter(F.col("reject_reason").isNotNull()).select(
        "location_id", "file_name", F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"), F.col("reject_reason").alias("reason")
    )


def snapshot_month(file_name: str = "file_name") -> F.Column:
    """The month a landed document covers, from its name ``<location_id>/<YYYY-MM>.json``."""
    return F.regexp_extract(F.col(file_name), r"([0-9]{4}-[0-9]{2})\.json$", 1)

"""Poller responses: validation, quarantine and landing as envelopes.

A response is landed when its HTTP status is 200 and its body is one JSON object.
The envelope keeps the body byte for byte (line breaks, which JSON treats as white
space, become spaces so that every envelope is one line), adds the poll time taken
when the response ended, the stop code and the time the request was sent, and is
stored as JSON Lines partitioned by date.  Reading an envelope with the poll schema gives exactly the rows a landed
poll file would give.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from busdrift.functions.timeparse import timestamp_text
from busdrift.sources import schemas

CHECKS = T.StructType([
    T.StructField("response_id", T.LongType()), T.StructField("bus_stop_code", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()), T.StructField("attempt", T.LongType()),
    T.StructField("status_code", T.LongType()), T.StructField("service_count", T.LongType()),
    T.StructField("rejected_body", T.StringType()), T.StructField("verdict", T.StringType())])

LANDED_TEXT = T.StructType([T.StructField("value", T.StringType()),
                            T.StructField("date", T.StringType())])


# A body must be JSON as the standard has it; Spark's reader would also take these.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _stripped(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+\z", "")


def verdict(status_code: Column, body: Column) -> Column:
    """no_response, http_error, no_body, bad_json or ok.

    A parser stops after the first JSON value, so the body is read as the first of two
    elements: anything after it moves or spoils the second.  An object that repeats a key
    is still one complete object.  Numbers of more than 1,000 digits are not accepted.
    """
    both = F.from_json(F.concat(F.lit("["), body, F.lit(',"<end>"]')), "array<string>", STRICT_JSON)
    whole = (F.array_size(both) == 2) & (F.get(both, 1) == "<end>")
    is_object = F.coalesce(whole & _stripped(body).startswith("{"), F.lit(False))
    return (F.when(status_code.isNull(), "no_response")
            .when(status_code != 200, "http_error")
            .when(body.isNull() | (body == ""), "no_body")
            .when(~is_object, "bad_json").otherwise("ok"))


def check_responses(responses: DataFrame) -> DataFrame:
    """One row per response with its verdict, the service count of good bodies, and
    the raw body of rejected ones (the quarantine)."""
    checked = responses.withColumn("verdict", verdict(F.col("status_code"), F.col("body")))
    services = F.array_size(F.try_variant_get(F.try_parse_json("body"), "$.Services",
                                              "array<variant>"))
    return checked.select(
        "response_id", "bus_stop_code", "requested_at", "attempt", "status_code",
        F.when(F.col("verdict") == "ok", services).cast("long").alias("service_count"),
        F.when(F.col("verdict") != "ok", F.col("body")).alias("rejected_body"), "verdict")


def write_checks(checks: DataFrame, path: str) -> None:
    """Store the checks partitioned by verdict: every partition other than
    ``verdict=ok`` is the quarantine and keeps the raw body."""
    checks.write.mode("overwrite").partitionBy("verdict").parquet(path)


def read_checks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CHECKS).parquet(path)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Rejected responses with their raw body."""
    return read_checks(spark, path).where(F.col("verdict") != "ok")


def good_responses(responses: DataFrame) -> DataFrame:
    """Responses that land: status 200 and a body that is one JSON object."""
    return responses.where(verdict(F.col("status_code"), F.col("body")) == "ok")


def envelope_fields(responses: DataFrame) -> DataFrame:
    """Envelope fields of good responses: poll time cut to whole seconds (taken when
    the response ended), stop code, file name named by that time, and date."""
    t = timestamp_text(F.col("received_at"))
    return responses.select(
        "*",
        F.concat(F.substring(t, 1, 10), F.lit("T"), F.substring(t, 12, 8)).alias("ingestion_timestamp"),
        F.concat(F.col("bus_stop_code"), F.lit("/"), F.substring(t, 1, 10), F.lit("_"),
                 F.translate(F.substring(t, 12, 8), ":", "-"), F.lit(".json")).alias("source_file"),
        F.substring(t, 1, 10).alias("date"))


def envelope_lines(responses: DataFrame) -> DataFrame:
    """One JSON Lines text per good response, with the body embedded unchanged."""
    env = envelope_fields(good_responses(responses))
    meta = F.to_json(F.struct("source_file", "ingestion_timestamp", "bus_stop_code",
                              timestamp_text(F.col("requested_at")).alias("requested_at")),
                     {"ignoreNullFields": "false"})
    body = F.translate(F.col("body"), "\r\n", "  ")
    # the envelope's own fields, then the body verbatim as "data"
    line = F.concat(F.expr("substring(_meta, 1, length(_meta) - 1)"), F.lit(',"data":'), body,
                    F.lit("}"))
    return env.withColumn("_meta", meta).select(line.alias("value"), "date")


def land(responses: DataFrame, path: str, attempts: DataFrame | None = None) -> None:
    """Store envelopes of good responses as JSON Lines, by date and landing.

    A landing is named by a digest of its attempts' ids and times, so it adds to what
    earlier ones stored for the same dates, and landing the same attempts again replaces
    itself.  ``attempts`` are the rows that ``responses`` were chosen from, if it would
    cost work to choose them a second time.
    """
    named = responses if attempts is None else attempts
    digest = named.agg(F.count("*"), F.expr("bit_xor(xxhash64(response_id, received_at))")).first()
    lines = envelope_lines(responses).withColumn("landing", F.lit(f"{digest[0]}_{(digest[1] or 0) % 2**64:016x}"))
    (lines.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("date", "landing").text(path))


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Landed envelopes with the payload as its stored JSON text."""
    lines = spark.read.schema(LANDED_TEXT).text(path)
    env = F.from_json("value", "source_file string, ingestion_timestamp string, "
                               "bus_stop_code string")
    # the first unescaped ,"data": ends the envelope fields; the payload runs to the
    # closing brace of the envelope
    data = F.expr("substring(value, instr(value, ',\"data\":') + 8, "
                  "length(value) - instr(value, ',\"data\":') - 8)")
    return lines.select(env.alias("e"), "date", data.alias("data")).select(
        "e.source_file", "e.ingestion_timestamp", "e.bus_stop_code", "date", "data")


def landed_as_polls(responses: DataFrame) -> DataFrame:
    """Good responses as poll rows, as reading their landed envelopes would give."""
    env = envelope_fields(good_responses(responses))
    return env.select("source_file", "ingestion_timestamp", "bus_stop_code",
                      F.col("requested_at").alias("file_mtime"),
                      F.from_json("body", schemas.PAYLOAD).alias("data"))

"""Ingestion queries: publish provider responses to the topic and decode its messages into readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skyledger.functions.times import format_utc_iso, with_event_time
from skyledger.jobs.producer import produce
from skyledger.operators import messages, responses
from skyledger.operators.enrich import first_missing_field
from skyledger.plans import sql_terms as sql
from skyledger.plans.inputs import (
    create_scratch_store,
    read_observations,
    load_station_registry,
    read_topic_messages,
)
from skyledger.runtime import materialize, scratch_folder
from skyledger.schemas import MEASURES_SCHEMA, READING_SCHEMA
from skyledger.sources.landed import read_landed
from skyledger.sources.tables import QUARANTINE, REJECTED_READINGS, VALID_READINGS
from skyledger.sources.topic import (
    POLL_ORIGIN_COLUMNS,
    READING_ORIGIN_COLUMNS,
    FolderTopic,
)

_POLLS_SQL = """(
    SELECT *, CASE
        WHEN http_status IS NULL OR http_status >= 400 THEN 'request_failed'
        WHEN highest IS NULL THEN 'unknown_list'
        WHEN elements IS NULL OR len([e FOR e IN elements IF json_type(e) IS DISTINCT FROM 'OBJECT']) > 0
            THEN 'malformed'
        WHEN lowest < 0 OR highest >= len(elements) THEN 'short'
        ELSE 'ok' END AS status
    FROM (SELECT DISTINCT *, CASE try(json_type(body))
              WHEN 'ARRAY' THEN try(json_extract(body, '$[*]')) WHEN 'OBJECT' THEN [try(json(body))] END AS elements
          FROM provider_responses)
    LEFT JOIN (SELECT list_id, min(station_idx) AS lowest, max(station_idx) AS highest FROM poll_lists GROUP BY ALL)
        USING (list_id))"""
_PROVIDER_FIELDS_SQL = ", ".join(
    f"{sql.json_field('elements[station_idx + 1]', f'current.{provider_field}', MEASURES_SCHEMA[name])} AS {name}"
    for name, provider_field in responses.PROVIDER_FIELD_NAMES.items()
)
_IS_COMPLETE_SQL = "temperature_c IS NOT NULL AND wind_speed_kmh IS NOT NULL AND weather_code IS NOT NULL"


def _utc_text_sql(time: str) -> str:
    return f"replace(strftime({time}, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '')"


def _read_responses_and_lists(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_landed(spark, data_dir, "provider_responses", spread=True), read_landed(
        spark, data_dir, "poll_lists"
    )


def flatten_provider_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each valid provider response into one reading per station, matched by position in the poll list."""
    raw_responses, poll_lists = _read_responses_and_lists(spark, data_dir)
    polls = responses.parse_polls(raw_responses, poll_lists)
    return responses.flatten(
        polls, poll_lists, load_station_registry(spark, data_dir)
    ).drop("fetched_at")


FLATTENED_RESPONSES_SQL = f"""
SELECT response_id, station_idx, city, country, latitude, longitude,
    {_utc_text_sql(sql.utc("fetched_at"))} AS time_text, {_PROVIDER_FIELDS_SQL}
FROM {_POLLS_SQL} JOIN poll_lists USING (list_id) LEFT JOIN stations USING (city)
WHERE status = 'ok'"""


def poll_publish_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each poll's status and publishable record count."""
    raw_responses, poll_lists = _read_responses_and_lists(spark, data_dir)
    return responses.count_poll_records(
        responses.parse_polls(raw_responses, poll_lists), poll_lists
    )


POLL_TALLY_SQL = f"""
SELECT response_id, list_id, {sql.utc("fetched_at")} AS fetched_at, status,
    count(*) FILTER ({_IS_COMPLETE_SQL}) AS published, count(station_idx) AS total
FROM {_POLLS_SQL} LEFT JOIN ({FLATTENED_RESPONSES_SQL}) USING (response_id)
GROUP BY ALL"""


def poll_list_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute provider reliability per poll list to identify recurring failures or incomplete responses."""
    return responses.compute_list_reliability(poll_publish_tally(spark, data_dir))


LIST_RELIABILITY_SQL = f"""
SELECT list_id, count(*) AS polls, count(*) FILTER (status != 'ok') AS failed_polls,
    sum(published) / nullif(sum(total), 0) AS published_share, max(fetched_at) FILTER (status = 'ok') AS last_ok_at
FROM ({POLL_TALLY_SQL}) GROUP BY list_id"""


def producer_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer against a new topic and return its messages as a consumer would decode them."""
    topic = FolderTopic(spark, scratch_folder(spark, "topic"))
    produce(
        create_scratch_store(spark),
        topic,
        *_read_responses_and_lists(spark, data_dir),
        load_station_registry(spark, data_dir),
    )
    published = messages.decode(
        topic.read().withColumn("key_text", col("msg_key").cast("string"))
    )
    return published.selectExpr(
        *POLL_ORIGIN_COLUMNS, "key_text AS msg_key", *READING_SCHEMA
    )


PUBLISHED_MESSAGES_SQL = f"""
SELECT response_id, station_idx, nullif(city, '') AS msg_key, {sql.FIELDS}
FROM ({FLATTENED_RESPONSES_SQL}) WHERE {_IS_COMPLETE_SQL}"""


def validate_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and rejected readings to separate tables and return both, with each reject's first missing field."""
    validated = read_observations(spark, data_dir).withColumn(
        "missing_field", first_missing_field()
    )
    store = create_scratch_store(spark)
    store.load(
        {
            VALID_READINGS: validated.filter("missing_field IS NULL"),
            REJECTED_READINGS: validated.filter("missing_field IS NOT NULL"),
        }
    )
    all_readings = store.read(VALID_READINGS).unionByName(
        store.read(REJECTED_READINGS), allowMissingColumns=True
    )
    return all_readings.selectExpr(
        "seq", "city", "missing_field IS NULL AS is_valid", "missing_field"
    )


REQUIRED_FIELDS_SQL = """
SELECT seq, city, missing_field IS NULL AS is_valid, missing_field
FROM (SELECT *, CASE
    WHEN city IS NULL THEN 'city' WHEN time_text IS NULL THEN 'timestamp'
    WHEN temperature_c IS NULL THEN 'temperature_c' WHEN wind_speed_kmh IS NULL THEN 'wind_speed_kmh'
    WHEN weather_code IS NULL THEN 'weather_code' END AS missing_field FROM observations)"""


def encode_keyed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every reading into a new topic and return the message keys and values as strings."""
    topic = FolderTopic(spark, scratch_folder(spark, "topic"))
    readings = read_observations(spark, data_dir).withColumnRenamed(
        "seq", *READING_ORIGIN_COLUMNS
    )
    topic.publish(readings, order=READING_ORIGIN_COLUMNS, origin=READING_ORIGIN_COLUMNS)
    return topic.read().selectExpr(
        "reading_seq AS seq",
        "string(msg_key) AS msg_key",
        "string(msg_value) AS msg_value",
    )


def decode_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every message's decode status and typed fields, and write rejected messages to quarantine."""
    decoded = materialize(messages.decode(read_topic_messages(spark, data_dir)))
    create_scratch_store(spark).load({QUARANTINE: messages.rejected(decoded)})
    return decoded.select("seq", "status", *READING_SCHEMA)


DECODED_MESSAGES_SQL = f"""
SELECT seq, CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty' WHEN document IS NULL THEN 'malformed'
    WHEN city IS NULL THEN 'no_city' ELSE 'accepted' END AS status, {sql.FIELDS}
FROM {sql.DECODED}"""


def message_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the topic for schema drift: report message fields, their JSON types and when they first appeared."""
    return messages.audit_members(read_topic_messages(spark, data_dir))


MEMBER_AUDIT_SQL = f"""
SELECT member.key AS member_name,
    CASE WHEN member.type IN ('BIGINT', 'UBIGINT') THEN 'integer' WHEN member.type = 'DOUBLE' THEN 'float'
         WHEN member.type = 'VARCHAR' THEN 'string' ELSE lower(member.type) END AS json_type,
    count(*) AS messages, min(seq) AS first_seq, max(seq) AS last_seq,
    list_contains(string_split('{sql.FIELDS.replace("time_text", "timestamp")}', ', '), member.key) AS in_schema
FROM {sql.DOCUMENTS} documents, json_each(documents.document) member
GROUP BY ALL"""


def parse_reading_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's event time as a timestamp and in the producer's ISO format, or null if unparseable."""
    parsed = with_event_time(read_observations(spark, data_dir))
    return parsed.select(
        "seq", "event_time", format_utc_iso(col("event_time")).alias("utc_text")
    )


READING_TIMES_SQL = f"""
SELECT seq, {sql.EVENT_TIME} AS event_time, {_utc_text_sql("event_time")} AS utc_text FROM observations"""

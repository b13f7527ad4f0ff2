from __future__ import annotations

import json
import math

from skyledger.jobs.producer import produce
from skyledger.operators.responses import parse_polls
from skyledger.plans.ingest import encode_keyed_messages
from skyledger.schemas import LANDED_TABLE_SCHEMAS, JSON_FIELD_NAMES, READING_SCHEMA
from skyledger.sources.landed import read_landed
from skyledger.sources.tables import INCIDENTS
from skyledger.sources.topic import (
    READING_ORIGIN_COLUMNS,
    FolderTopic,
    KafkaTopic,
    open_topic,
)
from tests.builders import NOW, collect_column, make_df, make_observations, make_reading
from tests.compare import assert_same_rows, collect_rows

# Synthetic payloads; most are intentionally corrupt.
PAYLOADS_BY_STATUS = {
    "empty": [None, b""],
    "malformed": [
        *(
            b" ",
            b"ping",
            b"17",
            b"null",
            b'"text"',
            b"[]",
            b'[{"city": "A"}]',
            b"{'city': 'A'}",
        ),
        *(
            b'{"city": "A"',
            b'{"city": "A",}',
            b'{"city": "A"} x',
            b'{"city": "A"}{}',
            b'{"city": "A"}, {}',
        ),
        *(
            b'{"city": "A"}]}',
            b'{"city": "\xff"}',
            b'{"city": "A", "country": "B\n}',
            b'{"city": "A\\q"}',
        ),
        *(
            b'{"city": "A", "latitude": 01}',
            b'{"city": "A", "extra": [1,]}',
            b'{"city": "A", "latitude": "x", ',
        ),
        *(b'{"city":"A"},{"_end":true}]} junk', b'{}],"_objects":[{"city":"A"}'),
        *(
            b'{"city": "A", "temperature_c": +INF}',
            b'{"city": "A", "extra": [-Infinity]}',
        ),
    ],
    "no_city": [
        b"{}",
        b'{"city": null}',
        b'{"City": "A"}',
        b'{"relay": {"city": "A"}}',
    ],
    "accepted": [
        *(
            b'{"city": ""}',
            b' {\n"\\u0063ity" : "A" }\n',
            b'{"city": "A", "_end": 1, "_objects": []}',
        ),
        b'{"city": "Infinity", "INF": NaN}',
    ],
}


def test_encoded_messages_match_source_readings(spark, odd_dir):
    decoded_rows = [
        (
            seq,
            key,
            *(json.loads(value)[field] for field in JSON_FIELD_NAMES.values()),
            len(json.loads(value)),
        )
        for seq, key, value in collect_rows(encode_keyed_messages(spark, odd_dir))
    ]
    expected_df = read_landed(spark, odd_dir, "observations").selectExpr(
        "seq", "nullif(city, '')", *READING_SCHEMA, "13"
    )
    assert_same_rows(decoded_rows, collect_rows(expected_df))


def test_kafka_source_starts_at_latest_offsets_and_tolerates_data_loss(spark):
    topic = open_topic(spark, "kafka://one.example:9092,two.example:9092")
    assert isinstance(topic, KafkaTopic)
    assert topic.source_options() == {
        "kafka.bootstrap.servers": "one.example:9092,two.example:9092",
        "subscribe": "raw_weather",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "100000000",
    }


def test_response_with_injected_end_marker_or_unquoted_infinity_is_malformed(spark):
    # Synthetic response bodies: two corrupt and one valid.
    bodies = [
        '{"current":{}},{"_end":true}]} junk',
        '[{"current":{"temperature_2m":+INF}}]',
        '[{"current":{}}]',
    ]
    poll = {"list_id": 1, "fetched_at": NOW, "http_status": 200}
    responses = [
        {**poll, "response_id": response_id, "body": body}
        for response_id, body in enumerate(bodies)
    ]
    poll_lists_df = make_df(
        spark,
        LANDED_TABLE_SCHEMAS["poll_lists"],
        [{"list_id": 1, "station_idx": 0, "city": "A"}],
    )
    polls_df = parse_polls(
        make_df(spark, LANDED_TABLE_SCHEMAS["provider_responses"], responses),
        poll_lists_df,
    )
    assert collect_column(polls_df, "status", "response_id") == [
        "malformed",
        "malformed",
        "ok",
    ]


def test_publish_does_not_read_unrelated_batches(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path))

    def publish(first_seq: int) -> None:
        readings_df = make_observations(
            spark, [make_reading()] * 2, first_seq
        ).withColumnRenamed("seq", *READING_ORIGIN_COLUMNS)
        topic.publish(readings_df, READING_ORIGIN_COLUMNS, READING_ORIGIN_COLUMNS)

    publish(1)
    # Corrupt the first batch so that any attempt to read it fails.
    for file in tmp_path.glob("*/part-*"):
        file.write_text("damaged")
    publish(3)
    publish(4)
    assert collect_column(topic.read(topic.folder.list()[1:]), "reading_seq") == [
        3,
        4,
        5,
    ]

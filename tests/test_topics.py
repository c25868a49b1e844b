"""Change-feed messages that do not decode are kept for a quarantine."""

import json

from shopflow.sources.topics import binlog_from_topic, rejected_messages


def test_messages_are_decoded_or_rejected(spark):
    # Made-up messages; the last two are deliberately broken for the test.
    good = json.dumps({"entry_id": 7, "entry_type": "ROWDATA", "table_name": "user_info", "op": "INSERT",
                       "change_ts": "2024-01-01T10:00:00Z", "seq": 3, "changed_rows": [[{"name": "id", "value": "1"}]]})
    messages = spark.createDataFrame([(good,), ('{"entry_id": 8, ',), ("[]",)], "value string")
    entry = binlog_from_topic(messages).collect()
    assert [(r["entry_id"], r["changed_rows"][0][0]["value"]) for r in entry] == [(7, "1")]
    assert sorted(r["value"] for r in rejected_messages(messages).collect()) == ["[]", '{"entry_id": 8, ']

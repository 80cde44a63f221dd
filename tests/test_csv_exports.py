"""The CSV export reader and the feeder on small hand-made files."""

from __future__ import annotations

import json
import os

import pytest

from starkeep.plans.feeder import feed_all_columns, feed_next_run, feed_to_topic_folder, number_records
from starkeep.sinks.topic_sink import topic_end
from starkeep.sources.csv_exports import read_csv_exports, read_csv_records
from starkeep.sources.topic import read_topic


def _write(folder, name, text):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


@pytest.fixture()
def exports(scratch):
    # Made-up export files with the shapes real exports take.
    _write(scratch, "MOCK_DATA (1).csv", 'id,store_name,store_city\n1,"Paws, ""Big""",Rome\n2,"Line\nbreak",Nice \n')
    _write(scratch, "MOCK_DATA (10).csv", "store_city,id,extra,store_name\nOslo,3,x,Café\n,4\n")
    _write(scratch, "MOCK_DATA+new.csv", "id,id,store_name\n5,6,A+B\n\n")
    _write(scratch, "MOCK_DATA.csv", "id,store_name,store_city\n7,Z,Y,surplus\n")
    _write(scratch, "MOCK_DATA (2).csv.bak", "id\n99\n")
    _write(scratch, "mock_data (3).csv", "id\n98\n")
    _write(scratch, "archive/MOCK_DATA (4).csv", "id\n97\n")
    return scratch


def test_read_csv_exports(spark, exports):
    df = read_csv_exports(spark, exports, fields=["id", "store_name", "store_city"])
    got = sorted(tuple(r) for r in df.collect())
    assert got == sorted([
        ("MOCK_DATA (1).csv", 1, "1", 'Paws, "Big"', "Rome"),
        ("MOCK_DATA (1).csv", 2, "2", "Line\nbreak", "Nice "),
        ("MOCK_DATA (10).csv", 1, "3", "Café", "Oslo"),
        ("MOCK_DATA (10).csv", 2, "4", "", ""),
        ("MOCK_DATA+new.csv", 1, "6", "A+B", ""),
        ("MOCK_DATA.csv", 1, "7", "Z", "Y"),
    ])


def test_numbering_follows_file_name_order(spark, exports):
    df = number_records(read_csv_exports(spark, exports, fields=["id"]))
    got = [(r.file_path, r.record_no, r.global_sale_id) for r in df.orderBy("global_sale_id").collect()]
    assert got == [
        ("MOCK_DATA (1).csv", 1, 1),
        ("MOCK_DATA (1).csv", 2, 2),
        ("MOCK_DATA (10).csv", 1, 3),
        ("MOCK_DATA (10).csv", 2, 4),
        ("MOCK_DATA+new.csv", 1, 5),
        ("MOCK_DATA.csv", 1, 6),
    ]


def test_no_matching_file_fails(spark, scratch):
    _write(scratch, "other.csv", "id\n1\n")
    with pytest.raises(FileNotFoundError):
        read_csv_exports(spark, scratch)


def test_feeder_publishes_header_fields_and_number(spark, exports, scratch):
    topic = os.path.join(scratch, "topic")
    feed_to_topic_folder(spark, exports, topic)
    feed_to_topic_folder(spark, exports, topic)
    records = sorted(read_topic(spark, topic, fmt="json").collect(), key=lambda r: r.seq)
    assert [r.seq for r in records] == list(range(12))
    first = [json.loads(r.value) for r in records[:6]]
    assert first == [json.loads(r.value) for r in records[6:]]
    assert first[2] == {"id": "3", "store_name": "Café", "store_city": "Oslo", "global_sale_id": "3"}
    assert first[3]["store_city"] == "" and first[3]["global_sale_id"] == "4"
    assert "store_city" not in first[4]


def test_wide_header_keeps_every_cell(spark, scratch):
    names = [f"c{i}" for i in range(127)] + ["", "store_name"]
    _write(scratch, "MOCK_DATA.csv", ",".join(names) + "\n" + ",".join(["x"] * 128 + ["Paws"]) + "\n")
    got = read_csv_exports(spark, scratch, fields=["c126", "store_name"]).collect()
    assert [(r.c126, r.store_name) for r in got] == [("x", "Paws")]


def test_every_column_of_a_header_is_read(spark, exports):
    _write(exports, "MOCK_DATA (3).csv", "b,B,,a,global_sale_id\n1,2,3\n")
    rows = {(r.file_path, r.record_no): dict(zip(r.names, r.cells)) for r in read_csv_records(spark, exports).collect()}
    assert rows["MOCK_DATA (3).csv", 1] == {"b": "1", "B": "2", "": "3", "a": "", "global_sale_id": ""}
    assert rows["MOCK_DATA (10).csv", 1] == {"store_city": "Oslo", "id": "3", "extra": "x", "store_name": "Café"}
    assert rows["MOCK_DATA+new.csv", 1] == {"id": "6", "store_name": "A+B"}
    assert rows["MOCK_DATA.csv", 1] == {"id": "7", "store_name": "Z", "store_city": "Y"}
    messages = feed_all_columns(spark, exports, f"{exports}/topic").collect()
    assert all(json.loads(r.value) == dict(zip(r.names, r.cells)) and r.names == sorted(r.names) for r in messages)
    sent = {r.file_path: json.loads(r.value) for r in messages}
    assert sent["MOCK_DATA (3).csv"] == {"b": "1", "B": "2", "": "3", "a": "", "global_sale_id": "5"}
    with pytest.raises(FileNotFoundError):
        feed_all_columns(spark, exports, f"{exports}/topic", "NONE*.csv")


def test_sequence_goes_on_over_runs(spark, exports):
    topic = f"{exports}/topic"
    _write(exports, "topic/old.json", "".join(
        json.dumps({"topic_partition": p, "offset": o, "ts": "2026-01-01T00:00:00Z", "value": v}) + "\n"
        for p, o, v in [(0, 4, '{"producer_seq": 12}'), (1, 9, '{"producer_seq": "x"}'), (1, 3, '{"producer_seq": "99"'), (0, 5, None)]
    ))
    assert feed_next_run(spark, exports, topic) == 12
    assert feed_next_run(spark, exports, topic) == 18
    records = spark.read.json(topic).where("topic_partition = 0 AND offset > 5").orderBy("offset").collect()
    assert [r.offset for r in records] == list(range(10, 22))
    assert [json.loads(r.value)["producer_seq"] for r in records] == [str(n) for n in range(13, 25)]
    assert [json.loads(r.value)["global_sale_id"] for r in records] == [str(n) for n in [*range(1, 7)] * 2]
    end = topic_end(spark, topic)
    assert (end.seq, end.offset, end.producer_seq) == (-1, 21, 24)

"""Pushes to a receiver that is down for a while, and sinks that fail on their own."""

import datetime as dt
import json
import os

import pytest
from shoptrail.sinks.outbox import PushOutbox


def receiver(folder, down=()):
    """Writes what it accepts to a file for each call; refuses the deliveries in ``down``."""

    def send(delivery, chunk, rows):
        if delivery in down:
            raise ConnectionError("refused")
        with open(f"{folder}/{delivery}-{chunk}", "w") as out:
            json.dump(rows, out)

    return send


def accepted(folder):
    found = []
    for name in os.listdir(folder):
        with open(f"{folder}/{name}") as rows:
            found += [(row, int(name.split("-")[0])) for row in json.load(rows)]
    return sorted(found)


def test_refused_rows_arrive_once_the_receiver_is_back(spark, tmp_path):
    (tmp_path / "got").mkdir()
    send = receiver(tmp_path / "got", down=(1, 2, 3))
    for number in range(1, 8):
        # A new outbox each time, as after a restart.
        outbox = PushOutbox(spark, str(tmp_path / "box"), send)
        outbox.deliver(spark.createDataFrame([(f"row {number}",)], "json string"))
        if number == 3:
            assert {r.json: (r.refusals, r.due) for r in outbox.waiting().collect()} == {
                "row 1": (2, 4), "row 2": (2, 5), "row 3": (1, 4),
            }
            assert outbox.refused.value >= 1
    assert accepted(tmp_path / "got") == [
        ("row 1", 4), ("row 2", 5), ("row 3", 4), ("row 4", 4), ("row 5", 5), ("row 6", 6), ("row 7", 7),
    ]
    assert outbox.waiting().count() == 0


def test_waiting_rows_can_be_sent_at_once_and_nothing_is_fine(spark, tmp_path):
    (tmp_path / "got").mkdir()
    rows = spark.createDataFrame([("a",), ("a",), ("é",)], "json string")
    box = PushOutbox(spark, str(tmp_path / "box"), receiver(tmp_path / "got", down=(1, 2, 3)))
    box.deliver(rows)
    box.send_waiting()
    box.deliver(rows.limit(0))
    assert sorted((r.json, r.refusals, r.due) for r in box.waiting().collect()) == [("a", 2, 4), ("a", 2, 4), ("é", 2, 4)]
    box.send_waiting()
    box.send_waiting()
    assert [row for row, _ in accepted(tmp_path / "got")] == ["a", "a", "é"]

"""The observation table under compaction, stops and repeated batches; hourly values under late messages."""

import datetime as dt
import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from gridseries.plans import weather
from gridseries.sinks import parts
from gridseries.streaming import jobs, observations
from helpers import same_rows


@pytest.fixture(scope="module")
def messages(spark, data_root):
    return spark.read.parquet(str(data_root / "sf0.001" / "weather_messages.parquet")).cache()


def stream(spark, messages, work, low, high):
    """Add messages to the topic and stream what is new, one file for each batch."""
    new = messages.where((F.col("offset") >= low) & (F.col("offset") < high))
    new.repartitionByRange(3, "timestamp").write.mode("append").parquet(f"{work}/topic")
    return jobs.message_stream(spark, f"{work}/topic", options={"maxFilesPerTrigger": 1})


def test_compaction_loses_and_repeats_nothing(spark, messages, tmp_path, monkeypatch):
    table, run = f"{tmp_path}/table", lambda x: jobs.run_observation_table(x, f"{tmp_path}/table", f"{tmp_path}/check").awaitTermination()
    run(stream(spark, messages, tmp_path, 0, 30))
    expected = weather.decode_observations(messages.where("offset < 30")).collect()
    read = lambda: parts.read_parts(spark, table).collect()
    assert same_rows(read(), expected) and len(parts.visible_parts(spark, table)) == 3

    # A run that stops before its part is complete.
    first, last = parts.visible_parts(spark, table)[0][0], parts.visible_parts(spark, table)[-1][1]
    parts.write_part(parts.read_parts(spark, table).limit(5), table, first, last)
    stopped = next(x for x in tmp_path.glob(f"table/part={first:012d}-{last:012d}-*"))
    (stopped / "_SUCCESS").unlink()
    assert same_rows(read(), expected)

    reader = parts.read_parts(spark, table)  # planned before, read after
    report = {x.day: x for x in observations.compact_and_report(spark, table).collect()}
    assert same_rows(read(), expected) and same_rows(reader.collect(), expected)
    assert sum(x.rows for x in report.values()) == len(expected)
    assert all(1 <= x.files_after <= x.files_before for x in report.values())
    assert not observations.compact(spark, table) and len(parts.replaced_parts(spark, table)) == 3

    run(stream(spark, messages, tmp_path, 30, 10**9))  # the stream goes on
    everything = weather.decode_observations(messages).collect()
    assert same_rows(read(), everything)
    assert observations.compact(spark, table, since=last + 1) and same_rows(read(), everything)
    assert observations.compact(spark, table) and same_rows(read(), everything)
    assert len(parts.visible_parts(spark, table)) == 1


def test_a_repeated_batch_counts_once(spark, tmp_path):
    table = str(tmp_path / "t")
    rows = spark.range(5)
    for batch in (0, 1, 1):
        parts.write_part(rows, table, batch, batch)
    assert parts.read_parts(spark, table).count() == 10 and parts.has_batch(spark, table, 1) and not parts.has_batch(spark, table, 2)
    assert parts.read_parts(spark, str(tmp_path / "none"), "id long").count() == 0


def message(i, location, measured, sent, temp):
    """A made-up observation."""
    value = {"id": location, "cod": 200, "main": {"temp": temp}, "measured_time": measured.isoformat()}
    return ("weather_observations", 0, i, sent, json.dumps(value).encode())


def test_hours_publish_when_they_close_and_late_messages_correct_them(spark, tmp_path):
    at = lambda h, m=0: dt.datetime(2024, 3, 1, h, m)
    sent = [[(1, at(9, 5), at(9, 6), 280.0), (1, at(9, 30), at(9, 31), None), (2, at(9, 5), at(9, 59), 270.0)],
            [(1, at(9, 50), at(10, 9), 284.0), (1, at(9, 5), at(10, 30), 999.0)],  # on time; a resend
            [(1, at(9, 40), at(15), 300.0), (3, at(8), at(15, 1), 250.0)]]  # late
    topic, number, seen = f"{tmp_path}/topic", 0, []
    for batch in sent:
        rows = [message(number + i, *x) for i, x in enumerate(batch)]
        number += len(rows)
        frame = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, value binary")
        frame.coalesce(1).write.mode("append").parquet(topic)
        observations.run_hourly_corrections(jobs.message_stream(spark, topic), f"{tmp_path}/out", f"{tmp_path}/check").awaitTermination()
        seen.append({(x.location_id, x.hour.hour): tuple(x)[2:] for x in observations.read_hours(spark, f"{tmp_path}/out").collect()})
    assert seen == [
        {},
        {},  # the resend is no reading, so the clock stands at 10:09
        {(1, 9): (3, 282.0, 1, 4, 288.0), (2, 9): (1, 270.0, 0, 1, 270.0), (3, 8): (0, None, 1, 1, 250.0)}]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_hourly_corrections_equal_one_pass_over_all_messages(spark, data_root, folder):
    path = str(data_root / folder)
    first = {}
    for x in weather.weather_stream_ingest(spark, path).where("location_id is not null and measured_time is not null").collect():
        key, order = (x.location_id, x.measured_time), (x.timestamp, x.partition, x.offset)
        if key not in first or order < first[key][0]:
            first[key] = order, x.temp_k
    hours = defaultdict(lambda: ([], []))
    for (location, measured), ((broker, *_), temp) in first.items():
        hour = measured.replace(minute=0, second=0, microsecond=0)
        hours[location, hour][broker.astimezone(dt.timezone.utc).replace(tzinfo=None) >= hour + dt.timedelta(minutes=70)].append(temp)
    mean = lambda xs: sum(ys) / len(ys) if (ys := [x for x in xs if x is not None]) else None
    expected = [(*key, len(a), mean(a), len(b), len(a + b), mean(a + b)) for key, (a, b) in hours.items()]
    assert same_rows(observations.weather_hourly_corrections(spark, path).collect(), expected) and any(x[4] for x in expected)


def test_a_table_of_several_files_is_streamed_whole(spark, tmp_path):
    at = lambda m: dt.datetime(2024, 3, 1, 9, m)
    rows = [message(i, i % 3, at(i), at(i + 1), 280.0) for i in range(12)]
    table = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, value binary")
    table.repartition(4, "offset").write.parquet(f"{tmp_path}/weather_messages.parquet")
    assert len(list(tmp_path.glob("weather_messages.parquet/*.parquet"))) > 1
    found = observations.weather_hourly_corrections(spark, str(tmp_path)).collect()
    assert sorted((x.location_id, x.n) for x in found) == [(0, 4), (1, 4), (2, 4)]

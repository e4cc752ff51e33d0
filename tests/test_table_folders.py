"""Jobs over a topic that is kept as a folder of files give the rows that they give over a single file."""

import datetime as dt
import shutil
from collections import Counter
from pathlib import Path

import pytest

from contrail.plans import jobs
from contrail.schemas import MESSAGE_SCHEMA, PRODUCER_SEND_SCHEMA
from contrail.streaming.decode import decoded_flights

JOBS = (
    "stream_flight_ingest",
    "stream_send_gaps",
    "stream_hourly_flow",
    "stream_delay_bursts",
    "stream_late_flights",
    "stream_latest_flight",
    "stream_origin_running_delay",
    "stream_resent_dedup",
    "full_refresh_run",
)


@pytest.fixture(scope="module")
def twin_dirs(spark, tmp_path_factory):
    """Two input folders with the same tables: folders of files in one, single files in the other."""
    root = tmp_path_factory.mktemp("twins")
    sent = dt.datetime(2022, 1, 1, 12)
    # Made-up messages: a late departure on its day, and a flight that is reported a month after it.
    values = [
        '[{"FL_DATE":"2022-01-01","AIRLINE_CODE":"AA","FL_NUMBER":1,"ORIGIN":"JFK","CRS_DEP_TIME":900,"DEP_DELAY":20}]',
        '[{"FL_DATE":"2021-12-01","AIRLINE_CODE":"BB","FL_NUMBER":2,"ORIGIN":"LAX","CRS_DEP_TIME":1000,"DEP_DELAY":30}]',
    ]
    messages = spark.createDataFrame([("t", 0, i, sent, 0, None, bytearray(v.encode())) for i, v in enumerate(values)], MESSAGE_SCHEMA)
    send = {"batch_id": 1, "sent_at": sent, "status": "SUCCESS", "rows_sent": 1, "partition": 0, "offset": 7}
    sends = spark.createDataFrame([tuple(send.get(f.name) for f in PRODUCER_SEND_SCHEMA)], PRODUCER_SEND_SCHEMA)
    for name, table in {"flight_messages": messages, "producer_sends": sends, "flight_landing": decoded_flights(messages)}.items():
        table.repartition(2).write.parquet(f"{root}/folders/{name}.parquet")
        table.coalesce(1).write.parquet(f"{root}/one/{name}")
        Path(f"{root}/files").mkdir(exist_ok=True)
        shutil.copy(next(Path(f"{root}/one/{name}").glob("part-*")), f"{root}/files/{name}.parquet")
    return f"{root}/folders", f"{root}/files"


@pytest.mark.parametrize("job", JOBS)
def test_a_table_may_be_a_folder(spark, twin_dirs, job):
    folders, files = (Counter(map(str, getattr(jobs, job)(spark, d).collect())) for d in twin_dirs)
    assert folders == files and folders

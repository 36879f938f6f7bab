"""The CSV report and raw poll folders give back what was written."""

import json
import os
import tempfile

from busdrift.plans.core import kpis_from_polls
from busdrift.sources import kpi_sinks, schemas
from busdrift.sources.polls import read_raw_folder, stream_raw_folder
from busdrift.sources.sinks import write_kpis
from tests import golden
from tests.conftest import rows_of


def _kpis(spark, texts):
    names = schemas.DAILY_KPIS.fieldNames()
    rows = [{"date": f"2029-10-0{i % 3 + 1}", "bus_stop_code": "01012", "service_no": t, "operator": t, "num_snapshots": i} for i, t in enumerate(texts)]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schemas.DAILY_KPIS)


def test_csv_keeps_every_text(spark):
    kpis = _kpis(spark, [" 10 ", "", None, 'say "1"', "two\nlines", "a,b", "\\", "10"])
    out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "kpis")
    kpi_sinks.write_kpi_csv(kpis, out)
    assert rows_of(kpi_sinks.read_kpi_csv(spark, out)) == rows_of(kpis)


def test_dates_are_written_in_few_files(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="kpis-"), "kpis")
    write_kpis(_kpis(spark, [str(i) for i in range(90)]).repartition(30), out)
    assert sum(f.endswith(".parquet") for _, _, files in os.walk(out) for f in files) == 3


def test_raw_folder_gives_the_table_s_kpis(spark):
    folder = tempfile.mkdtemp(prefix="raw-")
    polls = golden.polls_df(spark, golden.poll_rows())
    for i, row in enumerate(polls.collect()):
        name = os.path.join(folder, str(i), os.path.basename(row.source_file))
        os.makedirs(os.path.dirname(name))
        with open(name, "w") as f:
            json.dump({k: v for k, v in row.asDict(recursive=True).items() if k not in ("source_file", "file_mtime")}, f, indent=4)
    with open(os.path.join(folder, "notes.txt"), "w") as f:
        f.write("{}")
    want = rows_of(kpis_from_polls(polls, None))
    assert want and rows_of(kpis_from_polls(read_raw_folder(spark, folder), None)) == want
    assert read_raw_folder(spark, folder, "1999-01-01").count() == 0
    query = stream_raw_folder(spark, folder).writeStream.format("memory").queryName("raw_polls").trigger(availableNow=True).start()
    query.awaitTermination()
    assert rows_of(kpis_from_polls(spark.table("raw_polls"), None)) == want

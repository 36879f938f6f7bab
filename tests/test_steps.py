"""Each step of the chain, run alone over the tables, against SQL."""

import pytest

from busdrift.plans import steps
from tests.conftest import assert_same_as_sql, data_dir

JOBS = {
    "explode_services": "EXPLODE_SERVICES_SQL", "unpivot_bus_slots": "UNPIVOT_BUS_SLOTS_SQL",
    "drop_empty_slots": "DROP_EMPTY_SLOTS_SQL", "load_category": "LOAD_CATEGORY_SQL",
    "route_stop_filter": "ROUTE_STOP_FILTER_SQL", "service_day_select": "SERVICE_DAY_SELECT_SQL",
    "ingestion_ts_parse": "INGESTION_TS_PARSE_SQL", "filename_ts_parse": "FILENAME_TS_PARSE_SQL",
    "fetch_ts_resolve": "FETCH_TS_RESOLVE_SQL", "eta_parse": "ETA_PARSE_SQL",
    "minutes_to_arrival": "MINUTES_TO_ARRIVAL_SQL", "hhmm_parse": "HHMM_PARSE_SQL",
    "dedup_observations_job": "DEDUP_OBSERVATIONS_SQL", "snapshot_pivot": "SNAPSHOT_PIVOT_SQL",
    "kpi_num_snapshots": "KPI_NUM_SNAPSHOTS_SQL", "kpi_avg_eta": "KPI_AVG_ETA_SQL",
    "kpi_avg_delay": "KPI_AVG_DELAY_SQL", "kpi_pct_on_time": "KPI_PCT_ON_TIME_SQL",
    "kpi_avg_drift": "KPI_AVG_DRIFT_SQL", "kpi_load_share": "KPI_LOAD_SHARE_SQL",
    "kpi_peak_crowding": "KPI_PEAK_CROWDING_SQL", "service_window": "SERVICE_WINDOW_SQL",
    "service_window_buffer": "SERVICE_WINDOW_BUFFER_SQL",
    "previous_snapshot": "PREVIOUS_SNAPSHOT_SQL", "elapsed_minutes": "ELAPSED_MINUTES_SQL",
    "rollover_flag": "ROLLOVER_FLAG_SQL", "rollover_match": "ROLLOVER_MATCH_SQL",
    "expected_eta": "EXPECTED_ETA_SQL", "eta_drift": "ETA_DRIFT_SQL", "drift_cap": "DRIFT_CAP_SQL",
    "delay_minutes": "DELAY_MINUTES_SQL", "on_time_flag": "ON_TIME_FLAG_SQL",
    "kpi_sort": "KPI_SORT_SQL", "empty_input": "EMPTY_INPUT_SQL",
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", sorted(JOBS))
def test_steps_match_sql(spark, scale, job):
    d = data_dir(scale)
    assert_same_as_sql(getattr(steps, job)(spark, d), getattr(steps, JOBS[job]), d)

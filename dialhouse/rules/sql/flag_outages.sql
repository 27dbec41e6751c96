SELECT kpi_id, kpi_ts, cell_id,
       EXISTS (SELECT 1 FROM cell_outages o
               WHERE o.cell_id = m.cell_id AND o.cell_id <> '' AND o.start_ts <= m.hour_start
                 AND coalesce(o.end_ts >= m.hour_start, true)) AS in_outage
FROM measurements m

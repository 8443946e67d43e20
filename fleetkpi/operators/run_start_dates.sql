-- Distinct window start days.
WITH dl AS (
    SELECT o.fleet_id, unnest(o.deliveries) AS d FROM fleet_orders o
),
run_windows AS (
    SELECT sd.simulation_run_id, dl.fleet_id, min(dl.d.created_at) AS start_ts, max(dl.d.created_at) AS end_ts
    FROM sim_deliveries sd JOIN dl ON dl.d.id = sd.delivery_id
    GROUP BY sd.simulation_run_id, dl.fleet_id
)
SELECT DISTINCT (DATE '1970-01-01' + CAST(floor(epoch_us(start_ts) / 86400000000) AS INTEGER)) AS ord_date FROM run_windows

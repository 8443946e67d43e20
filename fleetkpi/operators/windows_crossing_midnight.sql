-- Windows running past midnight and the orders a start-day-only read loses.
WITH dl AS (
    SELECT o.fleet_id, unnest(o.deliveries) AS d FROM fleet_orders o
),
run_windows AS (
    SELECT sd.simulation_run_id, dl.fleet_id, min(dl.d.created_at) AS start_ts, max(dl.d.created_at) AS end_ts
    FROM sim_deliveries sd JOIN dl ON dl.d.id = sd.delivery_id
    GROUP BY sd.simulation_run_id, dl.fleet_id
),
start_days AS (SELECT DISTINCT (DATE '1970-01-01' + CAST(floor(epoch_us(start_ts) / 86400000000) AS INTEGER)) AS ord_date FROM run_windows),
crossing AS (
    SELECT *, (DATE '1970-01-01' + CAST(floor(epoch_us(start_ts) / 86400000000) AS INTEGER)) AS ord_date, (DATE '1970-01-01' + CAST(floor(epoch_us(end_ts) / 86400000000) AS INTEGER)) AS end_date
    FROM run_windows
    WHERE (DATE '1970-01-01' + CAST(floor(epoch_us(end_ts) / 86400000000) AS INTEGER)) > (DATE '1970-01-01' + CAST(floor(epoch_us(start_ts) / 86400000000) AS INTEGER))
)
SELECT c.simulation_run_id, c.fleet_id, c.start_ts, c.end_ts, CAST(c.end_date - c.ord_date + 1 AS INTEGER) AS days_spanned,
       count(o.order_id) AS tail_orders
FROM crossing c
LEFT JOIN (SELECT * FROM fleet_orders WHERE created_date NOT IN (SELECT ord_date FROM start_days)) o
  ON o.fleet_id = c.fleet_id AND o.created_at BETWEEN c.start_ts AND c.end_ts
GROUP BY c.simulation_run_id, c.fleet_id, c.start_ts, c.end_ts, c.end_date, c.ord_date

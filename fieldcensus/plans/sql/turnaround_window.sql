-- The first 100 rows of turnaround_events in file order.
SELECT * EXCLUDE (pos)
FROM (SELECT row_number() OVER () AS pos, * FROM turnaround_events)
WHERE pos <= 100

SELECT basin_id, name, lat, lon, count(DISTINCT request_id) AS request_count
FROM basins JOIN (SELECT request_id, unnest(sites) AS basin_id FROM run_requests) USING (basin_id)
GROUP BY ALL

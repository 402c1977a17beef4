WITH sites AS (
    SELECT objectid, coord_x AS lon, coord_y AS lat
    FROM registry_flat
    WHERE objectid IS NOT NULL AND coord_x BETWEEN -180 AND 180 AND coord_y BETWEEN -90 AND 90
        AND NOT (coord_x = 0 AND coord_y = 0)
    QUALIFY row_number() OVER (PARTITION BY objectid ORDER BY coord_x, coord_y) = 1
),
distances AS (
    SELECT
        a.objectid,
        2 * 6371000 * asin(least(1, sqrt(
            sin(radians(b.lat - a.lat) / 2) ** 2
            + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2
        ))) AS metres
    FROM sites AS a
    JOIN sites AS b ON b.lat BETWEEN a.lat - 0.005 AND a.lat + 0.005 AND a.objectid <> b.objectid
)
SELECT objectid, count(metres) AS neighbours, min(metres) AS nearest_metres
FROM sites
LEFT JOIN (SELECT * FROM distances WHERE metres <= 500) USING (objectid)
GROUP BY objectid

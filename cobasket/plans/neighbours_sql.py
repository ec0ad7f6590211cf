"""DuckDB statement that states which neighbouring businesses share customers."""

from cobasket.plans.reviews_sql import NV_PAIRS

NEARBY_SHARED_CUSTOMERS_SQL = f"""
WITH {NV_PAIRS},
places AS (SELECT DISTINCT business_id AS id, radians(location.latitude) AS lat, radians(location.longitude) AS lon
           FROM businesses WHERE state = 'NV' AND location.latitude BETWEEN -90 AND 90
             AND location.longitude BETWEEN -180 AND 180),
near AS (SELECT a.id AS a, b.id AS b, 2 * 6371000 * asin(sqrt(least(1,
                pow(sin((a.lat - b.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((a.lon - b.lon) / 2), 2)))) AS metres
         FROM places a JOIN places b ON a.id < b.id),
users AS (SELECT item, list(basket_id) AS held FROM nv_pairs GROUP BY item)
SELECT a, b, metres, len(list_intersect(u.held, v.held)) AS shared,
       len(u.held) + len(v.held) - len(list_intersect(u.held, v.held)) AS either
FROM near JOIN users u ON u.item = a JOIN users v ON v.item = b
WHERE metres <= 500 AND list_has_any(u.held, v.held)"""

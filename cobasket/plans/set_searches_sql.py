"""DuckDB statements that state what the set searches return."""

from cobasket.plans.feed_sql import FEED_ROWS
from cobasket.plans.reviews_sql import NV_PAIRS

BUSINESS_SET_LOOKUP_SQL = f"""
WITH {FEED_ROWS}, {NV_PAIRS},
baskets AS (SELECT list(item) AS held FROM nv_pairs GROUP BY basket_id),
asked AS (SELECT DISTINCT list_sort(list(DISTINCT business_id)) AS items FROM feed
          WHERE user_id IS NOT NULL AND business_id IN (SELECT business_id FROM businesses WHERE state = 'NV')
          GROUP BY user_id)
SELECT items, CAST(len(items) AS INTEGER) AS size,
       count(*) FILTER (WHERE list_has_all(held, items)) AS all_of, count(held) AS any_of
FROM asked LEFT JOIN baskets ON list_has_any(held, items) GROUP BY items"""

REVENUE_BRAND_SETS_SQL = """
WITH RECURSIVE sold AS (
    SELECT l_orderkey AS basket_id, p_brand AS item, CAST(l_extendedprice * (1 - l_discount) AS DOUBLE) AS value
    FROM lineitem JOIN part ON l_partkey = p_partkey
    WHERE p_brand IS NOT NULL AND isfinite(CAST(l_extendedprice * (1 - l_discount) AS DOUBLE))),
spent AS (SELECT basket_id, item, sum(value) AS value FROM sold WHERE value > 0 GROUP BY basket_id, item),
occ(basket_id, items, last_item, value) AS (
    SELECT basket_id, [item], item, value FROM spent
    UNION ALL
    SELECT o.basket_id, list_append(o.items, p.item), p.item, o.value + p.value
    FROM occ o JOIN spent p ON p.basket_id = o.basket_id AND p.item > o.last_item)
SELECT items, CAST(len(items) AS INTEGER) AS size, count(*) AS orders, sum(value) AS revenue
FROM occ GROUP BY items HAVING sum(value) >= (SELECT sum(value) / 300 FROM spent)"""

STATE_CONTRAST_SETS_SQL = """
WITH RECURSIVE held AS (
    SELECT DISTINCT b.state, user_id AS basket_id, unnest(categories) AS item
    FROM reviews JOIN businesses b USING (business_id) WHERE user_id IS NOT NULL AND b.state IN ('NV', 'AZ')),
pairs AS (SELECT * FROM held WHERE item IS NOT NULL),
n AS (SELECT count(DISTINCT basket_id) FILTER (WHERE state = 'NV') AS nv,
             count(DISTINCT basket_id) FILTER (WHERE state = 'AZ') AS az FROM pairs),
occ(state, basket_id, items, last_item, nv, az) AS (
    SELECT state, basket_id, [item], item, nv, az FROM pairs, n
    QUALIFY 10 * count(*) FILTER (WHERE state = 'NV') OVER (PARTITION BY item) >= nv
         OR 10 * count(*) FILTER (WHERE state = 'AZ') OVER (PARTITION BY item) >= az
    UNION ALL
    SELECT o.state, o.basket_id, list_append(o.items, p.item), p.item, o.nv, o.az
    FROM occ o JOIN pairs p ON p.state = o.state AND p.basket_id = o.basket_id AND p.item > o.last_item
    QUALIFY 10 * count(*) FILTER (WHERE o.state = 'NV') OVER (PARTITION BY list_append(o.items, p.item)) >= o.nv
         OR 10 * count(*) FILTER (WHERE o.state = 'AZ') OVER (PARTITION BY list_append(o.items, p.item)) >= o.az),
counted AS (SELECT items, any_value(nv) AS n, any_value(az) AS m, count(*) FILTER (WHERE state = 'NV') AS a,
                   count(*) FILTER (WHERE state = 'AZ') AS c FROM occ GROUP BY items),
scored AS (SELECT *, (n + m) * pow(CAST(a AS DOUBLE) * (m - c) - CAST(c AS DOUBLE) * (n - a), 2)
                     / (CAST(n AS DOUBLE) * m * (a + c) * (n + m - a - c)) AS chi_square
           FROM counted WHERE n > 0 AND m > 0 AND 10 * abs(a * m - c * n) >= n * m)
SELECT items, CAST(len(items) AS INTEGER) AS size, a AS nv_support, c AS az_support,
       a / n - c / m AS difference, chi_square FROM scored WHERE chi_square >= 10.83"""

MIXED_LEVEL_SETS_SQL = """
WITH RECURSIVE nv AS (SELECT DISTINCT business_id, city, categories FROM businesses WHERE state = 'NV'),
above AS (SELECT DISTINCT business_id, 'city:' || city AS level FROM nv WHERE city IS NOT NULL
          UNION SELECT business_id, 'category:' || c FROM (SELECT business_id, unnest(categories) AS c FROM nv)
          WHERE c IS NOT NULL),
seen AS (SELECT DISTINCT user_id, business_id FROM reviews JOIN nv USING (business_id) WHERE user_id IS NOT NULL),
pairs AS (SELECT user_id AS basket_id, 'business:' || business_id AS item FROM seen
          UNION SELECT user_id, level FROM seen JOIN above USING (business_id)),
th AS (SELECT greatest(5, (count(DISTINCT basket_id) + 19) // 20) AS s FROM pairs),
own AS (SELECT 'business:' || business_id AS item, list(level) AS levels FROM above GROUP BY business_id),
labelled AS (SELECT p.*, coalesce(levels, []) AS levels FROM pairs p LEFT JOIN own USING (item)),
occ(basket_id, items, levels, last_item, s) AS (
    SELECT basket_id, [item], levels, item, s FROM labelled, th QUALIFY count(*) OVER (PARTITION BY item) >= s
    UNION ALL
    SELECT o.basket_id, list_append(o.items, p.item), o.levels || p.levels, p.item, o.s
    FROM occ o JOIN labelled p ON p.basket_id = o.basket_id AND p.item > o.last_item
    WHERE NOT list_contains(o.levels, p.item)
    QUALIFY count(*) OVER (PARTITION BY list_append(o.items, p.item)) >= o.s)
SELECT items, CAST(len(items) AS INTEGER) AS size, count(*) AS support FROM occ GROUP BY items"""

FADING_BUSINESS_SETS_SQL = """
WITH RECURSIVE latest AS (
    SELECT user_id AS basket_id, business_id AS item, max(review_date) AS reviewed FROM reviews
    WHERE user_id IS NOT NULL AND business_id IN (SELECT business_id FROM businesses WHERE state = 'NV')
    GROUP BY user_id, business_id),
fresh AS (SELECT basket_id, item,
                 pow(2, -(epoch_us((SELECT max(reviewed) FROM latest)) - epoch_us(reviewed)) / 86400e6 / 365) AS value FROM latest),
th AS (SELECT greatest(5, sum(value) / 200) AS t FROM (SELECT max(value) AS value FROM fresh GROUP BY basket_id)),
occ(basket_id, items, last_item, value, t) AS (
    SELECT basket_id, [item], item, value, t FROM fresh, th QUALIFY sum(value) OVER (PARTITION BY item) >= t
    UNION ALL
    SELECT o.basket_id, list_append(o.items, p.item), p.item, least(o.value, p.value), o.t
    FROM occ o JOIN fresh p ON p.basket_id = o.basket_id AND p.item > o.last_item
    QUALIFY sum(least(o.value, p.value)) OVER (PARTITION BY list_append(o.items, p.item)) >= o.t)
SELECT items, CAST(len(items) AS INTEGER) AS size, sum(value) AS weight FROM occ GROUP BY items"""

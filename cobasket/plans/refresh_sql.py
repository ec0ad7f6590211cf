"""DuckDB statement that states what a review feed changes among the frequent business sets."""

from cobasket.plans.feed_sql import LATEST_REVIEW_VERSIONS_SQL, MERGE_REVIEW_FEED_SQL

REFRESH_BUSINESS_SETS_SQL = f"""
WITH RECURSIVE sides AS (
    SELECT 'before' AS side, user_id, business_id FROM ({LATEST_REVIEW_VERSIONS_SQL})
    UNION ALL SELECT 'after', user_id, business_id FROM ({MERGE_REVIEW_FEED_SQL})),
pairs AS (SELECT DISTINCT side, user_id AS basket_id, business_id AS item FROM sides
          WHERE user_id IS NOT NULL AND business_id IN (SELECT business_id FROM businesses WHERE state = 'NV')),
th AS (SELECT side, greatest(5, (count(DISTINCT basket_id) + 199) // 200) AS s FROM pairs GROUP BY side),
occ(side, basket_id, items, last_item, s) AS (
    SELECT side, basket_id, [item], item, s FROM pairs JOIN th USING (side)
    QUALIFY count(*) OVER (PARTITION BY side, item) >= s
    UNION ALL
    SELECT o.side, o.basket_id, list_append(o.items, p.item), p.item, o.s
    FROM occ o JOIN pairs p ON p.side = o.side AND p.basket_id = o.basket_id AND p.item > o.last_item
    QUALIFY count(*) OVER (PARTITION BY o.side, list_append(o.items, p.item)) >= o.s),
frequent AS (SELECT items, bool_or(side = 'before') AS was, bool_or(side = 'after') AS remains FROM occ GROUP BY items),
baskets AS (SELECT side, list(item) AS held FROM pairs GROUP BY side, basket_id)
SELECT items, CAST(len(items) AS INTEGER) AS size, count(*) FILTER (WHERE side = 'before') AS support_before,
       count(*) FILTER (WHERE side = 'after') AS support_after,
       CASE WHEN was AND remains THEN 'kept' WHEN was THEN 'gone' ELSE 'new' END AS change
FROM frequent LEFT JOIN baskets ON list_has_all(held, items) GROUP BY items, was, remains"""

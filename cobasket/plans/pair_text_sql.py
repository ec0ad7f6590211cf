"""DuckDB statements that state what the pair-text jobs return."""

from cobasket.plans.reviews_sql import NV_PAIRS, _mine

PAIR_ROWS = """
hdr AS (SELECT line FROM pair_lines ORDER BY line_id LIMIT 1),
rows AS (
    SELECT line_id, split_part(line, ',', 1) AS user_id, split_part(line, ',', 2) AS business_id
    FROM pair_lines WHERE line <> (SELECT line FROM hdr)
)"""

READ_PAIR_LINES_SQL = f"WITH {PAIR_ROWS} SELECT line_id, user_id, business_id FROM rows"

REPEATED_PAIRS_SQL = f"""
WITH {PAIR_ROWS}
SELECT user_id, business_id, CAST(count(*) AS BIGINT) AS copies
FROM rows GROUP BY 1, 2 HAVING count(*) >= 2"""

MINE_BUSINESS_SETS_SQL = _mine(PAIR_ROWS + """,
ub AS (SELECT DISTINCT user_id AS basket_id, business_id AS item FROM rows)""",
                               "greatest(5, (n + 199) // 200)", "ub")

MINE_USER_SETS_SQL = _mine(PAIR_ROWS + """,
bu AS (SELECT DISTINCT business_id AS basket_id, user_id AS item FROM rows)""",
                           "greatest(10, (n + 99) // 100)", "bu")

MINE_ACTIVE_USER_SETS_SQL = _mine(PAIR_ROWS + """,
ub AS (SELECT DISTINCT user_id AS basket_id, business_id AS item FROM rows),
act AS (SELECT * FROM ub WHERE basket_id IN
        (SELECT basket_id FROM ub GROUP BY basket_id HAVING count(*) > 10))""",
                                  "greatest(5, (n + 49) // 50)", "act")

FEED_BASKET_SUPPORT_SQL = f"""
WITH {PAIR_ROWS}, {NV_PAIRS},
ub AS (SELECT DISTINCT user_id, business_id FROM rows),
sets AS (SELECT DISTINCT list_sort(list(business_id)) AS items FROM ub GROUP BY user_id
         HAVING count(*) BETWEEN 2 AND 4),
baskets AS (SELECT basket_id, list(item) AS b FROM nv_pairs GROUP BY basket_id)
SELECT items, CAST(len(items) AS INTEGER) AS size, CAST(count(*) AS BIGINT) AS support
FROM sets JOIN baskets ON list_has_all(b, items) GROUP BY items"""

PAIR_FILE_RECONCILIATION_SQL = f"""
WITH {PAIR_ROWS},
t AS (SELECT user_id, business_id FROM reviews
      WHERE user_id IS NOT NULL AND business_id IN (SELECT business_id FROM businesses WHERE state = 'NV'))
SELECT user_id, business_id, 'file' AS found_in, count(*) AS copies FROM rows r
WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.user_id = r.user_id AND t.business_id = r.business_id) GROUP BY 1, 2
UNION ALL
SELECT user_id, business_id, 'reviews', count(*) FROM t
WHERE NOT EXISTS (SELECT 1 FROM rows r WHERE t.user_id = r.user_id AND t.business_id = r.business_id) GROUP BY 1, 2"""

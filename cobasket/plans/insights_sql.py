"""DuckDB statements that state what the rule, summary and similarity jobs return."""

from cobasket.plans.reviews_sql import (FREQUENT_BUSINESS_SETS_SQL, FREQUENT_PAIRS_CTE,
                                        NV_PAIRS)


CLOSED_BUSINESS_SETS_SQL = f"""
WITH f AS ({FREQUENT_BUSINESS_SETS_SQL})
SELECT a.items, a.size, a.support FROM f a
WHERE NOT EXISTS (SELECT 1 FROM f b WHERE b.size = a.size + 1 AND b.support = a.support
                  AND list_has_all(b.items, a.items))"""

MAXIMAL_BUSINESS_SETS_SQL = f"""
WITH f AS ({FREQUENT_BUSINESS_SETS_SQL})
SELECT a.items, a.size, a.support FROM f a
WHERE NOT EXISTS (SELECT 1 FROM f b WHERE b.size = a.size + 1 AND list_has_all(b.items, a.items))"""

ASSOCIATION_RULES_SQL = f"""
WITH f AS ({FREQUENT_BUSINESS_SETS_SQL}),
n AS (SELECT count(DISTINCT user_id) AS n FROM reviews
      WHERE user_id IS NOT NULL AND business_id IS NOT NULL
        AND business_id IN (SELECT business_id FROM businesses WHERE state = 'NV')),
splits AS (
    SELECT f.items, f.support, x.items AS antecedent,
           list_filter(f.items, lambda i: NOT list_contains(x.items, i)) AS consequent, x.support AS sx
    FROM f JOIN f x ON x.size < f.size AND list_has_all(f.items, x.items)
)
SELECT antecedent, consequent, s.support, s.support / sx AS confidence,
       (s.support / sx) * (SELECT n FROM n) / y.support AS lift
FROM splits s JOIN f y ON y.items = s.consequent
WHERE s.support / sx >= 0.5"""

PAIR_LIFT_SQL = f"""
WITH {FREQUENT_PAIRS_CTE},
one AS (SELECT item, count(*) AS c FROM nv_pairs GROUP BY item),
n AS (SELECT count(DISTINCT basket_id) AS n FROM nv_pairs)
SELECT business_a, business_b, CAST(support AS BIGINT) AS support,
       support / a.c AS conf_a_to_b, support / b.c AS conf_b_to_a,
       support * (SELECT n FROM n) / (a.c * b.c) AS lift
FROM l2 JOIN one a ON a.item = business_a JOIN one b ON b.item = business_b"""

SIMILAR_BUSINESSES_SQL = f"""
WITH {NV_PAIRS},
sz AS (SELECT item, count(*) AS n FROM nv_pairs GROUP BY item HAVING count(*) >= 20),
p AS (SELECT * FROM nv_pairs WHERE item IN (SELECT item FROM sz)),
sh AS (SELECT a.item AS business_a, b.item AS business_b, count(*) AS shared
       FROM p a JOIN p b ON a.basket_id = b.basket_id AND a.item < b.item GROUP BY 1, 2)
SELECT business_a, business_b, CAST(shared AS BIGINT) AS shared,
       shared / (x.n + y.n - shared) AS jaccard
FROM sh JOIN sz x ON x.item = business_a JOIN sz y ON y.item = business_b
WHERE shared / (x.n + y.n - shared) >= 0.2"""

CO_REVIEW_COMPONENTS_SQL = f"""
WITH RECURSIVE {FREQUENT_PAIRS_CTE},
e AS (SELECT business_a AS v, business_b AS u FROM l2 UNION SELECT business_b, business_a FROM l2),
reach(v, u) USING KEY (v, u) AS (
    SELECT v, v FROM e
    UNION
    SELECT r.v, e.u FROM reach r JOIN e ON e.v = r.u
),
comp AS (SELECT v, min(u) AS component FROM reach GROUP BY v)
SELECT v AS business_id, component, CAST(count(*) OVER (PARTITION BY component) AS BIGINT) AS size
FROM comp"""

PAIR_SUPPORT_BY_YEAR_SQL = f"""
WITH {FREQUENT_PAIRS_CTE},
yp AS (SELECT DISTINCT user_id, business_id, CAST(year(review_date) AS INTEGER) AS year
       FROM reviews WHERE user_id IS NOT NULL AND business_id IS NOT NULL
         AND business_id IN (SELECT business_id FROM businesses WHERE state = 'NV'))
SELECT l2.business_a, l2.business_b, a.year, CAST(count(*) AS BIGINT) AS support
FROM l2 JOIN yp a ON a.business_id = l2.business_a
JOIN yp b ON b.user_id = a.user_id AND b.year = a.year AND b.business_id = l2.business_b
GROUP BY 1, 2, 3"""

RULE_RECOMMENDATIONS_SQL = f"""
WITH rules AS ({ASSOCIATION_RULES_SQL}),
{NV_PAIRS},
baskets AS (SELECT basket_id, list(item) AS b FROM nv_pairs GROUP BY basket_id),
one AS (SELECT antecedent, consequent[1] AS item, confidence FROM rules WHERE len(consequent) = 1)
SELECT basket_id AS user_id, item AS business_id, max(confidence) AS confidence,
       CAST(count(*) AS BIGINT) AS rules
FROM baskets JOIN one ON list_has_all(b, antecedent) AND NOT list_contains(b, item)
GROUP BY 1, 2"""

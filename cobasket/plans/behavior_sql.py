"""DuckDB statements that state what the jobs on reviewers' behaviour return."""

from cobasket.plans.reviews_sql import FREQUENT_PAIRS_CTE, NV_PAIRS

NV_INTERACTIONS = """
nv AS (SELECT DISTINCT user_id, business_id, review_date FROM reviews
       WHERE user_id IS NOT NULL AND business_id IN (SELECT business_id FROM businesses WHERE state = 'NV'))"""

# 200 passes are far more than small tables need to settle.
DENSE_REVIEW_CORE_SQL = f"""
WITH RECURSIVE {NV_PAIRS},
core(pass, basket_id, item) AS (
    SELECT 0, basket_id, item FROM nv_pairs
    UNION ALL
    SELECT pass + 1, basket_id, item FROM core WHERE pass < 200
    QUALIFY count(*) OVER (PARTITION BY basket_id) >= 4 AND count(*) OVER (PARTITION BY item) >= 4
)
SELECT basket_id, item, count(*) OVER (PARTITION BY basket_id), count(*) OVER (PARTITION BY item)
FROM core WHERE pass = 200"""

SIGNIFICANT_BUSINESS_PAIRS_SQL = f"""
WITH {FREQUENT_PAIRS_CTE},
one AS (SELECT item, count(*) AS c FROM nv_pairs GROUP BY item),
t AS (SELECT count(DISTINCT basket_id) AS n, count(DISTINCT item) AS m FROM nv_pairs),
terms AS (
    SELECT business_a, business_b, l2.support, a.c AS a, b.c AS b, n, m,
           unnest(generate_series(CAST(l2.support AS BIGINT), least(a.c, b.c))) AS i
    FROM l2 JOIN one a ON a.item = business_a JOIN one b ON b.item = business_b, t
),
logs AS (
    SELECT *, lgamma(a + 1) - lgamma(i + 1) - lgamma(a - i + 1)
              + lgamma(n - a + 1) - lgamma(b - i + 1) - CASE WHEN n - a - b + i < 0 THEN NULL
                                                             ELSE lgamma(n - a - b + i + 1) END
              - lgamma(n + 1) + lgamma(b + 1) + lgamma(n - b + 1) AS l
    FROM terms
),
p AS (
    SELECT business_a, business_b, CAST(support AS BIGINT) AS support, a * b / n AS expected,
           (max(l) + ln(sum(exp(l - top)))) / ln(10) AS log10_p, any_value(m) AS m
    FROM (SELECT *, max(l) OVER (PARTITION BY business_a, business_b) AS top FROM logs)
    GROUP BY business_a, business_b, support, a, b, n
)
SELECT business_a, business_b, support, expected, log10_p FROM p
WHERE log10_p <= log10(0.05 / (m * (m - 1) / 2))"""

FREQUENT_BUSINESS_SEQUENCES_SQL = f"""
WITH RECURSIVE {NV_INTERACTIONS},
th AS (SELECT greatest(5, (count(DISTINCT user_id) + 199) // 200) AS s FROM nv),
occ(user_id, sequence, ends, s) AS (
    SELECT * FROM (SELECT user_id, [business_id] AS sequence, min(review_date), s FROM nv, th GROUP BY ALL)
    QUALIFY count(*) OVER (PARTITION BY sequence) >= s
    UNION ALL
    SELECT * FROM (SELECT o.user_id, list_append(o.sequence, nv.business_id) AS sequence, min(review_date), o.s
                   FROM occ o JOIN nv ON nv.user_id = o.user_id AND nv.review_date > o.ends GROUP BY ALL)
    QUALIFY count(*) OVER (PARTITION BY sequence) >= s
)
SELECT sequence, CAST(len(sequence) AS INTEGER), count(*) FROM occ GROUP BY sequence"""

RULE_BACKTEST_SQL = f"""
WITH RECURSIVE {NV_INTERACTIONS},
early AS (SELECT DISTINCT user_id, business_id FROM nv WHERE review_date < '2022-01-01'),
late AS (SELECT DISTINCT user_id, business_id FROM nv WHERE review_date >= '2022-01-01'),
th AS (SELECT greatest(5, (count(DISTINCT user_id) + 199) // 200) AS s FROM early),
occ(user_id, items, last_item, s) AS (
    SELECT user_id, [business_id], business_id, s FROM early, th
    QUALIFY count(*) OVER (PARTITION BY business_id) >= s
    UNION ALL
    SELECT o.user_id, list_append(o.items, e.business_id), e.business_id, o.s
    FROM occ o JOIN early e ON e.user_id = o.user_id AND e.business_id > o.last_item
    QUALIFY count(*) OVER (PARTITION BY list_append(o.items, e.business_id)) >= o.s
),
f AS (SELECT items, count(*) AS support FROM occ GROUP BY items),
rules AS (
    SELECT x.items AS antecedent, y.consequent, y.support / x.support AS confidence
    FROM (SELECT items, support, unnest(items) AS consequent FROM f WHERE len(items) > 1) y
    JOIN f x ON x.items = list_filter(y.items, lambda i: i <> y.consequent)
    WHERE y.support / x.support >= 0.5
),
users AS (SELECT user_id, list(business_id) AS basket FROM early
          WHERE user_id IN (SELECT user_id FROM late) GROUP BY user_id),
candidates AS (
    SELECT r.*, list_has_all(basket, antecedent) AS holds,
           (u.user_id, consequent) IN (SELECT (user_id, business_id) FROM late) AS hit
    FROM rules r JOIN users u ON NOT list_contains(basket, consequent)
)
SELECT r.antecedent, r.consequent, r.confidence, count(*) FILTER (holds), count(*) FILTER (holds AND hit),
       avg(CAST(hit AS INTEGER)) FILTER (holds), avg(CAST(hit AS INTEGER))
FROM rules r LEFT JOIN candidates c USING (antecedent, consequent) GROUP BY ALL"""

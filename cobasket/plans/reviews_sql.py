"""DuckDB statements that state what the review-table jobs return.

They run over the Parquet tables registered as views under their own names
and serve as independent checks of the Spark jobs.  Frequent sets are found
by a recursive query: every basket's sets are extended one larger item at a
time and kept while their support reaches the threshold.
"""

NV_PAIRS = """
nv_pairs AS (
    SELECT DISTINCT user_id AS basket_id, business_id AS item
    FROM reviews
    WHERE user_id IS NOT NULL AND business_id IS NOT NULL
      AND business_id IN (SELECT business_id FROM businesses WHERE state = 'NV')
)"""


def _mine(pairs_cte: str, threshold_expr: str, pairs_name: str) -> str:
    """Recursive frequent-set query over ``pairs_name`` (basket_id, item)."""
    return f"""
WITH RECURSIVE
{pairs_cte},
th AS (SELECT {threshold_expr} AS s FROM (SELECT count(DISTINCT basket_id) AS n FROM {pairs_name})),
occ(basket_id, items, last_item, s) AS (
    SELECT basket_id, [item], item, s FROM {pairs_name}, th
    QUALIFY count(*) OVER (PARTITION BY item) >= s
    UNION ALL
    SELECT o.basket_id, list_append(o.items, p.item), p.item, o.s
    FROM occ o JOIN {pairs_name} p ON p.basket_id = o.basket_id AND p.item > o.last_item
    QUALIFY count(*) OVER (PARTITION BY list_append(o.items, p.item)) >= o.s
)
SELECT items, CAST(len(items) AS INTEGER) AS size, CAST(count(*) AS BIGINT) AS support
FROM occ GROUP BY items"""


FREQUENT_BUSINESS_SETS_SQL = _mine(NV_PAIRS, "greatest(5, (n + 199) // 200)", "nv_pairs")

FREQUENT_REVIEWER_SETS_SQL = _mine("""
rev_pairs AS (
    SELECT DISTINCT business_id AS basket_id, user_id AS item
    FROM reviews
    WHERE user_id IS NOT NULL AND business_id IS NOT NULL
      AND business_id IN (SELECT business_id FROM businesses WHERE state = 'NV')
)""", "greatest(10, (n + 99) // 100)", "rev_pairs")

FREQUENT_BUSINESS_SETS_ACTIVE_SQL = _mine(NV_PAIRS + """,
active_pairs AS (
    SELECT * FROM nv_pairs
    WHERE basket_id IN (SELECT basket_id FROM nv_pairs GROUP BY basket_id HAVING count(*) > 10)
)""", "greatest(5, (n + 49) // 50)", "active_pairs")

HIGH_RATING_BUSINESS_SETS_SQL = _mine("""
high_pairs AS (
    SELECT DISTINCT user_id AS basket_id, business_id AS item
    FROM reviews
    WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars >= 4
      AND business_id IN (SELECT business_id FROM businesses WHERE state = 'NV')
)""", "greatest(5, (n + 199) // 200)", "high_pairs")

FREQUENT_CATEGORY_SETS_SQL = _mine("""
cat_pairs AS (
    SELECT DISTINCT r.user_id AS basket_id, c.category AS item
    FROM reviews r
    JOIN (SELECT business_id, unnest(categories) AS category FROM businesses) c
      ON c.business_id = r.business_id
    WHERE r.user_id IS NOT NULL AND c.category IS NOT NULL
)""", "greatest(5, (n + 9) // 10)", "cat_pairs")

FREQUENT_BRAND_SETS_SQL = _mine("""
brand_pairs AS (
    SELECT DISTINCT CAST(l_orderkey AS VARCHAR) AS basket_id, CAST(p_brand AS VARCHAR) AS item
    FROM lineitem JOIN part ON p_partkey = l_partkey
    WHERE p_brand IS NOT NULL
)""", "(n + 299) // 300", "brand_pairs")

ECONOMY = """
economy AS (
    SELECT o_custkey, l_partkey
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey
    JOIN part ON p_partkey = l_partkey
    WHERE p_type = 'ECONOMY'
)"""

FREQUENT_PART_SETS_BY_CUSTOMER_SQL = _mine(ECONOMY + """,
cp AS (SELECT DISTINCT CAST(o_custkey AS VARCHAR) AS basket_id, CAST(l_partkey AS VARCHAR) AS item
       FROM economy WHERE o_custkey IS NOT NULL AND l_partkey IS NOT NULL)""", "3", "cp")

FREQUENT_CUSTOMER_SETS_BY_PART_SQL = _mine(ECONOMY + """,
pc AS (SELECT DISTINCT CAST(l_partkey AS VARCHAR) AS basket_id, CAST(o_custkey AS VARCHAR) AS item
       FROM economy WHERE o_custkey IS NOT NULL AND l_partkey IS NOT NULL)""", "4", "pc")

FREQUENT_PART_SETS_ACTIVE_CUSTOMERS_SQL = _mine(ECONOMY + """,
cp AS (SELECT DISTINCT CAST(o_custkey AS VARCHAR) AS basket_id, CAST(l_partkey AS VARCHAR) AS item
       FROM economy WHERE o_custkey IS NOT NULL AND l_partkey IS NOT NULL),
cp5 AS (SELECT * FROM cp WHERE basket_id IN
        (SELECT basket_id FROM cp GROUP BY basket_id HAVING count(*) > 5))""", "3", "cp5")


NV_USER_BASKETS_SQL = f"""
WITH {NV_PAIRS}
SELECT basket_id AS user_id, list_sort(list(item)) AS items, CAST(count(*) AS INTEGER) AS n_items
FROM nv_pairs GROUP BY basket_id"""

BUSINESS_SUPPORT_SQL = f"""
WITH {NV_PAIRS}
SELECT item AS business_id, CAST(count(*) AS BIGINT) AS support FROM nv_pairs GROUP BY item"""

BASKET_COUNTS_BY_CHUNK_SQL = f"""
WITH {NV_PAIRS},
users AS (SELECT DISTINCT basket_id FROM nv_pairs)
SELECT CAST(unicode(right(basket_id, 1)) % 2 AS INTEGER) AS chunk, CAST(count(*) AS BIGINT) AS baskets
FROM users GROUP BY ROLLUP (1)"""

CHUNK_THRESHOLDS_SQL = f"""
WITH {NV_PAIRS},
users AS (SELECT DISTINCT basket_id, CAST(unicode(right(basket_id, 1)) % 2 AS INTEGER) AS chunk
          FROM nv_pairs),
per AS (SELECT chunk, count(*) AS baskets FROM users GROUP BY chunk),
tot AS (SELECT sum(baskets) AS n FROM per),
th AS (SELECT CAST(greatest(5, (n + 199) // 200) AS BIGINT) AS s, n FROM tot)
SELECT chunk, CAST(baskets AS BIGINT) AS baskets, s,
       CAST((s + 1) // 2 AS BIGINT) AS equal_threshold,
       CAST((s * baskets + n - 1) // n AS BIGINT) AS proportional_threshold,
       CAST(greatest(1, s // 2) AS BIGINT) AS floor_threshold
FROM per, th"""

ACTIVE_USER_BASKETS_SQL = f"""
WITH {NV_PAIRS}
SELECT basket_id AS user_id, list_sort(list(item)) AS items, CAST(count(*) AS INTEGER) AS n_items
FROM nv_pairs GROUP BY basket_id HAVING count(*) > 10"""

BASKET_SIZE_HISTOGRAM_SQL = f"""
WITH {NV_PAIRS},
sizes AS (SELECT basket_id, count(*) AS n FROM nv_pairs GROUP BY basket_id)
SELECT CAST(n AS INTEGER) AS n_items, CAST(count(*) AS BIGINT) AS baskets FROM sizes GROUP BY n"""

FREQUENT_PAIRS_CTE = f"""{NV_PAIRS},
th AS (SELECT greatest(5, (count(DISTINCT basket_id) + 199) // 200) AS s FROM nv_pairs),
l2 AS (
    SELECT a.item AS business_a, b.item AS business_b, count(*) AS support
    FROM nv_pairs a JOIN nv_pairs b ON a.basket_id = b.basket_id AND a.item < b.item
    GROUP BY 1, 2 HAVING count(*) >= (SELECT s FROM th)
)"""

FREQUENT_BUSINESS_PAIRS_SQL = f"""
WITH {FREQUENT_PAIRS_CTE}
SELECT business_a, business_b, CAST(support AS BIGINT) AS support FROM l2"""

PAIR_CANDIDATES_SQL = f"""
WITH {NV_PAIRS},
th AS (SELECT greatest(5, (count(DISTINCT basket_id) + 199) // 200) AS s FROM nv_pairs),
l1 AS (SELECT item FROM nv_pairs GROUP BY item HAVING count(*) >= (SELECT s FROM th))
SELECT a.item AS business_a, b.item AS business_b FROM l1 a JOIN l1 b ON a.item < b.item"""

PREFIX_CANDIDATES_SQL = f"""
WITH {FREQUENT_PAIRS_CTE}
SELECT DISTINCT [x.business_a, x.business_b, y.business_b] AS items
FROM l2 x JOIN l2 y ON x.business_a = y.business_a AND x.business_b < y.business_b"""

OVERLAP_CANDIDATES_SQL = f"""
WITH {FREQUENT_PAIRS_CTE},
ends AS (SELECT business_a AS shared, business_b AS other FROM l2
         UNION ALL SELECT business_b, business_a FROM l2)
SELECT DISTINCT list_sort([x.shared, x.other, y.other]) AS items
FROM ends x JOIN ends y ON x.shared = y.shared AND x.other < y.other"""

SURVIVING_BUSINESSES_SQL = f"""
WITH {FREQUENT_PAIRS_CTE}
SELECT business_a AS business_id FROM l2 UNION SELECT business_b FROM l2"""

SUBSET_CANDIDATES_SQL = f"""
WITH {FREQUENT_PAIRS_CTE},
s AS (SELECT business_a AS b FROM l2 UNION SELECT business_b FROM l2)
SELECT [x.b, y.b, z.b] AS items FROM s x JOIN s y ON x.b < y.b JOIN s z ON y.b < z.b"""

BASKET_PAIR_MATCHES_SQL = f"""
WITH {FREQUENT_PAIRS_CTE}
SELECT a.basket_id AS user_id, l2.business_a, l2.business_b
FROM l2 JOIN nv_pairs a ON a.item = l2.business_a
JOIN nv_pairs b ON b.basket_id = a.basket_id AND b.item = l2.business_b"""


def _chunk_mine(threshold_sql: str, select_sql: str) -> str:
    """Per-chunk recursive mining with a per-chunk threshold table ``cth(chunk, t)``."""
    return f"""
WITH RECURSIVE
{NV_PAIRS},
cp AS (SELECT basket_id, item, CAST(unicode(right(basket_id, 1)) % 2 AS INTEGER) AS chunk FROM nv_pairs),
per AS (SELECT chunk, count(DISTINCT basket_id) AS nc FROM cp GROUP BY chunk),
th AS (SELECT greatest(5, (count(DISTINCT basket_id) + 199) // 200) AS s,
              count(DISTINCT basket_id) AS n FROM nv_pairs),
cth AS (SELECT chunk, {threshold_sql} AS t FROM per, th),
occ(chunk, basket_id, items, last_item, t) AS (
    SELECT cp.chunk, basket_id, [item], item, t FROM cp JOIN cth USING (chunk)
    QUALIFY count(*) OVER (PARTITION BY cp.chunk, item) >= t
    UNION ALL
    SELECT o.chunk, o.basket_id, list_append(o.items, p.item), p.item, o.t
    FROM occ o JOIN cp p ON p.basket_id = o.basket_id AND p.item > o.last_item
    QUALIFY count(*) OVER (PARTITION BY o.chunk, list_append(o.items, p.item)) >= o.t
)
{select_sql}"""


_CANDIDATES = "SELECT DISTINCT items, CAST(len(items) AS INTEGER) AS size FROM occ"
SON_CANDIDATES_EQUAL_SQL = _chunk_mine("(s + 1) // 2", _CANDIDATES)
SON_CANDIDATES_PROPORTIONAL_SQL = _chunk_mine("(s * nc + n - 1) // n", _CANDIDATES)
SON_CANDIDATES_FLOOR_SQL = _chunk_mine("greatest(1, s // 2)", _CANDIDATES)
CHUNK_FREQUENT_ITEMSETS_SQL = _chunk_mine("(s + 1) // 2", """
SELECT chunk, items, CAST(len(items) AS INTEGER) AS size, CAST(count(*) AS BIGINT) AS support
FROM occ GROUP BY chunk, items""")


def _grouped_mine(pairs_cte: str, threshold_expr: str) -> str:
    """Recursive mining per group ``g`` of ``gp(g, basket_id, item)``."""
    return f"""
WITH RECURSIVE
{pairs_cte},
gth AS (SELECT g, {threshold_expr} AS t FROM (SELECT g, count(DISTINCT basket_id) AS n FROM gp GROUP BY g)),
occ(g, basket_id, items, last_item, t) AS (
    SELECT gp.g, basket_id, [item], item, t FROM gp JOIN gth USING (g)
    QUALIFY count(*) OVER (PARTITION BY gp.g, item) >= t
    UNION ALL
    SELECT o.g, o.basket_id, list_append(o.items, p.item), p.item, o.t
    FROM occ o JOIN gp p ON p.g = o.g AND p.basket_id = o.basket_id AND p.item > o.last_item
    QUALIFY count(*) OVER (PARTITION BY o.g, list_append(o.items, p.item)) >= o.t
)
SELECT g, items, CAST(len(items) AS INTEGER) AS size, CAST(count(*) AS BIGINT) AS support
FROM occ GROUP BY g, items"""


FREQUENT_BUSINESS_SETS_BY_YEAR_SQL = _grouped_mine("""
gp AS (
    SELECT DISTINCT CAST(year(review_date) AS INTEGER) AS g, user_id AS basket_id, business_id AS item
    FROM reviews
    WHERE user_id IS NOT NULL AND business_id IS NOT NULL
      AND business_id IN (SELECT business_id FROM businesses WHERE state = 'NV')
)""", "greatest(5, (n + 199) // 200)").replace("SELECT g, items", "SELECT g AS year, items")

FREQUENT_BUSINESS_SETS_BY_CITY_SQL = _grouped_mine("""
gp AS (
    SELECT DISTINCT b.city AS g, r.user_id AS basket_id, r.business_id AS item
    FROM reviews r JOIN businesses b ON b.business_id = r.business_id
    WHERE r.user_id IS NOT NULL AND b.city IS NOT NULL
)""", "greatest(5, (n + 49) // 50)").replace("SELECT g, items", "SELECT g AS city, items")

MAX_ITEMSET_SIZE_SQL = f"""
SELECT CAST(coalesce(max(size), 0) AS INTEGER) AS max_size FROM ({FREQUENT_BUSINESS_SETS_SQL})"""

ITEMSETS_BY_SIZE_SQL = f"""
SELECT size, CAST(count(*) AS BIGINT) AS n_itemsets, list_sort(list(items)) AS itemsets
FROM ({FREQUENT_BUSINESS_SETS_SQL}) GROUP BY size"""

ORDERED_ITEMSETS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY size, items) AS BIGINT) AS position, items, size, support,
       '(''' || array_to_string(items, ''', ''') || ''')' AS label
FROM ({FREQUENT_BUSINESS_SETS_SQL})"""

TOP_BUSINESS_SETS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY support DESC, size DESC, items) AS INTEGER) AS rank,
       items, size, support
FROM ({FREQUENT_BUSINESS_SETS_SQL}) WHERE size >= 2
ORDER BY support DESC, size DESC, items LIMIT 100"""

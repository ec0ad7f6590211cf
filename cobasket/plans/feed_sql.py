"""DuckDB statements that state what the feed and data-quality jobs return."""

FEED_ROWS = """
parsed AS (
    SELECT line_id, file_name, line,
           CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS ok
    FROM review_lines
),
feed AS (
    SELECT line_id, file_name,
           CASE WHEN ok THEN line ->> '$.review_id' END AS review_id,
           CASE WHEN ok THEN line ->> '$.user_id' END AS user_id,
           CASE WHEN ok THEN line ->> '$.business_id' END AS business_id,
           CASE WHEN ok THEN TRY_CAST(line ->> '$.stars' AS INTEGER) END AS stars,
           CASE WHEN ok THEN TRY_CAST(line ->> '$.useful' AS INTEGER) END AS useful,
           CASE WHEN ok THEN try_strptime(line ->> '$.date', '%Y-%m-%d %H:%M:%S') END AS review_date,
           CASE WHEN ok THEN line ->> '$.text' END AS text
    FROM parsed WHERE ok
)"""

PARSE_REVIEW_LINES_SQL = f"""
WITH {FEED_ROWS}
SELECT line_id, file_name, review_id, user_id, business_id, stars, useful, review_date, text FROM feed"""

REVIEW_LINE_ISSUES_SQL = f"""
WITH {FEED_ROWS},
first_seen AS (SELECT line, min(line_id) AS first_id FROM review_lines GROUP BY line)
SELECT p.file_name, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(CASE WHEN NOT p.ok THEN 1 ELSE 0 END) AS BIGINT) AS malformed,
       CAST(sum(CASE WHEN p.ok AND f.user_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS no_user,
       CAST(sum(CASE WHEN p.ok AND f.business_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS no_business,
       CAST(sum(CASE WHEN p.line_id > s.first_id THEN 1 ELSE 0 END) AS BIGINT) AS repeated
FROM parsed p LEFT JOIN feed f USING (line_id) JOIN first_seen s ON s.line = p.line
GROUP BY p.file_name"""

EXTRACT_STATE_PAIRS_SQL = f"""
WITH {FEED_ROWS}
SELECT f.user_id, f.business_id
FROM feed f JOIN businesses b ON b.business_id = f.business_id
WHERE b.state = 'NV' AND f.user_id IS NOT NULL"""

EXTRACT_PAIRS_BY_STATE_SQL = f"""
WITH {FEED_ROWS}
SELECT b.state, f.user_id, f.business_id
FROM feed f JOIN businesses b ON b.business_id = f.business_id
WHERE b.state IS NOT NULL AND f.user_id IS NOT NULL"""

EXTRACT_THEN_MINE_SQL = f"""
WITH RECURSIVE {FEED_ROWS},
ex AS (SELECT DISTINCT f.user_id AS basket_id, f.business_id AS item
       FROM feed f JOIN businesses b ON b.business_id = f.business_id
       WHERE b.state = 'NV' AND f.user_id IS NOT NULL),
th AS (SELECT greatest(5, (count(DISTINCT basket_id) + 199) // 200) AS s FROM ex),
occ(basket_id, items, last_item, s) AS (
    SELECT basket_id, [item], item, s FROM ex, th
    QUALIFY count(*) OVER (PARTITION BY item) >= s
    UNION ALL
    SELECT o.basket_id, list_append(o.items, p.item), p.item, o.s
    FROM occ o JOIN ex p ON p.basket_id = o.basket_id AND p.item > o.last_item
    QUALIFY count(*) OVER (PARTITION BY list_append(o.items, p.item)) >= o.s
)
SELECT items, CAST(len(items) AS INTEGER) AS size, CAST(count(*) AS BIGINT) AS support
FROM occ GROUP BY items"""

LATEST_REVIEW_VERSIONS_SQL = """
SELECT review_id, user_id, business_id, stars, useful, review_date, ingested_at, text
FROM reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) = 1"""

MERGE_REVIEW_FEED_SQL = f"""
WITH {FEED_ROWS},
cur AS ({LATEST_REVIEW_VERSIONS_SQL}),
fd AS (SELECT * FROM feed WHERE review_id IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY line_id DESC) = 1)
SELECT coalesce(fd.review_id, cur.review_id) AS review_id,
       CASE WHEN fd.review_id IS NOT NULL THEN fd.user_id ELSE cur.user_id END AS user_id,
       CASE WHEN fd.review_id IS NOT NULL THEN fd.business_id ELSE cur.business_id END AS business_id,
       CASE WHEN fd.review_id IS NOT NULL THEN fd.stars ELSE cur.stars END AS stars,
       CASE WHEN fd.review_id IS NOT NULL THEN fd.useful ELSE cur.useful END AS useful,
       CASE WHEN fd.review_id IS NOT NULL THEN fd.review_date ELSE cur.review_date END AS review_date,
       CASE WHEN fd.review_id IS NOT NULL THEN fd.text ELSE cur.text END AS text,
       CASE WHEN fd.review_id IS NOT NULL THEN 'feed' ELSE 'table' END AS source
FROM cur FULL OUTER JOIN fd ON fd.review_id = cur.review_id"""

STATE_VALUE_AUDIT_SQL = r"""
SELECT state, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT business_id) AS BIGINT) AS businesses,
       coalesce(state = 'NV', false) AS exact_nv,
       coalesce(upper(regexp_replace(state, '^\s+|\s+$', '', 'g')) = 'NV', false) AS cleaned_nv
FROM businesses GROUP BY state"""

ORPHAN_REVIEWS_SQL = """
SELECT business_id, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM reviews
WHERE business_id IS NOT NULL AND business_id NOT IN (SELECT business_id FROM businesses WHERE business_id IS NOT NULL)
GROUP BY business_id"""

EXPORT_PAIR_FILES_SQL = f"""
SELECT user_id || ',' || business_id || chr(13) || chr(10) AS line FROM ({EXTRACT_STATE_PAIRS_SQL})"""

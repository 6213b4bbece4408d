"""Reference SQL (DuckDB) for the mail and label queries.

The common table expressions state the shared rules once: distinct paths,
mail ids, valid label lines, resolved labels, labelled mails and the md5 split.
"""

MAIL_IDS_CTE = r"""
files AS (SELECT DISTINCT path FROM mail_files),
ids AS (
  SELECT path,
         strpos(path, 'TRAIN_') > 0 AS has_id,
         CASE WHEN strpos(path, 'TRAIN_') > 0 THEN regexp_extract(path, '.*TRAIN_([0-9]*)', 1) END AS mail_id
  FROM files)
"""

VALID_LABELS_CTE = r"""
parsed AS (SELECT file_name, line_no, line, string_split(line, ',') AS f FROM mail_label_lines),
valid AS (
  SELECT file_name, line_no, f[1] AS mail_id, CAST(right(f[2], 1) = '1' AS INTEGER) AS label
  FROM parsed
  WHERE len(f) >= 2 AND regexp_full_match(f[2], '(\+?0*[01]|-0+)')),
status AS (
  SELECT mail_id, sum(CAST(label = 0 AS BIGINT)) AS zeros, sum(CAST(label = 1 AS BIGINT)) AS ones,
         count(*) AS lines
  FROM valid GROUP BY mail_id),
resolved AS (
  SELECT mail_id, CASE WHEN ones > 0 THEN 1 ELSE 0 END AS label, lines
  FROM status WHERE NOT (zeros > 0 AND ones > 0))
"""

LABELLED_CTE = r"""
labelled AS (
  SELECT i.path, i.mail_id, CASE WHEN NOT i.has_id THEN 0 ELSE r.label END AS label
  FROM ids i LEFT JOIN resolved r ON i.has_id AND i.mail_id <> '' AND i.mail_id = r.mail_id
  WHERE NOT i.has_id OR (i.mail_id <> '' AND r.mail_id IS NOT NULL)),
split_mails AS (
  SELECT *, CASE WHEN CAST(('0x' || substr(md5('1001:' || path), 1, 8)) AS BIGINT) / 4294967296.0 < 0.7
                 THEN 'train' ELSE 'test' END AS split
  FROM labelled)
"""

TOKENS_EXPR = r"""
CASE WHEN lower(coalesce(content, '')) = '' THEN ['']
     WHEN regexp_replace(lower(coalesce(content, '')), '[ \t\n\x0B\f\r]+$', '') = '' THEN CAST([] AS VARCHAR[])
     ELSE string_split_regex(regexp_replace(lower(coalesce(content, '')), '[ \t\n\x0B\f\r]+$', ''),
                             '[ \t\n\x0B\f\r]') END
"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"


MAIL_IDS_SQL = with_ctes(MAIL_IDS_CTE) + "SELECT path, has_id, mail_id FROM ids"

RESOLVED_LABELS_SQL = with_ctes(VALID_LABELS_CTE) + "SELECT mail_id, label, lines FROM resolved"

INVALID_LABEL_LINES_SQL = r"""
SELECT file_name, line_no, line,
       CASE WHEN line = '' THEN 'blank'
            WHEN strpos(line, ',') = 0 THEN 'no_label'
            ELSE 'bad_label' END AS reason
FROM mail_label_lines
WHERE NOT (len(string_split(line, ',')) >= 2
           AND regexp_full_match(string_split(line, ',')[2], '(\+?0*[01]|-0+)'))
"""

CONFLICTING_LABELS_SQL = with_ctes(VALID_LABELS_CTE) + """
SELECT mail_id, CAST(sum(CAST(label = 0 AS BIGINT)) AS BIGINT) AS zeros,
       CAST(sum(CAST(label = 1 AS BIGINT)) AS BIGINT) AS ones, count(DISTINCT file_name) AS files
FROM valid GROUP BY mail_id HAVING zeros > 0 AND ones > 0
"""

LABEL_BALANCE_SQL = with_ctes(VALID_LABELS_CTE) + """
SELECT label, count(*) AS n, round(count(*) / sum(count(*)) OVER (), 6) AS share
FROM resolved GROUP BY label
"""

LABELLED_MAILS_SQL = with_ctes(MAIL_IDS_CTE, VALID_LABELS_CTE, LABELLED_CTE) + "SELECT path, mail_id, label FROM labelled"

UNLABELED_MAILS_SQL = with_ctes(MAIL_IDS_CTE, VALID_LABELS_CTE) + """
SELECT i.path, i.mail_id,
       CASE WHEN i.mail_id = '' THEN 'empty_id'
            WHEN s.mail_id IS NULL THEN 'no_label'
            ELSE 'conflict' END AS reason
FROM ids i LEFT JOIN status s ON i.mail_id <> '' AND i.mail_id = s.mail_id
WHERE i.has_id AND (i.mail_id = '' OR s.mail_id IS NULL OR (s.zeros > 0 AND s.ones > 0))
"""

ORPHAN_LABELS_SQL = with_ctes(MAIL_IDS_CTE, VALID_LABELS_CTE) + """
SELECT s.mail_id, s.lines FROM status s
WHERE NOT EXISTS (SELECT 1 FROM ids i WHERE i.has_id AND i.mail_id = s.mail_id)
"""

DUPLICATE_CONTENTS_SQL = r"""
WITH f AS (SELECT DISTINCT path, content FROM mail_files WHERE content IS NOT NULL)
SELECT min(path) AS first_path, count(*) AS copies FROM f GROUP BY content HAVING count(*) >= 2
"""

MAIL_TABLE_SQL = r"""
WITH f AS (SELECT DISTINCT path, modification_time, length, content FROM mail_files)
SELECT path, regexp_extract(path, '[^/]*$') AS file_name,
       CASE WHEN strpos(path, 'TRAIN_') > 0 THEN regexp_extract(path, '.*TRAIN_([0-9]*)', 1) END AS mail_id,
       modification_time, length, content
FROM f WHERE content IS NOT NULL
"""

TOKENS_SQL = f"""
WITH f AS (SELECT DISTINCT path, content FROM mail_files)
SELECT path, {TOKENS_EXPR} AS tokens FROM f
"""

TOKEN_STATS_SQL = f"""
WITH f AS (SELECT DISTINCT path, content FROM mail_files),
t AS (SELECT path, {TOKENS_EXPR} AS tokens FROM f)
SELECT path, CAST(len(tokens) AS BIGINT) AS tokens,
       CAST(len(list_filter(tokens, lambda x: x = '')) AS BIGINT) AS empty_tokens,
       CAST(len(list_distinct(tokens)) + CASE WHEN list_contains(tokens, NULL) THEN 1 ELSE 0 END AS BIGINT) AS distinct_tokens
FROM t
"""

TOP_TERMS_SQL = f"""
WITH f AS (SELECT DISTINCT path, content FROM mail_files),
t AS (SELECT path, unnest({TOKENS_EXPR}) AS token FROM f),
c AS (SELECT token, count(*) AS n, count(DISTINCT path) AS mails FROM t WHERE token <> '' GROUP BY token)
SELECT CAST(row_number() OVER (ORDER BY n DESC, token ASC) AS INTEGER) AS rank, token, n, mails
FROM c ORDER BY n DESC, token ASC LIMIT 20
"""

SPLIT_COUNTS_SQL = with_ctes(MAIL_IDS_CTE, VALID_LABELS_CTE, LABELLED_CTE) + """
SELECT split, count(*) AS n FROM split_mails GROUP BY split
"""

PREVIEW_SQL = with_ctes(MAIL_IDS_CTE, VALID_LABELS_CTE, LABELLED_CTE) + """
SELECT split, path, label FROM (
  SELECT split, path, label, row_number() OVER (PARTITION BY split ORDER BY path) AS rn FROM split_mails)
WHERE rn <= 20
"""

MAJORITY_BASELINE_SQL = with_ctes(MAIL_IDS_CTE, VALID_LABELS_CTE, LABELLED_CTE) + """,
m AS (SELECT CASE WHEN sum(CASE WHEN split = 'train' AND label = 1 THEN 1 ELSE 0 END)
                     > sum(CASE WHEN split = 'train' AND label = 0 THEN 1 ELSE 0 END) THEN 1 ELSE 0 END AS majority_label
      FROM split_mails)
SELECT m.majority_label,
       count(s.path) AS test_rows,
       round(CASE WHEN count(s.path) > 0
                  THEN sum(CASE WHEN s.label <> m.majority_label THEN 1 ELSE 0 END) / count(s.path) END, 6) AS test_error
FROM m LEFT JOIN split_mails s ON s.split = 'test'
GROUP BY m.majority_label
"""

SPLIT_LEAKAGE_SQL = with_ctes(MAIL_IDS_CTE, VALID_LABELS_CTE, LABELLED_CTE) + """,
c AS (SELECT DISTINCT path, coalesce(content, '') AS content FROM mail_files),
sm AS (SELECT s.split, s.path, c.content FROM split_mails s JOIN c USING (path)),
g AS (SELECT content, sum(CASE WHEN split = 'train' THEN 1 ELSE 0 END) AS tr,
             sum(CASE WHEN split = 'test' THEN 1 ELSE 0 END) AS te FROM sm GROUP BY content)
SELECT CAST(count(*) FILTER (WHERE tr > 0 AND te > 0) AS BIGINT) AS shared_texts,
       CAST(coalesce(sum(te) FILTER (WHERE tr > 0), 0) AS BIGINT) AS test_rows,
       round(CASE WHEN sum(te) > 0 THEN coalesce(sum(te) FILTER (WHERE tr > 0), 0) / sum(te) ELSE 0 END, 6) AS test_share
FROM g
"""

SPAM_TERMS_SQL = f"""
WITH labelled AS ({LABELLED_MAILS_SQL}),
tokens AS ({TOKENS_SQL}),
totals AS (SELECT count(*) FILTER (label = 1)::DOUBLE AS s_all, count(*) FILTER (label = 0)::DOUBLE AS h_all FROM labelled),
seen AS (SELECT DISTINCT path, label, unnest(tokens) AS token FROM tokens JOIN labelled USING (path)),
counts AS (SELECT token, count(*) FILTER (label = 1) AS s, count(*) FILTER (label = 0) AS h FROM seen WHERE token <> '' GROUP BY token)
SELECT token, s AS spam_mails, h AS ham_mails,
       (s_all + h_all) * (s * h_all - h * s_all) ** 2 / nullif(s_all * h_all * (s + h) * (s_all + h_all - s - h), 0) AS chi2
FROM counts, totals
"""

"""Reference SQL (DuckDB) for the final tables of the streaming queries."""

from classkit.plans.mail_sql import MAIL_TABLE_SQL, VALID_LABELS_CTE, with_ctes

STREAM_INGEST_MAILS_SQL = MAIL_TABLE_SQL

STREAM_DEDUPE_MAILS_SQL = r"""
WITH f AS (SELECT DISTINCT path, modification_time, content FROM mail_files WHERE content IS NOT NULL)
SELECT arg_min(path, (modification_time, path)) AS path, count(*) AS copies FROM f GROUP BY content
"""

STREAM_INGEST_STAYS_SQL = r"""
WITH v AS (SELECT stay_id, count(DISTINCT extracted_at) AS versions FROM stays GROUP BY stay_id),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY stay_id ORDER BY extracted_at DESC) AS rn FROM stays)
      WHERE rn = 1)
SELECT l.stay_id, l.extracted_at, v.versions, l.stay_days, l.albumin FROM l JOIN v USING (stay_id)
"""

STREAM_UPSERT_LABELS_SQL = with_ctes(VALID_LABELS_CTE) + """
SELECT mail_id, CASE WHEN min(label) = max(label) THEN min(label) END AS label, min(label) <> max(label) AS conflict
FROM valid GROUP BY mail_id
"""

STREAM_SPAM_RATE_HOURLY_SQL = r"""
WITH u AS (SELECT DISTINCT ON (run_id, mail_id, scored_at) run_id, mail_id, scored_at, margin
           FROM mail_scores WHERE margin IS NOT NULL AND NOT isnan(margin))
SELECT run_id, date_trunc('hour', scored_at) AS window_start, count(*) AS n,
       CAST(sum(CASE WHEN margin > 0 THEN 1 ELSE 0 END) AS BIGINT) AS spam,
       round(sum(CASE WHEN margin > 0 THEN 1 ELSE 0 END) / count(*), 6) AS spam_share
FROM u GROUP BY run_id, date_trunc('hour', scored_at)
"""

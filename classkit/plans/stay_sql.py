"""Reference SQL (DuckDB) for the stay queries, written out from the fixed constants."""

from classkit import presets

LATEST_CTE = """
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY stay_id ORDER BY extracted_at DESC) AS rn FROM stays)
  WHERE rn = 1)
"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"


def _bin(expr: str, edges) -> str:
    return "CAST(" + " + ".join(f"CAST(({expr}) >= {float(e)!r} AS INTEGER)" for e in edges) + " AS INTEGER)"


def _filled(m: str) -> str:
    if m in ("hemoglobin", "creatinine", "albumin"):
        return f"CASE WHEN {m} IS NULL OR isnan({m}) THEN -1000.0 ELSE {m} END"
    return f"coalesce({m}, -1000)"


def _recoded_albumin(src: str) -> str:
    return f"CASE WHEN NOT isnan({src}) AND {src} > 3.5 THEN 1.0 ELSE {src} END"


def _codes(c: str) -> str:
    return f"list_filter(string_split(lower(coalesce({c}, '')), ';'), lambda t: t <> '')"


MEASURE_BIN_EXPR = {
    m: _bin(_recoded_albumin(_filled(m)) if m == "albumin" else _filled(m), edges)
    for m, edges in presets.MEASUREMENT_EDGES.items()
}
STAY_CLASS_EXPR = _bin("stay_days", presets.STAY_CLASS_EDGES)
ALL_COLUMNS = ["stay_id", "patient_id", "admitted_at", "extracted_at", "stay_days", "hemoglobin", "creatinine",
               "albumin", "barthel", "pfeiffer", "barthel_diff", "pfeiffer_diff", "dementia", "constipation",
               "deafness", "visual_impairment", "diag_pri", "diag_sec", "proc_pri", "proc_sec", "ext_causes"]

UPSERT_STAY_RECORDS_SQL = _with(LATEST_CTE, """
versions AS (SELECT stay_id, count(DISTINCT extracted_at) AS versions FROM stays GROUP BY stay_id)""") + \
    "SELECT l.stay_id, l.extracted_at, v.versions, " + ", ".join(
        f"l.{c}" for c in ALL_COLUMNS if c not in ("stay_id", "extracted_at")) + \
    " FROM latest l JOIN versions v USING (stay_id)"

INGEST_STAY_RECORDS_SQL = "WITH d AS (SELECT DISTINCT * FROM stays)\nSELECT stay_id, extracted_at, " + ", ".join(
    _codes(c) + f" AS {c}" if c in presets.CODE_LISTS else c
    for c in ALL_COLUMNS if c not in ("stay_id", "extracted_at")
) + "\nFROM d WHERE stay_days IS NOT NULL AND stay_days >= 0 AND admitted_at <= extracted_at"

FILL_MISSING_SQL = _with(LATEST_CTE) + "SELECT stay_id, " + ", ".join(
    [f"{_filled(m)} AS {m}" for m in presets.MEASUREMENTS] + [f"coalesce({i}, 100) AS {i}" for i in presets.INDICATORS]
) + " FROM latest"

RECODE_ABOVE_SQL = _with(LATEST_CTE) + f"SELECT stay_id, albumin, {_recoded_albumin('albumin')} AS new_albumin FROM latest"

BUCKETIZE_SQL = _with(LATEST_CTE) + f"SELECT stay_id, stay_days, {STAY_CLASS_EXPR} AS stay_class FROM latest"

STAY_BINS_SQL = _with(LATEST_CTE) + f"SELECT stay_id, {STAY_CLASS_EXPR} AS stay_class, " + ", ".join(
    f"{MEASURE_BIN_EXPR[m]} AS {m}_bin" for m in presets.MEASUREMENTS) + " FROM latest"

TOKENIZE_CODES_SQL = _with(LATEST_CTE) + "SELECT stay_id, " + ", ".join(
    f"{_codes(c)} AS {c}" for c in presets.CODE_LISTS) + " FROM latest"

_BIN_WIDTH = {m: len(e) for m, e in presets.MEASUREMENT_EDGES.items()}

INDICATOR_WIDTHS_CTE = "widths AS (SELECT " + ", ".join(
    f"CAST(max(coalesce({i}, 100)) AS INTEGER) AS {i}" for i in presets.INDICATORS) + " FROM latest)"

INDICATOR_WIDTHS_SQL = _with(LATEST_CTE, INDICATOR_WIDTHS_CTE) + "\nUNION ALL\n".join(
    [f"SELECT '{m}' AS feature, CAST({w} AS INTEGER) AS width" for m, w in _BIN_WIDTH.items()]
    + [f"SELECT '{i}' AS feature, {i} AS width FROM widths" for i in presets.INDICATORS]
)

_ONE_HOT_VALUES = {**{m: MEASURE_BIN_EXPR[m] for m in presets.MEASUREMENTS},
                   **{i: f"coalesce(l.{i}, 100)" for i in presets.INDICATORS}}
_WIDTH_EXPR = {**{m: str(w) for m, w in _BIN_WIDTH.items()}, **{i: f"w.{i}" for i in presets.INDICATORS}}

ONE_HOT_CTE = "hot AS (" + "\nUNION ALL\n".join(
    f"SELECT l.stay_id, '{n}' AS feature, CAST({_ONE_HOT_VALUES[n]} AS INTEGER) AS slot, {_WIDTH_EXPR[n]} AS width "
    f"FROM latest l, widths w" for n in presets.ONE_HOT_ORDER) + ")"

ONE_HOT_SQL = _with(LATEST_CTE, INDICATOR_WIDTHS_CTE, ONE_HOT_CTE) + \
    "SELECT stay_id, feature, slot FROM hot WHERE slot < width"

_OFFSETS = "offsets AS (SELECT " + ", ".join(
    "CAST(" + (" + ".join(_WIDTH_EXPR[p] for p in presets.ONE_HOT_ORDER[:k]) or "0") + f" AS INTEGER) AS off_{n}"
    for k, n in enumerate(presets.ONE_HOT_ORDER)) + " FROM widths w)"

ASSEMBLE_FEATURES_SQL = _with(LATEST_CTE, INDICATOR_WIDTHS_CTE, ONE_HOT_CTE, _OFFSETS) + \
    "SELECT h.stay_id, CAST(h.slot + CASE h.feature " + " ".join(
        f"WHEN '{n}' THEN o.off_{n}" for n in presets.ONE_HOT_ORDER) + \
    " END AS INTEGER) AS idx, CAST(1.0 AS DOUBLE) AS value FROM hot h, offsets o WHERE h.slot < h.width"

FEATURE_WIDTH_SQL = _with(LATEST_CTE, INDICATOR_WIDTHS_CTE) + "SELECT CAST(" + " + ".join(
    _WIDTH_EXPR[n].replace("w.", "") for n in presets.ONE_HOT_ORDER) + " AS INTEGER) AS onehot_width, CAST(" + \
    " + ".join(_WIDTH_EXPR[n].replace("w.", "") for n in presets.ONE_HOT_ORDER) + \
    f" + {presets.EMBED_DIM * len(presets.CODE_LISTS)} AS INTEGER) AS width FROM widths"

STAY_CLASS_COUNTS_SQL = _with(LATEST_CTE) + f"""
SELECT stay_class, count(*) AS n, round(count(*) / sum(count(*)) OVER (), 6) AS share
FROM (SELECT {STAY_CLASS_EXPR} AS stay_class FROM latest WHERE stay_days IS NOT NULL) GROUP BY stay_class
"""

SPLIT_ROWS_SQL = """
WITH ids AS (SELECT DISTINCT stay_id FROM stays),
h AS (SELECT stay_id, CAST(('0x' || substr(md5('1001:' || CAST(stay_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 AS u
      FROM ids)
SELECT stay_id, u, CASE WHEN u < 0.7 THEN 'train' ELSE 'test' END AS split FROM h
"""

_DOUBLE = {"hemoglobin", "creatinine", "albumin"}
_STRING = set(presets.CODE_LISTS)
STAY_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls, "
    + (f"CAST(count(*) FILTER (WHERE isnan({c})) AS BIGINT)" if c in _DOUBLE else "CAST(0 AS BIGINT)") + " AS nans, "
    + (f"CAST(count(*) FILTER (WHERE {c} = '') AS BIGINT)" if c in _STRING else "CAST(0 AS BIGINT)") + " AS empty "
    + "FROM stays"
    for c in ALL_COLUMNS
)

CODE_VOCABULARY_SQL = _with(LATEST_CTE) + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS list_name, code, count(*) AS n FROM (SELECT unnest({_codes(c)}) AS code FROM latest) "
    f"GROUP BY code HAVING count(*) >= {presets.EMBED_MIN_COUNT}"
    for c in presets.CODE_LISTS
)

STAY_LABEL_DRIFT_SQL = f"""
WITH per AS (SELECT stay_id, arg_min_null(stay_days, extracted_at) AS first_days, arg_max_null(stay_days, extracted_at) AS latest_days
             FROM stays GROUP BY stay_id),
c AS (SELECT {_bin('first_days', presets.STAY_CLASS_EDGES)} AS first_class,
             {_bin('latest_days', presets.STAY_CLASS_EDGES)} AS latest_class FROM per)
SELECT first_class, latest_class, count(*) AS stays FROM c
WHERE first_class IS DISTINCT FROM latest_class GROUP BY first_class, latest_class
"""

PATIENT_STAY_LOAD_SQL = _with(LATEST_CTE) + "SELECT patient_id, count(*) AS stays, round(avg(stay_days), 6) AS mean_stay_days, " + \
    ", ".join(f"CAST(sum(CASE WHEN {STAY_CLASS_EXPR} = {c} THEN 1 ELSE 0 END) AS BIGINT) AS class_{c}"
              for c in range(presets.NUM_STAY_CLASSES)) + " FROM latest GROUP BY patient_id"

PATIENT_HISTORY_FEATURES_SQL = _with(LATEST_CTE) + f""",
known AS (
  SELECT l.stay_id, l.admitted_at AS since, l.patient_id AS who, s.stay_id AS other, arg_max(s, s.extracted_at) AS v
  FROM latest l JOIN stays s ON s.stay_id <> l.stay_id AND s.extracted_at <= l.admitted_at
   AND s.stay_id IN (SELECT stay_id FROM stays x WHERE x.patient_id = l.patient_id)
  WHERE l.patient_id <> {presets.UNIDENTIFIED_PATIENT} GROUP BY ALL),
earlier AS (SELECT * FROM known WHERE v.patient_id = who AND v.admitted_at < since),
history AS (
  SELECT stay_id, count(*) AS n, avg(v.stay_days) AS mean_days,
         max({{'admitted': v.admitted_at, 'other': other, 'days': v.stay_days}}) AS last
  FROM earlier GROUP BY stay_id)
SELECT stay_id, CASE WHEN patient_id <> {presets.UNIDENTIFIED_PATIENT} THEN coalesce(n, 0) END AS prior_stays,
       mean_days AS mean_prior_days, last.days AS last_stay_days, date_sub('hour', last.admitted, admitted_at) // 24 AS days_since_last
FROM latest LEFT JOIN history USING (stay_id)
"""

BED_OCCUPANCY_DAILY_SQL = _with(LATEST_CTE) + """,
s AS (SELECT admitted_at::DATE AS came, admitted_at::DATE + stay_days AS went, extracted_at::DATE AS seen FROM latest WHERE stay_days >= 0),
days AS (SELECT unnest(generate_series(min(came), max(seen), INTERVAL 1 DAY))::DATE AS day FROM s)
SELECT day, count(*) FILTER (came = day) AS admissions, count(*) FILTER (went = day) AS discharges,
       count(*) FILTER (came <= day AND day < went) AS occupied
FROM days LEFT JOIN s ON came <= day AND day <= went GROUP BY day
"""

_INPUTS = {"stay_days": STAY_CLASS_EXPR, **MEASURE_BIN_EXPR, **{i: f"coalesce({i}, 100)" for i in presets.INDICATORS}}
STAY_FEATURE_DRIFT_SQL = _with(LATEST_CTE, "i AS (" + "\nUNION ALL\n".join(
    f"SELECT '{n}' AS input_name, strftime(admitted_at, '%Y') || '-Q' || quarter(admitted_at) AS quarter, {e} AS c FROM latest"
    for n, e in _INPUTS.items()) + ")") + """,
q AS (SELECT *, lag(quarter) OVER (PARTITION BY input_name ORDER BY quarter) AS before
      FROM (SELECT input_name, quarter, count(*) AS n FROM i WHERE c IS NOT NULL GROUP BY ALL)),
k AS (SELECT input_name, quarter, c, count(*) / any_value(n) AS share FROM i JOIN q USING (input_name, quarter) WHERE c IS NOT NULL GROUP BY ALL),
cats AS (SELECT DISTINCT input_name, c FROM k)
SELECT q.input_name, q.quarter, any_value(q.n) AS n,
       CASE WHEN any_value(q.before) IS NOT NULL
            THEN round(sum(abs(coalesce(now.share, 0) - coalesce(old.share, 0))) / 2, 6) END AS drift
FROM q JOIN cats USING (input_name)
LEFT JOIN k now ON now.input_name = q.input_name AND now.quarter = q.quarter AND now.c = cats.c
LEFT JOIN k old ON old.input_name = q.input_name AND old.quarter = q.before AND old.c = cats.c
GROUP BY q.input_name, q.quarter
"""

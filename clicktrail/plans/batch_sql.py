"""Reference SQL for the batch jobs, written for DuckDB over the same tables.

Each constant states what one job returns as a plain SQL query over the views
``page_views``, ``blocked_devices`` and ``view_payloads``. The SQL is a test
oracle: it uses unpartitioned window functions and is not meant to scale, but
it is independent of the Spark code path, so the tests compare the two.
"""

from __future__ import annotations

# One row per message, eligible or not, with the session key and event time.
_MESSAGES = """
msg AS (
    SELECT * FROM page_views
    QUALIFY row_number() OVER (PARTITION BY src_partition, src_offset ORDER BY ingest_time) = 1
),
el AS (
    SELECT *,
        coalesce(session_id, '') AS session_key,
        least(coalesce(page_start_time, 0), epoch_ms(ingest_time)) AS event_ms
    FROM msg
    WHERE app_name = '特卖会' AND mid IS NOT NULL AND mid <> ''
      AND mid NOT IN (SELECT mid FROM blocked_devices WHERE mid IS NOT NULL)
)"""

# Eligible views with visit labels, landing flag and referrer.
_VISITS = (
    _MESSAGES
    + """,
v0 AS (
    SELECT *,
        lag(event_ms) OVER vw AS p_ms,
        lag(page_id) OVER vw AS p_page_id,
        lag(page_type) OVER vw AS p_page_type,
        lag(page_param) OVER vw AS p_page_param,
        lag(tab_page_id) OVER vw AS p_tab_page_id
    FROM el
    WINDOW vw AS (PARTITION BY mid, session_key ORDER BY event_ms, src_partition, src_offset)
),
v1 AS (
    SELECT *, (p_ms IS NULL OR event_ms - p_ms > 3600000) AS is_landing_page FROM v0
),
visits AS (
    SELECT *,
        CAST(sum(CAST(is_landing_page AS INT)) OVER vr - 1 AS INT) AS visit_no,
        max(CASE WHEN is_landing_page THEN event_ms END) OVER vr AS visit_start_ms,
        CASE WHEN is_landing_page THEN 0 ELSE coalesce(p_page_id, 0) END AS refer_page_id,
        CASE WHEN is_landing_page THEN '' ELSE coalesce(p_page_type, '') END AS refer_page_type,
        CASE WHEN is_landing_page THEN '' ELSE coalesce(p_page_param, '') END AS refer_page_param,
        CASE WHEN is_landing_page THEN '' ELSE coalesce(p_tab_page_id, '') END AS refer_tab_page_id
    FROM v1
    WINDOW vr AS (PARTITION BY mid, session_key ORDER BY event_ms, src_partition, src_offset
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)"""
)

# Visits plus device runs, traces of 3000 views and paths.
_PATHS = (
    _VISITS
    + """,
d0 AS (
    SELECT *, lag(event_ms) OVER dw AS d_p_ms,
        row_number() OVER dw - 1 AS d_pos
    FROM visits
    WINDOW dw AS (PARTITION BY mid ORDER BY event_ms, src_partition, src_offset)
),
d1 AS (
    SELECT *, (d_p_ms IS NULL OR event_ms - d_p_ms > 3600000) AS run_start FROM d0
),
runs AS (
    SELECT *,
        CAST(sum(CAST(run_start AS INT)) OVER dr - 1 AS INT) AS run_no,
        max(CASE WHEN run_start THEN event_ms END) OVER dr AS run_start_ms,
        d_pos - max(CASE WHEN run_start THEN d_pos END) OVER dr AS run_pos
    FROM d1
    WINDOW dr AS (PARTITION BY mid ORDER BY event_ms, src_partition, src_offset
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
traces AS (
    SELECT *, CAST(run_pos // 3000 AS INT) AS trace_no, CAST(run_pos % 3000 AS INT) AS trace_pos,
        (run_pos % 3000 = 0 OR refer_page_id = 0) AS path_start
    FROM runs
),
paths AS (
    SELECT *,
        sum(CAST(path_start AS BIGINT)) OVER pw - 1 AS path_id,
        CAST(trace_pos - max(CASE WHEN path_start THEN trace_pos END) OVER pw AS BIGINT) AS path_no
    FROM traces
    WINDOW pw AS (PARTITION BY mid, run_start_ms, trace_no ORDER BY trace_pos
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)"""
)

FILL_DEFAULTS_SQL = f"""
WITH {_MESSAGES}
SELECT src_partition, src_offset,
    coalesce(mid, '') AS mid, coalesce(session_id, '') AS session_id,
    coalesce(page_type, '') AS page_type, coalesce(page_param, '') AS page_param,
    coalesce(tab_page_id, '') AS tab_page_id,
    coalesce(page_id, 0) AS page_id, coalesce(page_start_time, 0) AS page_start_time
FROM msg
"""

CLAMP_EVENT_TIME_SQL = f"""
WITH {_MESSAGES}
SELECT src_partition, src_offset, page_start_time,
    least(coalesce(page_start_time, 0), epoch_ms(ingest_time)) AS event_ms,
    make_timestamp(least(coalesce(page_start_time, 0), epoch_ms(ingest_time)) * 1000) AS event_time
FROM msg
"""

FILTER_APP_SQL = f"""
WITH {_MESSAGES}
SELECT src_partition, src_offset, app_name FROM msg WHERE app_name = '特卖会'
"""

DROP_BLOCKED_DEVICES_SQL = f"""
WITH {_MESSAGES}
SELECT src_partition, src_offset, mid FROM msg
WHERE coalesce(mid, '') NOT IN (SELECT mid FROM blocked_devices WHERE mid IS NOT NULL)
"""

DROP_MISSING_DEVICE_SQL = f"""
WITH {_MESSAGES}
SELECT src_partition, src_offset, mid FROM msg WHERE mid IS NOT NULL AND mid <> ''
"""

ELIGIBLE_VIEWS_SQL = f"""
WITH {_MESSAGES}
SELECT src_partition, src_offset, mid, session_key, page_start_time, event_ms FROM el
"""

REJECTED_VIEWS_SQL = f"""
WITH {_MESSAGES}
SELECT src_partition, src_offset, mid, app_name,
    CASE WHEN app_name IS NULL OR app_name <> '特卖会' THEN 'app'
         WHEN mid IS NULL OR mid = '' THEN 'no_device'
         ELSE 'blocked' END AS reason
FROM msg
WHERE (src_partition, src_offset) NOT IN (SELECT (src_partition, src_offset) FROM el)
"""

FUTURE_CLOCK_VIEWS_SQL = f"""
WITH {_MESSAGES}
SELECT src_partition, src_offset, mid, page_start_time, epoch_ms(ingest_time) AS ingest_ms,
    page_start_time - epoch_ms(ingest_time) AS lead_ms
FROM el WHERE page_start_time > epoch_ms(ingest_time)
"""

REFERRER_SQL = f"""
WITH {_VISITS}
SELECT src_partition, src_offset, refer_page_id, refer_page_type, refer_page_param, refer_tab_page_id
FROM visits
"""

LANDING_PAGE_SQL = f"""
WITH {_VISITS}
SELECT src_partition, src_offset, is_landing_page FROM visits
"""

SESSION_EXPIRY_SQL = f"""
WITH {_VISITS}
SELECT src_partition, src_offset, mid, session_key, visit_start_ms, visit_no FROM visits
"""

SESSION_ENDS_SQL = f"""
WITH {_VISITS}
SELECT mid, session_key, visit_start_ms, max(event_ms) AS visit_end_ms,
    max(page_start_time) AS max_page_start_time
FROM visits GROUP BY mid, session_key, visit_start_ms
"""

DEVICE_EXPIRY_SQL = f"""
WITH {_PATHS}
SELECT src_partition, src_offset, mid, run_start_ms, run_no FROM paths
"""

DEVICE_ENDS_SQL = f"""
WITH {_PATHS}
SELECT mid, run_start_ms, max(event_ms) AS run_end_ms, max(page_start_time) AS max_page_start_time
FROM paths GROUP BY mid, run_start_ms
"""

TRACE_CAP_SQL = f"""
WITH {_PATHS}
SELECT src_partition, src_offset, mid, run_start_ms, trace_no, trace_pos FROM paths
"""

PATH_IDS_SQL = f"""
WITH {_PATHS}
SELECT src_partition, src_offset, mid, run_start_ms, trace_no, path_id, path_no FROM paths
"""

_STEP_TAIL = """
    session_id, page_start_time AS start_time, page_id, page_param, is_landing_page, page_type,
    brand_id, goods_id, page_origin, tab_page_id,
    source_from.start AS source_from_start, source_from.channel_id AS source_from_channel_id,
    source_from.origin_channel_id AS source_from_origin_channel_id,
    source_from.tshift AS source_from_tshift, source_from.channel_name AS source_from_channel_name,
    source_from.wap_id AS source_from_wap_id, source_from.start_from AS source_from_start_from,
    source_from.origin_type AS source_from_origin_type, source_from.sub_type AS source_from_sub_type,
    source_from.origin_id AS source_from_origin_id, source_from.target_type AS source_from_target_type,
    source_from.target_id AS source_from_target_id, source_from.tag AS source_from_tag,
    app_version,
    CAST(NULL AS VARCHAR) AS dim_fst_source, CAST(NULL AS VARCHAR) AS dim_sec_source,
    CAST(NULL AS VARCHAR) AS dim_thr_source, CAST(NULL AS VARCHAR) AS activity_name
"""

TRACE_ROWS_SQL = f"""
WITH {_VISITS}
SELECT src_partition, src_offset, mid, CAST(0 AS BIGINT) AS path_id, CAST(0 AS BIGINT) AS path_no,
{_STEP_TAIL}
FROM visits
"""

TRACE_BACKFILL_SQL = f"""
WITH {_PATHS}
SELECT src_partition, src_offset, mid, run_start_ms, trace_no, path_id, path_no,
{_STEP_TAIL}
FROM paths
"""

PATH_SUMMARY_SQL = f"""
WITH {_PATHS}
SELECT mid, run_start_ms, trace_no, path_id, count(*) AS steps,
    min(event_ms) AS start_ms, max(event_ms) AS end_ms,
    arg_min(coalesce(page_type, ''), trace_pos) AS first_page_type,
    arg_max(coalesce(page_type, ''), trace_pos) AS last_page_type
FROM paths GROUP BY mid, run_start_ms, trace_no, path_id
"""

DEVICE_RUN_SUMMARY_SQL = f"""
WITH {_PATHS},
per_trace AS (
    SELECT mid, run_start_ms, trace_no, count(*) AS n, max(event_ms) AS e,
        sum(CAST(is_landing_page AS BIGINT)) AS lands, max(path_id) + 1 AS np
    FROM paths GROUP BY mid, run_start_ms, trace_no
)
SELECT mid, run_start_ms, max(e) AS run_end_ms, CAST(sum(n) AS BIGINT) AS views,
    CAST(sum(lands) AS BIGINT) AS visits, count(*) AS traces, CAST(sum(np) AS BIGINT) AS paths
FROM per_trace GROUP BY mid, run_start_ms
"""

GOODS_PATH_ORIGIN_SQL = f"""
WITH {_PATHS},
origins AS (
    SELECT mid, run_start_ms, trace_no, path_id, page_id AS origin_page_id,
        page_type AS origin_page_type, page_origin AS origin_page_origin
    FROM paths WHERE path_no = 0
)
SELECT p.src_partition, p.src_offset, p.goods_id, p.path_no,
    o.origin_page_id, o.origin_page_type, o.origin_page_origin
FROM paths p JOIN origins o USING (mid, run_start_ms, trace_no, path_id)
WHERE p.goods_id IS NOT NULL
"""

PAGE_TRANSITIONS_SQL = f"""
WITH {_VISITS}
SELECT is_landing_page, refer_page_type, coalesce(page_type, '') AS page_type, count(*) AS views
FROM visits GROUP BY ALL
"""

PARENT_PAGE_AGREEMENT_SQL = f"""
WITH {_VISITS}
SELECT coalesce(app_version, '') AS app_version, count(*) AS views,
    CAST(sum(CASE WHEN parent_page = refer_page_type THEN 1 ELSE 0 END) AS BIGINT) AS agree,
    CAST(sum(CASE WHEN parent_page IS NOT NULL AND parent_page <> refer_page_type THEN 1 ELSE 0 END) AS BIGINT) AS differ,
    CAST(sum(CASE WHEN parent_page IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing
FROM visits WHERE NOT is_landing_page GROUP BY ALL
"""

_VISIT_SUMMARY = (
    _VISITS
    + """,
vs AS (
    SELECT mid, session_key, visit_start_ms, count(*) AS views,
        max(event_ms) - min(event_ms) AS duration_ms,
        arg_min(coalesce(page_type, ''), (event_ms, src_partition, src_offset)) AS landing_page_type,
        arg_max(coalesce(page_type, ''), (event_ms, src_partition, src_offset)) AS exit_page_type,
        count(goods_id) AS goods_views
    FROM visits GROUP BY mid, session_key, visit_start_ms
)"""
)

VISIT_SUMMARY_SQL = f"""
WITH {_VISIT_SUMMARY}
SELECT * FROM vs
"""

EXIT_PAGES_SQL = f"""
WITH {_VISIT_SUMMARY}
SELECT exit_page_type AS page_type, count(*) AS visits FROM vs GROUP BY ALL
"""

LANDING_PAGE_COUNTS_SQL = f"""
WITH {_VISITS}
SELECT CAST(make_timestamp(event_ms * 1000) AS DATE) AS day, coalesce(page_type, '') AS page_type,
    count(*) AS landings, count(DISTINCT mid) AS devices
FROM visits WHERE is_landing_page GROUP BY ALL
"""

TOP_DEVICES_SQL = f"""
WITH {_MESSAGES},
c AS (SELECT mid, count(*) AS views FROM el GROUP BY mid)
SELECT CAST(row_number() OVER (ORDER BY views DESC, mid) AS INT) AS rank, mid, views
FROM c ORDER BY views DESC, mid LIMIT 20
"""

BLOCKED_DEVICE_ACTIVITY_SQL = f"""
WITH {_MESSAGES}
SELECT b.mid, b.reason, count(m.src_offset) AS views,
    min(m.ingest_time) AS first_ingest, max(m.ingest_time) AS last_ingest
FROM blocked_devices b LEFT JOIN msg m ON m.mid = b.mid
GROUP BY b.mid, b.reason
"""

_RECORD = """arg_service, time_local, user_agent, lauguage, remote_addr, x_forwarded_for, referer,
    nginx_status, request_time, host, host_name, api_key, app_version, app_name, session_id, mid,
    ruid, cid, brand_id, brand_rank, goods_id, goods_rank, stock_status, has_color, sale_type,
    page_start_time, warehouse, page_type, mobile_platform, user_class, page_param, channel,
    parent_page, api_end_time, page_leave_time, status, status_descrit, new_coustomer, ip,
    triggertime, page_loaded_time, stay_time, area_name, app_name_cn, location, user_group,
    page_origin, tab_page_id, log_id, userid, app_platform, wap_id, area_country, area_prov,
    area_city, area_id, user_label, source_from_origin, source_from, deeplink_cps, other_cps,
    mobile_channel, standby_id, page_id"""

DUPLICATE_DELIVERIES_SQL = f"""
WITH {_MESSAGES}
SELECT arg_min(src_partition, (ingest_time, src_partition, src_offset)) AS first_partition,
    arg_min(src_offset, (ingest_time, src_partition, src_offset)) AS first_offset,
    any_value(mid) AS mid, any_value(tab_page_id) AS tab_page_id,
    any_value(page_start_time) AS page_start_time, count(*) AS copies
FROM msg GROUP BY {_RECORD}
HAVING count(*) >= 2
"""

REORDER_VIEWS_SQL = f"""
WITH {_MESSAGES}
SELECT src_partition, src_offset, mid, CAST(floor(event_ms / 5000) AS BIGINT) * 5000 AS window_start_ms,
    CAST(row_number() OVER (PARTITION BY mid, floor(event_ms / 5000)
        ORDER BY event_ms, src_partition, src_offset) - 1 AS INT) AS release_pos
FROM el
"""

LATEST_VIEW_SQL = f"""
WITH {_MESSAGES}
SELECT mid, CAST(floor(event_ms / 5000) AS BIGINT) * 5000 AS window_start_ms,
    src_partition, src_offset, event_ms, page_id, page_type
FROM el
QUALIFY row_number() OVER (PARTITION BY mid, floor(event_ms / 5000)
    ORDER BY event_ms DESC, src_partition DESC, src_offset DESC) = 1
"""

REPEATED_PAYLOADS_SQL = """
SELECT arg_min(partition, (timestamp, partition, "offset")) AS first_partition,
    arg_min("offset", (timestamp, partition, "offset")) AS first_offset,
    count(*) AS copies, CAST(octet_length(value) AS INT) AS bytes
FROM view_payloads GROUP BY value HAVING count(*) >= 2
"""

PATH_ROUTES_SQL = f"""
WITH {_PATHS},
followed AS (
    SELECT mid, list(coalesce(page_type, '') ORDER BY path_no) AS route
    FROM paths GROUP BY mid, run_start_ms, trace_no, path_id
)
SELECT route, CAST(len(route) AS INT) AS steps, count(*) AS paths, count(DISTINCT mid) AS devices
FROM followed GROUP BY route
"""

BRAND_SOURCE_REPORT_SQL = f"""
WITH {_VISITS},
credited AS (
    SELECT *, last_value(CASE WHEN source_from IS NOT NULL THEN {{
            'start': source_from.start, 'origin_type': source_from.origin_type, 'sub_type': source_from.sub_type
        }} END IGNORE NULLS) OVER (
            PARTITION BY mid, session_key, visit_start_ms ORDER BY event_ms, src_partition, src_offset
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
        ) AS credit
    FROM visits
)
SELECT coalesce(brand_id, 0) AS brand_id, coalesce(credit.start, '') AS start,
    coalesce(credit.origin_type, '') AS origin_type, coalesce(credit.sub_type, '') AS sub_type,
    count(*) AS goods_views, count(DISTINCT (mid, session_key, visit_start_ms)) AS visits, count(DISTINCT mid) AS devices
FROM credited WHERE goods_id IS NOT NULL GROUP BY 1, 2, 3, 4
"""

# Each stage is reached at the first view of its page type after the stage before.
PURCHASE_FUNNEL_SQL = f"""
WITH {_VISIT_SUMMARY},
seen AS (
    SELECT mid, session_key, visit_start_ms, page_type,
        row_number() OVER (PARTITION BY mid, session_key, visit_start_ms ORDER BY event_ms, src_partition, src_offset) AS pos
    FROM visits
),
s1 AS (
    SELECT mid, session_key, visit_start_ms, min(pos) AS pos FROM seen WHERE page_type = 'page_goods_detail' GROUP BY ALL
),
s2 AS (
    SELECT mid, session_key, visit_start_ms, min(v.pos) AS pos FROM seen v JOIN s1 s USING (mid, session_key, visit_start_ms)
    WHERE v.page_type = 'page_cart' AND v.pos > s.pos GROUP BY ALL
),
s3 AS (
    SELECT mid, session_key, visit_start_ms, min(v.pos) AS pos FROM seen v JOIN s2 s USING (mid, session_key, visit_start_ms)
    WHERE v.page_type = 'page_checkout' AND v.pos > s.pos GROUP BY ALL
),
s4 AS (
    SELECT mid, session_key, visit_start_ms, min(v.pos) AS pos FROM seen v JOIN s3 s USING (mid, session_key, visit_start_ms)
    WHERE v.page_type = 'page_pay_result' AND v.pos > s.pos GROUP BY ALL
),
reached AS (
    SELECT 1 AS stage_no, * FROM s1 UNION ALL SELECT 2, * FROM s2 UNION ALL SELECT 3, * FROM s3 UNION ALL SELECT 4, * FROM s4
),
stages AS (
    SELECT * FROM (VALUES (1, 'page_goods_detail'), (2, 'page_cart'), (3, 'page_checkout'), (4, 'page_pay_result')) t(stage_no, page_type)
)
SELECT vs.landing_page_type, stages.stage_no, stages.page_type, count(r.mid) AS visits, count(DISTINCT r.mid) AS devices
FROM vs CROSS JOIN stages LEFT JOIN reached r USING (mid, session_key, visit_start_ms, stage_no)
GROUP BY ALL
"""

# The referrers over the views of all hours up to each run, and where they change.
HOURLY_ENRICHMENT_SQL = f"""
WITH {_MESSAGES},
hours AS (SELECT DISTINCT date_trunc('hour', ingest_time) AS run_hour FROM page_views),
seen AS (
    SELECT run_hour, el.* FROM hours JOIN el ON ingest_time < run_hour + INTERVAL 1 HOUR
),
before AS (
    SELECT *, lag(event_ms) OVER w AS p_ms, lag(page_id) OVER w AS p_page_id, lag(page_type) OVER w AS p_page_type,
        lag(page_param) OVER w AS p_page_param, lag(tab_page_id) OVER w AS p_tab_page_id
    FROM seen
    WINDOW w AS (PARTITION BY run_hour, mid, session_key ORDER BY event_ms, src_partition, src_offset)
),
flagged AS (SELECT *, (p_ms IS NULL OR event_ms - p_ms > 3600000) AS is_landing_page FROM before),
valued AS (
    SELECT run_hour, src_partition, src_offset, {{
        'page_id': CASE WHEN is_landing_page THEN 0 ELSE coalesce(p_page_id, 0) END,
        'page_type': CASE WHEN is_landing_page THEN '' ELSE coalesce(p_page_type, '') END,
        'page_param': CASE WHEN is_landing_page THEN '' ELSE coalesce(p_page_param, '') END,
        'tab_page_id': CASE WHEN is_landing_page THEN '' ELSE coalesce(p_tab_page_id, '') END,
        'is_landing_page': is_landing_page
    }} AS v
    FROM flagged
),
changed AS (
    SELECT * FROM valued
    QUALIFY v IS DISTINCT FROM lag(v) OVER (PARTITION BY src_partition, src_offset ORDER BY run_hour)
)
SELECT CAST(run_hour AS TIMESTAMP) AS run_hour, src_partition, src_offset,
    CAST(row_number() OVER (PARTITION BY src_partition, src_offset ORDER BY run_hour) - 1 AS INT) AS revision,
    v.page_id AS refer_page_id, v.page_type AS refer_page_type, v.page_param AS refer_page_param,
    v.tab_page_id AS refer_tab_page_id, v.is_landing_page AS is_landing_page
FROM changed
"""

# The attribution in force is the last one named in the path so far.
TRACE_SOURCE_DIMS_SQL = f"""
WITH {_PATHS},
steps AS (
    SELECT *, last_value(source_from IGNORE NULLS) OVER (
        PARTITION BY mid, run_start_ms, trace_no, path_id ORDER BY path_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
    ) AS src
    FROM paths
)
SELECT src_partition, src_offset, mid, run_start_ms, trace_no, path_id, path_no,
    coalesce(src.channel_name, src.channel_id) AS dim_fst_source, src.origin_type AS dim_sec_source,
    src.sub_type AS dim_thr_source, a.activity_name
FROM steps LEFT JOIN activities a ON a.wap_id = src.wap_id
"""

DEVICE_RETENTION_SQL = f"""
WITH {_MESSAGES},
days AS (
    SELECT DISTINCT mid, CAST(make_timestamp(event_ms * 1000) AS DATE) AS day
    FROM el WHERE page_start_time IS NOT NULL AND page_start_time <> -999999
),
cohorts AS (SELECT *, min(day) OVER (PARTITION BY mid) AS cohort_day FROM days),
sizes AS (SELECT cohort_day, count(DISTINCT mid) AS cohort_devices FROM cohorts GROUP BY ALL)
SELECT cohort_day, day - cohort_day AS day_no, count(*) AS devices, cohort_devices, count(*) / max(cohort_devices) AS share
FROM cohorts JOIN sizes USING (cohort_day) GROUP BY ALL
"""

# Every device reachable from each, over accounts in common.
PERSON_GROUPS_SQL = f"""
WITH RECURSIVE {_MESSAGES},
devices AS (SELECT DISTINCT mid FROM el WHERE trim(mid, ' ') <> ''),
used AS (SELECT DISTINCT mid, ruid FROM el JOIN devices USING (mid) WHERE ruid > 0),
links AS (SELECT DISTINCT a.mid, b.mid AS other FROM used a JOIN used b USING (ruid)),
reached AS (
    SELECT mid, mid AS other FROM devices
    UNION
    SELECT r.mid, l.other FROM reached r JOIN links l ON r.other = l.mid
),
people AS (SELECT mid, min(other) AS person, count(*) AS devices FROM reached GROUP BY mid),
accounts AS (SELECT person, count(DISTINCT ruid) AS accounts FROM people JOIN used USING (mid) GROUP BY person)
SELECT mid, person, devices, coalesce(accounts, 0) AS accounts FROM people LEFT JOIN accounts USING (person)
"""

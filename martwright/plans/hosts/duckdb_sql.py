"""Reference DuckDB queries that the tests use to validate the host metric Spark jobs."""

_OUTPUTS = r"""
texts AS (SELECT DISTINCT text_id, host, origin, captured_at, string_split(body, chr(10)) AS lines FROM host_texts),
picked AS (
    SELECT *, [l FOR l IN lines IF contains(l, 'Cpu(s)')][1] AS cpu_line,
           regexp_extract_all([l FOR l IN lines IF contains(l, 'Mem')][1], '\S+') AS mem,
           regexp_extract_all([l FOR l IN lines IF NOT contains(l, 'Filesystem')][1], '\S+') AS disk,
           origin = 'free' AND regexp_full_match(mem[2] || ' ' || mem[3], '\d+ \d+') AS has_mem,
           origin = 'df' AND regexp_full_match(disk[5], '\d+%') AS has_disk
    FROM texts WHERE origin IN ('top', 'free', 'df')),
outputs AS (
    SELECT text_id, host, origin, captured_at,
           CASE WHEN origin = 'top'
                THEN 100 - TRY_CAST(regexp_extract(cpu_line, '(\d*\.?\d+)%? id', 1) AS DOUBLE) END AS cpu_pct,
           CASE WHEN has_mem THEN TRY_CAST(mem[3] AS BIGINT) END AS mem_used_mb,
           CASE WHEN has_mem THEN TRY_CAST(mem[2] AS BIGINT) END AS mem_total_mb,
           mem_used_mb::DOUBLE * 100 / nullif(mem_total_mb, 0) AS mem_pct,
           CASE WHEN has_disk THEN TRY_CAST(rtrim(disk[5], '%') AS INTEGER) END AS disk_pct,
           CASE WHEN has_disk THEN disk[2] END AS disk_size
    FROM picked),
samples AS (
    SELECT host, captured_at, max(COLUMNS('^(cpu|mem|disk)_'))
    FROM (SELECT * FROM outputs
          QUALIFY row_number() OVER (PARTITION BY host, captured_at, origin ORDER BY text_id) = 1)
    GROUP BY host, captured_at)"""

_RECORDS = r"""
log_lines AS (
    SELECT *, count(*) FILTER (starts_with(line, '========')) OVER (PARTITION BY text_id ORDER BY n) AS record_no
    FROM (SELECT text_id, host, unnest(lines) AS line, generate_subscripts(lines, 1) AS n
          FROM texts WHERE origin = 'log')),
record_parts AS (
    SELECT text_id, record_no, host,
           regexp_extract(lines[1], '^={8} \S+ (\w{3} +\d\d? \d\d:\d\d:\d\d UTC \d{4}) ={8}$', 1) AS header,
           regexp_extract(lines[list_position(lines, 'CPU Usage:') + 1], '^(-?\d+(\.\d+)?)%$', 1) AS cpu,
           regexp_extract(lines[list_position(lines, 'Memory Usage:') + 1],
                          '^(\d+)/(\d+) MB \((.*)%\)$', ['used', 'total', 'pct']) AS mem,
           regexp_extract(lines[list_position(lines, 'Disk Usage:') + 1],
                          '^(\d+)% of (\S+)$', ['pct', 'size']) AS disk
    FROM (SELECT text_id, record_no, host, list(line ORDER BY n) AS lines
          FROM log_lines WHERE record_no > 0 GROUP BY ALL)),
records AS (
    SELECT text_id, record_no::INTEGER AS record_no, host,
           try_strptime(header, '%b %-d %H:%M:%S UTC %Y') AS logged_at, TRY_CAST(cpu AS DOUBLE) AS cpu_pct,
           TRY_CAST(mem.used AS BIGINT) AS mem_used_mb, TRY_CAST(mem.total AS BIGINT) AS mem_total_mb,
           CASE WHEN regexp_full_match(mem.pct, '-?\d+(\.\d+)?') THEN TRY_CAST(mem.pct AS DOUBLE) END AS mem_pct,
           TRY_CAST(disk.pct AS INTEGER) AS disk_pct, nullif(disk.size, '') AS disk_size
    FROM record_parts)"""

HOST_METRICS_DERIVE = f"WITH {_OUTPUTS} SELECT * FROM samples"

HOST_METRIC_LOGGING = f"""
WITH {_OUTPUTS}
SELECT host, strftime(captured_at, 'data_log_%Y%m%d.txt') AS log_name,
       date_trunc('second', captured_at) AS logged_at, cpu_pct, mem_used_mb, mem_total_mb, disk_pct, disk_size
FROM samples"""

METRIC_LOG_PARSE = f"WITH {_OUTPUTS}, {_RECORDS} SELECT * FROM records"

HOST_DAILY_UTILISATION = f"""
WITH {_OUTPUTS}, {_RECORDS},
counted AS (
    SELECT host, captured_at, cpu_pct, mem_pct, disk_pct FROM samples
    UNION ALL
    SELECT host, logged_at, cpu_pct, mem_pct, disk_pct
    FROM records r
    WHERE logged_at IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM samples s WHERE s.host = r.host AND s.captured_at = r.logged_at)
    QUALIFY row_number() OVER (PARTITION BY host, logged_at ORDER BY text_id DESC, record_no DESC) = 1)
SELECT host, captured_at::DATE AS sample_day, count(*) AS samples, avg(cpu_pct) AS avg_cpu_pct,
       max(cpu_pct) AS max_cpu_pct, avg(mem_pct) AS avg_mem_pct, arg_max(disk_pct, captured_at) AS last_disk_pct
FROM counted
GROUP BY ALL"""

HOST_SAMPLING_GAPS = f"""
WITH {_OUTPUTS}
SELECT host, lag(captured_at) OVER (PARTITION BY host ORDER BY captured_at) AS gap_start, captured_at AS gap_end,
       (epoch_us(captured_at) - epoch_us(gap_start)) // 1000000 AS gap_seconds
FROM samples
QUALIFY captured_at > gap_start + INTERVAL 20 MINUTE"""

HOST_OVERLOAD_EPISODES = f"""
WITH {_OUTPUTS},
flagged AS (
    SELECT *, (lag(cpu_pct) OVER w >= 90 AND captured_at <= lag(captured_at) OVER w + INTERVAL 20 MINUTE)
              IS NOT TRUE AS opens
    FROM samples WHERE cpu_pct IS NOT NULL
    WINDOW w AS (PARTITION BY host ORDER BY captured_at)),
runs AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY host ORDER BY captured_at) AS run
    FROM flagged WHERE cpu_pct >= 90)
SELECT host, min(captured_at) AS started_at, max(captured_at) AS ended_at, count(*) AS readings,
       max(cpu_pct) AS peak_cpu_pct
FROM runs
GROUP BY host, run
HAVING readings >= 3"""

HOST_DISK_FORECAST = f"""
WITH {_OUTPUTS},
points AS (
    SELECT *, (epoch_us(captured_at) - epoch_us(max(captured_at) OVER (PARTITION BY host))) / 86400e6 AS days
    FROM samples WHERE disk_pct IS NOT NULL)
SELECT host, count(*) AS readings, max(captured_at) AS last_at, regr_intercept(disk_pct, days) AS fitted_pct,
       fitted_pct + 7 * regr_slope(disk_pct, days) AS forecast_pct
FROM points
GROUP BY host
HAVING readings >= 3"""

CPU_READINGS = f"""
WITH {_OUTPUTS} SELECT text_id, host, captured_at, cpu_pct FROM outputs WHERE cpu_pct IS NOT NULL"""

HOURLY_CPU = f"""
SELECT host, date_trunc('hour', captured_at) AS hour_start, count(*) AS readings, avg(cpu_pct) AS avg_cpu_pct,
       max(cpu_pct) AS max_cpu_pct
FROM ({CPU_READINGS})
GROUP BY ALL"""

USAGE_READINGS = f"""
WITH {_OUTPUTS}
SELECT text_id, host, captured_at, captured_at::DATE AS sample_day,
       CASE origin WHEN 'top' THEN 'cpu' WHEN 'free' THEN 'memory' ELSE 'disk' END AS metric,
       coalesce(cpu_pct, mem_pct, disk_pct) AS used_pct
FROM outputs"""

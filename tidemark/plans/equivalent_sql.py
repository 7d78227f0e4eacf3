"""Plain SQL statements of the jobs whose results are fully determined by their inputs.

Each constant is a standalone query over the input tables, registered as
views under their own names, written for DuckDB. The test suite runs these
next to the Spark jobs and compares the results; they restate each rule
independently of the DataFrame code.
"""

from __future__ import annotations

from tidemark.config import INVENTORY_RANGES, OPENING_TIERS

# Parsed and classified trace lines of '.csv' files.
PARSED_TRACE_LINES = r"""
WITH stripped AS (
    SELECT line_id, file_path, line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS s
    FROM trace_lines
    WHERE ends_with(file_path, '.csv')
), split AS (
    SELECT *,
        regexp_split_to_array(
            CASE WHEN length(s) >= 2 AND starts_with(s, '"') AND ends_with(s, '"')
                 THEN substr(s, 2, length(s) - 2) ELSE s END,
            ';\s*') AS fields
    FROM stripped
), typed AS (
    SELECT *, len(fields) AS field_count, fields[1] AS first_field,
        CASE WHEN len(fields) = 11 THEN
            CASE WHEN regexp_full_match(fields[1], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                     THEN TRY_CAST(regexp_replace(fields[1], '^\s+|\s+$', '', 'g') AS DOUBLE)
                 WHEN regexp_full_match(lower(fields[1]), '\s*[+-]?(nan|inf|infinity)\s*')
                     THEN CASE WHEN contains(lower(fields[1]), 'nan') THEN 'NaN'::DOUBLE
                               WHEN starts_with(regexp_replace(fields[1], '^\s+', '', 'g'), '-') THEN '-inf'::DOUBLE
                               ELSE 'inf'::DOUBLE END
            END
        END AS epoch
    FROM split
), classified AS (
    SELECT *,
        CASE WHEN s = '' THEN 'blank'
             WHEN line_no = 1 AND contains(first_field, 'Timestamp') THEN 'header'
             WHEN field_count <> 11 THEN 'malformed'
             WHEN epoch IS NULL THEN 'nonnumeric'
             WHEN isnan(epoch) THEN 'unknown_unit'
             WHEN isinf(epoch) THEN 'conversion_error'
             WHEN epoch >= 1e9 AND epoch <= 2e9 THEN 'seconds'
             WHEN epoch >= 1e12 AND epoch < 253402300800000 THEN 'milliseconds'
             WHEN epoch >= 1e12 THEN 'conversion_error'
             ELSE 'unknown_unit' END AS kind
    FROM typed
), timed AS (
    SELECT *,
        CASE WHEN kind = 'seconds' THEN make_timestamp(CAST(round(epoch * 1000000.0) AS BIGINT))
             WHEN kind = 'milliseconds' THEN make_timestamp(CAST(round(epoch * 1000.0) AS BIGINT))
        END AS event_ts
    FROM classified
)
"""

# Trace type, month folder and VM identifier of a path column named file_path.
PATH_IDENTITY = r"""
    coalesce(list_filter(string_split(file_path, '/'), lambda x: x IN ('fastStorage', 'Rnd'))[1], 'Unknown') AS trace_type,
    coalesce(list_filter(string_split(file_path, '/'), lambda x: regexp_full_match(x, '[0-9]{4}-[0-9]{1,2}'))[1], 'Unknown') AS month_folder,
    array_to_string(list_transform(
        string_split(regexp_replace(file_path, '([^/])\.[^./]*$', '\1'), '/'),
        lambda x: CASE WHEN regexp_replace(regexp_replace(x, '[^A-Za-z0-9_-]+', '_', 'g'), '^_+|_+$', '', 'g') = '' THEN 'unknown'
                  ELSE regexp_replace(regexp_replace(x, '[^A-Za-z0-9_-]+', '_', 'g'), '^_+|_+$', '', 'g') END), '_') AS vm_id
"""

TRACE_FILE_CENSUS = f"""
WITH f AS (
    SELECT DISTINCT file_path, {PATH_IDENTITY}
    FROM trace_files WHERE ends_with(file_path, '.csv')
)
SELECT 'all' AS dimension, 'all' AS value, count(DISTINCT file_path)::BIGINT AS file_count FROM f
UNION ALL
SELECT 'trace_type', trace_type, count(DISTINCT file_path)::BIGINT FROM f GROUP BY trace_type
UNION ALL
SELECT 'month_folder', month_folder, count(DISTINCT file_path)::BIGINT FROM f GROUP BY month_folder
"""

TRACE_FILE_IDENTITY = f"""
WITH f AS (
    SELECT DISTINCT file_path, {PATH_IDENTITY}
    FROM trace_files WHERE ends_with(file_path, '.csv')
)
SELECT file_path, trace_type, month_folder, vm_id,
       count(*) OVER (PARTITION BY vm_id) > 1 AS id_collision
FROM f
"""

EPOCH_CLASSIFICATION = PARSED_TRACE_LINES + """
SELECT line_id, kind AS status, event_ts AS event_time, CAST(event_ts AS DATE) AS event_date,
       CAST(date_trunc('month', event_ts) AS DATE) AS event_month, CAST(hour(event_ts) AS INTEGER) AS event_hour
FROM timed
WHERE field_count = 11 AND kind NOT IN ('blank', 'header')
"""

_METRIC_CELLS = ", ".join(
    f"CASE WHEN regexp_full_match(fields[{i + 2}], '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*') "
    f"THEN TRY_CAST(regexp_replace(fields[{i + 2}], '^\\s+|\\s+$', '', 'g') AS DOUBLE) END AS {m}"
    for i, m in enumerate(
        [
            "cpu_cores", "cpu_capacity_mhz", "cpu_usage_mhz", "cpu_usage_pct", "memory_capacity_kb",
            "memory_usage_kb", "disk_read_kbps", "disk_write_kbps", "network_rx_kbps", "network_tx_kbps",
        ]
    )
)

TRACE_INGEST = PARSED_TRACE_LINES + f"""
SELECT line_id, file_path AS source_file, month_folder AS source_month_folder, trace_type, vm_id,
       epoch AS timestamp_raw, kind AS timestamp_unit_detected, event_ts AS datetime,
       CAST(event_ts AS DATE) AS date, CAST(date_trunc('month', event_ts) AS DATE) AS month,
       CAST(hour(event_ts) AS INTEGER) AS hour, {_METRIC_CELLS}
FROM (SELECT *, {PATH_IDENTITY} FROM timed)
WHERE kind IN ('seconds', 'milliseconds')
"""

INGEST_SAMPLE_HEAD = PARSED_TRACE_LINES + f"""
SELECT line_id, line_no, file_path AS source_file, vm_id, event_ts AS datetime, kind AS timestamp_unit_detected,
       disk_write_kbps, disk_read_kbps, memory_usage_kb
FROM (SELECT *, {PATH_IDENTITY}, {_METRIC_CELLS} FROM timed)
WHERE kind IN ('seconds', 'milliseconds')
ORDER BY source_file COLLATE "C", line_no
LIMIT 1000
"""

_COERCED = " + ".join(
    f"CASE WHEN regexp_full_match(fields[{i}], '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*') THEN 0 ELSE 1 END"
    for i in range(2, 12)
)

INGEST_ERROR_SUMMARY = PARSED_TRACE_LINES + f""",
counts AS (
    SELECT file_path,
        count(*) FILTER (WHERE kind NOT IN ('blank', 'header')) AS data_rows_seen,
        count(*) FILTER (WHERE kind IN ('seconds', 'milliseconds')) AS accepted_rows,
        count(*) FILTER (WHERE kind IN ('malformed', 'nonnumeric', 'unknown_unit', 'conversion_error')) AS failed_rows,
        count(*) FILTER (WHERE kind = 'blank') AS blank_rows,
        count(*) FILTER (WHERE kind = 'malformed') AS malformed_rows,
        count(*) FILTER (WHERE kind NOT IN ('blank', 'header') AND field_count = 1) AS one_column_rows,
        count(*) FILTER (WHERE kind = 'nonnumeric') AS nonnumeric_timestamp_rows,
        count(*) FILTER (WHERE kind = 'unknown_unit') AS unknown_timestamp_unit_rows,
        count(*) FILTER (WHERE kind = 'conversion_error') AS timestamp_conversion_error_rows,
        coalesce(sum(CASE WHEN kind IN ('seconds', 'milliseconds') THEN {_COERCED} ELSE 0 END), 0) AS numeric_coerced_cells
    FROM timed GROUP BY file_path
), paths AS (
    SELECT file_path FROM trace_files WHERE ends_with(file_path, '.csv')
    UNION SELECT file_path FROM trace_lines WHERE ends_with(file_path, '.csv')
)
SELECT p.file_path AS source_file, {PATH_IDENTITY.replace('file_path', 'p.file_path').replace('AS month_folder', 'AS source_month_folder')},
    coalesce(data_rows_seen, 0)::BIGINT AS data_rows_seen, coalesce(accepted_rows, 0)::BIGINT AS accepted_rows,
    coalesce(failed_rows, 0)::BIGINT AS failed_rows, coalesce(blank_rows, 0)::BIGINT AS blank_rows,
    coalesce(malformed_rows, 0)::BIGINT AS malformed_rows, coalesce(one_column_rows, 0)::BIGINT AS one_column_rows,
    coalesce(nonnumeric_timestamp_rows, 0)::BIGINT AS nonnumeric_timestamp_rows,
    coalesce(unknown_timestamp_unit_rows, 0)::BIGINT AS unknown_timestamp_unit_rows,
    coalesce(timestamp_conversion_error_rows, 0)::BIGINT AS timestamp_conversion_error_rows,
    coalesce(numeric_coerced_cells, 0)::BIGINT AS numeric_coerced_cells
FROM paths p LEFT JOIN counts c ON p.file_path = c.file_path
"""

RAW_TRACE_PROFILE = PARSED_TRACE_LINES + """,
sample AS (
    SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY line_no) AS rn
    FROM timed WHERE s <> ''
), sampled AS (
    SELECT * FROM sample WHERE rn <= 20
), agg AS (
    SELECT file_path,
        count(*)::INTEGER AS sampled_line_count,
        bool_or(length(s) >= 2 AND starts_with(s, '"') AND ends_with(s, '"')) AS quoted_lines,
        bool_and(contains(s, ';')) AS all_semicolon,
        bool_and(field_count = 11) AS all_expected_width,
        bool_or(rn = 1 AND contains(first_field, 'Timestamp')) AS header_exists,
        max(CASE WHEN rn = 1 THEN fields END) AS f1,
        max(CASE WHEN rn = 2 THEN fields END) AS f2
    FROM sampled GROUP BY file_path
), paths AS (
    SELECT file_path FROM trace_files WHERE ends_with(file_path, '.csv')
    UNION SELECT file_path FROM trace_lines WHERE ends_with(file_path, '.csv')
), joined AS (
    SELECT p.file_path, a.*, CASE WHEN a.header_exists THEN a.f2 ELSE a.f1 END AS data_fields
    FROM paths p LEFT JOIN agg a ON p.file_path = a.file_path
), valued AS (
    SELECT *, coalesce(data_fields[1], '') AS raw_value,
        CASE WHEN regexp_full_match(coalesce(data_fields[1], ''), '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*')
             THEN TRY_CAST(regexp_replace(data_fields[1], '^\\s+|\\s+$', '', 'g') AS DOUBLE)
             WHEN regexp_full_match(lower(coalesce(data_fields[1], '')), '\\s*[+-]?(inf|infinity)\\s*')
             THEN CASE WHEN starts_with(regexp_replace(data_fields[1], '^\\s+', '', 'g'), '-') THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END
        END AS v
    FROM joined
)
SELECT file_path,
    coalesce(sampled_line_count, 0)::INTEGER AS sampled_line_count,
    coalesce(quoted_lines, false) AS quoted_lines,
    coalesce(all_semicolon, false) AS all_semicolon,
    coalesce(header_exists, false) AS header_exists,
    coalesce(len(data_fields), 0)::INTEGER AS data_field_count,
    raw_value AS timestamp_raw_value,
    CASE WHEN v >= 1e9 AND v <= 2e9 THEN 'seconds' WHEN v >= 1e12 THEN 'milliseconds' ELSE 'unknown' END AS timestamp_unit,
    coalesce(all_expected_width, false) AS all_expected_width
FROM valued
"""

# vm_samples with NaN metric cells as NULL and derived workload features.
SAMPLE_FEATURES = """
WITH s AS (
    SELECT sample_id, vm_id, trace_type, sample_time,
        CAST(sample_time AT TIME ZONE 'UTC' AS DATE) AS date,
        CASE WHEN isnan(memory_capacity_kb) THEN NULL ELSE memory_capacity_kb END AS cap,
        CASE WHEN isnan(memory_usage_kb) THEN NULL ELSE memory_usage_kb END AS mem,
        CASE WHEN isnan(disk_read_kbps) THEN NULL ELSE disk_read_kbps END AS rd,
        CASE WHEN isnan(disk_write_kbps) THEN NULL ELSE disk_write_kbps END AS wr,
        CASE WHEN isnan(network_rx_kbps) THEN NULL ELSE network_rx_kbps END AS rx,
        CASE WHEN isnan(network_tx_kbps) THEN NULL ELSE network_tx_kbps END AS tx
    FROM vm_samples
), f AS (
    SELECT *,
        CASE WHEN cap > 0 THEN mem / cap * 100.0 END AS memory_utilization_pct,
        rd + wr AS disk_total_kbps,
        rx + tx AS network_total_kbps,
        CASE WHEN rd + wr > 0 THEN wr / (rd + wr) END AS disk_write_ratio,
        CASE WHEN rd + wr > 0 THEN rd / (rd + wr) END AS disk_read_ratio
    FROM s
), flagged AS (
    SELECT *, quantile_cont(disk_total_kbps, 0.95) OVER (PARTITION BY vm_id)::DOUBLE AS vm_p95
    FROM f
), spikes AS (
    SELECT *, coalesce(disk_total_kbps > vm_p95, false) AS is_high_disk_spike FROM flagged
)
"""

SAMPLE_WORKLOAD_FEATURES = SAMPLE_FEATURES + """
SELECT sample_id, vm_id, sample_time, memory_utilization_pct, disk_total_kbps, network_total_kbps,
       disk_write_ratio, disk_read_ratio
FROM f
"""

DISK_SPIKE_FLAGS = SAMPLE_FEATURES + """
SELECT sample_id, vm_id, disk_total_kbps, vm_p95, is_high_disk_spike FROM spikes
"""

VM_DAILY = """
SELECT vm_id, trace_type, date,
    avg(memory_utilization_pct) AS avg_memory_utilization_pct,
    quantile_cont(memory_utilization_pct, 0.95)::DOUBLE AS p95_memory_utilization_pct,
    avg(rd) AS avg_disk_read_kbps,
    avg(wr) AS avg_disk_write_kbps,
    avg(disk_total_kbps) AS avg_disk_total_kbps,
    quantile_cont(disk_total_kbps, 0.95)::DOUBLE AS p95_disk_total_kbps,
    avg(network_total_kbps) AS avg_network_total_kbps,
    count(*) FILTER (WHERE is_high_disk_spike)::BIGINT AS high_disk_spike_count
FROM spikes GROUP BY vm_id, trace_type, date
"""

VM_DAILY_FEATURES = SAMPLE_FEATURES + VM_DAILY

CURRENT_MAPPING = """
WITH d AS (SELECT DISTINCT vm_id, trace_type, cluster_name, datacenter, business_unit, storage_platform, updated_at FROM vm_clusters),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY vm_id) > 1 AS had_conflict,
        row_number() OVER (PARTITION BY vm_id ORDER BY updated_at DESC NULLS LAST, trace_type DESC NULLS LAST,
            cluster_name DESC NULLS LAST, datacenter DESC NULLS LAST, business_unit DESC NULLS LAST,
            storage_platform DESC NULLS LAST) AS rn
    FROM d
), current_map AS (
    SELECT vm_id, trace_type, cluster_name, datacenter, business_unit, storage_platform, updated_at, had_conflict
    FROM ranked WHERE rn = 1
)
"""

VM_MAPPING_CURRENT = CURRENT_MAPPING + "SELECT * FROM current_map"

CLUSTER_DISTRIBUTION = CURRENT_MAPPING + """
SELECT 'cluster' AS level, cluster_name AS value, count(DISTINCT vm_id)::BIGINT AS vm_count FROM current_map GROUP BY cluster_name
UNION ALL SELECT 'datacenter', datacenter, count(DISTINCT vm_id)::BIGINT FROM current_map GROUP BY datacenter
UNION ALL SELECT 'business_unit', business_unit, count(DISTINCT vm_id)::BIGINT FROM current_map GROUP BY business_unit
"""

_VM_DAY_JOIN = SAMPLE_FEATURES.rstrip() + ",\n" + CURRENT_MAPPING.strip()[len("WITH "):] + """,
vm_daily AS (""" + VM_DAILY + """),
joined AS (
    SELECT v.*, m.cluster_name, m.datacenter, m.business_unit, m.storage_platform,
        CASE WHEN m.vm_id IS NOT NULL THEN m.trace_type <> v.trace_type END AS trace_type_mismatch
    FROM vm_daily v LEFT JOIN current_map m ON v.vm_id = m.vm_id
)
"""

VM_CLUSTER_JOIN = _VM_DAY_JOIN + """
SELECT vm_id, trace_type, date, cluster_name, datacenter, business_unit, storage_platform, trace_type_mismatch FROM joined
"""

UNMAPPED_VM_DAYS = _VM_DAY_JOIN + """
SELECT vm_id, trace_type, date FROM vm_daily WHERE vm_id NOT IN (SELECT vm_id FROM vm_clusters)
"""

_CLUSTER_DAILY = _VM_DAY_JOIN.rstrip() + """,
cluster_daily AS (
    SELECT date, cluster_name, min(datacenter) AS datacenter, min(business_unit) AS business_unit,
        min(storage_platform) AS storage_platform, count(DISTINCT vm_id)::BIGINT AS vm_count,
        avg(avg_memory_utilization_pct) AS avg_memory_utilization_pct,
        avg(p95_memory_utilization_pct) AS p95_memory_utilization_pct,
        avg(avg_disk_read_kbps) AS avg_disk_read_kbps,
        avg(avg_disk_write_kbps) AS avg_disk_write_kbps,
        avg(avg_disk_total_kbps) AS avg_disk_total_kbps,
        avg(p95_disk_total_kbps) AS p95_disk_total_kbps,
        avg(avg_network_total_kbps) AS avg_network_total_kbps,
        sum(high_disk_spike_count)::BIGINT AS high_disk_spike_count
    FROM joined WHERE cluster_name IS NOT NULL GROUP BY date, cluster_name
)
"""

CLUSTER_DAILY_METRICS = _CLUSTER_DAILY + "SELECT * FROM cluster_daily"

CLUSTER_MONTHLY_METRICS = _CLUSTER_DAILY + """
SELECT CAST(date_trunc('month', date) AS DATE) AS month, cluster_name, min(datacenter) AS datacenter,
    min(business_unit) AS business_unit, min(storage_platform) AS storage_platform, max(vm_count)::BIGINT AS vm_count,
    avg(avg_memory_utilization_pct) AS avg_memory_utilization_pct,
    avg(p95_memory_utilization_pct) AS p95_memory_utilization_pct,
    avg(avg_disk_read_kbps) AS avg_disk_read_kbps,
    avg(avg_disk_write_kbps) AS avg_disk_write_kbps,
    avg(avg_disk_total_kbps) AS avg_disk_total_kbps,
    avg(p95_disk_total_kbps) AS p95_disk_total_kbps,
    avg(avg_network_total_kbps) AS avg_network_total_kbps,
    sum(high_disk_spike_count)::BIGINT AS high_disk_spike_count
FROM cluster_daily GROUP BY 1, 2
"""

KEY_COVERAGE_CHECK = """
SELECT DISTINCT 'samples_vs_mapping' AS pair, vm_id AS key FROM vm_samples
WHERE vm_id IS NOT NULL AND vm_id NOT IN (SELECT vm_id FROM vm_clusters WHERE vm_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'mapping_vs_samples', vm_id FROM vm_clusters
WHERE vm_id IS NOT NULL AND vm_id NOT IN (SELECT vm_id FROM vm_samples WHERE vm_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'clusters_vs_inventory', cluster_name FROM vm_clusters
WHERE cluster_name IS NOT NULL AND cluster_name NOT IN (SELECT cluster_name FROM cluster_inventory WHERE cluster_name IS NOT NULL)
"""

GATE_INVENTORY_REPORT = """
WITH c AS (
    SELECT
        (SELECT count(*) FROM (SELECT cluster_name FROM cluster_inventory GROUP BY cluster_name HAVING count(*) > 1)) AS repeated_cluster,
        (SELECT count(*) FROM cluster_inventory WHERE usable_capacity_tb >= raw_capacity_tb) AS usable_not_below_raw,
        (SELECT count(*) FROM cluster_inventory WHERE coalesce(raw_capacity_tb < 0, false) OR coalesce(usable_capacity_tb < 0, false)
            OR coalesce(protection_overhead_pct < 0, false) OR coalesce(metadata_overhead_pct < 0, false)
            OR coalesce(reserved_capacity_pct < 0, false)) AS negative_value,
        (SELECT count(*) FROM cluster_inventory WHERE raw_capacity_tb IS NULL OR usable_capacity_tb IS NULL
            OR protection_overhead_pct IS NULL OR metadata_overhead_pct IS NULL OR reserved_capacity_pct IS NULL) AS missing_value,
        (SELECT count(*) FROM cluster_inventory WHERE inventory_type = 'Simulated' AND NOT coalesce(
            CASE WHEN starts_with(cluster_name, 'RND-') THEN
                raw_capacity_tb BETWEEN 500 AND 1800 AND usable_capacity_tb / raw_capacity_tb BETWEEN 0.65 AND 0.78
                AND metadata_overhead_pct BETWEEN 4 AND 8 AND protection_overhead_pct BETWEEN 15 AND 28
                AND reserved_capacity_pct BETWEEN 7 AND 12
            ELSE
                raw_capacity_tb BETWEEN 800 AND 2500 AND usable_capacity_tb / raw_capacity_tb BETWEEN 0.72 AND 0.82
                AND metadata_overhead_pct BETWEEN 3 AND 6 AND protection_overhead_pct BETWEEN 12 AND 22
                AND reserved_capacity_pct BETWEEN 5 AND 10
            END, false)) AS out_of_range
)
SELECT 'repeated_cluster' AS "check", repeated_cluster::BIGINT AS violations, repeated_cluster = 0 AS passed FROM c
UNION ALL SELECT 'usable_not_below_raw', usable_not_below_raw::BIGINT, usable_not_below_raw = 0 FROM c
UNION ALL SELECT 'negative_value', negative_value::BIGINT, negative_value = 0 FROM c
UNION ALL SELECT 'missing_value', missing_value::BIGINT, missing_value = 0 FROM c
UNION ALL SELECT 'out_of_range', out_of_range::BIGINT, out_of_range = 0 FROM c
"""

POOL_DAILY = """
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY pool_id, reading_date ORDER BY recorded_at DESC, reading_id DESC) AS rn
    FROM capacity_history WHERE used_tb IS NOT NULL AND NOT isnan(used_tb)
), daily AS (
    SELECT pool_id, reading_date, cluster_name, used_tb, usable_tb,
        count(*) OVER (PARTITION BY pool_id)::INTEGER AS series_rows
    FROM r WHERE rn = 1
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY pool_id ORDER BY reading_date) AS position,
        greatest(1, (8 * series_rows) // 10) AS n_train,
        max(reading_date) OVER (PARTITION BY pool_id) AS last_date
    FROM daily
)
"""

POOL_DAILY_SERIES = POOL_DAILY + "SELECT pool_id, reading_date, cluster_name, used_tb, usable_tb, series_rows FROM daily"

HOLDOUT_SPLIT = POOL_DAILY + """
SELECT pool_id, reading_date, position::INTEGER AS position,
    CASE WHEN position <= n_train THEN 'train' ELSE 'test' END AS split
FROM numbered
"""

FORECAST_NAIVE = POOL_DAILY + """
SELECT n.pool_id, h.step::INTEGER AS step, CAST(n.reading_date + h.step * INTERVAL 1 DAY AS DATE) AS forecast_date,
    n.used_tb AS forecast_used_tb
FROM numbered n, range(1, 181) h(step)
WHERE n.position = n.series_rows
"""

FORECAST_MOVING_AVERAGE = POOL_DAILY + """
SELECT l.pool_id, h.step::INTEGER AS step, CAST(l.last_date + h.step * INTERVAL 1 DAY AS DATE) AS forecast_date,
    l.level AS forecast_used_tb
FROM (SELECT pool_id, max(last_date) AS last_date, avg(used_tb) AS level FROM numbered
      WHERE position > series_rows - 7 GROUP BY pool_id) l, range(1, 181) h(step)
"""

_POOL_FLAT_ERRORS = POOL_DAILY.rstrip() + """,
fits AS (
    SELECT pool_id, 'naive' AS model_name, max(CASE WHEN position = n_train THEN used_tb END) AS level
    FROM numbered GROUP BY pool_id
    UNION ALL
    SELECT pool_id, 'moving_average_7d', avg(used_tb) FROM numbered
    WHERE position <= n_train AND position > n_train - 7 GROUP BY pool_id
), errors AS (
    SELECT t.pool_id, f.model_name, count(*)::INTEGER AS test_rows,
        avg(abs(t.used_tb - f.level)) AS mae,
        sqrt(avg((t.used_tb - f.level) * (t.used_tb - f.level))) AS rmse,
        avg(CASE WHEN t.used_tb <> 0 THEN abs(t.used_tb - f.level) / abs(t.used_tb) END) * 100.0 AS mape
    FROM numbered t JOIN fits f ON t.pool_id = f.pool_id
    WHERE t.position > t.n_train
    GROUP BY t.pool_id, f.model_name
)
"""

FORECAST_ERROR_METRICS = _POOL_FLAT_ERRORS + "SELECT pool_id, model_name, test_rows, mae, rmse, mape FROM errors"

BEST_MODEL_SELECTION = _POOL_FLAT_ERRORS + """
SELECT pool_id, model_name AS selected_model, mape AS best_mape, rmse AS best_rmse FROM (
    SELECT *, row_number() OVER (PARTITION BY pool_id ORDER BY
        mape IS NULL, mape, CASE WHEN all_null THEN rmse END NULLS LAST,
        CASE model_name WHEN 'naive' THEN 1 WHEN 'moving_average_7d' THEN 2 END) AS rn
    FROM (SELECT *, max(CASE WHEN mape IS NOT NULL THEN 1 ELSE 0 END) OVER (PARTITION BY pool_id) = 0 AS all_null
          FROM errors)
) WHERE rn = 1
"""

CLUSTER_ASSIGNMENT = """
WITH vms AS (SELECT DISTINCT vm_id, trace_type FROM vm_samples),
ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY trace_type ORDER BY
            CAST(('0x' || substr(md5('42|assign|' || vm_id), 1, 13)) AS BIGINT) / 4503599627370496.0, vm_id) AS rnk,
        count(*) OVER (PARTITION BY trace_type) AS n
    FROM vms
), dealt AS (
    SELECT *, ((rnk - 1) % greatest(1, least(20, n // 2))) + 1 AS i FROM ranked
)
SELECT vm_id, trace_type,
    CASE trace_type WHEN 'fastStorage' THEN 'FS' ELSE 'RND' END || '-CLUSTER-' || lpad(CAST(i AS VARCHAR), 2, '0') AS cluster_name,
    ['Memphis', 'Indianapolis', 'Dallas', 'Atlanta'][((i - 1) % 4) + 1] AS datacenter,
    ['Logistics', 'Operations', 'Finance', 'Customer Systems', 'Analytics'][((i - 1) % 5) + 1] AS business_unit,
    CASE trace_type WHEN 'fastStorage' THEN 'Fast SAN-style storage' ELSE 'Mixed SAN/NAS-style storage' END AS storage_platform
FROM dealt
"""

GATE_MAPPING_REPORT = """
WITH sv AS (SELECT DISTINCT vm_id, trace_type FROM vm_samples),
c AS (
    SELECT
        (SELECT count(*) FROM (SELECT vm_id FROM vm_clusters GROUP BY vm_id HAVING count(*) > 1)) AS repeated_vm,
        (SELECT count(DISTINCT vm_id) FROM sv WHERE vm_id NOT IN (SELECT vm_id FROM vm_clusters)) AS missing_vm,
        (SELECT count(DISTINCT sv.vm_id) FROM sv JOIN (SELECT DISTINCT vm_id, trace_type FROM vm_clusters) m
            ON sv.vm_id = m.vm_id WHERE m.trace_type <> sv.trace_type) AS trace_type_changed,
        (SELECT count(*) FROM vm_clusters WHERE trace_type NOT IN ('fastStorage', 'Rnd')) AS unknown_trace_type,
        (SELECT count(*) FROM vm_clusters WHERE coalesce(trim(cluster_name), '') = '' OR coalesce(trim(datacenter), '') = ''
            OR coalesce(trim(business_unit), '') = '' OR coalesce(trim(storage_platform), '') = '') AS empty_label,
        (SELECT count(*) FROM vm_clusters WHERE NOT coalesce(datacenter IN ('Memphis', 'Indianapolis', 'Dallas', 'Atlanta'), false)
            OR NOT coalesce(business_unit IN ('Logistics', 'Operations', 'Finance', 'Customer Systems', 'Analytics'), false)) AS label_not_allowed
)
SELECT 'repeated_vm' AS "check", repeated_vm::BIGINT AS violations, repeated_vm = 0 AS passed FROM c
UNION ALL SELECT 'missing_vm', missing_vm::BIGINT, missing_vm = 0 FROM c
UNION ALL SELECT 'trace_type_changed', trace_type_changed::BIGINT, trace_type_changed = 0 FROM c
UNION ALL SELECT 'unknown_trace_type', unknown_trace_type::BIGINT, unknown_trace_type = 0 FROM c
UNION ALL SELECT 'empty_label', empty_label::BIGINT, empty_label = 0 FROM c
UNION ALL SELECT 'label_not_allowed', label_not_allowed::BIGINT, label_not_allowed = 0 FROM c
"""


def _keyed(purpose: str, key: str = "cluster_name") -> str:
    """The keyed fraction in [0, 1) of (seed 42, purpose, key)."""
    return f"(CAST(('0x' || substr(md5('42|{purpose}|' || {key}), 1, 13)) AS BIGINT)::DOUBLE / 4503599627370496.0::DOUBLE)"


def _uniform(purpose: str, lo: float, hi: float) -> str:
    return f"({lo!r}::DOUBLE + {_keyed(purpose)} * {hi - lo!r}::DOUBLE)"


def _ranged(field: str) -> str:
    fs_lo, fs_hi = INVENTORY_RANGES["fastStorage"][field]
    rn_lo, rn_hi = INVENTORY_RANGES["Rnd"][field]
    return (
        f"CASE WHEN starts_with(cluster_name, 'RND-') THEN {_uniform(field, rn_lo, rn_hi)} "
        f"ELSE {_uniform(field, fs_lo, fs_hi)} END"
    )


_INV_COLS = (
    "cluster_name, datacenter, business_unit, storage_platform, raw_capacity_tb, usable_capacity_tb, "
    "protection_overhead_pct, metadata_overhead_pct, reserved_capacity_pct, inventory_type"
)

_TIER_CASE = "CASE " + " ".join(
    f"WHEN slot BETWEEN {first} AND {last} THEN '{name}'" for name, first, last, _, _ in OPENING_TIERS
) + " END"
_TIER_LO = "CASE " + " ".join(f"WHEN slot BETWEEN {f} AND {l} THEN {lo!r}::DOUBLE" for _, f, l, lo, _ in OPENING_TIERS) + " END"
_TIER_HI = "CASE " + " ".join(f"WHEN slot BETWEEN {f} AND {l} THEN {hi!r}::DOUBLE" for _, f, l, _, hi in OPENING_TIERS) + " END"

_CAPACITY = _CLUSTER_DAILY.rstrip() + f""",
active AS (
    SELECT cluster_name, min(datacenter) AS datacenter, min(business_unit) AS business_unit,
        min(storage_platform) AS storage_platform
    FROM cluster_daily GROUP BY cluster_name
), supplied AS (
    SELECT * FROM (SELECT DISTINCT {_INV_COLS} FROM cluster_inventory)
    WHERE raw_capacity_tb IS NOT NULL AND usable_capacity_tb IS NOT NULL
), supplied_one AS (
    SELECT {_INV_COLS} FROM (
        SELECT *, row_number() OVER (PARTITION BY cluster_name ORDER BY datacenter DESC NULLS LAST,
            business_unit DESC NULLS LAST, storage_platform DESC NULLS LAST, raw_capacity_tb DESC NULLS LAST,
            usable_capacity_tb DESC NULLS LAST, protection_overhead_pct DESC NULLS LAST,
            metadata_overhead_pct DESC NULLS LAST, reserved_capacity_pct DESC NULLS LAST,
            inventory_type DESC NULLS LAST) AS rn
        FROM supplied) WHERE rn = 1
), inventory AS (
    SELECT {_INV_COLS} FROM supplied_one WHERE cluster_name IN (SELECT cluster_name FROM active)
    UNION ALL
    SELECT cluster_name, datacenter, business_unit, storage_platform,
        {_ranged("raw_capacity_tb")} AS raw_capacity_tb,
        ({_ranged("raw_capacity_tb")}) * ({_ranged("usable_ratio")}) AS usable_capacity_tb,
        {_ranged("protection_overhead_pct")} AS protection_overhead_pct,
        {_ranged("metadata_overhead_pct")} AS metadata_overhead_pct,
        {_ranged("reserved_capacity_pct")} AS reserved_capacity_pct,
        'Simulated' AS inventory_type
    FROM active WHERE cluster_name NOT IN (SELECT cluster_name FROM supplied_one)
), slotted AS (
    SELECT cluster_name, usable_capacity_tb,
        ((row_number() OVER (ORDER BY cluster_name) - 1) * 20) // count(*) OVER () AS slot
    FROM inventory
), given AS (
    SELECT cluster_name, arg_max(used_tb, as_of) AS supplied_used
    FROM opening_usage WHERE used_tb IS NOT NULL GROUP BY cluster_name
), openings AS (
    SELECT r.cluster_name, r.usable_capacity_tb, {_TIER_CASE} AS starting_utilization_tier,
        CASE WHEN g.supplied_used IS NOT NULL THEN 'Supplied' ELSE 'Simulated' END AS opening_source,
        coalesce(g.supplied_used, r.usable_capacity_tb * ({_TIER_LO} + (0.0::DOUBLE + {_keyed("opening", "r.cluster_name")} * 1.0::DOUBLE) * ({_TIER_HI} - {_TIER_LO}))) AS starting_used_tb
    FROM slotted r LEFT JOIN given g ON r.cluster_name = g.cluster_name
), base AS (
    SELECT d.date, d.cluster_name, d.vm_count, d.avg_disk_write_kbps * 86400.0::DOUBLE / 1073741824.0::DOUBLE AS daily_write_tb_estimate
    FROM cluster_daily d
), ledger AS (
    SELECT b.date, b.cluster_name, i.usable_capacity_tb, i.raw_capacity_tb, b.daily_write_tb_estimate,
        b.daily_write_tb_estimate * 0.08::DOUBLE AS net_new_storage_tb, o.starting_used_tb, o.starting_utilization_tier,
        o.starting_used_tb + coalesce(sum(b.daily_write_tb_estimate * 0.08::DOUBLE) OVER (PARTITION BY b.cluster_name ORDER BY b.date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0.0) AS used_capacity_tb
    FROM base b LEFT JOIN inventory i ON b.cluster_name = i.cluster_name LEFT JOIN openings o ON b.cluster_name = o.cluster_name
), ledger_daily AS (
    SELECT *, usable_capacity_tb - used_capacity_tb AS free_capacity_tb,
        CASE WHEN usable_capacity_tb <> 0 THEN used_capacity_tb / usable_capacity_tb * 100.0 END AS capacity_utilization_pct
    FROM ledger
), growth AS (
    SELECT cluster_name, count(*)::INTEGER AS growth_rows, coalesce(sum(net_new_storage_tb), 0.0) AS monthly_growth_tb
    FROM (SELECT *, row_number() OVER (PARTITION BY cluster_name ORDER BY date DESC) AS rn FROM ledger_daily)
    WHERE rn <= 30 GROUP BY cluster_name
)
"""

CAPACITY_INVENTORY_FILL = _CAPACITY + "SELECT * FROM inventory"

OPENING_BALANCE_TIERS = _CAPACITY + """
SELECT cluster_name, starting_utilization_tier, opening_source, starting_used_tb,
    CASE WHEN usable_capacity_tb <> 0 THEN starting_used_tb / usable_capacity_tb * 100.0 END AS starting_utilization_pct
FROM openings
"""

CAPACITY_LEDGER_DAILY = _CAPACITY + """
SELECT date, cluster_name, usable_capacity_tb, raw_capacity_tb, daily_write_tb_estimate, net_new_storage_tb,
    starting_used_tb, starting_utilization_tier, used_capacity_tb, free_capacity_tb, capacity_utilization_pct
FROM ledger_daily
"""

CAPACITY_LEDGER_MONTHLY = _CAPACITY + """
SELECT month, cluster_name, usable_capacity_tb, raw_capacity_tb, monthly_write_tb_estimate, monthly_net_new_storage_tb,
    starting_used_tb, starting_utilization_tier, used_capacity_tb, usable_capacity_tb - used_capacity_tb AS free_capacity_tb,
    CASE WHEN usable_capacity_tb <> 0 THEN used_capacity_tb / usable_capacity_tb * 100.0 END AS capacity_utilization_pct
FROM (
    SELECT CAST(date_trunc('month', date) AS DATE) AS month, cluster_name, max(usable_capacity_tb) AS usable_capacity_tb,
        max(raw_capacity_tb) AS raw_capacity_tb, coalesce(sum(daily_write_tb_estimate), 0.0) AS monthly_write_tb_estimate,
        coalesce(sum(net_new_storage_tb), 0.0) AS monthly_net_new_storage_tb, max(starting_used_tb) AS starting_used_tb,
        max(starting_utilization_tier) AS starting_utilization_tier,
        arg_max(used_capacity_tb, date) FILTER (WHERE used_capacity_tb IS NOT NULL) AS used_capacity_tb
    FROM ledger_daily GROUP BY 1, 2
)
"""

CAPACITY_LEDGER_SCALED_BY_VMS = _CAPACITY + """
SELECT date, cluster_name, vm_count, w AS daily_write_tb_estimate, w * 0.08::DOUBLE AS net_new_storage_tb, used_capacity_tb,
    CASE WHEN usable_capacity_tb <> 0 THEN used_capacity_tb / usable_capacity_tb * 100.0 END AS capacity_utilization_pct
FROM (
    SELECT d.date, d.cluster_name, d.vm_count, i.usable_capacity_tb,
        d.avg_disk_write_kbps * d.vm_count * 86400.0::DOUBLE / 1073741824.0::DOUBLE AS w,
        o.starting_used_tb + coalesce(sum(d.avg_disk_write_kbps * d.vm_count * 86400.0::DOUBLE / 1073741824.0::DOUBLE * 0.08::DOUBLE)
            OVER (PARTITION BY d.cluster_name ORDER BY d.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0.0) AS used_capacity_tb
    FROM cluster_daily d LEFT JOIN inventory i ON d.cluster_name = i.cluster_name LEFT JOIN openings o ON d.cluster_name = o.cluster_name
)
"""

LATEST_CLUSTER_STATE = _CAPACITY + """
SELECT cluster_name, date AS last_date, used_capacity_tb AS current_used_tb, usable_capacity_tb,
    capacity_utilization_pct AS current_utilization_pct
FROM (SELECT *, row_number() OVER (PARTITION BY cluster_name ORDER BY date DESC) AS rn FROM ledger_daily) WHERE rn = 1
"""

TRAILING_MONTHLY_GROWTH = _CAPACITY + "SELECT cluster_name, growth_rows, monthly_growth_tb FROM growth"

FLEET_GROWTH_P75 = _CAPACITY + """
SELECT count(*)::BIGINT AS cluster_count, quantile_cont(monthly_growth_tb, 0.75)::DOUBLE AS growth_p75 FROM growth
"""


WORKLOAD_DRIVERS = _CLUSTER_DAILY + """
SELECT CASE grouping(datacenter, business_unit, cluster_name) WHEN 0 THEN 'cluster' WHEN 1 THEN 'business_unit'
            WHEN 3 THEN 'datacenter' ELSE 'total' END AS level,
    datacenter, business_unit, cluster_name,
    avg(avg_disk_write_kbps) AS avg_disk_write_kbps,
    avg(p95_disk_total_kbps) AS p95_disk_total_kbps,
    sum(high_disk_spike_count)::BIGINT AS high_disk_spike_count
FROM cluster_daily
GROUP BY ROLLUP (datacenter, business_unit, cluster_name)
"""

_FEATURES_OF = """
f AS (
    SELECT *,
        CASE WHEN cap > 0 THEN mem / cap * 100.0 END AS memory_utilization_pct,
        rd + wr AS disk_total_kbps,
        rx + tx AS network_total_kbps
    FROM s
), flagged AS (
    SELECT *, quantile_cont(disk_total_kbps, 0.95) OVER (PARTITION BY vm_id)::DOUBLE AS vm_p95
    FROM f
), spikes AS (
    SELECT *, coalesce(disk_total_kbps > vm_p95, false) AS is_high_disk_spike FROM flagged
)
"""

TRACE_TO_VM_DAILY = PARSED_TRACE_LINES + f""",
ingested AS (
    SELECT * FROM (SELECT *, {PATH_IDENTITY}, {_METRIC_CELLS} FROM timed) WHERE kind IN ('seconds', 'milliseconds')
), s AS (
    SELECT vm_id, trace_type, CAST(event_ts AS DATE) AS date, memory_capacity_kb AS cap, memory_usage_kb AS mem,
        disk_read_kbps AS rd, disk_write_kbps AS wr, network_rx_kbps AS rx, network_tx_kbps AS tx
    FROM ingested
), {_FEATURES_OF}
""" + VM_DAILY


def sql_queries() -> dict[str, str]:
    """Equivalent SQL by job name."""
    return {
        "trace_file_census": TRACE_FILE_CENSUS,
        "trace_file_identity": TRACE_FILE_IDENTITY,
        "epoch_classification": EPOCH_CLASSIFICATION,
        "trace_ingest": TRACE_INGEST,
        "ingest_error_summary": INGEST_ERROR_SUMMARY,
        "ingest_sample_head": INGEST_SAMPLE_HEAD,
        "raw_trace_profile": RAW_TRACE_PROFILE,
        "sample_workload_features": SAMPLE_WORKLOAD_FEATURES,
        "disk_spike_flags": DISK_SPIKE_FLAGS,
        "vm_daily_features": VM_DAILY_FEATURES,
        "vm_mapping_current": VM_MAPPING_CURRENT,
        "cluster_distribution": CLUSTER_DISTRIBUTION,
        "vm_cluster_join": VM_CLUSTER_JOIN,
        "unmapped_vm_days": UNMAPPED_VM_DAYS,
        "cluster_daily_metrics": CLUSTER_DAILY_METRICS,
        "cluster_monthly_metrics": CLUSTER_MONTHLY_METRICS,
        "cluster_assignment": CLUSTER_ASSIGNMENT,
        "key_coverage_check": KEY_COVERAGE_CHECK,
        "gate_inventory_report": GATE_INVENTORY_REPORT,
        "gate_mapping_report": GATE_MAPPING_REPORT,
        "pool_daily_series": POOL_DAILY_SERIES,
        "holdout_split": HOLDOUT_SPLIT,
        "forecast_naive": FORECAST_NAIVE,
        "forecast_moving_average": FORECAST_MOVING_AVERAGE,
        "forecast_error_metrics": FORECAST_ERROR_METRICS,
        "best_model_selection": BEST_MODEL_SELECTION,
        "capacity_inventory_fill": CAPACITY_INVENTORY_FILL,
        "opening_balance_tiers": OPENING_BALANCE_TIERS,
        "capacity_ledger_daily": CAPACITY_LEDGER_DAILY,
        "capacity_ledger_monthly": CAPACITY_LEDGER_MONTHLY,
        "capacity_ledger_scaled_by_vms": CAPACITY_LEDGER_SCALED_BY_VMS,
        "latest_cluster_state": LATEST_CLUSTER_STATE,
        "trailing_monthly_growth": TRAILING_MONTHLY_GROWTH,
        "fleet_growth_p75": FLEET_GROWTH_P75,
        "workload_drivers": WORKLOAD_DRIVERS,
        "trace_to_vm_daily": TRACE_TO_VM_DAILY,
    }

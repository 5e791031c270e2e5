SELECT
    run_id, tenant_code, api_year, name, is_delete,
    row_number() OVER feed AS pull_number,
    max(max_version) OVER (feed ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS from_version,
    max_version,
    coalesce(max_version < from_version, false) AS went_back,
    lead(run_id) OVER feed IS NULL AS is_latest
FROM load_log
WHERE status = 'success' AND started_at IS NOT NULL AND max_version IS NOT NULL
WINDOW feed AS (PARTITION BY tenant_code, api_year, name, is_delete ORDER BY started_at, run_id)

-- Volumes so far against the latest targets.
WITH targets AS (
    SELECT *, make_date(fiscal_year, 4, 1) AS year_start,
           make_date(fiscal_year + 1, 4, 1) - year_start AS year_days
    FROM funding_targets
    WHERE fiscal_year IS NOT NULL AND funder_service_code IS NOT NULL
      AND funder_target_category IS NOT NULL
    QUALIFY row_seq = max(row_seq) OVER (
        PARTITION BY fiscal_year, funder_service_code, funder_target_category)
), volumes AS (
    SELECT fiscal_year, funder_service_code, funder_target_category,
           coalesce(sum(value * if(funder_statistical_account_code = '248 80 16', 0.5, 1)), 0)
               + count(DISTINCT participant_id) AS volume
    FROM centre_records JOIN (
        SELECT DISTINCT funder_service_code, funder_statistical_account_code, funder_target_category
        FROM service_list
    ) USING (funder_service_code, funder_statistical_account_code)
    WHERE date <= DATE '2025-12-31'
    GROUP BY ALL
)
SELECT fiscal_year, funder_service_code, funder_target_category, target_value,
       coalesce(volume, 0) AS actual,
       least(greatest((DATE '2026-01-01' - year_start) / year_days, 0), 1) AS elapsed_share,
       actual / nullif(target_value * elapsed_share, 0) AS attainment
FROM targets LEFT JOIN volumes USING (fiscal_year, funder_service_code, funder_target_category)

SELECT *, CASE WHEN isfinite(prod) AND prod > 0 THEN 'producing'
               WHEN prod = 0 THEN 'shut_in'
               ELSE 'faulty' END AS quality
FROM well_readings
QUALIFY row_number() OVER (
    PARTITION BY id_well, prod_date ORDER BY received_at DESC, prod DESC NULLS LAST
) = 1

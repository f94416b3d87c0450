-- The rows of each reissued month's latest delivery.
SELECT * FROM yellow_reissues
QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY src_year, src_month)

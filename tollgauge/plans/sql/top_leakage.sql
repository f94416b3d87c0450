SELECT (row_number() OVER (ORDER BY leakage_rate DESC, pickup_loc))::INT AS position, *
FROM {surcharge_leakage}
QUALIFY position <= 20

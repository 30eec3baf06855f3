-- uses: outlet_history_versions
SELECT outlet_code, outlet_name, channel, outlet_format, city, route_code, warehouse_code, credit_limit,
       credit_terms_days, status, valid_from AS since
FROM outlet_history_versions WHERE is_current

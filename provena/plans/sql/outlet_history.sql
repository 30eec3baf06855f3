-- uses: outlet_history_versions
SELECT outlet_code, outlet_name, channel, outlet_format, city, route_code, warehouse_code,
       credit_limit, credit_terms_days, gst_number, status, valid_from, valid_to, is_current
FROM outlet_history_versions

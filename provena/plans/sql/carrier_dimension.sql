SELECT carrier_id, carrier_name, mode, sla_hours, rate_per_km FROM carrier_master

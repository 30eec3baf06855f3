SELECT warehouse_code, warehouse_name, city, region_name, timezone, chilled_capacity_pallets FROM warehouse_master

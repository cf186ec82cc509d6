-- uses: lake_inventory
SELECT layer, table_name, row_count, row_count AS distinct_ids, event_total FROM lake_inventory

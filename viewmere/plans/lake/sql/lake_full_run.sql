-- Holds as long as no id is a null token, which the CSV reader would make null.
-- uses: lake_inventory
SELECT layer, table_name, row_count, score_sum FROM lake_inventory

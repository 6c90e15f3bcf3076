-- uses: refreshed_tables
SELECT night, table_name, row_count FROM refreshed_tables

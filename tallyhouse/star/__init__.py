"""The star schema: six dimension tables, one activity fact table, and analytical queries over them."""

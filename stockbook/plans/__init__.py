"""Jobs bound to stored tables: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds one Parquet table per name (products, sale_records,
deliveries, legacy_deliveries and the five request feeds). Jobs that publish
tables write under the session's shared checkpoint folder, never over inputs.
"""

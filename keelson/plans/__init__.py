"""Jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame.

The folder holds one Parquet table per name (manifest, holdout,
manifest_lines, score_requests, cv_predictions).  Jobs that store results
write below the shared folder named by ``spark.checkpoint.dir``.
"""

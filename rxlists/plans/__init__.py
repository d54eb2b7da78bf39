"""Jobs that apply operators to a folder of input tables and optionally write to an output folder.

Every job is a function of ``(spark, data_dir)`` that returns its result as a DataFrame. Jobs that
write also take ``out_dir``, which defaults to a new folder under ``spark.checkpoint.dir``.
"""

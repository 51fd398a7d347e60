"""Named queries: functions of ``(spark, data_dir)`` that run a job or report on a dataset directory."""

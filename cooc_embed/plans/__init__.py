"""Whole jobs and reports.  Every public function here takes ``(spark, data_dir)``
plus keyword parameters, reads the input tables of ``data_dir`` and returns a
DataFrame; jobs that write tables write them below a fresh output folder."""

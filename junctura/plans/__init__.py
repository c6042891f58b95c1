"""Jobs: the operators wired together over the input tables of a folder.

Every job takes ``(spark, tables_dir, ...)`` and reads the tables it needs
from ``tables_dir`` (``gff_lines``, ``sj_records``, ``sdrf_rows``,
``custom_junctions``, one Parquet file each).  Jobs that publish tables
write them below ``out_dir`` (by default a new folder under the session's
shared ``spark.checkpoint.dir``) and return what they wrote, read back.
"""

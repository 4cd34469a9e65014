"""One function per job, ``(spark, tables_folder) -> DataFrame``, with reference SQL where a result can be stated exactly."""

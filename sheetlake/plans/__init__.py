"""Jobs: each composes readers, operators and lake sinks into one Spark plan.

Every public job takes ``(spark, tables_dir)``, where ``tables_dir`` is the folder of
delivered tables, and returns a DataFrame. Jobs that publish also write their zone or
catalog table; the returned DataFrame then reads the written result back.
"""

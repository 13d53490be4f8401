"""Jobs over the stored tables: each reads tables from a base folder and
returns (or writes) one result.  Parameters default to the values a daily
report would use; ``as_of=None`` means "as of the newest row of the table
the job reads"."""

"""Jobs and reports, one function per job taking ``(spark, data_dir)``.

bills: window, month, zoned and short-window bills. ingest: parsing,
quarantine and input quality. lateness: acceptance, revisions and the live
ledger. rates: negotiated prices. ledger: the stored ledger and statements.
usage: usage analytics. stages: single pipeline stages. streams: the
streaming jobs run over the message table. Each query's DuckDB restatement
(``*_SQL``) sits beside it.
"""

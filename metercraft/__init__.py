"""metercraft: usage metering and billing on Spark.

Raw usage lines become typed events, malformed lines a quarantine, every parsed
event an archive row, and billable events bills per subscription, event name
and workflow in event-time windows or calendar months, kept current in a ledger
as late events arrive. Batch reports live in :mod:`metercraft.plans`, streaming
jobs in :mod:`metercraft.streaming.jobs`.
"""

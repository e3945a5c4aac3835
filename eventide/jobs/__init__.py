"""Job entry points: each reads the event logs from a folder and returns its result.

Every function takes ``(spark, folder)``; ``eventide.cli`` runs one by name
and writes the result to an output table. Reference SQL beside a job states
the same result in plain SQL over tables named like the logs.
"""

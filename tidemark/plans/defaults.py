"""Default job parameters, used when a job is run without explicit ones.

They describe one run at the end of the first half of 2024: the morning
after 2024-06-30, when the daily schedule's last run starts.
"""

from tidemark.context import RunContext

TODAY = "2024-07-01"
NOW = "2024-07-01 06:00:00"
INVOCATION_ID = "manual-0000"
DEFAULT_CONTEXT = RunContext(execution_date="2024-06-30", now=NOW, invocation_id=INVOCATION_ID,
                             run_started_at=NOW, target="prod", schema="prod")

# One landing day and two record days in mid-March for the single-batch loads.
LANDING_DATE = "2024-03-15"
RECORD_DATE_1 = "2024-03-14"
RECORD_DATE_2 = "2024-03-15"

# Minimum extract size demanded by the row-count tests.
MIN_EXTRACT_ROWS = 1000

"""tillroll: receipt analytics and data quality on Spark.

The library turns JSON-lines exports of a receipt-scanning rewards app (users,
brand catalogue, receipts with nested line items) into typed tables, answers
brand, spend and cohort questions over them, and audits them for gaps,
duplicates, outliers, orphaned keys and header/line mismatches.

Every operator is a DataFrame-to-DataFrame function; nothing collects rows to
the driver.  ``tillroll.jobs`` holds ready-made jobs that read the landing
tables from a folder and return one result each.
"""

__version__ = "0.1.0"

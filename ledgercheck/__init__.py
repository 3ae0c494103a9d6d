"""ledgercheck: compliance-rule validation of bank transactions on Spark.

Transactions from landed tables, partner CSV files and online JSON messages are
normalised, given each account's daily running total, and checked against an
ordered chain of configurable rules. Every record gets a verdict (APPROVED,
REVIEW, REJECTED or ERROR) with the violations that led to it. Reports, data
profiles, account risk rankings and rule-effectiveness measures are built on
top of those verdicts, as batch DataFrame jobs and as Structured Streaming
queries.
"""

__version__ = "0.1.0"

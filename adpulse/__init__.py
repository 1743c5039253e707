"""adpulse: campaign notification pipelines on Spark.

Restaurants publish advertising campaigns to a message topic. adpulse parses those
records, keeps the campaigns that are live, fans each one out to the restaurant's
subscribers, validates the rows, and delivers every micro-batch both to a feedback
table and to an outbound trigger topic. Around that job it offers the batch and
streaming analytics a data team needs to run it: topic health, offset bookkeeping,
subscription maintenance and feedback reporting.

Everything is expressed with the DataFrame API so the same transforms run on batch
tables and on Structured Streaming inputs.
"""

__all__ = ["functions", "operators", "plans", "schemas", "session", "sources", "streaming"]

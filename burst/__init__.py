"""Status reporting across a sales hierarchy on Spark: summaries, digests, workbooks and an outbox."""

"""DataFrame operators: cleaning, summaries, routing, rendering, file order, audits, approximations."""

"""Request handling for the question service: guardrails, question routing and the read-only SQL console."""

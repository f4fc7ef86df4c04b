"""End-to-end plans: monitors, reports and the outbox, history and replay."""
